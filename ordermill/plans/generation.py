"""Generate and persist synthetic test orders."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.domain import FIRST_TRADING_DAY
from ordermill.operators import synthetic
from ordermill.operators.fulfilment import is_due
from ordermill.operators.merging import MERGE_KEY
from ordermill.operators.resume import max_postcode_id, get_resume_state
from ordermill.operators.selection import union_backlog
from ordermill.plans.loading import is_current, stage_load
from ordermill.sources.versioned import VersionedTable
from ordermill.sources.workspace import staged

OVERSIZED_BATCHES = "oversized_batches"

logger = logging.getLogger(__name__)


def assign_postcodes(
    plan: DataFrame, postcodes: DataFrame, seed: int, rejects_path: str
) -> DataFrame:
    """Assign postcode IDs to the planned orders, keeping delivery IDs unique within each batch.

    A batch with more orders than available IDs is rejected, written to ``rejects_path`` and
    logged. The remaining batches are still processed.
    """
    max_id = max_postcode_id(postcodes).first()[0] or 0
    _report_oversized(plan, max_id, rejects_path, "were refused")
    accepted_batches = plan.where(F.col("order_count") <= max_id)
    return synthetic.sample_postcodes(
        synthetic.expand_plan(accepted_batches), max_id, seed
    )


def write_test_orders(
    table: VersionedTable,
    plan: DataFrame,
    real_orders: DataFrame,
    postcodes: DataFrame,
    as_of: date,
    seed: int,
) -> VersionedTable:
    """Overwrite a table with the plan's orders, numbered to avoid collisions with real orders.

    Every planned order is generated. Batches with more orders than postcode IDs reuse some delivery
    IDs; they are logged and written to the ``OVERSIZED_BATCHES`` companion table.
    """
    state = get_resume_state(real_orders, postcodes).first()
    max_id = state.max_postcode_id or 0
    orders = synthetic.generate_orders(plan, state.next_order_id, max_id, as_of, seed)
    _report_oversized(
        plan, max_id, table.companion(OVERSIZED_BATCHES), "use some twice"
    )
    # Each task generates a range of days, so the orders are already clustered by month.
    return table.replace(orders, rebalance=False)


def load_test_orders(
    table: VersionedTable,
    plan: DataFrame,
    postcodes: DataFrame,
    as_of: date,
    seed: int,
    start_date: date = FIRST_TRADING_DAY,
) -> VersionedTable:
    """Incrementally load test orders for the plan's missing days through ``as_of``.

    The backlog is advanced as in any other load, with durations sampled by order number.
    Oversized batches are reported as in ``write_test_orders``.
    """
    state = get_resume_state(table.read(), postcodes, start_date).first()
    if is_current(table, state.resume_date, as_of):
        return table
    missing_days = plan.where(F.col("order_day").between(state.resume_date, as_of))
    max_id = state.max_postcode_id or 0
    orders = synthetic.generate_orders(
        missing_days, state.next_order_id, max_id, as_of, seed
    )
    _report_oversized(
        missing_days, max_id, table.companion(OVERSIZED_BATCHES), "use some twice"
    )
    with staged(table.spark, orders) as batch:
        due_orders = union_backlog(batch, table.read()).where(is_due(as_of))
        timings = synthetic.draw_timings(due_orders.select(MERGE_KEY).distinct(), seed)
        return table.commit(stage_load(table, batch, timings, as_of))


def _report_oversized(plan: DataFrame, max_id: int, path: str, outcome: str) -> None:
    oversized = synthetic.filter_valid_batches(plan).where(
        F.col("order_count") > max_id
    )
    report_table = VersionedTable(plan.sparkSession, path)
    count = oversized.count()
    if count or report_table.exists:
        report_table.replace(oversized)
    if count:
        logger.warning(
            "%d batches need over %d postcodes and %s: %s", count, max_id, outcome, path
        )
