"""Generate deterministic synthetic orders at any scale.

A *plan* lists batches as ``(plan_id, order_day, order_count)``. Every value of an order is a
function of the seed, its batch and its position ``seq``, so orders can be generated in parallel.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import domain
from ordermill.functions.draws import SeededSampler
from ordermill.functions.orders import order_number
from ordermill.functions.steps import projection_barrier
from ordermill.functions.times import build_date_spine
from ordermill.operators import fulfilment
from ordermill.operators.ordered import build_ordered_groups, running_sum
from ordermill.operators.repeat import repeat_rows
from ordermill.schemas import ORDER_COLUMNS

_LAST_SECOND_OF_DAY = 86_399


def build_daily_plan(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    seed: int,
    per_day: tuple[int, int] = domain.ORDERS_PER_DAY,
) -> DataFrame:
    """Build a plan of one batch per day, sampling sizes from the inclusive range ``per_day``."""
    return build_date_spine(spark, start_date, end_date, "order_day").select(
        F.unix_date("order_day").cast("long").alias("plan_id"),
        "order_day",
        SeededSampler(seed, "order_day")
        .integer("orders", *per_day)
        .cast("int")
        .alias("order_count"),
    )


def filter_valid_batches(plan: DataFrame) -> DataFrame:
    """Return the batches with a non-null day and a positive order count."""
    return plan.where(F.col("order_day").isNotNull() & (F.col("order_count") > 0))


def expand_plan(plan: DataFrame) -> DataFrame:
    """Expand the plan to one row per order, with its 1-based position in the batch as ``seq``."""
    return repeat_rows(filter_valid_batches(plan), "order_count", "seq")


def order_spine(plan: DataFrame, next_id: int) -> DataFrame:
    """Number the planned orders consecutively from ``next_id`` by day, batch and position."""
    ordered_batches = build_ordered_groups(
        filter_valid_batches(plan), None, ["order_day", "plan_id"]
    )
    offsets = ordered_batches.scan(
        before={"earlier": running_sum(F.col("order_count"))}
    ).rows
    order_id = F.col("earlier") + F.col("seq") + (next_id - 1)
    orders = repeat_rows(offsets, "order_count", "seq", order=["earlier"])
    return orders.withColumn("order_number", order_number(order_id)).drop("earlier")


def order_attributes(spine: DataFrame, seed: int) -> DataFrame:
    """Add a product, timestamp, quantity and customer age. The age range depends on the product."""
    sampler = SeededSampler(seed, "plan_id", "seq")
    second_of_day = sampler.integer("second", 0, _LAST_SECOND_OF_DAY)
    age_exprs = [
        F.when(F.col("product_type") == product, sampler.integer("age", *bounds))
        for product, bounds in domain.AGE_RANGE_BY_PRODUCT.items()
    ]
    day_start = F.col("order_day").cast("timestamp_ntz")
    return spine.withColumn(
        "product_type", sampler.choice("product", domain.PRODUCTS)
    ).withColumns(
        {
            "order_date": F.timestamp_add("SECOND", second_of_day, day_start),
            "customer_age": F.coalesce(*age_exprs).cast("int"),
            "order_quantity": sampler.integer("quantity", *domain.QUANTITY_RANGE).cast(
                "int"
            ),
        }
    )


def sample_postcodes(spine: DataFrame, max_id: int, seed: int) -> DataFrame:
    """Add delivery and billing IDs from 1 to ``max_id``, sampled without replacement per batch.

    The billing ID equals the delivery ID, except on the batch's first ``overrides`` orders, which
    use a second sample. A batch that exhausts the IDs continues with a new sample.
    """
    if max_id < 1 and not spine.isEmpty():
        raise ValueError("there are no postcode ids to sample from")
    max_overrides = F.floor(F.col("order_count") / 2) - 1
    overrides = SeededSampler(seed, "plan_id").integer(
        "overrides", 1, F.greatest(max_overrides, F.lit(1))
    )
    overrides = F.when(max_overrides >= 1, overrides).otherwise(0).cast("int")

    offset, num_ids = F.col("seq") - 1, max(max_id, 1)
    sampler = SeededSampler(seed, "plan_id", F.floor(offset / num_ids))
    delivery_id, override_id = (
        sampler.permuted(label, offset % num_ids, num_ids) + 1
        for label in ("delivery", "billing")
    )
    is_overridden = F.col("seq") <= F.col("overrides")
    billing_id = F.when(is_overridden, override_id).otherwise(
        F.col("delivery_postcode")
    )
    with_delivery = spine.select(
        "*",
        projection_barrier({"overrides": overrides, "delivery_postcode": delivery_id}),
    )
    return with_delivery.select(
        "*", projection_barrier({"billing_postcode": billing_id})
    )


def draw_timings(orders: DataFrame, seed: int) -> DataFrame:
    """Add non-negative stage durations and a uniform sample ``u``, keyed only by order number."""
    sampler = SeededSampler(seed, "order_number")
    stage_hours = {
        stage: F.greatest(sampler.normal(stage, *params), F.lit(0.0))
        for stage, params in domain.STAGE_HOURS.items()
    }
    return orders.select(
        "*", projection_barrier({**stage_hours, "u": sampler.fraction("outcome")})
    )


def generate_orders(
    plan: DataFrame, next_id: int, max_id: int, as_of: date, seed: int
) -> DataFrame:
    """Generate complete orders for a plan, simulating fulfilment up to ``as_of``."""
    status = SeededSampler(seed, "plan_id", "seq").choice(
        "dispatch status", domain.DISPATCH_STATUSES
    )
    return (
        order_spine(plan, next_id)
        .transform(order_attributes, seed)
        .transform(sample_postcodes, max_id, seed)
        .transform(draw_timings, seed)
        .select("*", projection_barrier({"dispatch_status": status}))
        .transform(fulfilment.dispatch_aged, as_of)
        .transform(fulfilment.dispatch_timestamp)
        .transform(fulfilment.delivery_outcome, as_of)
        .transform(fulfilment.delivery_timestamp)
        .select(*ORDER_COLUMNS)
    )
