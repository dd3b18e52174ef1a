"""Data quality checks for incoming messages and stored orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill import domain
from ordermill.functions.orders import holds, is_dispatched, order_id, total
from ordermill.operators.ordered import nearest_non_null, build_ordered_groups
from ordermill.operators.selection import join_postcodes

_WORD_BITS = 64


def validate_messages(feed: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Deduplicate and validate messages, listing failed checks in comma-separated ``problems``."""
    messages = feed.distinct()
    for address_type in ("delivery", "billing"):
        known_ids = postcodes.select("id", F.lit(True).alias(f"{address_type}_known"))
        messages = join_postcodes(
            messages, known_ids, f"{address_type}_postcode", "left", sized_by=feed
        )
    failed_checks = [
        F.when(~holds(check), name) for name, check in _message_checks().items()
    ]
    validated = messages.select(
        *feed.columns, F.concat_ws(",", *failed_checks).alias("problems")
    )
    return validated.withColumn("accepted", F.col("problems") == "")


def _message_checks() -> dict[str, Column]:
    """Return the message validation predicates, keyed by the name reported on failure."""
    order_date, dispatch_date, delivery_date = map(
        F.col, ("order_date", "dispatch_date", "delivery_date")
    )
    delivery_status = F.col("delivery_status")
    has_valid_delivery = (
        delivery_status.isin(*domain.DELIVERY_STATUSES) & delivery_date.isNotNull()
    )
    has_no_delivery = delivery_status.isNull() & delivery_date.isNull()
    return {
        "number": F.col("order_number").rlike(r"\A[0-9]{8,}\z"),
        "product": F.col("product_type").isin(*domain.PRODUCTS),
        "date": order_date.isNotNull(),
        "age": F.col("customer_age").between(*domain.AGE_RANGE),
        "quantity": F.col("order_quantity").between(*domain.QUANTITY_RANGE),
        "postcode": F.col("delivery_known") & F.col("billing_known"),
        "dispatch": F.col("dispatch_status").isin(*domain.DISPATCH_STATUSES)
        & ~dispatch_date.isNull(),
        "delivery": F.when(is_dispatched(), has_valid_delivery).otherwise(
            has_no_delivery
        ),
        "sequence": ~holds(
            (dispatch_date < order_date) | (delivery_date < dispatch_date)
        ),
    }


def order_number_gaps(orders: DataFrame) -> DataFrame:
    """Find the missing ranges between the lowest and highest numeric order numbers.

    Numbers are packed into 64-bit bitmaps before the shuffle, and only the endpoints of each
    consecutive run in a bitmap are sorted. Each gap takes one row regardless of its size.
    """
    numbers = orders.select(order_id().alias("number")).where(
        F.col("number").isNotNull()
    )
    offset = F.pmod("number", F.lit(_WORD_BITS))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), offset.cast("int"))
    bitmaps = numbers.groupBy((F.col("number") - offset).alias("base")).agg(
        F.bit_or(bit_mask).alias("present")
    )

    def find_boundary_offsets(shifted_bitmap: Column) -> Column:
        boundary_bits = F.col("present").bitwiseAND(F.bitwise_not(shifted_bitmap))
        offsets = F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))
        return F.filter(offsets, lambda pos: F.getbit(boundary_bits, pos) == 1)

    run_bounds = F.arrays_zip(
        find_boundary_offsets(F.shiftleft("present", 1)).alias("low"),
        find_boundary_offsets(F.shiftrightunsigned("present", 1)).alias("high"),
    )
    runs = bitmaps.select("base", F.inline(run_bounds)).select(
        *((F.col("base") + F.col(bound)).alias(bound) for bound in ("low", "high"))
    )
    lagged_runs = build_ordered_groups(runs, None, ["low"]).scan(
        before={"below": nearest_non_null(F.col("high"))}
    )
    return lagged_runs.rows.select(
        (F.col("below") + 1).alias("gap_start"),
        (F.col("low") - 1).alias("gap_end"),
        (F.col("low") - F.col("below") - 1).alias("missing"),
    ).where(F.col("missing") > 0)


def find_unresolved_postcodes(orders: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Summarise orders by postcode id where the id is null, unknown or has no postcode value."""
    ids_by_address_type = F.create_map(
        F.lit("delivery"), "delivery_postcode", F.lit("billing"), "billing_postcode"
    )
    postcode_usage = (
        orders.select(
            F.explode(ids_by_address_type).alias("used_as", "postcode_id"), "order_date"
        )
        .groupBy("used_as", "postcode_id")
        .agg(
            total(),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    problem = (
        F.when(F.col("postcode_id").isNull(), "missing")
        .when(F.col("id").isNull(), "unknown")
        .when(~holds(F.col("postcode") != ""), "unnamed")
    )
    return (
        postcode_usage.join(postcodes, F.col("postcode_id") == F.col("id"), "left")
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(
            "used_as", "postcode_id", "problem", "total", "first_order", "last_order"
        )
    )
