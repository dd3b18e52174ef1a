"""Parse, compare and audit JSON report snapshots, tolerating malformed documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.orders import holds
from ordermill.functions.steps import projection_barrier
from ordermill.operators.ordered import nearest_non_null, build_ordered_groups
from ordermill.operators.oversized_json import enforce_parser_limits
from ordermill.operators.report import report_entries
from ordermill.schemas import (
    COUNT_MAP_TYPE,
    REPORT_SCHEMA,
    REPORT_MAP_FIELDS,
    REPORT_SCALAR_FIELDS,
)


def parse_snapshots(
    snapshots: DataFrame, schema: StructType = REPORT_SCHEMA
) -> DataFrame:
    """Replace ``body`` with a ``readable`` flag and the parsed report fields in ``schema``.

    A body is readable if it is exactly one JSON object. A missing or wrongly typed field becomes
    null without affecting the other fields. All fields of an unreadable body are null.
    """
    return _parse_bodies(_enforce_body_limits(snapshots), schema)


def fetch_reports(snapshots: DataFrame) -> DataFrame:
    """Return the entries of each report's latest version, or an ``unreadable`` row if malformed."""
    latest = F.max_by(
        F.struct("snapshot_id", "body"), F.struct("saved_at", "snapshot_id")
    )
    versions = (
        _enforce_body_limits(snapshots)
        .groupBy("object_key")
        .agg(latest.alias("newest"))
    )
    parsed = _parse_bodies(versions.select("object_key", "newest.*"), REPORT_SCHEMA)
    id_cols = ["object_key", "snapshot_id"]
    unreadable = parsed.where(~F.col("readable")).select(
        *id_cols, F.lit("unreadable").alias("metric"), F.lit("").alias("entry")
    )
    return report_entries(parsed, id_cols).unionByName(
        unreadable, allowMissingColumns=True
    )


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Compute deltas between consecutive versions, skipping those without an order count."""
    schema = StructType(
        [
            REPORT_SCHEMA["full_total"],
            REPORT_SCHEMA["total_sold_units"],
            REPORT_SCHEMA["top_postcodes"],
        ]
    )
    top_postcodes = F.map_keys(
        F.coalesce("top_postcodes", F.create_map().cast(COUNT_MAP_TYPE))
    )
    valid_df = (
        parse_snapshots(snapshots, schema)
        .where(F.col("full_total").isNotNull())
        .withColumn("top_postcodes", top_postcodes)
    )
    versions = build_ordered_groups(
        valid_df, "object_key", ["saved_at", "snapshot_id"], snapshots
    )
    with_previous = versions.scan(
        before={"previous": nearest_non_null(F.struct("snapshot_id", *schema.names))}
    )
    new_top_postcodes = F.array_except("top_postcodes", "previous.top_postcodes")
    return with_previous.rows.select(
        "snapshot_id",
        "object_key",
        F.col("previous.snapshot_id").alias("previous_id"),
        (F.col("full_total") - F.col("previous.full_total")).alias("orders_added"),
        (F.col("total_sold_units") - F.col("previous.total_sold_units")).alias(
            "units_added"
        ),
        F.array_size(new_top_postcodes).alias("new_top_postcodes"),
    )


def audit_snapshots(snapshots: DataFrame) -> DataFrame:
    """Classify each version as ``unreadable``, ``incomplete``, ``inconsistent`` or ``ok``.

    ``bad_maps`` counts the breakdowns that don't sum to the order count.
    """
    is_complete = F.lit(True)
    for name in REPORT_SCHEMA.names:
        is_complete &= F.col(name).isNotNull()
    breakdowns = [name for name in REPORT_MAP_FIELDS if name != "top_postcodes"]
    bad_maps = sum(
        (_sum_counts(name) != F.col("full_total")).cast("int") for name in breakdowns
    )
    verdict = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("bad_maps").isNull(), "incomplete")
        .when(F.col("bad_maps") > 0, "inconsistent")
        .otherwise("ok")
    )
    audited = parse_snapshots(snapshots).withColumn(
        "bad_maps", F.when(is_complete, bad_maps)
    )
    return audited.select("snapshot_id", verdict.alias("verdict"), "bad_maps")


def _enforce_body_limits(snapshots: DataFrame) -> DataFrame:
    # A report has two nesting levels: the root object and its maps.
    return enforce_parser_limits(snapshots, "body", levels=2)


def _parse_bodies(snapshots: DataFrame, schema: StructType) -> DataFrame:
    validated = snapshots.select(
        "*", projection_barrier({"readable": _is_single_json_object(F.col("body"))})
    )
    document = F.when(F.col("readable"), F.from_json("body", schema))
    parsed = validated.select("*", projection_barrier({"document": document}))
    typed = parsed.withColumns({name: _typed_field(name) for name in schema.names})
    return typed.drop("body", "document")


def _is_single_json_object(body: Column) -> Column:
    """Check that ``body`` is exactly one JSON object with no trailing content.

    Spark's JSON parsers ignore anything after the first value, so this parses ``[body, hash]``,
    using the body's own hash as a sentinel. The sentinel is the second element only if the body is
    a single value with nothing after it.
    """
    sentinel = F.xxhash64(body)
    wrapped = F.concat(
        F.lit("["), body, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    second_item = F.try_variant_get(F.try_parse_json(wrapped), "$[1]", "long")
    return holds(body.rlike(r"\A\s*\{") & (second_item == sentinel))


def _typed_field(name: str) -> Column:
    value = F.col("document")[name]
    if name in REPORT_SCALAR_FIELDS:
        return value
    return F.when(F.forall(F.map_values(value), F.isnotnull), value)


def _sum_counts(map_col: str) -> Column:
    """Sum map values as decimals so huge counts in one document can't overflow and fail the job."""
    zero = F.lit(0).cast("decimal(38, 0)")
    return F.aggregate(F.map_values(map_col), zero, lambda acc, count: acc + count)
