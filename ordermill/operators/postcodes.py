"""Build and refresh the postcode dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.ordered import with_row_number
from ordermill.operators.resume import max_postcode_id
from ordermill.operators.skew import lookup
from ordermill.sources.workspace import materialise


def live_postcodes(raw_records: DataFrame) -> DataFrame:
    """Keep records whose status is exactly ``live`` and drop that column. Does not deduplicate."""
    return raw_records.where(F.col("status") == "live").drop("status")


def build_postcode_dimension(live_records: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign consecutive ids to non-empty postcodes, duplicates included, in code point order."""
    non_empty = live_records.where(F.col("postcode") != "").select("postcode")
    return with_row_number(non_empty, ["postcode"], "id", first_id).select(
        "id", "postcode"
    )


def refresh_dimension(dimension: DataFrame, live_records: DataFrame) -> DataFrame:
    """Merge a new snapshot into the dimension, marking each id ``kept``, ``retired`` or ``added``.

    Orders reference these ids, so they are never deleted or reused. New postcodes get ids above
    the current maximum.
    """
    snapshot = materialise(
        live_records.where(F.col("postcode") != "").select("postcode").distinct()
    )
    tagged_snapshot = snapshot.withColumn("change_type", F.lit("kept"))
    existing = lookup(
        dimension.select("id", "postcode"), tagged_snapshot, "postcode", "left"
    )
    (max_id,) = max_postcode_id(dimension).first()
    new_postcodes = snapshot.join(
        dimension.select("postcode").distinct(), "postcode", "left_anti"
    )
    added = build_postcode_dimension(new_postcodes, first_id=(max_id or 0) + 1)
    return existing.fillna({"change_type": "retired"}).unionByName(
        added.withColumn("change_type", F.lit("added"))
    )
