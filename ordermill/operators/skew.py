"""Join optimizations for large tables and skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.orders import total
from ordermill.session import shuffle_partitions

# Session config key for the row count at which a group is split across tasks.
LARGE_GROUP_SETTING = "spark.ordermill.largeGroupRows"

_LARGE_GROUP_ROWS = 100_000
_SAMPLED_ROWS_OF_LARGE_GROUP = 100
_MOST_SALTED_KEYS = 200
_FILTER_SLOTS = 2**22
_SALT = "_salt"


def large_groups(rows: DataFrame, key: str) -> DataFrame:
    """Detect large groups by sampling, returning each key with its sampled row count as ``total``.

    The result only affects work distribution. An undetected group is still processed in full.
    """
    threshold = int(
        rows.sparkSession.conf.get(LARGE_GROUP_SETTING, str(_LARGE_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_OF_LARGE_GROUP / threshold)
    sample_counts = rows.select(key).sample(fraction, seed=0).groupBy(key).agg(total())
    return sample_counts.where(F.col("total") >= threshold * fraction)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark puts the rows' size within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled and hot
    keys are salted: their rows are spread across tasks, with the lookup rows replicated per salt.

    ``how`` is "inner", "left", "left_semi" or "left_anti". If ``rows`` is expensive to compute,
    pass a cheaper DataFrame with the same hot keys as ``sized_by``.
    """
    lookup_cols = (
        []
        if how in ("left_semi", "left_anti")
        else [c for c in table.columns if c != key]
    )
    if fits_broadcast(table):
        joined = rows.join(F.broadcast(table), key, how)
    elif hot_key_hashes := _find_hot_keys(rows if sized_by is None else sized_by, key):
        num_salts = shuffle_partitions(rows.sparkSession)
        is_hot_key = F.xxhash64(key).isin(hot_key_hashes)
        # Salt by source partition ID. This spreads even exact duplicates and, unlike a random
        # salt, is stable across task retries.
        salt = F.when(is_hot_key, F.spark_partition_id() % num_salts).otherwise(0)
        all_salts = F.explode(
            F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
        )
        replicated = table.withColumn(_SALT, all_salts)
        joined = rows.withColumn(_SALT, salt).join(replicated, [key, _SALT], how)
    else:
        joined = rows.join(table, key, how)
    return joined.select(*rows.columns, *lookup_cols)


def prefilter_by_hash(
    rows: DataFrame, hash_col: Column, wanted: DataFrame
) -> DataFrame:
    """Drop most rows whose ``hash_col`` is not in the single-column DataFrame ``wanted``.

    Like a Bloom filter, this has no false negatives, so an exact filter can follow. ``rows`` is not
    shuffled. Hashes are mapped to a fixed number of buckets to bound the broadcast size.
    """
    buckets = wanted.select(F.pmod(wanted[0], _FILTER_SLOTS).alias("_slot")).distinct()
    join_condition = F.pmod(hash_col, _FILTER_SLOTS) == buckets["_slot"]
    return rows.join(F.broadcast(buckets), join_condition, "left_semi")


def _find_hot_keys(df: DataFrame, key: str) -> list[int]:
    """Return the hot keys' hashes. A key beyond the cap has under 0.5% of rows and needs no salt."""
    hot_key_hashes = (
        large_groups(df, key).orderBy(F.desc("total")).select(F.xxhash64(key))
    )
    return [key_hash for (key_hash,) in hot_key_hashes.take(_MOST_SALTED_KEYS)]
