"""Stratified sampling with exact stratum sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.draws import SeededSampler
from ordermill.operators.repeat import repeat_rows
from ordermill.operators.skew import lookup, prefilter_by_hash
from ordermill.sources.workspace import materialise


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` of each stratum's n rows, adding a ``weight`` that sums to n.

    Each row gets a deterministic pseudorandom sort key (``_ticket``), and the rows with the lowest
    keys are selected. Duplicates are numbered so that each is sampled separately. Each stratum's
    cutoff key is computed from row digests; the full rows are only filtered against that cutoff.
    """
    hash_inputs = [*df.columns, *map(F.isnull, df.columns)]
    digest = F.struct(
        *(F.xxhash64(F.lit(half), *hash_inputs).alias(half) for half in ("high", "low"))
    )
    hashed = df.withColumns({"_stratum": F.struct(*strata), "_digest": digest})
    digest_counts = materialise(
        hashed.groupBy("_stratum", "_digest").agg(F.count("*").alias("_copies"))
    )
    duplicate_digests = digest_counts.where(F.col("_copies") > 1)
    duplicate_row_keys = repeat_rows(duplicate_digests, "_copies", "_copy").withColumn(
        "_ticket", _ticket(seed, "_copy")
    )
    first_copy_key = _ticket(seed, F.lit(1).cast("long"))
    unique_row_keys = digest_counts.where(F.col("_copies") == 1).select(
        "_stratum", first_copy_key.alias("_ticket")
    )
    sort_keys = unique_row_keys.union(
        duplicate_row_keys.select(*unique_row_keys.columns)
    )
    cutoffs = materialise(_stratum_cutoffs(sort_keys, one_in, df.count()))

    def filter_by_cutoff(keyed_rows: DataFrame) -> DataFrame:
        joined = lookup(
            keyed_rows, cutoffs, "_stratum", "inner", sized_by=digest_counts
        )
        return joined.where(F.col("_ticket") <= F.col("_last_winner"))

    sampled_unique = filter_by_cutoff(hashed.withColumn("_ticket", first_copy_key))
    sampled_unique = lookup(
        sampled_unique,
        materialise(duplicate_digests.select("_digest")),
        "_digest",
        "left_anti",
    )
    sample_counts = (
        filter_by_cutoff(duplicate_row_keys)
        .groupBy("_digest", "weight")
        .agg(F.count("*").alias("_wins"))
    )
    sample_counts = materialise(sample_counts)
    candidates = prefilter_by_hash(
        hashed, F.col("_digest.high"), sample_counts.select("_digest.high")
    )
    sampled_duplicates = repeat_rows(
        lookup(candidates, sample_counts, "_digest", "inner").distinct(),
        "_wins",
        "_copy",
    )
    return sampled_unique.select(*df.columns, "weight").union(
        sampled_duplicates.select(*df.columns, "weight")
    )


def _ticket(seed: int, copy_index: Column | str) -> Column:
    """Build a pseudorandom sort key from two hashes to avoid ties."""
    sampler = SeededSampler(seed, "_digest", copy_index)
    return F.struct(
        *(sampler.bits(f"sample {half}").alias(half) for half in ("high", "low"))
    )


def _stratum_cutoffs(sort_keys: DataFrame, one_in: int, row_count: int) -> DataFrame:
    """Return the highest selected sort key and the sampling weight for each stratum.

    A histogram of the keys locates the bucket containing the cutoff, and only that bucket is sorted.
    The number of buckets and the rows per bucket are both about the square root of ``row_count``.
    """
    bucket_bits = 1 + row_count.bit_length() // 2
    bucketed = sort_keys.withColumn(
        "_bucket", F.shiftright("_ticket.high", 64 - bucket_bits)
    )
    stratum_window = Window.partitionBy("_stratum")
    histogram = bucketed.groupBy("_stratum", "_bucket").agg(F.count("*").alias("rows"))
    stratum_size = F.sum("rows").over(stratum_window)
    sample_size = F.ceil(stratum_size / one_in)
    preceding_count = F.sum("rows").over(stratum_window.orderBy("_bucket")) - F.col(
        "rows"
    )
    bucket_quotas = histogram.withColumns(
        {"wanted": sample_size - preceding_count, "weight": stratum_size / sample_size}
    )
    cutoff_buckets = materialise(
        bucket_quotas.where(F.col("wanted").between(1, F.col("rows")))
    )
    return (
        bucketed.join(cutoff_buckets, ["_stratum", "_bucket"])
        .withColumn("rank", F.row_number().over(stratum_window.orderBy("_ticket")))
        .where(F.col("rank") == F.col("wanted"))
        .select("_stratum", F.col("_ticket").alias("_last_winner"), "weight")
    )
