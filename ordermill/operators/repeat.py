"""Explode rows by a count column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import shuffle_partitions

_CHUNK_ROWS = 4096


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, order: Sequence[str] = ()
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Counts are split into chunks and repartitioned before being exploded, so a single large count is
    distributed across many tasks. If ``order`` is given, the chunks are range-partitioned by those
    columns.
    """
    spark = df.sparkSession
    repeat_count = F.col(count_col)
    chunk_starts = F.sequence(F.lit(1), repeat_count, F.lit(_CHUNK_ROWS))
    chunks = df.where(repeat_count > 0).withColumn("_start", F.explode(chunk_starts))
    # Set the partition count explicitly: AQE would base it on the small size of the unexploded chunks.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    start = F.col("_start")
    end = start + F.least(repeat_count - start, F.lit(_CHUNK_ROWS - 1))
    if order:
        repartitioned = chunks.repartitionByRange(num_partitions, *order, start)
    else:
        repartitioned = chunks.repartition(num_partitions, *chunks.columns)
    return repartitioned.withColumn(index_col, F.explode(F.sequence(start, end))).drop(
        "_start"
    )
