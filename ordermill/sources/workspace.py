"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Writing a result there cuts its lineage in a way that outlives any executor. It also gives Spark the
result's true size, so a later join can tell whether it is small enough to broadcast.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import is_local_mode
from ordermill.sources.files import ScratchFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique output path for one run. It is not cleaned up automatically."""
    return f"{get_checkpoint_dir(spark)}/ordermill-run-{uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files are deleted when the application exits."""
    spark = df.sparkSession
    temp_dir = ScratchFolder(spark, get_checkpoint_dir(spark))
    df.write.parquet(str(temp_dir))
    temp_dir.remove_at_exit()
    return spark.read.schema(df.schema).parquet(str(temp_dir))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Yield a unique temporary path that is deleted when the context exits."""
    temp_dir = ScratchFolder(spark, get_checkpoint_dir(spark))
    try:
        yield temp_dir
    finally:
        temp_dir.remove()


@contextmanager
def staged(
    spark: SparkSession, df: DataFrame, codec: str | None = None
) -> Iterator[DataFrame]:
    """Write ``df`` to Parquet and read it back with ``spark``, deleting the files on context exit."""
    with scratch(spark) as temp_dir:
        df.write.parquet(str(temp_dir), compression=codec)
        yield spark.read.schema(df.schema).parquet(str(temp_dir))
