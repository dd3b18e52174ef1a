"""Shared streaming infrastructure: the file source, checkpoint recovery and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.session import is_local_mode
from ordermill.sources.files import Location
from ordermill.sources.versioned import VersionMetadata, VersionedTable
from ordermill.sources.workspace import staged

# Without a watermark, state is unbounded, so keep it on disk in RocksDB instead of on the heap.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BATCH_TIME = "_batch_time"


def read_feed(
    spark: SparkSession, path: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read the feed as a stream. ``path`` is a Parquet landing directory or a single file."""
    if Location(spark, path).is_file():
        # The file source only accepts a single file as a glob pattern.
        parent_dir, _, file_name = str(Location(spark, path)).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(schemas.MESSAGE_SCHEMA).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # By default, Spark ignores files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which Spark checkpoints and reuses on replay."""
    return stream_df.withColumn(_BATCH_TIME, F.current_timestamp())


def is_first_seen_in_batch(condition: Column) -> Column:
    """Return an aggregate that is true if ``condition`` has been met only in the current batch.

    Requires ``with_batch_time``. Timestamps are only compared for equality, so the result is
    unaffected by the clock moving backwards.
    """
    matched_at = F.when(condition, F.col(_BATCH_TIME))
    batch_time = F.current_timestamp()
    return (F.min(matched_at) == batch_time) & (F.max(matched_at) == batch_time)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the first batch that contains it.

    Uses partial aggregation, as ``dropDuplicates`` would shuffle every copy of a row to one task.
    """
    grouped = with_batch_time(stream_df).groupBy(*stream_df.columns)
    return (
        grouped.agg(is_first_seen_in_batch(F.lit(True)).alias("_new"))
        .where("_new")
        .drop("_new")
    )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows and the idempotency marker (``stamp``) to commit with each write."""

    rows: DataFrame
    stamp: VersionMetadata

    def is_new_to(self, table: VersionedTable) -> bool:
        """Return False if this batch is a replay that was already committed to ``table``."""
        return not self.stamp.items() <= table.notes.items()

    def add_to(
        self, table: VersionedTable, deltas_df: DataFrame, measures: Sequence[str]
    ) -> None:
        """Idempotently add deltas to stored counts, dropping groups whose first measure sums to 0."""
        group_keys = [name for name in deltas_df.columns if name not in measures]

        def apply_deltas(existing_df: DataFrame) -> DataFrame:
            grouped = existing_df.unionByName(deltas_df).groupBy(*group_keys)
            totals_df = grouped.agg(*(F.sum(name).alias(name) for name in measures))
            return totals_df.where(F.col(measures[0]) != 0)

        if self.is_new_to(table):
            table.rewrite(deltas_df, apply_deltas, self.stamp)


class FeedJob(ABC):
    """Base class for jobs that consume the feed and store checkpoints and tables in one directory.

    Restarting a job with the same directory resumes from its checkpoint.
    """

    # A stateful operator must run exactly once per batch, and runs without adaptive query execution.
    # Materialising its output first frees ``apply`` from both restrictions.
    stages_batches = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def track(self, feed: DataFrame) -> DataFrame:
        """Apply the job's stateful transformation, if any. Updated rows are passed to ``apply``."""
        return feed

    def unusable(self) -> Column | None:
        """Return the predicate for feed rows to write to a side output, or None to disable it."""
        return None

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Update the job's tables. Must be idempotent, as a batch may be replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the stored result of all batches processed so far."""

    def set_aside(self) -> DataFrame:
        """Read the rejected rows from the side output."""
        return self.spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(
            f"{self.folder}/set_aside"
        )

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger interval like "5 minutes", or ``availableNow`` if unset."""
        writers = {"main": self._main_writer(feed)}
        if self.unusable() is not None:
            rejects_writer = feed.where(self.unusable()).writeStream.format("parquet")
            writers["set_aside"] = rejects_writer.option(
                "path", f"{self.folder}/set_aside"
            )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        checkpoint_dir = f"{self.folder}/checkpoints"
        with _state_store_defaults(self.spark):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_dir}/{name}"
                )
                for name, writer in writers.items()
            ]

    def run(self, feed: DataFrame, trigger_interval: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate, and return its result."""
        queries = self.start(feed, trigger_interval)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def table(
        self, name: str, schema_ddl: str, partition: Column | None = None
    ) -> VersionedTable:
        """Open the latest version of one of the job's tables."""
        schema = StructType.fromDDL(schema_ddl)
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, partition)

    def _main_writer(self, feed: DataFrame) -> DataStreamWriter:
        stream_df = self.track(feed)
        should_stage = self.stages_batches and stream_df is not feed

        def process_batch(df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with (
                staged(self.spark, df) if should_stage else nullcontext(df)
            ) as batch_df:
                self.apply(
                    MicroBatch(batch_df, {f"batch of stream {query_id}": batch_id})
                )

        return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults to unset session configs while a query starts."""
    defaults = dict(_STATE_STORE)
    if is_local_mode(spark):
        # State partitions are never coalesced, and Spark's default of 200 is too many for local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
