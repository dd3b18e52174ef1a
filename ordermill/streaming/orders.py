"""Streaming jobs that ingest order records."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions.times import day_of
from ordermill.operators.changes import Revision
from ordermill.operators.merging import MERGE_KEY, drop_null_keys, get_latest_messages
from ordermill.operators.report import report_from_tallies
from ordermill.plans.compaction import compact
from ordermill.plans.loading import backlog_revision, stage_merge
from ordermill.plans.reporting import refresh_report_counts
from ordermill.sources.documents import open_report_document, snapshot_write
from ordermill.sources.order_table import open_order_table
from ordermill.sources.retention import RetentionPolicy
from ordermill.sources.versioned import VersionMetadata, VersionedTable, read_table
from ordermill.sources.workspace import staged
from ordermill.streaming.job import FeedJob, MicroBatch, deduplicate_stream

_LATEST_ARRIVAL_DAY = "latest_arrival_day"


class DistinctStates(FeedJob):
    """Appends each distinct order state exactly once, however far apart its duplicates arrive."""

    stages_batches = False

    def track(self, feed: DataFrame) -> DataFrame:
        return deduplicate_stream(drop_null_keys(feed).select(*schemas.ORDER_COLUMNS))

    def apply(self, batch: MicroBatch) -> None:
        states_table = self._states()
        if batch.is_new_to(states_table):
            compact(states_table.append(batch.rows, batch.stamp))
        else:
            # A replayed batch must still be fully consumed so that Spark rebuilds its state.
            batch.rows.count()

    def result(self) -> DataFrame:
        return self._states().read()

    def _states(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/states", schemas.ORDER_SCHEMA)


class OrderUpsert(FeedJob):
    """Upserts feed messages into the order table at ``table_path``.

    Each row stores its source message id, so an out-of-order message can't overwrite newer data. With
    ``keep_versions``, monthly partitions written by this job are deleted once they are that many
    versions out of date.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_path: str,
        keep_versions: int | None = None,
    ):
        super().__init__(spark, folder)
        self._table_path = table_path
        self._retention = (
            None if keep_versions is None else RetentionPolicy(keep_versions)
        )
        self.orders().require_own_folder()

    def orders(self) -> VersionedTable:
        return open_order_table(
            self.spark, self._table_path, schemas.STREAMED_ORDER_SCHEMA, self._retention
        )

    def unusable(self) -> Column:
        return F.col(MERGE_KEY).isNull()

    def apply(self, batch: MicroBatch) -> None:
        table = self.orders()
        if batch.is_new_to(table):
            self._merge(table, batch.rows, None, batch.stamp)

    def result(self) -> DataFrame:
        return self.orders().read()

    def _merge(
        self,
        table: VersionedTable,
        messages_df: DataFrame,
        revision: Revision | None,
        metadata: VersionMetadata,
    ) -> None:
        with staged(self.spark, get_latest_messages(messages_df)) as latest_df:
            # Only a logged merge compares message ids, which rows registered with adopt() may also have.
            table.commit(
                stage_merge(table, latest_df, revision, metadata, always_log=True)
            )


class ReportRefresh(OrderUpsert):
    """Runs the daily pipeline on each batch: upsert, advance the backlog and republish the report.

    The latest arrival date seen so far is used as the as-of date, and timings and postcodes are
    reloaded for each batch. The report is built from incremental aggregates, so a batch counts only
    the rows that it changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_path: str,
        report_path: str,
        timings_path: str,
        postcodes_path: str,
        keep_versions: int | None = None,
    ):
        super().__init__(spark, folder, table_path, keep_versions)
        self._report_path = report_path
        self._timings_path = timings_path
        self._postcodes_path = postcodes_path

    def apply(self, batch: MicroBatch) -> None:
        table = self.orders()
        if batch.is_new_to(table):
            previous_date = date.fromisoformat(
                table.notes.get(_LATEST_ARRIVAL_DAY, str(date.min))
            )
            (arrival_date,) = batch.rows.agg(day_of(F.max("arrived_at"))).first()
            as_of_date = max(previous_date, arrival_date or previous_date)
            metadata = {**batch.stamp, _LATEST_ARRIVAL_DAY: str(as_of_date)}
            timings_df = read_table(
                self.spark, self._timings_path, schemas.TIMINGS_SCHEMA
            )
            self._merge(
                table, batch.rows, backlog_revision(timings_df, as_of_date), metadata
            )

        postcodes_df = read_table(
            self.spark, self._postcodes_path, schemas.POSTCODE_SCHEMA
        )
        snapshot_write(
            report_from_tallies(refresh_report_counts(table), postcodes_df),
            self._report_path,
        )

    def result(self) -> DataFrame:
        """Return the saved report record, or an empty DataFrame before the first batch."""
        return open_report_document(self.spark, self._report_path).read()
