"""Streaming jobs that monitor order lifecycles using feed timestamps, never processing time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill import domain
from ordermill.functions.orders import holds, is_dispatched, is_finished, total
from ordermill.functions.times import (
    elapsed_seconds,
    timestamp_literal,
    month_of,
    time_bucket,
)
from ordermill.operators.merging import (
    MERGE_KEY,
    drop_null_keys,
    get_matched_rows,
    upsert,
)
from ordermill.operators.skew import lookup
from ordermill.plans.compaction import compact
from ordermill.session import shuffle_partitions
from ordermill.sources.versioned import VersionedTable
from ordermill.sources.workspace import staged
from ordermill.streaming.job import FeedJob, MicroBatch, deduplicate_stream

_LATEST_ARRIVAL = "latest_arrival"


class OverdueDispatches(FeedJob):
    """Produces one alert per order not reported as dispatched within three days of first being seen.

    Orders without an on-time dispatch are stored in a watch list, and become overdue once any message
    arrives after their deadline. An alert is retracted if late data shows an on-time dispatch.
    """

    allowed_wait = timedelta(hours=72)

    def track(self, feed: DataFrame) -> DataFrame:
        # Keep null-key messages as one group, because they also advance the latest arrival time.
        return feed.groupBy(MERGE_KEY).agg(
            F.min("arrived_at").alias("first_seen"),
            (F.min("arrived_at") + self.allowed_wait).alias("deadline"),
            F.min(F.when(is_dispatched(), F.col("arrived_at"))).alias("dispatch_seen"),
            F.max("arrived_at").alias("last_seen"),
        )

    def apply(self, batch: MicroBatch) -> None:
        watch_list = self._watch_list()
        (last_seen,) = batch.rows.agg(F.max("last_seen")).first()
        if last_seen is None or not batch.is_new_to(watch_list):
            return
        previous_arrival = datetime.fromisoformat(
            watch_list.notes.get(_LATEST_ARRIVAL, str(last_seen))
        )
        latest_arrival = max(previous_arrival, last_seen)
        is_overdue = F.col("deadline") < timestamp_literal(latest_arrival)
        updates_df = (
            drop_null_keys(batch.rows)
            .drop("last_seen")
            .withColumn("overdue", is_overdue)
        )

        def apply_updates(df: DataFrame) -> DataFrame:
            is_on_time = holds(F.col("dispatch_seen") <= F.col("deadline"))
            return (
                upsert(df, updates_df)
                .where(~is_on_time)
                .withColumn("overdue", is_overdue)
            )

        existing_df = watch_list.read()
        new_alerts_df = existing_df.where(~F.col("overdue") & is_overdue)
        affected_df = updates_df.unionByName(
            get_matched_rows(existing_df, updates_df)
        ).unionByName(new_alerts_df)
        watch_list.rewrite(
            affected_df,
            apply_updates,
            {**batch.stamp, _LATEST_ARRIVAL: str(latest_arrival)},
        )

    def result(self) -> DataFrame:
        return self._watch_list().read().where("overdue").drop("overdue")

    def _watch_list(self) -> VersionedTable:
        timestamp_fields = "first_seen timestamp_ntz, deadline timestamp_ntz, dispatch_seen timestamp_ntz"
        schema_ddl = f"{MERGE_KEY} string, {timestamp_fields}, overdue boolean"
        return self.table("watch_list", schema_ddl, month_of("first_seen"))


class DeliveryMatches(FeedJob):
    """Joins each receipt to the outcomes reported for its order within the next three days.

    Either side may be read first, so a batch's new receipts are joined to all outcomes in the time
    range, and its new outcomes to previously seen receipts. To handle skew, a hot key's receipts are
    salted across tasks and its outcomes are replicated for each salt value.
    """

    allowed_wait = timedelta(hours=72)
    receipts_per_share = 500

    def apply(self, batch: MicroBatch) -> None:
        message_log = self._messages()
        pairs_table = self._pairs()
        earliest, latest = batch.rows.agg(
            F.min("arrived_at"), F.max("arrived_at")
        ).first()
        if earliest is None or not batch.is_new_to(message_log):
            return
        # The log is roughly sorted by arrival time, so this filter skips most of its files.
        bounds = timestamp_literal(earliest - self.allowed_wait), timestamp_literal(
            latest + self.allowed_wait
        )
        existing_df = message_log.read().where(F.col("arrived_at").between(*bounds))
        unseen_df = self._relevant(batch.rows).join(existing_df, "feed_id", "left_anti")
        with staged(self.spark, unseen_df) as staged_df:
            # Commit the pairs first, as a replay needs the old log to identify new messages.
            if batch.is_new_to(pairs_table):
                with staged(
                    self.spark, self._busy_orders(existing_df.unionByName(staged_df))
                ) as hot_keys_df:
                    old_df, new_df = (
                        lookup(df, hot_keys_df, MERGE_KEY, "left")
                        for df in (existing_df, staged_df)
                    )
                    pairs_df = self._pair(new_df, old_df.unionByName(new_df)).union(
                        self._pair(old_df, new_df)
                    )
                    compact(pairs_table.append(pairs_df, batch.stamp))
            compact(message_log.append(staged_df, batch.stamp), order_by="arrived_at")

    def result(self) -> DataFrame:
        """Return all matched pairs, plus a row with null outcome columns for each unmatched receipt."""
        receipts_df = self._messages().read().where("is_receipt")
        return (
            receipts_df.select(MERGE_KEY, F.col("feed_id").alias("receipt_id"))
            .join(self._pairs().read(), "receipt_id", "left")
            .select(MERGE_KEY, "receipt_id", "outcome_id", "delivery_status", "wait_s")
        )

    @staticmethod
    def _relevant(feed: DataFrame) -> DataFrame:
        is_receipt = holds(F.col("dispatch_status") == domain.RECEIVED)
        outcome = F.when(is_finished(), F.col("delivery_status"))
        event_columns = is_receipt.alias("is_receipt"), outcome.alias("outcome")
        events_df = drop_null_keys(feed).where(is_receipt | is_finished())
        return events_df.select(
            "feed_id", MERGE_KEY, "arrived_at", *event_columns
        ).distinct()

    def _busy_orders(self, messages_df: DataFrame) -> DataFrame:
        num_salts = F.ceil(F.count_if("is_receipt") / self.receipts_per_share).alias(
            "shares"
        )
        return messages_df.groupBy(MERGE_KEY).agg(num_salts).where(F.col("shares") > 1)

    def _pair(
        self, receipt_source_df: DataFrame, outcome_source_df: DataFrame
    ) -> DataFrame:
        """Join on order, time bucket and salt, so a hot key isn't joined across its entire history."""
        bucket = time_bucket("arrived_at", self.allowed_wait)
        num_salts = F.coalesce("shares", F.lit(1))
        receipts_df = receipt_source_df.where("is_receipt").select(
            MERGE_KEY,
            F.explode(F.array(bucket, bucket + 1)).alias("slot"),
            F.pmod(F.xxhash64("feed_id"), num_salts).alias("share"),
            F.col("feed_id").alias("receipt_id"),
            F.col("arrived_at").alias("received_at"),
        )
        outcomes_df = outcome_source_df.where(F.col("outcome").isNotNull()).withColumn(
            "slot", bucket
        )
        outcomes_df = outcomes_df.withColumn(
            "share", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        received_at = F.col("received_at")
        reported_at = F.col("arrived_at")
        # Set the partition count explicitly: AQE would size it by the join's input, not its output.
        num_partitions = shuffle_partitions(self.spark)
        join_keys = [MERGE_KEY, "slot", "share"]
        return (
            receipts_df.repartition(num_partitions, *join_keys)
            .join(outcomes_df.repartition(num_partitions, *join_keys), join_keys)
            .where(
                (reported_at > received_at)
                & (reported_at <= received_at + self.allowed_wait)
            )
            .select(
                "receipt_id",
                F.col("feed_id").alias("outcome_id"),
                F.col("outcome").alias("delivery_status"),
                elapsed_seconds(received_at, reported_at).alias("wait_s"),
            )
        )

    def _messages(self) -> VersionedTable:
        event_fields = "is_receipt boolean, outcome string"
        schema_ddl = f"feed_id long, {MERGE_KEY} string, arrived_at timestamp_ntz, {event_fields}"
        return self.table("messages", schema_ddl)

    def _pairs(self) -> VersionedTable:
        schema_ddl = (
            "receipt_id long, outcome_id long, delivery_status string, wait_s long"
        )
        return self.table("pairs", schema_ddl)


class OrderBursts(FeedJob):
    """Sessionises orders by postcode with a 30-minute gap, reporting sessions of two or more orders.

    Orders in the same 30-minute bucket always share a session, so they are pre-aggregated by bucket.
    Even the busiest postcode then has at most 48 new intervals per day to merge into stored sessions.
    """

    longest_pause = timedelta(minutes=30)

    def track(self, feed: DataFrame) -> DataFrame:
        return deduplicate_stream(
            feed.select("delivery_postcode", MERGE_KEY, "order_date").dropna()
        )

    def apply(self, batch: MicroBatch) -> None:
        sessions_table = self._runs()
        if not batch.is_new_to(sessions_table):
            return
        bucket = time_bucket("order_date", self.longest_pause).alias("slot")
        intervals_df = (
            batch.rows.groupBy("delivery_postcode", bucket)
            .agg(
                F.min("order_date").alias("first_order"),
                F.max("order_date").alias("last_order"),
                total(),
            )
            .drop("slot")
        )
        affected_df = intervals_df.unionByName(
            self._near(sessions_table.read(), intervals_df)
        )
        sessions_table.rewrite(
            affected_df,
            lambda df: self._joined(df.unionByName(intervals_df)),
            batch.stamp,
        )

    def result(self) -> DataFrame:
        return self._runs().read().where(F.col("total") > 1)

    def _near(self, sessions_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
        """Return sessions within the session gap of a month with a new interval for their postcode."""
        months = F.sequence(
            month_of(F.col("first_order") - self.longest_pause),
            month_of(F.col("last_order") + self.longest_pause),
            F.make_ym_interval(months=F.lit(1)),
        )
        active_months_df = intervals_df.select(
            "delivery_postcode", month_of("first_order").alias("month")
        )
        exploded_df = sessions_df.withColumn("month", F.explode(months))
        return exploded_df.join(
            active_months_df, active_months_df.columns, "left_semi"
        ).drop("month")

    def _joined(self, intervals_df: DataFrame) -> DataFrame:
        """Merge a postcode's intervals that overlap or are at most the session gap apart."""
        window_spec = Window.partitionBy("delivery_postcode").orderBy(
            "first_order", "last_order"
        )
        previous_end = F.max("last_order").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_same_session = holds(
            F.col("first_order") <= previous_end + self.longest_pause
        )
        return (
            intervals_df.withColumn(
                "start", F.when(~is_same_session, F.col("first_order"))
            )
            .withColumn("start", F.max("start").over(window_spec))
            .groupBy("delivery_postcode", F.col("start").alias("first_order"))
            .agg(F.max("last_order").alias("last_order"), F.sum("total").alias("total"))
        )

    def _runs(self) -> VersionedTable:
        timestamp_fields = "first_order timestamp_ntz, last_order timestamp_ntz"
        schema_ddl = f"delivery_postcode long, {timestamp_fields}, total long"
        return self.table("runs", schema_ddl, month_of("first_order"))
