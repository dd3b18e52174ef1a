"""Streaming jobs that maintain counts incrementally by applying each micro-batch's deltas."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.orders import holds
from ordermill.functions.times import day_of, hour_start, month_of
from ordermill.operators.merging import MERGE_KEY
from ordermill.operators.metrics import top_k_by_total
from ordermill.sources.versioned import VersionedTable
from ordermill.streaming.job import (
    FeedJob,
    MicroBatch,
    is_first_seen_in_batch,
    deduplicate_stream,
    with_batch_time,
)
from ordermill.streaming.latest import state_changes


class HourlyOrders(FeedJob):
    """Counts distinct orders per order hour and product. Late or invalid rows go to a side output.

    Lateness depends only on a row's own timestamps, so a far-future date can't make other rows late.
    """

    allowed_delay = timedelta(hours=72)

    def unusable(self) -> Column:
        order_date = F.col("order_date")
        is_on_time = F.col("arrived_at").between(
            order_date, order_date + self.allowed_delay
        )
        return ~holds(F.col(MERGE_KEY).isNotNull() & is_on_time)

    def track(self, feed: DataFrame) -> DataFrame:
        hour = hour_start("order_date").alias("hour_start")
        return deduplicate_stream(
            feed.where(~self.unusable()).select(hour, "product_type", MERGE_KEY)
        )

    def apply(self, batch: MicroBatch) -> None:
        deltas_df = batch.rows.drop(MERGE_KEY).withColumn("order_numbers", F.lit(1))
        batch.add_to(self._counts(), deltas_df, ["order_numbers"])

    def result(self) -> DataFrame:
        return self._counts().read()

    def _counts(self) -> VersionedTable:
        schema_ddl = "hour_start timestamp_ntz, product_type string, order_numbers long"
        return self.table("counts", schema_ddl, month_of("hour_start"))


class WeeklyTopPostcodes(FeedJob):
    """Ranks the top five delivery postcodes by distinct orders in 7-day windows that slide daily."""

    window_days = 7

    def __init__(self, spark: SparkSession, folder: str, postcodes: DataFrame):
        super().__init__(spark, folder)
        self._postcodes = postcodes

    def track(self, feed: DataFrame) -> DataFrame:
        """Emit the first occurrence of each order per window and postcode.

        An order falls in seven windows. One state row covers a block of seven window starts, so the
        order needs at most two state rows.
        """
        size = self.window_days
        epoch_day = F.unix_date(day_of("order_date"))
        start_bounds = (epoch_day - (size - 1), epoch_day)
        blocks = F.array_distinct(
            F.array(*(start - F.pmod(start, size) for start in start_bounds))
        )
        is_new = [
            is_first_seen_in_batch((F.col("block") + i).between(*start_bounds))
            for i in range(size)
        ]
        return (
            with_batch_time(
                feed.dropna(subset=[MERGE_KEY, "order_date", "delivery_postcode"])
            )
            .withColumn("block", F.explode(blocks))
            .groupBy(F.col("delivery_postcode").alias("id"), MERGE_KEY, "block")
            .agg(F.array(*is_new).alias("is_new"))
            .select("id", "block", F.posexplode("is_new").alias("at", "is_new"))
            .where("is_new")
            .select(
                F.date_from_unix_date(F.col("block") + F.col("at")).alias(
                    "window_start"
                ),
                "id",
            )
        )

    def apply(self, batch: MicroBatch) -> None:
        batch.add_to(
            self._counts(), batch.rows.withColumn("total", F.lit(1)), ["total"]
        )

    def result(self) -> DataFrame:
        """Return the rankings. All ids are counted, so late-arriving dimension rows rank correctly."""
        ranked_df = top_k_by_total(
            self._counts().read().join(self._postcodes, "id"), "window_start"
        )
        return ranked_df.select("window_start", "place", "id", "postcode", "total")

    def _counts(self) -> VersionedTable:
        schema_ddl = "window_start date, id long, total long"
        return self.table("counts", schema_ddl, month_of("window_start"))


class StatusCounts(FeedJob):
    """Counts orders and units by current dispatch and delivery status.

    The state store holds each order's latest message. When a newer one arrives, the order is
    retracted from its previous status group and added to the new one.
    """

    def track(self, feed: DataFrame) -> DataFrame:
        status_columns = "dispatch_status", "delivery_status"
        units = F.zeroifnull("order_quantity") * F.col("orders")
        deltas_df = state_changes(feed, [*status_columns, "order_quantity"])
        return deltas_df.select(
            *status_columns, F.col("orders").alias("total"), units.alias("units")
        )

    def apply(self, batch: MicroBatch) -> None:
        batch.add_to(self._counts(), batch.rows, ["total", "units"])

    def result(self) -> DataFrame:
        return self._counts().read()

    def _counts(self) -> VersionedTable:
        schema_ddl = (
            "dispatch_status string, delivery_status string, total long, units long"
        )
        return self.table("counts", schema_ddl)
