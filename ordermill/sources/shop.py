"""The shop's input tables, stored in a single directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.sources.files import Location
from ordermill.sources.versioned import create_empty_df

TABLE_SCHEMAS = {
    "sales_orders": schemas.ORDER_SCHEMA,
    "order_feed": schemas.MESSAGE_SCHEMA,
    "fulfilment_timings": schemas.TIMINGS_SCHEMA,
    "postcodes": schemas.POSTCODE_SCHEMA,
    "postcode_lines": schemas.POSTCODE_LINE_SCHEMA,
    "report_requests": schemas.REQUEST_SCHEMA,
    "report_snapshots": schemas.SNAPSHOT_SCHEMA,
    "order_plan": schemas.PLANNED_BATCH_SCHEMA,
}


class InputTables:
    """Reads each input table with its declared schema. A table may be a file or a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder)

    def path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self._spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def read_or_empty(self, table: str) -> DataFrame:
        if Location(self._spark, self.path(table)).exists():
            return self.read(table)
        return create_empty_df(self._spark, TABLE_SCHEMAS[table])

    @property
    def orders(self) -> DataFrame:
        return self.read("sales_orders")

    @property
    def feed(self) -> DataFrame:
        return self.read("order_feed")

    @property
    def timings(self) -> DataFrame:
        return self.read("fulfilment_timings")

    @property
    def postcodes(self) -> DataFrame:
        return self.read("postcodes")

    @property
    def postcode_lines(self) -> DataFrame:
        return self.read("postcode_lines")

    @property
    def requests(self) -> DataFrame:
        return self.read("report_requests")

    @property
    def snapshots(self) -> DataFrame:
        return self.read("report_snapshots")

    @property
    def plan(self) -> DataFrame:
        return self.read("order_plan")
