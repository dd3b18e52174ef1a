"""Run the shop's jobs from a shell or a scheduler.

All paths and dates are passed as arguments. Inputs can be tables written by these jobs or plain
Parquet.
"""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import domain, schemas
from ordermill.functions.times import PERIOD_PATTERNS
from ordermill.operators import metrics
from ordermill.operators.questions import Question, answer
from ordermill.operators.report import sales_report
from ordermill.operators.synthetic import build_daily_plan
from ordermill.plans import generation, loading, postcodes, reporting
from ordermill.plans.database import database_report
from ordermill.queries import all_queries
from ordermill.session import build_session
from ordermill.sources.database import Database
from ordermill.sources.documents import snapshot_read
from ordermill.sources.order_table import open_order_table
from ordermill.sources.versioned import VersionedTable, read_table
from ordermill.sources.workspace import materialise
from ordermill.streaming.job import read_feed
from ordermill.streaming.orders import ReportRefresh

Arguments = argparse.Namespace

MOST_PRINTED_ROWS = 10_000


def trim_postcodes(spark: SparkSession, args: Arguments) -> None:
    """Filter the raw postcode file to active postcodes and write them as CSV."""
    postcodes.trim_postcode_file(spark, args.raw, args.output, args.single_file)


def load_postcodes(spark: SparkSession, args: Arguments) -> None:
    """Create the postcode dimension, or merge a new release into it, preserving existing ids."""
    table = VersionedTable(spark, args.postcodes, schemas.POSTCODE_SCHEMA)
    if table.holds_other_data():
        table.adopt(args.postcodes)
    if table.exists:
        postcodes.update_dimension(table.read(), args.raw, args.postcodes)
    else:
        postcodes.load_dimension(spark, args.raw, args.postcodes)


def adopt_orders(spark: SparkSession, args: Arguments) -> None:
    """Initialise an order table from existing Parquet files."""
    open_order_table(spark, args.orders, by_day=args.by_day).adopt(args.source)


def generate(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load synthetic orders into an order table up to the as-of date."""
    plan = build_daily_plan(
        spark, args.start, args.as_of, args.seed, tuple(args.per_day)
    )
    table = open_order_table(spark, args.orders)
    dimension = read_table(spark, args.postcodes, schemas.POSTCODE_SCHEMA)
    generation.load_test_orders(
        table, plan, dimension, args.as_of, args.seed, args.start
    )


def refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load orders from the feed up to the as-of date, then publish and print the report."""
    return reporting.daily_refresh(
        read_table(spark, args.feed, schemas.MESSAGE_SCHEMA),
        read_table(spark, args.timings, schemas.TIMINGS_SCHEMA),
        read_table(spark, args.postcodes, schemas.POSTCODE_SCHEMA),
        args.as_of,
        args.orders,
        args.report,
        args.changes,
    )


def settle(spark: SparkSession, args: Arguments) -> None:
    """Finalise orders from before the as-of date that are still in transit."""
    timings = read_table(spark, args.timings, schemas.TIMINGS_SCHEMA)
    loading.settle_in_transit(open_order_table(spark, args.orders), timings, args.as_of)


def unused_folders(spark: SparkSession, args: Arguments) -> None:
    """Print the order table's directories that its latest version doesn't reference."""
    for folder in open_order_table(spark, args.orders).unused_folders():
        print(json.dumps({"folder": folder}))


def backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge late-arriving and corrected orders from the feed, and print the changes per month."""
    feed = read_table(spark, args.feed, schemas.MESSAGE_SCHEMA)
    changes = loading.backfill_late_orders(open_order_table(spark, args.orders), feed)
    return changes.orderBy("order_month")


def follow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stream new feed files into the order table, republishing the report per micro-batch."""
    paths = args.progress, args.orders, args.report, args.timings, args.postcodes
    job = ReportRefresh(spark, *paths, args.keep_versions)
    return job.run(read_feed(spark, args.feed), args.every)


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the report from the orders and print it."""
    return sales_report(*_read_orders_and_postcodes(spark, args))


def report_from_database(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the report from the order and postcode tables over JDBC and print it."""
    properties = json.loads(Path(args.connection).read_text())
    database = Database(spark, properties.pop("url"), properties)
    return database_report(database, args.orders, args.postcodes)


def publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the report, overwrite the saved snapshot and print it."""
    return reporting.publish_report(
        *_read_orders_and_postcodes(spark, args), args.report
    )


def fetch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Print the saved report without reading the order table."""
    return snapshot_read(spark, args.report)


def totals(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count orders, with optional filtering and grouping by product."""
    orders = read_table(spark, args.orders, schemas.ORDER_SCHEMA)
    return metrics.order_totals(orders, args.product, args.group)


def periods(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count orders by day of the month, month or year."""
    return metrics.orders_by_period(
        read_table(spark, args.orders, schemas.ORDER_SCHEMA), args.grain
    )


def ask(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run an ad hoc aggregate query on the orders."""
    spec = Question(args.measures, args.group_by, args.where, args.product, args.top)
    result = answer(*_read_orders_and_postcodes(spark, args), spec)
    if args.output:
        return result.write.parquet(args.output)
    result = materialise(result)
    if result.count() > MOST_PRINTED_ROWS:
        raise ValueError(
            f"the answer has over {MOST_PRINTED_ROWS} rows; save it with --output"
        )
    return result


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a directory of input tables and write the result as Parquet."""
    all_queries()[args.name](spark, args.data).write.parquet(args.output)


OPTIONS = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "data": {"help": "the folder of input tables"},
    "raw": {"help": "the raw postcode CSV"},
    "output": {"help": "the folder to write to"},
    "source": {"help": "Parquet files with the order columns"},
    "orders": {"help": "the order table"},
    "postcodes": {"help": "the postcode dimension"},
    "feed": {"help": "the order feed"},
    "timings": {"help": "the fulfilment timings"},
    "report": {"help": "the saved report"},
    "by-day": {
        "action": "store_true",
        "default": False,
        "help": "keep the table by day",
    },
    "single-file": {
        "action": "store_true",
        "default": False,
        "help": "also write postcodes.csv",
    },
    "changes": {
        "default": None,
        "help": "a table to replace with the day's changed orders",
    },
    "connection": {"help": "a JSON file with a JDBC url and any connection properties"},
    "keep-versions": {
        "type": int,
        "default": None,
        "help": "remove the order files that this run wrote once they are so many versions old",
    },
    "progress": {"help": "the folder for the stream's checkpoints and side output"},
    "as-of": {"type": date.fromisoformat, "help": "the day to catch up to"},
    "start": {
        "type": date.fromisoformat,
        "default": domain.FIRST_TRADING_DAY,
        "help": "the first day of an empty table",
    },
    "seed": {"type": int, "default": 0, "help": "the same seed gives the same orders"},
    "per-day": {
        "type": int,
        "nargs": 2,
        "default": domain.ORDERS_PER_DAY,
        "help": "the fewest and the most orders in a day",
    },
    "every": {
        "default": None,
        "help": "keep running at an interval, such as '5 minutes'",
    },
    "measures": {
        "nargs": "+",
        "default": ["total"],
        "help": "total, units or aggregate:field",
    },
    "group-by": {"nargs": "+", "default": [], "help": "the fields to group by"},
    "where": {
        "nargs": "+",
        "default": [],
        "help": "filters, each as field:test:values",
    },
    "product": {"default": None, "help": "one product, such as model_4000"},
    "group": {
        "action": "store_true",
        "default": False,
        "help": "count each product separately",
    },
    "grain": {
        "choices": list(PERIOD_PATTERNS),
        "help": "the calendar part to count by",
    },
    "top": {
        "type": int,
        "default": None,
        "help": "keep the groups with the highest first measure",
    },
}

_REFRESHED = ("orders", "feed", "timings", "postcodes", "report")

# An option is required unless it has a default or is listed here with a "?" suffix.
COMMANDS: dict[Callable[[SparkSession, Arguments], DataFrame | None], Sequence[str]] = {
    trim_postcodes: ("raw", "output", "single-file"),
    load_postcodes: ("raw", "postcodes"),
    adopt_orders: ("source", "orders", "by-day"),
    generate: ("orders", "postcodes", "as-of", "start", "seed", "per-day"),
    refresh: (*_REFRESHED, "as-of", "changes"),
    settle: ("orders", "timings", "as-of"),
    unused_folders: ("orders",),
    backfill: ("orders", "feed"),
    follow: (*_REFRESHED, "progress", "every", "keep-versions"),
    report: ("orders", "postcodes"),
    report_from_database: ("connection", "orders", "postcodes"),
    publish: ("orders", "postcodes", "report"),
    fetch: ("report",),
    totals: ("orders", "product", "group"),
    periods: ("orders", "grain"),
    ask: (
        "orders",
        "postcodes",
        "measures",
        "group-by",
        "where",
        "product",
        "top",
        "output?",
    ),
    query: ("name", "data", "output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print any returned rows as JSON lines."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        result = args.command(build_session(), args)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))
    if result is not None:
        lines = result.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
        for (line,) in lines.toLocalIterator():
            print(line)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in options:
            option = OPTIONS[name.rstrip("?")]
            required = "default" not in option and not name.endswith("?")
            subparser.add_argument(f"--{name.rstrip('?')}", required=required, **option)
    return parser


def _read_orders_and_postcodes(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    orders = read_table(spark, args.orders, schemas.ORDER_SCHEMA)
    return orders, read_table(spark, args.postcodes, schemas.POSTCODE_SCHEMA)
