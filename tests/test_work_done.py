"""Check how many rows jobs read, shuffle and write, using a dedicated Spark session's event log."""

import json
from collections import Counter, defaultdict
from concurrent.futures import ProcessPoolExecutor
from datetime import date
from multiprocessing import get_context
from pathlib import Path
from time import time

import pytest

from ordermill import schemas
from ordermill.operators.sampling import stratified_sample
from ordermill.operators.synthetic import build_daily_plan
from ordermill.plans import generation, loading, reporting
from ordermill.session import build_session
from ordermill.sources.order_table import open_order_table
from ordermill.sources.shop import InputTables
from ordermill.streaming.job import read_feed
from ordermill.streaming.orders import ReportRefresh
from tests.support import (
    finished,
    make_feed_message,
    order,
    make_timing,
    write_input_tables,
)

NUM_EXISTING_ORDERS = 30_000
TODAY = date(2024, 7, 2)


def run_jobs(folder: Path) -> dict[str, tuple[float, float]]:
    """Run each job and return its start and end times. Auto-broadcast is off after the first job."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    spark = build_session("local[2]", spark_conf)
    existing_orders = [
        finished(n, f"2023-{n % 12 + 1:02d}-15") for n in range(NUM_EXISTING_ORDERS)
    ]
    tables = {
        "sales_orders": [*existing_orders, order(NUM_EXISTING_ORDERS, "2024-07-01")],
        "order_feed": [
            make_feed_message(1, order(NUM_EXISTING_ORDERS + 1, str(TODAY)), str(TODAY))
        ],
        "fulfilment_timings": [make_timing(NUM_EXISTING_ORDERS)],
        "postcodes": [{"id": NUM_EXISTING_ORDERS, "postcode": "AA1 1AA"}],
    }
    inputs = InputTables(spark, write_input_tables(folder / "shop", **tables))
    batch_path = folder / "loaded"
    stream_path = folder / "followed"
    report_path = folder / "report"
    reporting.refresh_report_counts(
        open_order_table(spark, batch_path).replace(inputs.orders)
    )
    with_feed_id_df = inputs.orders.selectExpr("*", "null AS feed_id")
    stream_table = open_order_table(spark, stream_path, schemas.STREAMED_ORDER_SCHEMA)
    reporting.refresh_report_counts(stream_table.replace(with_feed_id_df))
    lookup_paths = inputs.path("fulfilment_timings"), inputs.path("postcodes")
    stream = ReportRefresh(
        spark, folder / "progress", stream_path, report_path, *lookup_paths
    )
    plan_df = build_daily_plan(
        spark, date(2024, 1, 1), date(2024, 4, 9), seed=1, per_day=(300, 300)
    )

    def sample() -> None:
        stratified_sample(inputs.orders, ["product_type"], 10, seed=1).collect()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def load() -> None:
        reporting.daily_refresh(
            inputs.feed,
            inputs.timings,
            inputs.postcodes,
            TODAY,
            batch_path,
            report_path,
        )

    def follow() -> None:
        stream.run(read_feed(spark, inputs.path("order_feed")))

    def generate() -> None:
        table = open_order_table(spark, folder / "made")
        generation.write_test_orders(
            table, plan_df, inputs.orders, inputs.postcodes, TODAY, seed=1
        )

    def lay_out() -> None:
        table = open_order_table(spark, folder / "adopted").adopt(
            inputs.path("sales_orders")
        )
        loading.incremental_load(table, inputs.feed, inputs.timings, TODAY)

    def lay_out_and_log() -> None:
        table = open_order_table(spark, folder / "logged").adopt(
            inputs.path("sales_orders")
        )
        changes_path = folder / "changes"
        loading.incremental_load(
            table, inputs.feed, inputs.timings, TODAY, changes_path=changes_path
        )

    job_intervals = {}
    for job in (sample, load, follow, generate, lay_out, lay_out_and_log):
        start_time = time()
        job()
        job_intervals[job.__name__] = start_time, time()
    spark.stop()
    return job_intervals


@pytest.fixture(scope="module")
def work(tmp_path_factory) -> dict[str, Counter]:
    folder = tmp_path_factory.mktemp("work")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        job_intervals = pool.submit(run_jobs, folder).result()
    totals = defaultdict(Counter)
    (event_log,) = folder.glob("local-*")
    for event in map(json.loads, event_log.read_text().splitlines()):
        event_time_ms = event.get("time") or event.get("Task Info", {}).get(
            "Launch Time", 0
        )
        for job in (
            job
            for job, (start, end) in job_intervals.items()
            if start <= event_time_ms / 1000 <= end
        ):
            if metrics := event.get("Task Metrics"):
                totals[job]["read"] += metrics["Input Metrics"]["Records Read"]
                totals[job]["written"] += metrics["Output Metrics"]["Records Written"]
                shuffle_metrics = metrics["Shuffle Write Metrics"]
                totals[job]["shuffled"] += shuffle_metrics["Shuffle Records Written"]
            elif "WriteFiles" in (plan := event.get("physicalPlanDescription", "")):
                written_columns = plan.rpartition(") WriteFiles\n")[2].partition("\n")[
                    0
                ]
                totals[job]["writes of orders"] += "order_number" in written_columns
    return totals


@pytest.mark.parametrize("job", ["load", "follow"])
def test_refresh_scans_unchanged_partitions_at_most_once(work, job):
    assert 0 < work[job]["read"] < NUM_EXISTING_ORDERS + 1_000
    assert work[job]["shuffled"] < 1_000 and work[job]["written"] < 1_000


@pytest.mark.parametrize("job", ["lay_out", "lay_out_and_log"])
def test_initial_load_scans_adopted_orders_at_most_twice(work, job):
    assert 0 < work[job]["read"] < 2 * NUM_EXISTING_ORDERS + 1_000
    assert work[job]["written"] < NUM_EXISTING_ORDERS + 1_000


def test_generated_orders_are_not_shuffled(work):
    assert (
        work["generate"]["written"] >= 30_000 and work["generate"]["shuffled"] < 1_000
    )


def test_sampling_writes_and_shuffles_only_hashes(work):
    assert (
        work["sample"]["writes of orders"] == 0 < work["generate"]["writes of orders"]
    )
    assert work["sample"]["shuffled"] < 1.2 * NUM_EXISTING_ORDERS
