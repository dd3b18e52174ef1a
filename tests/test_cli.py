import json
import shlex

import pytest

from ordermill import cli, schemas
from ordermill.cli import main
from ordermill.sources.versioned import read_table
from tests import golden
from tests.support import (
    to_multiset,
    collect_column,
    create_df,
    make_feed_message,
    order,
    write_input_tables,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> list[dict]:
        main(shlex.split(command))
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_end_to_end_from_raw_postcodes_to_published_report(run, tmp_path):
    (tmp_path / "raw.csv").write_text(golden.RAW_POSTCODES)
    table_args = f"--orders {tmp_path}/orders --postcodes {tmp_path}/postcodes"
    run(f"load-postcodes --raw {tmp_path}/raw.csv --postcodes {tmp_path}/postcodes")
    run(f"generate {table_args} --as-of 2022-01-10 --per-day 6 6")

    (published,) = run(f"publish {table_args} --report {tmp_path}/report")
    assert published["full_total"] == 60
    assert (
        run(f"fetch --report {tmp_path}/report")
        == run(f"report {table_args}")
        == [published]
    )
    assert run(f"ask {table_args} --group-by area --top 1") == [
        {"area": "AA", "total": 10}
    ]
    yearly_totals = run(f"periods --orders {tmp_path}/orders --grain year")
    assert yearly_totals == [{"period": "22", "total": 60}]
    product_totals = run(f"totals --orders {tmp_path}/orders --group")
    assert {row["product_type"]: row["total"] for row in product_totals} == published[
        "type_total"
    ]


def test_fetch_without_published_report_exits_with_error(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(f"fetch --report {tmp_path}")
    assert "no report has been published" in capsys.readouterr().err


def test_daily_refresh_and_backfill_of_existing_orders(run, small_shop, tmp_path):
    table_args = f"--orders {tmp_path}/orders --feed {small_shop}/order_feed.parquet"
    run(
        f"adopt-orders --source {small_shop}/sales_orders.parquet --orders {tmp_path}/orders"
    )
    (report,) = run(
        f"refresh {table_args} --timings {small_shop}/fulfilment_timings.parquet"
        f" --postcodes {small_shop}/postcodes.parquet --report {tmp_path}/report --as-of 2024-07-31"
    )
    monthly_stats = run(f"backfill {table_args}")
    assert monthly_stats[-1]["order_month"] == "2024-07"
    assert sum(row["rows_before"] for row in monthly_stats) == report["full_total"]


def test_named_query_writes_result_to_parquet(spark, run, small_shop, tmp_path):
    run(f"query --name top_postcodes --data {small_shop} --output {tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5


@pytest.fixture
def writers(tmp_path) -> dict[str, str]:
    """Return the commands that write to the orders table in ``tmp_path``, keyed by name."""
    feed = [make_feed_message(1, order(10, "2022-02-05 10:00"))]
    data_dir = write_input_tables(
        tmp_path / "shop", order_feed=feed, postcodes=[{"id": 1, "postcode": "A"}]
    )
    orders_arg = f"--orders {tmp_path}/orders"
    feed = f"--feed {data_dir}/order_feed.parquet"
    postcodes_arg = f"--postcodes {data_dir}/postcodes.parquet"
    timings_arg = f"--timings {data_dir}/fulfilment_timings.parquet"
    refresh_args = (
        f"{orders_arg} {feed} {timings_arg} {postcodes_arg} --report {tmp_path}/report"
    )
    return {
        "refresh": f"refresh {refresh_args} --as-of 2022-02-06 --changes {tmp_path}/changes",
        "generate": f"generate {orders_arg} {postcodes_arg} --as-of 2022-02-06 --per-day 1 1",
        "backfill": f"backfill {orders_arg} {feed}",
        "settle": f"settle {orders_arg} {timings_arg} --as-of 2022-02-06",
        "follow": f"follow {refresh_args} --progress {tmp_path}/progress",
    }


def test_write_commands_reject_unversioned_orders_until_adopted(
    run, orders, writers, tmp_path, capsys
):
    orders.write.parquet(f"{tmp_path}/orders")
    for command in writers.values():
        with pytest.raises(SystemExit):
            run(command)
        assert "adopt-orders" in capsys.readouterr().err
    assert run(f"totals --orders {tmp_path}/orders")[0]["total"] == 9
    run(f"adopt-orders --source {tmp_path}/orders --orders {tmp_path}/orders")
    assert run(writers["refresh"])[0]["full_total"] == 10
    assert run(f"unused-folders --orders {tmp_path}/orders") == []


def test_batch_jobs_refuse_to_drop_feed_id_from_streamed_table(
    spark, run, writers, tmp_path, capsys
):
    run(writers.pop("follow"))
    for command in writers.values():
        with pytest.raises(SystemExit):
            run(command)
        assert "would drop feed_id" in capsys.readouterr().err
    assert collect_column(
        read_table(spark, tmp_path / "orders", schemas.STREAMED_ORDER_SCHEMA), "feed_id"
    ) == [1]


def test_load_postcodes_preserves_ids_of_unversioned_dimension(spark, run, tmp_path):
    create_df(spark, schemas.POSTCODE_SCHEMA, [(7, "ZZ9 9ZZ")]).write.parquet(
        f"{tmp_path}/postcodes"
    )
    (tmp_path / "raw.csv").write_text("AA1 1AA,live\nZZ9 9ZZ,live\n")
    run(f"load-postcodes --raw {tmp_path}/raw.csv --postcodes {tmp_path}/postcodes")
    stored = read_table(spark, tmp_path / "postcodes", schemas.POSTCODE_SCHEMA)
    assert to_multiset(stored) == to_multiset([(7, "ZZ9 9ZZ"), (8, "AA1 1AA")])


def test_result_over_print_limit_requires_output_path(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "MOST_PRINTED_ROWS", 5)
    data_dir = write_input_tables(tmp_path / "shop", sales_orders=golden.ORDERS)
    table_args = f"--orders {data_dir}/sales_orders.parquet --postcodes {data_dir}/postcodes.parquet"
    with pytest.raises(SystemExit):
        run(f"ask {table_args} --group-by order_number")
    assert (
        run(f"ask {table_args} --group-by order_number --output {tmp_path}/answer")
        == []
    )
    assert spark.read.parquet(f"{tmp_path}/answer").count() == 9
