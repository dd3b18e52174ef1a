import csv
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from ordermill.plans import postcodes as postcode_jobs
from ordermill.plans.compaction import compact
from ordermill.sources.catalog import table_overwrite, table_scan
from ordermill.sources.csv_files import csv_scan, export_csv
from ordermill.sources.retention import RetentionPolicy
from ordermill.sources.versioned import StaleVersionError, VersionedTable
from ordermill.sources.workspace import materialise, get_checkpoint_dir, staged
from tests import golden
from tests.support import (
    to_multiset,
    collect_column,
    with_failing_column,
    create_df,
    list_local_files,
)


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that opens a table of ids partitioned by floor(id / 10)."""
    partition_expr = F.floor(F.col("id") / 10)
    return lambda: VersionedTable(
        spark, tmp_path / "table", spark.range(0).schema, partition_expr
    )


@pytest.fixture
def raw_postcodes(tmp_path) -> str:
    (tmp_path / "raw.csv").write_text(golden.RAW_POSTCODES)
    return str(tmp_path / "raw.csv")


def ids(df) -> list[int]:
    return sorted(collect_column(df, "id"))


def test_missing_table_reads_as_empty_only_with_declared_schema(
    spark, open_table, tmp_path
):
    assert ids(open_table().read()) == []
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path / "other").read()


def test_reader_keeps_snapshot_during_self_overwrite(spark, open_table):
    table = open_table().replace(spark.range(3))
    snapshot_df = open_table().read()
    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    assert ids(snapshot_df) == [0, 1, 2]
    assert ids(open_table().read()) == [10, 11, 12]


def test_failed_write_leaves_data_and_metadata_unchanged(spark, open_table):
    open_table().replace(spark.range(3), {"mark": 1})
    with pytest.raises(Exception, match="crash made up"):
        open_table().replace(with_failing_column(spark.range(5), "id"), {"mark": 2})
    assert (ids(open_table().read()), open_table().notes) == ([0, 1, 2], {"mark": 1})


def test_concurrent_write_raises_stale_version_error(spark, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(spark.range(1))
    with pytest.raises(StaleVersionError):
        second_writer.append(spark.range(5))
    assert ids(open_table().read()) == [0]


def test_rewrite_can_empty_partition_and_leaves_files_for_cleanup(spark, open_table):
    table = open_table().replace(spark.range(8, 12))
    table.rewrite(spark.range(10, 11), lambda df: df.limit(0))
    assert ids(open_table().read()) == [8, 9]
    assert [Path(folder).name for folder in table.unused_folders()] == ["part=1"]


def test_append_does_not_rewrite_existing_rows(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    for batch_id in range(16):
        previous_folders = set(table.version.folders)
        assert previous_folders < set(
            table.append(spark.range(batch_id, batch_id + 1, 1, 1)).version.folders
        )


@pytest.mark.parametrize("order_by", [None, "id"])
def test_compacts_appended_folders_when_limit_is_exceeded(spark, tmp_path, order_by):
    folder_counts = []
    for batch_id in range(10):
        table = VersionedTable(spark, tmp_path).append(
            spark.range(batch_id, batch_id + 1), {"at": batch_id}
        )
        folder_counts.append(
            len(compact(table, order_by, most_folders=3).version.folders)
        )
    assert folder_counts == [1, 2, 3, 1, 2, 3, 1, 2, 3, 1]
    assert ids(VersionedTable(spark, tmp_path).read()) == list(range(10))
    assert VersionedTable(spark, tmp_path).notes == {"at": 9}


def test_adopted_files_are_read_in_place_and_never_modified(
    spark, open_table, tmp_path
):
    source_path = str(tmp_path / "source")
    spark.range(8, 12).write.parquet(source_path)
    table = open_table().adopt(source_path)
    assert ids(table.read(["1"])) == [10, 11]
    table.rewrite(spark.range(10, 11), lambda df: df.where("id <> 10"))
    assert ids(open_table().adopt(source_path).read()) == [8, 9, 11]
    assert ids(spark.read.parquet(source_path)) == [8, 9, 10, 11]


def test_retention_deletes_only_superseded_files_from_current_run(
    spark, open_table, tmp_path
):
    spark.range(20).write.parquet(str(tmp_path / "source"))
    previous_run_table = (
        open_table().adopt(tmp_path / "source").replace(spark.range(20))
    )
    table = VersionedTable(
        spark,
        tmp_path / "table",
        previous_run_table.schema,
        F.floor(F.col("id") / 10),
        RetentionPolicy(2),
    )
    snapshots = [table.rewrite(spark.range(20), lambda df: df).read()]
    snapshots += [table.rewrite(spark.range(1), lambda df: df).read() for _ in range(4)]
    assert len(table.unused_folders()) == len(previous_run_table.version.folders) + 1
    for df in (
        *snapshots[-2:],
        previous_run_table.read(),
        spark.read.parquet(str(tmp_path / "source")),
    ):
        assert ids(df) == list(range(20))


def test_adopt_rejects_missing_path(open_table, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_table().adopt(tmp_path / "nowhere")
    assert not open_table().exists


def test_materialise_writes_to_checkpoint_dir(spark):
    checkpoint_dir = urlsplit(get_checkpoint_dir(spark)).path
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(
        urlsplit(file).path.startswith(checkpoint_dir) for file in files
    )


def test_staged_files_are_removed_on_exit(spark):
    with staged(spark, spark.range(3)) as staged_df:
        staging_dir = Path(urlsplit(staged_df.inputFiles()[0]).path).parent
        assert ids(staged_df) == [0, 1, 2]
    assert not staging_dir.exists()
    assert staging_dir.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_csv_scan_selects_fields_by_position(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('a,b,"c,""d""",e\nshort\n')
    df = csv_scan(spark, str(tmp_path), {2: "third", 0: "first"})
    assert df.collect() == [('c,"d"', "a"), (None, "short")]


def test_trim_postcode_file_writes_header_and_is_idempotent(
    spark, raw_postcodes, tmp_path
):
    for _ in range(2):
        output = postcode_jobs.trim_postcode_file(
            spark, raw_postcodes, tmp_path / "live", single_file=True
        )
        assert sorted(collect_column(output.read(), "postcode")) == [
            postcode for _, postcode in golden.POSTCODES
        ]
    (part_file,) = list_local_files(output.version.folders, "*.csv")
    assert part_file.read_text().splitlines()[:2] == ['"postcode"', '"BB2 2BB"']
    assert (tmp_path / "live" / "postcodes.csv").read_text() == part_file.read_text()


def test_trim_postcode_file_skips_merge_unless_merged_file_exists(
    spark, raw_postcodes, tmp_path
):
    output = postcode_jobs.trim_postcode_file(spark, raw_postcodes, tmp_path / "live")
    assert sorted(collect_column(output.read(), "postcode")) == [
        postcode for _, postcode in golden.POSTCODES
    ]
    merged_file = tmp_path / "live" / "postcodes.csv"
    assert not merged_file.exists()
    merged_file.write_text("an older edition\n")
    output = postcode_jobs.trim_postcode_file(spark, raw_postcodes, tmp_path / "live")
    (part_file,) = list_local_files(output.version.folders, "*.csv")
    assert merged_file.read_text() == part_file.read_text()


def test_export_csv_atomically_writes_single_file_with_one_header(spark, tmp_path):
    values = ["postcode", ' a, "b" ', "é", None, None]
    df = create_df(spark, "postcode string", zip(values)).repartition(3)
    output_file = tmp_path / "list.csv"
    output_file.write_text("an older and longer file\n" * 100)
    assert export_csv(df, output_file).count() == len(values)
    with pytest.raises(Exception, match="crash made up"):
        export_csv(with_failing_column(df, "postcode"), output_file)
    header, *records = csv.reader(output_file.read_text().splitlines())
    assert (header, to_multiset(records)) == (
        ["postcode"],
        to_multiset([value or ""] for value in values),
    )
    assert list(tmp_path.iterdir()) == [output_file]


def test_update_dimension_inserts_new_postcodes_only_once(
    spark, raw_postcodes, tmp_path
):
    table_path = tmp_path / "postcodes"
    update_file = tmp_path / "edition.csv"
    table = postcode_jobs.load_dimension(spark, raw_postcodes, table_path)
    assert to_multiset(table.read()) == to_multiset(golden.POSTCODES)
    update_file.write_text("AA1 1AA,terminated\nAA0 0AA,live\nAA0 0AA,live\n")
    for _ in range(2):
        table = postcode_jobs.update_dimension(
            table.read(), str(update_file), table_path
        )
        assert to_multiset(table.read().drop("change_type")) == to_multiset(
            [*golden.POSTCODES, (7, "AA0 0AA")]
        )


def test_catalog_table_supports_self_overwrite_and_survives_failed_write(
    spark, orders, tmp_path
):
    table_overwrite(orders, "named_orders", tmp_path)
    table_overwrite(
        spark.table("named_orders").select("customer_age"), "named_orders", tmp_path
    )
    with pytest.raises(Exception, match="crash made up"):
        table_overwrite(
            with_failing_column(orders, "customer_age"), "named_orders", tmp_path
        )
    assert to_multiset(table_scan(spark, "named_orders")) == to_multiset(
        orders.select("customer_age")
    )


def test_catalog_table_survives_interrupted_swap(spark, orders, tmp_path, monkeypatch):
    def fail_on_rename(statement: str, *args, original_sql=spark.sql):
        if "RENAME" in statement:
            raise RuntimeError("crash made up for the test")
        return original_sql(statement, *args)

    table_overwrite(orders.limit(1), "swapped_orders", tmp_path)
    monkeypatch.setattr(spark, "sql", fail_on_rename)
    with pytest.raises(RuntimeError, match="crash made up"):
        table_overwrite(orders, "swapped_orders", tmp_path)
    monkeypatch.undo()
    assert to_multiset(table_scan(spark, "swapped_orders")) == to_multiset(orders)


def test_query_parameters_prevent_sql_injection(spark):
    payload = "x' OR '1'='1"
    assert (
        table_scan(spark, query="SELECT :text", parameters={"text": payload}).first()[0]
        == payload
    )


def test_table_scan_requires_table_or_query(spark):
    with pytest.raises(ValueError):
        table_scan(spark)
