from collections import Counter

import corpus_pipeline
from ordermill.llm.queries import SHARDS, build_source_mixture
from ordermill.sources.workspace import materialise
from tests.llm.texts import documents, prose, with_conflicting_columns
from tests.support import collect_column, create_df


def write_tables(
    spark, data_dir, rows: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    with_conflicting_columns(documents(spark, rows), "shard").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # The benchmark item is synthetic.
    item = prose(25, 9000)
    long_text = prose(30_000, 9001)
    clean = [
        (n, prose(80, n), "en", "hot" if n % 2 else f"s{n % 10}") for n in range(198)
    ]
    clean += [(198, long_text, "en", "hot"), (None, prose(80, 999), None, None)]
    low_quality = [(300 + n, prose(80, 300 + n).replace(" ", " | ")) for n in range(20)]
    low_quality += [(320, None), (321, ""), (322, "again " * 80)]
    duplicates = [clean[0], (400, clean[1][1]), (401, f"{long_text} more")]
    contaminated = [(500, f"{prose(40, 500)} {item} {prose(40, 501)}")]
    labels = [(n, int(n < 300)) for n in (*range(120), *range(300, 310))]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean + low_quality + duplicates + contaminated,
        labels,
        [(1, item)],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialise(stage(spark, stage_dfs[-1] if stage_dfs else docs_df, data_dir))
        )
    mixed_columns = [*docs_df.columns, "mix_position"]
    assert [df.columns for df in stage_dfs[:-1]] == [
        *[docs_df.columns] * 3,
        mixed_columns,
    ]
    for df, expected in zip(
        stage_dfs, [clean + duplicates + contaminated, clean + contaminated, clean]
    ):
        assert Counter(collect_column(df, "doc_id")) == Counter(
            row[0] for row in expected
        )

    small_sources = {None: 1, "s0": 20, "s2": 20, "s4": 20, "s6": 20, "s8": 19}
    quotas = small_sources | {"hot": 100}
    assert (
        Counter(collect_column(stage_dfs[3], "source"))
        == Counter(collect_column(stage_dfs[4], "source"))
        == quotas
    )
    assert set(collect_column(stage_dfs[4], "shard")) <= set(range(SHARDS))


def test_shards_preserve_mixture_order(spark, tmp_path):
    rows = [(n, "", "en", "hot" if n % 2 else f"s{n % 10}") for n in range(400)]
    data_dir = write_tables(spark, tmp_path, rows, [], [])
    mixed_df = corpus_pipeline.mix_sources(spark, documents(spark, rows), data_dir)
    materialised_df = materialise(mixed_df.repartition(7))
    sharded_rows = corpus_pipeline.assign_shards(
        spark, materialised_df, data_dir
    ).collect()

    positions = dict(
        build_source_mixture(spark, data_dir).select("doc_id", "position").collect()
    )
    sharded_rows.sort(key=lambda row: positions[row.doc_id])
    for shard in range(SHARDS):
        slots = [row.slot for row in sharded_rows if row.shard == shard]
        assert slots == list(range(len(slots)))
    assert [row.mix_position for row in sharded_rows] == list(range(400))


def test_empty_tables_return_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert result_df.collect() == [] and "slot" in result_df.columns
