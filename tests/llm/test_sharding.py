import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from tests.llm.texts import assert_native, documents, with_conflicting_columns
from tests.support import to_multiset, create_df, read_rows


def reference_jump_hash(key: int, num_shards: int) -> int:
    key, shard, next_shard = key % 2**64, -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 40, 100_000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    actual = create_df(spark, "key long", zip(keys)).select(
        "key", jump_hash(F.col("key"), shards)
    )
    assert dict(actual.collect()) == {
        key: reference_jump_hash(key, shards) for key in keys
    }


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved_rows = find_moved_rows(spark.range(41_000).toDF("doc_id"), 40, 41).collect()
    assert {row.new_shard for row in moved_rows} == {40}
    assert 900 < len(moved_rows) < 1100


def test_preserves_edge_case_rows_and_conflicting_columns(spark, as_if_large):
    rows = [
        (None, None),
        (None, "x"),
        (1, ""),
        (1, ""),
        (1, "other"),
        (2, "long " * 200_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "Shard", "slot", "draw", "hash_range"
    )
    assigned = assign_shards(docs, 3)
    actual = assigned.collect()
    assert to_multiset(assigned.select("doc_id", "text")) == to_multiset(rows)
    assert {(row.draw, row.hash_range, row["a.b`c"]) for row in actual} == {
        ("mine",) * 3
    }
    assert len(assigned.columns) == len(docs.columns)
    assert len({row.shard for row in actual if row.doc_id == 1}) == 1
    assert_contiguous_slots(actual)
    assert assign_shards(documents(spark, []), 3).count() == 0


def test_hot_key_slots_are_independent_of_partitioning(spark, configure):
    docs = documents(
        spark, ((n, "", "en", "hot" if n % 2 else f"s{n}") for n in range(600))
    )
    baseline = assign_shards(docs, 5, key="source").collect()
    assert_contiguous_slots(baseline)
    configure({"spark.sql.shuffle.partitions": 13})
    assert to_multiset(
        assign_shards(docs.repartition(7), 5, key="source")
    ) == to_multiset(baseline)


@pytest.mark.parametrize(
    "places", [[], [7], range(-3, 254), range(2**40, 2**62, 2**56)]
)
def test_slots_follow_order_column_with_nulls_last(spark, as_if_large, places):
    df = create_df(spark, "doc_id long, place long", enumerate([*places, None]))
    assigned = assign_shards(df, 1, order="place")
    assert to_multiset(assigned.select("slot", "place")) == to_multiset(df)


def test_shards_are_written_in_slot_order(spark, tmp_path, as_if_large):
    write_shards(
        assign_shards(spark.range(300).toDF("doc_id"), 3), str(tmp_path / "out")
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


def test_jump_hash_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        jump_hash(F.lit(1), 0)


def test_assign_document_shards_query(spark, medium_shop, capsys):
    result = queries.assign_document_shards(spark, medium_shop)
    assert_native(result, capsys)
    actual = result.collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(medium_shop, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert to_multiset(row[:3] for row in actual) == to_multiset(expected)
    assert sorted(Counter(row.shard for row in actual)) == list(range(40))
    assert all(row.grown_shard in (row.shard, 40) for row in actual)
    assert_contiguous_slots(actual)
