from collections import Counter
from fractions import Fraction
from itertools import islice
from math import ceil, floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import mixing, pfair, queries
from tests.llm.texts import documents, with_conflicting_columns
from tests.support import to_multiset, collect_column


def compute_max_lag(order: list, weights: dict) -> Fraction:
    total = sum(weights.values())
    counts = Counter()
    max_lag = 0
    for slot, source in enumerate(order, 1):
        counts[source] += 1
        max_lag = max(
            max_lag, *(abs(counts[s] * total - slot * weights[s]) for s in weights)
        )
    return Fraction(max_lag, total)


def brute_force_schedule(weights: list[int], n_slots: int) -> list[tuple]:
    """Return (slot, source, block) tuples, scheduling released blocks earliest deadline first."""
    periods = [Fraction(sum(weights), w) for w in weights]
    counts = Counter()
    schedule = []
    for slot in range(n_slots):
        released = (
            s for s, period in enumerate(periods) if floor(counts[s] * period) <= slot
        )
        source = min(released, key=lambda s: ceil((counts[s] + 1) * periods[s]))
        schedule.append((slot, source, counts[source]))
        counts[source] += 1
    return schedule


def make_corpus(spark, **sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(spark, ((n, "", "en", source) for n, source in enumerate(sources)))


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_schedule_is_periodic_with_lag_below_one_block(weights):
    order = [
        source
        for _, source, _ in islice(pfair.iter_schedule(weights), 2 * sum(weights))
    ]
    assert order == order[: sum(weights)] * 2
    assert compute_max_lag(order, dict(enumerate(weights))) < 1


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 3) | st.integers(1, 40), min_size=1, max_size=8))
def test_schedule_resumes_from_any_slot(weights):
    expected = brute_force_schedule(weights, sum(weights) + 5)
    for start in range(len(expected) - 3):
        assert (
            list(islice(pfair.iter_schedule(weights, start), 3))
            == expected[start : start + 3]
        )


def test_scheduled_counts_match_full_schedule_with_skewed_weights():
    weights = [1, 2, 3, 70_001, 70_001, 160_007]
    full_schedule = list(islice(pfair.iter_schedule(weights), sum(weights)))
    for start in range(7, sum(weights), 29_989):
        counts = Counter(source for _, source, _ in full_schedule[:start])
        assert pfair.count_scheduled_before(weights, start) == [
            counts[s] for s in range(len(weights))
        ]


def test_adjacent_spans_are_consistent_at_large_offsets():
    weights = [30_000_000_019, 9_000_000_001, 700_000_003, 5_000_011]
    start = 33_333_333_333
    counts = pfair.count_scheduled_before(weights, start)
    for slot, source, _ in islice(pfair.iter_schedule(weights, start), 20_000):
        counts[source] += 1
        lags = (
            n * sum(weights) - (slot + 1) * weight for n, weight in zip(counts, weights)
        )
        assert max(map(abs, lags)) < sum(weights)
    assert counts == pfair.count_scheduled_before(weights, start + 20_000)


def test_distributed_schedule_matches_sequential_reference(spark):
    weights = [1, 7, 300, 301, 1009]
    assert to_multiset(
        pfair.build_schedule(spark, weights, 1500, span=97)
    ) == to_multiset(brute_force_schedule(weights, 1500))


def test_handles_schedule_period_longer_than_corpus(spark):
    weights = {"a": 1 / 3, "b": 2**-0.5, "c": 1e-11}
    rows = mixing.schedule_sources(
        make_corpus(spark, a=40, b=200, c=3), weights
    ).collect()
    int_weights = mixing.to_integer_weights(weights)
    expected = [
        (slot, "abc"[s], block)
        for slot, s, block in brute_force_schedule([*int_weights.values()], 200)
    ]
    end = next(slot for slot, source, block in expected if (source, block) == ("a", 40))
    assert (
        sorted((r.position, r.source, r.block) for r in rows if r.selected)
        == expected[:end]
    )
    assert [row.position for row in rows if not row.selected] == [None] * (243 - end)


@pytest.mark.parametrize("block_docs", [1, 4])
def test_mixture_follows_weights_until_a_source_is_exhausted(
    spark, as_if_large, block_docs
):
    docs_df = make_corpus(spark, hot=700, books=120, code=100, unwanted=5)
    weights = {"hot": 0.5, "books": 0.3, "code": 0.2, "unwanted": 0}
    rows = mixing.schedule_sources(docs_df, weights, block_docs=block_docs).collect()
    selected = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert len(rows) == 925
    assert [row.position for row in selected] == list(range(len(selected)))
    assert Counter(row.source for row in selected)["books"] == 120
    order = [row.source for row in selected]
    assert compute_max_lag(order, {"hot": 5, "books": 3, "code": 2}) < block_docs
    assert all(
        row.release <= row.position // block_docs < row.deadline for row in selected
    )
    assert {row.position for row in rows if row.source == "unwanted"} == {None}
    mixed_df = mixing.mix_sources(
        docs_df.repartition(5), weights, block_docs=block_docs
    )
    assert collect_column(mixed_df, "doc_id") == [row.doc_id for row in selected]


def test_unimax_splits_budget_evenly_without_oversampling():
    assert mixing.allocate_unimax_quotas({"a": 1000, "b": 300, None: 1}, 501) == {
        None: 1,
        "b": 250,
        "a": 250,
    }
    assert mixing.allocate_unimax_quotas({"a": 2}, 10) == {"a": 2}
    assert mixing.allocate_unimax_quotas({}, 0) == {}


def test_converts_weights_to_integers():
    assert mixing.to_integer_weights({"a": 0.25, "b": 0.1, "c": 0}) == {"a": 5, "b": 2}
    assert mixing.to_integer_weights({"a": 10**9, "b": 1}) == {"a": 10**9, "b": 1}
    with pytest.raises(ValueError):
        mixing.to_integer_weights({"a": -1})


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (1, "", "en", None),
        *[(2, "long " * 200_000, "en", "a")] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "position", "rank", "share"
    )
    mixed_df = mixing.mix_sources(docs_df, {"a": 1, None: 1})
    assert mixed_df.columns == docs_df.columns
    assert collect_column(mixed_df, "source") == ["a", None, "a", None]
    assert to_multiset(mixed_df.drop("tags")) == to_multiset(docs_df.drop("tags"))
    scheduled_df = mixing.schedule_sources(docs_df, {"a": 1, None: 1})
    assert sorted(collect_column(scheduled_df, "position")) == [0, 1, 2, 3]
    assert mixing.mix_sources(docs_df, {"a": 1, "absent": 1}).count() == 1
    assert mixing.mix_sources(documents(spark, []), {}).count() == 0


def test_documents_with_null_ids_get_unique_deterministic_positions(spark, as_if_large):
    docs_df = documents(
        spark, ((None, f"text {n % 150}", "en", "a") for n in range(200))
    )
    assignments = [
        to_multiset(
            mixing.schedule_sources(df, {"a": 1}, length=200).select("position", "text")
        )
        for df in (docs_df, docs_df.repartition(3))
    ]
    assert assignments[0] == assignments[1]
    assert sorted(position for position, _ in assignments[0]) == list(range(200))


def test_excludes_documents_only_when_weights_require_it(spark, tmp_path):
    sizes = {"hot": 30, "books": 9, "rare": 1}
    make_corpus(spark, **sizes).write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        queries.build_source_mixture(spark, str(tmp_path)).orderBy("position").collect()
    )
    assert [row.position for row in rows] == list(range(40))
    assert compute_max_lag([row.source for row in rows], sizes) < 1
    weighted_df = queries.build_source_mixture(
        spark, str(tmp_path), {"books": 1, "hot": 1}
    )
    assert Counter(collect_column(weighted_df.where("selected"), "source")) == {
        "books": 9,
        "hot": 9,
    }


def test_build_source_mixture_interleaves_all_documents(spark, medium_shop):
    rows = (
        queries.build_source_mixture(spark, medium_shop).orderBy("position").collect()
    )
    order = [row.source for row in rows if row.selected]
    assert len(order) == len(rows)
    assert compute_max_lag(order, dict.fromkeys(order, 1)) < 1
