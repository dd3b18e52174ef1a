from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest

from ordermill.llm import queries, repeated_passages
from ordermill.llm.repeated_passages import (
    PassageSearchConfig,
    remove_repeated_passages,
    find_repeated_spans,
)
from ordermill.llm.suffixes import select_suffixes
from ordermill.operators.skew import lookup
from tests.llm.texts import documents, prose, with_conflicting_columns
from tests.support import to_multiset, read_rows


def brute_force_spans(rows: list[tuple], min_words: int) -> list[tuple]:
    """Find repeated spans by comparing every ``min_words``-word window across all documents."""
    hits_by_window, spans = defaultdict(list), []
    for doc_id, text in rows:
        words = text.encode().split()
        for offset in range(len(words) - min_words + 1):
            hits_by_window[b" ".join(words[offset : offset + min_words])].append(
                (doc_id, offset)
            )
    shared = [
        (hits, min(hits)[0])
        for hits in hits_by_window.values()
        if min(hits)[0] < max(hits)[0]
    ]
    windows = [
        (doc, first_id < doc, offset, first_id)
        for hits, first_id in shared
        for doc, offset in hits
    ]
    for doc_id, is_copy, offset, first_id in sorted(windows):
        if spans and spans[-1][::4] == (doc_id, is_copy) and offset <= spans[-1][2]:
            _, start, _, prev_first_id, _ = spans.pop()
            spans.append(
                (
                    doc_id,
                    start,
                    offset + min_words,
                    min(first_id, prev_first_id),
                    is_copy,
                )
            )
        else:
            spans.append((doc_id, offset, offset + min_words, first_id, is_copy))
    return spans


@pytest.mark.parametrize("seed_group", [1000, 20])
def test_spans_match_brute_force_on_highly_repetitive_text(
    spark, configure, seed_group
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 97})
    rng = Random(8)
    rows = [
        (n - 5, " ".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(70)
    ]
    rows += [(100, "a " * 40), (101, "b a a " * 20), (102, "a a b " * 9)]
    spans = find_repeated_spans(
        documents(spark, rows), PassageSearchConfig(13, 3, seed_group)
    )
    assert to_multiset(spans) == to_multiset(brute_force_spans(rows, 13))


def test_finds_minimum_length_passage_at_any_offset(spark, as_if_large):
    def make_row(n: int, passage: str) -> tuple:
        return (
            n,
            f"{prose(n % 47, 1000 + n)} before{n} {passage} after{n} {prose(n % 5, 2000 + n)}",
        )

    rows = [make_row(n, prose(50, 1)) for n in range(60)]
    rows += [make_row(n, prose(49, 2)) for n in range(60, 90)]
    expected = [(n, n % 47 + 1, n % 47 + 51, 0, n > 0) for n in range(60)]
    assert to_multiset(find_repeated_spans(documents(spark, rows))) == to_multiset(
        expected
    )


def test_finds_frequent_passage_without_joining_every_window(spark, monkeypatch):
    join_row_counts = []

    def counting_lookup(df, *args, **kwargs):
        join_row_counts.append(df.count())
        return lookup(df, *args, **kwargs)

    monkeypatch.setattr(repeated_passages, "lookup", counting_lookup)
    rows = [
        (n, f"{prose(20, 1000 + n)} {prose(60, 1)} {prose(20, 2000 + n)}")
        for n in range(200)
    ]
    spans = find_repeated_spans(
        documents(spark, rows), PassageSearchConfig(seed_group=20)
    )
    assert to_multiset(spans) == to_multiset(brute_force_spans(rows, 50))
    # Joining every window would take 51 rows per document.
    assert max(join_row_counts) < 8 * len(rows)


def test_selects_about_five_percent_of_suffixes():
    assert 900 < len(select_suffixes(pa.array([prose(21_000, 1)]), 50, 10).at) < 1100


def test_removes_repeated_passages_from_edge_case_rows(spark):
    passage = prose(60, 1)
    long_text = prose(100_000, 2)
    cases = [
        (1, f"first {passage}", f"first {passage}"),
        *[(2, f" one\n{passage}\ttwo  {passage} three ", " one\ntwo  three ")] * 2,
        (2, "same id, other text", "same id, other text"),
        (3, passage, ""),
        (None, passage, passage),
        (4, None, None),
        (5, "", ""),
        (6, f"{long_text} {long_text}", f"{long_text} {long_text}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, (case[:2] for case in cases)), "cuts", "version", "seed"
    )
    cleaned = remove_repeated_passages(docs)
    assert cleaned.columns == docs.columns
    assert to_multiset(cleaned.select("doc_id", "text")) == to_multiset(
        case[::2] for case in cases
    )


@pytest.mark.parametrize("rows", [[], [(1, ""), (2, None), (3, "too short")]])
def test_returns_no_spans_for_empty_or_short_input(spark, rows):
    assert find_repeated_spans(documents(spark, rows)).collect() == []


def test_find_shared_passages_query(spark, medium_shop):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_shop, "documents")]
    assert to_multiset(queries.find_shared_passages(spark, medium_shop)) == to_multiset(
        brute_force_spans(rows, 50)
    )
