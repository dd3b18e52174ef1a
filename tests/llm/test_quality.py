import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from ordermill.llm import quality, queries
from tests.llm.texts import (
    assert_matches_sql,
    assert_native,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_column, create_df, read_rows

LABELS_SCHEMA = "doc_id long, quality int"
BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def brute_force_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_text_with_symbols(symbol_count: int, seed: int) -> str:
    return prose(100, seed) + "#" * symbol_count


def test_metrics_match_brute_force(spark):
    rng = Random(2)
    texts = [
        None,
        "",
        " \n\t",
        "a a a a a",
        "a a a a a a",
        "x\n\nx\n \n \nx\r\nx",
        "é 😀\x0bb\x1c",
    ]
    texts += ["".join(rng.choices("ab<  \n", k=rng.randrange(400))) for _ in range(60)]
    texts += [" ".join(rng.choices("abc", k=40)) for _ in range(30)] + [
        prose(60_000, 1) * 2
    ]
    docs = documents(spark, enumerate(texts))
    assessed = quality.assess(
        docs, quality.calibrate(docs, create_df(spark, LABELS_SCHEMA, []))
    )
    expected = [(n, *brute_force_metrics(text)) for n, text in enumerate(texts)]
    assert to_multiset(assessed.select("doc_id", *BASE_METRIC_COLUMNS)) == to_multiset(
        expected
    )
    assert assessed.where(F.col("kept") == F.col("base_failed")).isEmpty()


def test_base_rule_boundary_values(spark):
    def make_text(distinct_words: int, repeated_phrase: str = "") -> str:
        return f"{repeated_phrase} {' '.join(f'w{n}' for n in range(distinct_words))} {repeated_phrase}"

    texts = [
        make_text(9),
        make_text(10),
        make_text(39, "a b c d e"),
        make_text(40, "a b c d e"),
    ]
    empty_cutoffs = create_df(spark, "stratum string, cutoff double", [])
    filtered = quality.filter_by_quality(
        documents(spark, enumerate(texts)), empty_cutoffs
    )
    assert collect_column(filtered, "doc_id") == [1, 3]


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 90), (3, 200), (40, 1000), (1400, 30_000), (7, 7)]
    cdf = quality.binomial_cdf(F.col("k"), F.col("n"), 0.05)
    for k, n, actual in (
        create_df(spark, "k long, n long", cases).select("k", "n", cdf).collect()
    ):
        expected = sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)) / 20**n
        assert actual == pytest.approx(expected, rel=1e-9)


def test_calibrates_cutoff_per_stratum_and_skips_sparse_strata(spark, as_if_large):
    specs = [("prose", 0, 1)] * 150 + [("prose", 30, 0)] * 20 + [(None, 35, 1)] * 150
    specs += [(None, 200, 0)] * 20 + [("rare", 0, 1)] * 20 + [("rare", 200, 0)] * 5
    docs = documents(
        spark,
        (
            (n, make_text_with_symbols(spec[1], n), spec[0])
            for n, spec in enumerate(specs)
        ),
    )
    labels = [(n, spec[2]) for n, spec in enumerate(specs)]
    labels += [*labels[:5], (None, 1), (0, None), (10**6, 0)]
    cutoffs = quality.calibrate(
        docs.union(docs.limit(9)), create_df(spark, LABELS_SCHEMA, labels)
    )
    assert to_multiset(
        cutoffs.select("n_good", "n_bad", "good_rejected", "bad_kept")
    ) == to_multiset([(150, 20, 0, 0)] * 2)
    accepted_ids = set(
        collect_column(quality.filter_by_quality(docs, cutoffs), "doc_id")
    )
    assert accepted_ids == {
        n for n, (lang, _, is_good) in enumerate(specs) if is_good or lang == "rare"
    }


def test_pools_sparse_strata_and_excludes_unlabelled_strata(spark):
    langs = ["a"] * 50 + ["b"] * 50 + ["unlabelled"]
    docs = documents(spark, ((n, prose(100, n), lang) for n, lang in enumerate(langs)))
    cutoffs = quality.calibrate(
        docs, create_df(spark, LABELS_SCHEMA, ((n, 1) for n in range(100)))
    )
    assert to_multiset(cutoffs.select("stratum", "pool", "n_good")) == to_multiset(
        [('{"lang":"a"}', "thin", 100), ('{"lang":"b"}', "thin", 100)]
    )


def test_false_rejection_rate_is_bounded_when_classes_overlap(spark):
    rng = Random(3)
    labels = [n % 2 == 0 for n in range(4000)]
    symbol_counts = [
        int(rng.lognormvariate(3.0 if is_good else 3.7, 0.5)) for is_good in labels
    ]
    docs = documents(
        spark,
        (
            (n, make_text_with_symbols(count, n))
            for n, count in enumerate(symbol_counts)
        ),
    )
    cutoffs = quality.calibrate(
        docs, create_df(spark, LABELS_SCHEMA, enumerate(map(int, labels[:2000])))
    )
    accepted_counts = Counter(
        labels[n]
        for n in collect_column(quality.filter_by_quality(docs, cutoffs), "doc_id")
        if n >= 2000
    )
    assert 950 <= accepted_counts[True] < 1000
    assert accepted_counts[False] < 800


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, prose(30, 1), None),
        (1, prose(30, 2)),
        (1, prose(30, 2)),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "words", "stratum", "n_words", "_slot"
    )
    cutoffs = quality.calibrate(
        docs,
        with_conflicting_columns(create_df(spark, LABELS_SCHEMA, [(1, 1)]), "text"),
    )
    filtered = quality.filter_by_quality(docs, cutoffs)
    assert filtered.columns == docs.columns
    assert to_multiset(filtered.select("doc_id", "kept")) == to_multiset(
        [(None, "mine"), (1, "mine"), (1, "mine")]
    )
    assert collect_column(quality.assess(docs, cutoffs), "kept") == [
        True,
        True,
        True,
        False,
        False,
    ]
    empty_docs = documents(spark, [])
    assert quality.assess(
        empty_docs, quality.calibrate(empty_docs, create_df(spark, LABELS_SCHEMA, []))
    ).isEmpty()


def test_assess_document_quality_query(spark, medium_shop, capsys):
    result = queries.assess_document_quality(spark, medium_shop)
    assert_native(result, capsys)
    assert_matches_sql(
        result, medium_shop, "documents", queries.BASE_QUALITY_MEASURES_SQL
    )
    predictions = dict(
        result.where("cutoff IS NOT NULL").select("doc_id", "kept").collect()
    )
    labels = [
        row for row in read_rows(medium_shop, "labels") if row["doc_id"] in predictions
    ]
    assert (
        sum(predictions[row["doc_id"]] == row["quality"] for row in labels)
        > 0.95 * len(labels)
        > 0
    )
