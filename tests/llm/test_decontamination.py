"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import queries
from ordermill.llm.decontamination import LeakSearchConfig, decontaminate, find_leaks
from ordermill.llm.latent_space import TermReader, fit_latent_space
from ordermill.llm.leak_checks import ItemMatcher, LeakRules, LcsPattern
from ordermill.llm.passages import FIRST_TERM, Passages
from tests.llm.texts import documents, prose, with_conflicting_columns, words
from tests.support import to_multiset, create_df, read_rows

ITEMS_SCHEMA = "item_id long, text string"
terms = st.lists(st.integers(0, 4), max_size=80)


def pairs(leaks_df) -> set[tuple]:
    return set(to_multiset(leaks_df.select("doc_id", "item_id")))


def perturb_words(item_words: list[str], fraction: float, rng: Random) -> str:
    """Apply a random substitution, deletion or insertion to the given fraction of words."""
    perturbed = list(item_words)
    for i in rng.sample(range(len(item_words)), int(fraction * len(item_words))):
        perturbed[i] = rng.choice(["other", "", f"{item_words[i]} added"])
    return " ".join(perturbed)


@settings(database=None, deadline=None)
@given(terms, terms)
def test_lcs_length_matches_dynamic_programming_reference(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_term in pattern:
        prev_row, row = row, [0]
        for i, term in enumerate(text):
            row.append(
                max(row[-1], prev_row[i + 1], prev_row[i] + (term == pattern_term))
            )
    assert LcsPattern(pattern).common_subsequence(text) == row[-1]


def test_flags_loose_paraphrase_only_when_answer_is_present():
    question, answer = list(range(10, 40)), [50, 51]
    matcher = ItemMatcher(question, answer, [1.0] * 60, LeakRules())
    assert matcher.leak_in(question) == (1.0, False)
    assert matcher.leak_in(question[::2]) is None
    assert matcher.leak_in(question[::2] + answer) == (0.5, True)
    assert matcher.leak_in(question[:15]) == (0.5, False)
    assert matcher.leak_in(question[:12]) is None
    assert matcher.leak_in(question[::-1] + answer) is None


def test_flags_13_gram_overlap_regardless_of_item_length():
    matcher = ItemMatcher(list(range(500)), [], [1.0] * 500, LeakRules())
    assert matcher.leak_in(list(range(100, 113))) and not matcher.leak_in(
        list(range(100, 112))
    )


def test_flags_13_gram_answer_overlap_without_question():
    matcher = ItemMatcher(list(range(20)), list(range(20, 80)), [1.0] * 80, LeakRules())
    assert matcher.leak_in(list(range(40, 53))) and not matcher.leak_in(
        list(range(40, 52))
    )
    assert matcher.leak_in(list(range(15, 28))) and not matcher.leak_in(
        list(range(15, 27))
    )


def test_matches_short_question_together_with_answer(spark):
    question = "Explain photosynthesis briefly"
    answer = prose(60, 1)
    items = [
        (1, question, answer),
        (2, prose(20, 2), prose(60, 3)),
        (3, None, prose(30, 4)),
    ]
    items.append((4, "Who grinds corn?", "Young Émile"))
    answer_excerpt = " ".join(words(60, 3)[20:33])
    injected = [
        f"{question}: {answer}",
        answer,
        prose(60, 3),
        answer_excerpt,
        prose(30, 4),
    ]
    injected += [
        "Who grinds corn? Young Émile.",
        question,
        "Who grinds corn?",
        "Young Émile",
    ]
    texts = enumerate(injected + [""] * 50)
    rows = [
        (n, f"{prose(40, 100 + n)} {text} {prose(40, 200 + n)}") for n, text in texts
    ]
    leaks_df = find_leaks(
        documents(spark, rows),
        create_df(spark, f"{ITEMS_SCHEMA}, answer string", items),
    )
    assert pairs(leaks_df) == {(0, 1), (1, 1), (2, 2), (3, 2), (4, 3), (5, 4)}


def test_distributed_svd_approximates_exact_svd(spark):
    rng = np.random.default_rng(9)
    topics = rng.integers(1, 200, (12, 25))
    texts = np.array([rng.choice(topics[n % 12], 48) for n in range(412)], np.uint8)
    corpus_passages, query_passages = (
        Passages.cut(subset.ravel(), np.arange(len(subset) + 1) * 48, 16)
        for subset in np.split(texts, [400])
    )
    terms_df = create_df(
        spark, "terms binary", ((text.tobytes(),) for text in texts[:400])
    )
    reader = TermReader(np.dtype(np.uint8), 16)
    space = fit_latent_space(
        terms_df, reader, query_passages, n_terms=200, rank=12, passes=2, seed=0
    )

    def build_tfidf_matrix(passages: Passages) -> np.ndarray:
        rows = (
            np.array([np.bincount(row, minlength=200) for row in passages.terms])
            * space.idf
        )
        rows[:, :FIRST_TERM] = 0
        return rows / np.sqrt(passages.squared_norms(space.idf) * len(rows))[:, None]

    matrix = np.vstack(
        [build_tfidf_matrix(corpus_passages), build_tfidf_matrix(query_passages)]
    )
    optimal_energy = np.square(np.linalg.svd(matrix, compute_uv=False)[:12]).sum()
    assert np.allclose(space.basis.T @ space.basis, np.eye(12), atol=1e-4)
    assert np.square(matrix @ space.basis).sum() > 0.99 * optimal_energy


def test_retrieval_has_high_recall_against_exhaustive_search(spark):
    rng = Random(10)
    items = [words(rng.randint(15, 70), 5000 + n) for n in range(150)] + [words(400, 1)]
    injected = {n: perturb_words(item, n % 4 / 10, rng) for n, item in enumerate(items)}
    rows = [
        (n, f"{prose(n % 50, n)} {injected.get(n, '')} {prose(60, 900 + n)}")
        for n in range(300)
    ]
    docs_df = documents(spark, rows)
    benchmark_df = create_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    exhaustive = pairs(
        find_leaks(docs_df, benchmark_df, LeakSearchConfig(min_cosine=-np.inf))
    )
    actual = pairs(find_leaks(docs_df, benchmark_df))
    assert actual <= exhaustive and len(actual) >= 0.97 * len(exhaustive)
    assert actual <= {(n, n) for n in injected}
    assert actual >= {(n, n) for n in injected if n % 4 < 2} and len(
        actual
    ) >= 0.95 * len(injected)


def test_searches_large_benchmark_in_blocks(spark):
    items = [(n, prose(30, n)) for n in range(20)]
    docs_df = documents(
        spark, ((n, f"{prose(50, 100 + n)} {text}") for n, text in items)
    )
    leaks_df = find_leaks(
        docs_df,
        create_df(spark, ITEMS_SCHEMA, items),
        LeakSearchConfig(block_bytes=2500),
    )
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset(
        (n, n) for n in range(20)
    )


def test_handles_edge_case_rows(spark, as_if_large):
    item = "Which Émile grinds the corn at the mill by the river?"
    clean_text = prose(80, 1)
    long_text = prose(200_000, 2)
    items = [
        (1, item, "Young Émile"),
        (1, item, "Young Émile"),
        (2, None, None),
        (3, "the of", ""),
    ]
    items.append((None, prose(20, 3), None))
    benchmark_df = with_conflicting_columns(
        create_df(spark, f"{ITEMS_SCHEMA}, answer string", items), "doc_id"
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (None, clean_text),
        (3, clean_text),
        (3, clean_text),
        (4, long_text),
        (5, "?!"),
    ]
    contaminated_rows = [
        (None, item),
        (3, f"“{item.upper()}”"),
        (7, f"{long_text} {item}"),
    ]
    contaminated_rows += [(6, prose(20, 3))] * 2
    docs_df = with_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows), "terms", "item_id"
    )
    cleaned_df = decontaminate(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(clean_rows)
    leaks_df = find_leaks(docs_df, benchmark_df).select("doc_id", "item_id")
    assert to_multiset(leaks_df) == to_multiset(
        [(None, 1), (3, 1), (6, None), (6, None), (7, 1)]
    )


def test_handles_empty_tables(spark):
    rows = [(1, prose(30, 1))]
    docs_df = documents(spark, rows)
    benchmark_df = create_df(spark, ITEMS_SCHEMA, rows)
    assert decontaminate(docs_df, benchmark_df.limit(0)).count() == 1
    assert decontaminate(docs_df.limit(0), benchmark_df).count() == 0


def test_find_benchmark_leaks_detects_verbatim_copies(spark, medium_shop):
    docs, items = (
        read_rows(medium_shop, table) for table in ("documents", "benchmark")
    )
    verbatim = {
        (d["doc_id"], i["item_id"])
        for d in docs
        for i in items
        if i["text"] in d["text"]
    }
    actual = pairs(queries.find_benchmark_leaks(spark, medium_shop))
    assert verbatim <= actual and len(actual) <= 1.2 * len(verbatim)
