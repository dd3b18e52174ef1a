import re
from collections import defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ordermill.llm import pigeonhole, queries
from ordermill.llm.hamming import fit_pigeonhole_index, find_hamming_edges
from ordermill.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from ordermill.operators.components import connected_components
from tests.llm.texts import documents, prose, with_conflicting_columns
from tests.support import to_multiset, create_df, read_rows


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bits = ("01"[2 * votes.count("1") > len(hashes)] for votes in zip(*hashes))
    return int("0" + "".join(bits), 2)


def brute_force_clusters(fingerprints: list[int], max_distance: int) -> list[int]:
    """Return the lowest index in each fingerprint's connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def generate_edge_case_fingerprints() -> list[int]:
    """Generate random fingerprints, a group with equal low bits, a dense cluster and a chain of 1-5 bit flips."""
    rng = Random(6)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [rng.getrandbits(64) for _ in range(300)]
    values += [rng.getrandbits(48) << 16 for _ in range(500)]
    values += [flip_random_bits(values[0], rng.randrange(5)) for _ in range(300)] + [
        0,
        7,
        2**64 - 1,
    ]
    for _ in range(200):
        values.append(flip_random_bits(values[-1], rng.randint(1, 5)))
    return sorted({value - 2**64 * (value >> 63) for value in values})


def test_fingerprints_match_reference_implementation():
    texts = [
        "",
        " \n",
        "One",
        "one TWO",
        "a b c",
        "a b c d",
        "É é\x0b\x1c x y z",
        prose(40_000, 1),
    ]
    assert [fingerprint(t.encode()) % 2**64 for t in texts] == list(
        map(plain_fingerprint, texts)
    )


def test_allocate_thresholds_minimises_cost():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs)
    allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for row in range(40):
        best = min(
            allocations, key=lambda allocation: costs[range(3), allocation, row].sum()
        )
        assert tuple(thresholds[:, row] + 1) == best


def test_partition_count_decreases_as_fingerprint_count_grows():
    assert [
        pigeonhole.choose_partition_count(n, 3) for n in (10**5, 10**8, 10**11)
    ] == [4, 3, 2]


def test_correlated_bits_are_grouped_into_one_skipped_partition(spark):
    rng = Random(7)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    values = [
        rng.getrandbits(63) & ~correlated_mask | correlated_mask * (n % 2)
        for n in range(8000)
    ]
    index = fit_pigeonhole_index(
        create_df(spark, "fingerprint long", zip(values)), distance=3
    )
    assert sorted(index.partitions[0]) == list(range(0, 64, 4))
    thresholds = pigeonhole.allocate_thresholds(
        index.costs(np.array(values, np.uint64))
    )
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


@pytest.mark.parametrize("distance, parts", [(3, None), (3, 3), (3, 2), (5, 4)])
def test_hamming_edge_components_match_brute_force(
    spark, as_if_large, configure, distance, parts
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 500})
    values = generate_edge_case_fingerprints()
    edges = find_hamming_edges(
        create_df(spark, "fingerprint long", zip(values)), distance, parts, 40
    )
    actual = defaultdict(set)
    expected = defaultdict(set)
    for node, root in connected_components(edges).collect():
        actual[root].add(node)
    for value, root_index in zip(values, brute_force_clusters(values, distance)):
        expected[root_index].add(value)
    expected_groups = (group for group in expected.values() if len(group) > 1)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected_groups))


def test_groups_and_deduplicates_edge_case_rows(spark, as_if_large):
    long_text = prose(50_000, 1)
    other_text = prose(300, 2)
    unique_text = prose(300, 3)
    rows = [(5, long_text), (4, long_text + " more"), (None, long_text)]
    rows += [(1, None), (2, ""), (3, " "), (None, unique_text)]
    rows += [
        (6, other_text),
        (6, other_text),
        (7, other_text.upper()[:1] + other_text[1:]),
        (6, "same id, other text"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "root", "first"
    )
    groups = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    assert to_multiset(groups) == to_multiset(
        zip((row[0] for row in rows), [4, 4, 4, 1, 1, 1, None, 6, 6, 6, 6])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        rows[n] for n in (1, 3, 6, 7, 10)
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_find_near_duplicates_query(spark, medium_shop):
    docs = sorted(read_rows(medium_shop, "documents"), key=lambda row: row["doc_id"])
    fingerprints = [plain_fingerprint(row["text"]) for row in docs]
    expected = [
        (row["doc_id"], f"{value:016x}", docs[root_index]["doc_id"])
        for row, value, root_index in zip(
            docs, fingerprints, brute_force_clusters(fingerprints, 3)
        )
    ]
    assert to_multiset(queries.find_near_duplicates(spark, medium_shop)) == to_multiset(
        expected
    )
