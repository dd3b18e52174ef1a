"""Connected components of a graph of any size."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.skew import lookup
from ordermill.sources.shipping import RecordBatches, map_batches
from ordermill.sources.workspace import materialise

_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, links_in_memory: int = _MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each node of the undirected ``(node, other)`` edges with its component's ``root``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration shuffles the edges
    by node, contracts the connected nodes within each partition, and relabels the edges with the
    resulting roots. An iteration removes a constant fraction of the nodes even on a long chain, so
    the iteration count is logarithmic. A single task contracts the last ``links_in_memory`` edges.
    """
    edges = materialise(
        edges.select("node", "other").where(F.col("node") != F.col("other"))
    )
    root_mappings = []
    while edges.count() > links_in_memory:
        roots = materialise(
            _contract_neighbours(edges, len(root_mappings), links_in_memory)
        )
        edges = materialise(_relabel_edges(edges, roots))
        root_mappings.append(roots)

    components = materialise(
        _contract_partitions(edges.coalesce(1), len(root_mappings), links_in_memory)
    )
    for roots in reversed(root_mappings):
        final_roots = components.select(
            F.col("node").alias("root"), F.col("root").alias("final")
        )
        resolved = lookup(roots, final_roots, "root", "left")
        components = materialise(
            resolved.select("node", F.coalesce("final", "root").alias("root"))
        )
    return components


def find_local_roots(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, ...]:
    """Return the distinct nodes of an edge list and the lowest-ranked node connected to each."""
    node_ids, endpoint_indices = np.unique(
        np.concatenate([src, dst]), return_inverse=True
    )
    rank_order = np.argsort(
        splitmix64(splitmix64(node_ids.view(np.uint64)) + np.uint64(seed))
    )
    left, right = np.argsort(rank_order)[endpoint_indices].reshape(2, len(src))
    parent = np.arange(len(node_ids))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return node_ids[rank_order], node_ids[rank_order][parent]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _contract_neighbours(
    edges: DataFrame, seed: int, links_in_memory: int
) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    both_directions = F.array(F.struct("node", "other"), reversed_edge)
    # Rebalancing keeps a node's edges in one partition, unless skew forces it to be split.
    partitioned_edges = (
        edges.select(F.inline(both_directions)).distinct().hint("rebalance", "node")
    )
    sorted_edges = partitioned_edges.sortWithinPartitions("node", "other")
    candidate_roots = _contract_partitions(sorted_edges, seed, links_in_memory)
    return candidate_roots.groupBy("node").agg(F.min("root").alias("root"))


def _relabel_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = edges
    for endpoint in ("node", "other"):
        with_roots = lookup(
            with_roots,
            roots.toDF(endpoint, f"{endpoint}_root"),
            endpoint,
            "inner",
            sized_by=edges,
        )
    root_columns = ("node_root", "other_root")
    relabelled = with_roots.select(
        F.least(*root_columns).alias("node"), F.greatest(*root_columns).alias("other")
    )
    return relabelled.where(F.col("node") != F.col("other")).distinct()


def _contract_partitions(
    edges: DataFrame, seed: int, links_in_memory: int
) -> DataFrame:
    return map_batches(
        edges, partial(_merge, seed, links_in_memory), "node long, root long"
    )


def _merge(seed: int, links_in_memory: int, batches: RecordBatches) -> RecordBatches:
    def compute_roots(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        src, dst = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch(list(find_local_roots(src, dst, seed)), ["node", "root"])

    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= links_in_memory:
            yield compute_roots(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield compute_roots(buffer)
