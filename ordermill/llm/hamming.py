"""Exact similarity search that connects all 64-bit fingerprints within a given Hamming distance."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import pigeonhole
from ordermill.llm.batches import (
    concat_ranges,
    run_starts,
    split_ranges_by_size,
    tree_sum_arrays,
    align_batches_to_groups,
)
from ordermill.operators.components import find_local_roots
from ordermill.operators.skew import lookup
from ordermill.sources.shipping import RecordBatches, map_batches
from ordermill.sources.workspace import materialise

TILE_SIDE = 2048

_COMPARISON_BATCH_SIZE = 2**20


def find_hamming_edges(
    fingerprints_df: DataFrame,
    distance: int,
    n_bit_partitions: int | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``(node, other)`` edges between distinct ``fingerprint`` values within ``distance``.

    The edges form the same connected components as the full set of matching pairs.

    Each fingerprint is indexed in one bucket per bit partition and probes the buckets selected by
    its thresholds. Each probe is verified against every member of its bucket. A task emits only a
    spanning forest of the pairs it finds, so a dense cluster produces about one edge per member.
    ``fingerprints_df`` is scanned several times. By default, ``n_bit_partitions`` is derived from
    the number of fingerprints.
    """
    if not 0 <= distance < pigeonhole.BITS:
        raise ValueError(f"distance must be from 0 to {pigeonhole.BITS - 1}")
    fingerprints_df = fingerprints_df.select("fingerprint")
    index = fit_pigeonhole_index(fingerprints_df, distance, n_bit_partitions)
    assign_buckets = partial(
        _assign_buckets, fingerprints_df.sparkSession.sparkContext.broadcast(index)
    )
    assignments_df = map_batches(
        fingerprints_df,
        assign_buckets,
        "bucket long, fingerprint long, probing boolean",
    )
    tiles_df = (
        _tile_skewed_buckets(assignments_df, tile_side)
        .repartition("tile")
        .sortWithinPartitions("tile", "probing")
    )
    return map_batches(
        tiles_df, partial(_verify_candidates, distance), "node long, other long"
    )


def fit_pigeonhole_index(
    fingerprints_df: DataFrame, distance: int, n_bit_partitions: int | None = None
) -> pigeonhole.PigeonholeIndex:
    """Fit an index on all fingerprints. It takes a few megabytes regardless of the input size."""
    n_fingerprints = fingerprints_df.count()
    n_bit_partitions = n_bit_partitions or pigeonhole.choose_partition_count(
        n_fingerprints, distance
    )
    cooccurrences = tree_sum_arrays(
        fingerprints_df,
        _count_bit_cooccurrences,
        np.zeros((pigeonhole.BITS, pigeonhole.BITS)),
    )
    bit_partitions = pigeonhole.partition_correlated_bits(
        cooccurrences, n_fingerprints, n_bit_partitions
    )
    shape = (*pigeonhole.slice_shape(bit_partitions), 2**pigeonhole.SLICE_BITS)
    histograms = tree_sum_arrays(
        fingerprints_df,
        partial(_compute_slice_histograms, bit_partitions),
        np.zeros(shape, np.int64),
    )
    fractions = pigeonhole.neighbour_fractions(histograms, distance)
    return pigeonhole.PigeonholeIndex(
        bit_partitions, fractions, n_fingerprints, distance
    )


def _unsigned_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _count_bit_cooccurrences(batches: RecordBatches) -> Iterator[np.ndarray]:
    for batch in batches:
        bits = pigeonhole.bit_matrix(_unsigned_fingerprints(batch)).astype(np.float64)
        yield bits.T @ bits


def _compute_slice_histograms(
    bit_partitions: Sequence[list[int]], batches: RecordBatches
) -> Iterator[np.ndarray]:
    for batch in batches:
        values = pigeonhole.slice_values(_unsigned_fingerprints(batch), bit_partitions)
        yield np.apply_along_axis(
            np.bincount, -1, values, minlength=2**pigeonhole.SLICE_BITS
        )


def _assign_buckets(index: Broadcast, batches: RecordBatches) -> RecordBatches:
    for batch in batches:
        for is_probe, iter_buckets in (
            (False, index.value.homes),
            (True, index.value.probes),
        ):
            for buckets, fingerprints in iter_buckets(_unsigned_fingerprints(batch)):
                yield pa.record_batch(
                    {
                        "bucket": buckets.view(np.int64),
                        "fingerprint": fingerprints.view(np.int64),
                        "probing": np.full(len(buckets), is_probe),
                    }
                )


def _tile_skewed_buckets(assignments_df: DataFrame, tile_side: int) -> DataFrame:
    """Salt skewed buckets into a grid of tiles, with each probe-member pair sharing one tile."""
    is_probe = F.col("probing")
    grid_sizes_df = assignments_df.groupBy("bucket").agg(
        F.greatest(F.ceil(F.count_if(is_probe) / tile_side), F.lit(1)).alias("height"),
        F.greatest(F.ceil(F.count_if(~is_probe) / tile_side), F.lit(1)).alias("width"),
    )
    skewed_df = materialise(grid_sizes_df.where(F.col("height") * F.col("width") > 1))
    joined_df = lookup(assignments_df, skewed_df, "bucket", "left").fillna(
        1, ["height", "width"]
    )
    n_salts = F.when(is_probe, F.col("height")).otherwise(F.col("width"))
    n_replicas = F.when(is_probe, F.col("width")).otherwise(F.col("height"))
    salt = F.pmod(F.xxhash64("fingerprint"), n_salts)
    replica_idx = F.col("across")
    tile = F.when(is_probe, F.xxhash64("bucket", salt, replica_idx))
    tile = tile.otherwise(F.xxhash64("bucket", replica_idx, salt))
    replicated_df = joined_df.withColumn(
        "across", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )
    return replicated_df.select(tile.alias("tile"), "probing", "fingerprint")


def _verify_candidates(distance: int, batches: RecordBatches) -> RecordBatches:
    for batch in align_batches_to_groups(batches, "tile"):
        fingerprints = _unsigned_fingerprints(batch)
        is_probe = batch["probing"].to_numpy(zero_copy_only=False)
        tile_starts = run_starts(batch["tile"].to_numpy())
        probe_indices = np.flatnonzero(is_probe)
        tile_indices = np.searchsorted(tile_starts, probe_indices, side="right") - 1
        # Within each tile, members are sorted before probes.
        member_starts = tile_starts[tile_indices]
        member_counts = np.add.reduceat(~is_probe, tile_starts, dtype=int)[tile_indices]
        for start, end in split_ranges_by_size(member_counts, _COMPARISON_BATCH_SIZE):
            probes = np.repeat(
                fingerprints[probe_indices[start:end]], member_counts[start:end]
            )
            members = fingerprints[
                concat_ranges(member_starts[start:end], member_counts[start:end])
            ]
            # Each pair is found from both endpoints, so keep only one direction.
            is_match = (np.bitwise_count(probes ^ members) <= distance) & (
                probes > members
            )
            nodes, roots = find_local_roots(
                probes[is_match].view(np.int64), members[is_match].view(np.int64)
            )
            yield pa.record_batch({"node": nodes, "other": roots}).filter(
                nodes != roots
            )
