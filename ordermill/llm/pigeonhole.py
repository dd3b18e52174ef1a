"""Choose the buckets to probe to find all 64-bit fingerprints within a given Hamming distance.

By the generalised pigeonhole principle (Qin et al., 2018), if the bits are split into m partitions
with thresholds that sum to distance - m + 1, then two fingerprints within the distance are within
the threshold of at least one partition. A threshold of -1 skips its partition. Every such allocation
finds all matches, so each fingerprint uses the one with the lowest estimated cost.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

BITS = 64

# Shuffling one probe costs about as much as comparing this many candidates.
PROBE_COST = 100

# Candidate counts are estimated from histograms of a partition's slices, assuming independence.
SLICE_BITS = 16


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack fingerprints into a matrix with one row per fingerprint and bit i in column i."""
    raw_bytes = fingerprints.astype("<u8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, BITS)


def choose_partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost partition count. Larger inputs favour fewer, wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        allocations = (
            len(chunk) for chunk in np.array_split(range(distance + 1), n_partitions)
        )
        n_probes = sum(
            comb(width, n_flips) for units in allocations for n_flips in range(units)
        )
        return n_probes * (PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def partition_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_partitions: int
) -> list[list[int]]:
    """Split the bits into equal partitions, greedily keeping correlated bits together.

    ``cooccurrence[i, j]`` counts the fingerprints with bits i and j set. Grouping correlated bits
    limits the skew from a cluster of similar fingerprints to a few partitions, which those
    fingerprints can then skip.
    """
    joint = cooccurrence / max(1, n_fingerprints)
    marginal = np.diag(joint)
    std = np.sqrt(marginal * (1 - marginal)) + 1e-9
    correlation = np.abs(joint - np.outer(marginal, marginal)) / np.outer(std, std)
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(BITS)), []
    for width in map(len, np.array_split(range(BITS), n_partitions)):
        bits = []
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(bits)
    return partitions


def slice_values(
    fingerprints: np.ndarray, partitions: Sequence[list[int]]
) -> np.ndarray:
    """Return slice values indexed by partition, slice and fingerprint. Missing slices are 0."""
    matrix = bit_matrix(fingerprints)
    values = np.zeros((*slice_shape(partitions), len(fingerprints)), np.int64)
    for partition_idx, bits in enumerate(partitions):
        for position, bit in enumerate(bits):
            slice_idx, shift = divmod(position, SLICE_BITS)
            values[partition_idx, slice_idx] |= matrix[:, bit].astype(np.int64) << shift
    return values


def slice_shape(partitions: Sequence[list[int]]) -> tuple[int, int]:
    return len(partitions), -(-max(map(len, partitions)) // SLICE_BITS)


def neighbour_fractions(histograms: np.ndarray, distance: int) -> np.ndarray:
    """Return the fraction of fingerprints exactly 0, 1, ... ``distance`` bits from each slice value."""
    fractions = np.zeros((distance + 1, *histograms.shape), np.float32)
    fractions[0] = histograms / np.maximum(1, histograms.sum(axis=-1, keepdims=True))
    values = np.arange(histograms.shape[-1])
    for bit in range(SLICE_BITS):
        fractions[1:] += fractions[:-1].take(values ^ (1 << bit), axis=-1)
    return fractions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds, indexed by partition and fingerprint.

    ``costs[p, t + 1]`` is the cost of threshold t in partition p. Dynamic programming allocates
    distance + 1 units across the partitions. A partition with u units has threshold u - 1.
    """
    n_partitions, n_options, n_fingerprints = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        total_costs = np.full((n_options, n_options, n_fingerprints), np.inf)
        for units in range(n_options):
            total_costs[units:, units] = min_costs[: n_options - units] + cost[units]
        min_costs = total_costs.min(axis=1)
        backpointers.append(total_costs.argmin(axis=1))
    units = np.full((n_partitions, n_fingerprints), n_options - 1)
    for partition_idx in range(n_partitions - 1, 0, -1):
        units[partition_idx] = backpointers[partition_idx - 1][
            units[0], np.arange(n_fingerprints)
        ]
        units[0] -= units[partition_idx]
    return units - 1


@dataclass(frozen=True)
class PigeonholeIndex:
    """Bit partitions and the estimated distribution of ``total`` fingerprints over them."""

    partitions: Sequence[list[int]]
    shares: np.ndarray
    total: int
    distance: int

    def homes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bucket keys (masked fingerprint bits) and the fingerprints indexed under them."""
        for bits in self.partitions:
            yield fingerprints & _mask(bits), fingerprints

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bucket keys and the fingerprints that must probe them."""
        thresholds = allocate_thresholds(self.costs(fingerprints))
        for bits, threshold in zip(self.partitions, thresholds):
            for n_flips in range(threshold.max(initial=-1) + 1):
                queries = fingerprints[threshold >= n_flips]
                flip_masks = np.array(
                    [_mask(flipped) for flipped in combinations(bits, n_flips)]
                )
                buckets = (queries & _mask(bits))[:, None] ^ flip_masks
                yield buckets.ravel(), np.repeat(queries, len(flip_masks))

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate count plus probe cost, indexed by partition, threshold + 1 and row."""
        radii = range(self.distance + 1)
        costs = np.zeros((len(self.partitions), len(radii) + 1, len(fingerprints)))
        for partition_idx, slices in enumerate(
            slice_values(fingerprints, self.partitions)
        ):
            distance_pmf = [float(radius == 0) for radius in radii]
            for slice_idx, values in enumerate(slices):
                slice_pmf = self.shares[:, partition_idx, slice_idx, values]
                distance_pmf = [
                    sum(distance_pmf[r - e] * slice_pmf[e] for e in range(r + 1))
                    for r in radii
                ]
            n_probes = np.array(
                [
                    [comb(len(self.partitions[partition_idx]), radius)]
                    for radius in radii
                ]
            )
            costs[partition_idx, 1:] = np.cumsum(
                self.total * np.array(distance_pmf) + PROBE_COST * n_probes, 0
            )
        return costs


def _mask(bits: Sequence[int]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))
