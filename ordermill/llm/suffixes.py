"""Vectorised sparse suffix array routines for selecting suffixes and comparing sorted ones.

A *window* is ``min_words`` consecutive words. Its *seed* is the n-gram of ``seed_words`` words with
the lowest hash (the leftmost on ties), and its minimiser is that seed's position. This depends only
on the window's content, so identical windows have the same minimiser. A suffix is selected at each
minimiser along with its *context*, the words covered by the windows with that minimiser. The
context alone is enough to determine whether those windows are duplicated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from ordermill.llm.batches import (
    lengths_to_offsets,
    flatten_binary_array,
    concat_ranges,
    run_starts,
    build_binary_array,
    split_words,
)
from ordermill.operators.components import splitmix64

# Words are compared by a hash of this type.
WORD_CODE_DTYPE = np.dtype(np.uint32)

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Suffixes:
    """Suffixes selected from a text batch. ``start``, ``at`` and ``end`` index ``word_hashes``."""

    word_hashes: np.ndarray
    row: np.ndarray
    position: np.ndarray
    start: np.ndarray
    at: np.ndarray
    end: np.ndarray
    seed: np.ndarray
    context: np.ndarray

    def words(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        codes = self.word_hashes[concat_ranges(starts, ends - starts)].astype(
            WORD_CODE_DTYPE
        )
        return build_binary_array(codes, lengths_to_offsets(ends - starts))


def select_suffixes(texts: pa.Array, min_words: int, seed_words: int) -> Suffixes:
    words = split_words(texts)
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64).take(words.ids)

    # With a polynomial hash, any word range can be hashed from two prefix sums.
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=prefix_sums[1:])
    inv_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(hashes))
    seeds = prefix_sums[seed_words:] - prefix_sums[:-seed_words]
    seeds *= inv_powers[: len(seeds)]

    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(0, np.diff(words.bounds) - min_words + 1)
    )
    minimisers = _leftmost_minima(seeds, min_words - seed_words + 1)[window_starts]
    run_offsets = run_starts(minimisers)
    pos = minimisers[run_offsets].astype(np.int64)
    start = window_starts[run_offsets]
    end = start + np.diff(run_offsets, append=len(window_starts)) - 1 + min_words
    context = splitmix64(
        (prefix_sums[end] - prefix_sums[start]) * inv_powers[start]
    ) + (pos - start).astype(np.uint64)
    row = np.searchsorted(words.bounds, pos, side="right") - 1
    keys = seeds[pos].view(np.int64), context.view(np.int64)
    return Suffixes(hashes, row, pos - words.bounds[row], start, pos, end, *keys)


def extend_matches(
    batch: pa.RecordBatch, min_words: int, seed_words: int
) -> pa.RecordBatch:
    """Return the spans shared by multiple documents, as offsets from each sorted suffix.

    Right match lengths come from comparing adjacent suffixes. Left match lengths come from sorting
    by the reversed preceding words. A window with k words before the suffix is shared by all
    suffixes, adjacent or not, that match on k words to the left and on the remaining words to the
    right.
    """
    seed, first_doc, last_doc = (
        batch[name].to_numpy() for name in ("seed", "first_doc", "last_doc")
    )
    max_offset = min_words - seed_words
    after, n_after = _word_matrix(batch["after"], min_words, backwards=False)
    before, n_before = _word_matrix(batch["before"], max_offset, backwards=True)
    right_lcp = _common_prefix_lengths(seed, after, n_after)
    left_order = np.lexsort((n_before, *before.T[::-1], seed))
    left_lcp = _common_prefix_lengths(
        seed[left_order], before[left_order], n_before[left_order]
    )
    left_rank = np.argsort(left_order)

    # Column c is the window that starts c - max_offset words from the suffix.
    is_shared = np.zeros((len(seed), max_offset + 1), bool)
    earliest_doc = np.zeros(is_shared.shape, np.int64)
    for column, n_left in enumerate(range(max_offset, -1, -1)):
        rows = np.flatnonzero((n_before >= n_left) & (n_after >= min_words - n_left))
        right_class = np.cumsum(right_lcp < min_words - n_left)[rows]
        left_class = np.cumsum(left_lcp < n_left)[left_rank[rows]]
        _, first_idx, group_ids = np.unique(
            right_class * (len(seed) + 1) + left_class, True, True
        )
        min_doc = first_doc[rows[first_idx]]
        max_doc = last_doc[rows[first_idx]]
        np.minimum.at(min_doc, group_ids, first_doc[rows])
        np.maximum.at(max_doc, group_ids, last_doc[rows])
        is_shared[rows, column], earliest_doc[rows, column] = (min_doc < max_doc)[
            group_ids
        ], min_doc[group_ids]

    continues_span = (
        is_shared[:, 1:]
        & is_shared[:, :-1]
        & (earliest_doc[:, 1:] == earliest_doc[:, :-1])
    )
    rows, first_cols = np.nonzero(is_shared & ~np.pad(continues_span, ((0, 0), (1, 0))))
    _, last_cols = np.nonzero(is_shared & ~np.pad(continues_span, ((0, 0), (0, 1))))
    return pa.record_batch(
        {
            "context": batch["context"].take(rows),
            "start": first_cols - max_offset,
            "end": last_cols - max_offset + min_words,
            "first_doc": earliest_doc[rows, first_cols],
        }
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` values, comparing the high 32 bits."""
    minima = (values & np.uint64(2**64 - 2**32)) | np.arange(
        len(values), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.uint32)


def _word_matrix(
    word_codes: pa.Array, width: int, backwards: bool
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary_array(word_codes)
    lengths = np.diff(offsets) // WORD_CODE_DTYPE.itemsize
    matrix = np.zeros((len(lengths), width), WORD_CODE_DTYPE)
    mask = np.arange(width) < lengths[:, None]
    step = -1 if backwards else 1
    matrix[:, ::step][mask[:, ::step]] = data.view(WORD_CODE_DTYPE)
    return matrix, lengths


def _common_prefix_lengths(
    seed: np.ndarray, words: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, in words.

    The length is -1 for the first row of each seed.
    """
    lcp = np.logical_and.accumulate(words[1:] == words[:-1], axis=1).sum(axis=1)
    lcp = np.minimum(lcp, np.minimum(lengths[1:], lengths[:-1]))
    return np.concatenate([[-1], np.where(seed[1:] == seed[:-1], lcp, -1)])
