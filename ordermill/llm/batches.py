"""Array work that several operators do inside their tasks."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordermill.session import shuffle_partitions
from ordermill.sources.shipping import RecordBatches, map_batches

_CHUNK_BYTES = 2**22
_TOTALS_PER_TASK = 16


def split_batches(
    batches: RecordBatches, column: str, chunk_bytes: int = _CHUNK_BYTES
) -> RecordBatches:
    """Cut batches so that ``column`` holds at most ``chunk_bytes`` and one more value in each."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_ranges_by_size(sizes, chunk_bytes):
            yield batch.slice(start, end - start)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Consecutive index ranges whose sizes, but for the last of each, sum to under ``limit``."""
    starts = run_starts((np.cumsum(sizes, dtype=np.int64) - sizes) // limit).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def align_batches_to_groups(batches: RecordBatches, key: str) -> RecordBatches:
    """Re-cut batches that are sorted by ``key``, so that no group straddles two."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        if held.num_rows and (last_group := run_starts(held[key].to_numpy())[-1]):
            yield held.slice(0, last_group)
            held = held.slice(last_group)
    if held is not None and held.num_rows:
        yield held


def run_starts(values: np.ndarray) -> np.ndarray:
    """The index at which each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries, end to end, and each value's bounds. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The binaries that lie between ``bounds`` in an array, which is not copied."""
    offsets = (bounds * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The words of some texts: text i is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def without_empty(self) -> "Words":
        is_empty = pc.binary_length(self.vocabulary).to_numpy() == 0
        gone = np.flatnonzero(is_empty.take(self.ids))
        bounds = self.bounds - np.searchsorted(gone, self.bounds)
        return Words(self.vocabulary, np.delete(self.ids, gone), bounds)


def split_words(texts: pa.Array) -> Words:
    """Split at ASCII white space. Work on a word is then needed only once per distinct word."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = lists.flatten().dictionary_encode()
    bounds = lengths_to_offsets(lists.value_lengths().to_numpy())
    return Words(coded.dictionary, coded.indices.to_numpy(), bounds).without_empty()


def tree_sum_arrays(
    rows: DataFrame,
    measure: Callable[[RecordBatches], Iterable[np.ndarray]],
    zero: np.ndarray,
) -> np.ndarray:
    """Add up the arrays, shaped like ``zero``, that ``measure`` yields in all tasks.

    They are added in a tree on the executors, so only their sum reaches the session.
    """
    add_up = partial(_sum_partition, zero.shape, zero.dtype)
    read = partial(_decode_partial_sums, zero.shape, zero.dtype)
    totals = map_batches(rows, partial(add_up, measure), "total binary")
    tasks = max(2, shuffle_partitions(rows.sparkSession))
    while tasks > 1:
        tasks = -(-tasks // _TOTALS_PER_TASK)
        totals = map_batches(
            totals.repartition(tasks), partial(add_up, read), "total binary"
        )
    return sum(read(totals.toArrow().to_batches()), zero)


def _sum_partition(
    shape: tuple, kind: np.dtype, measure: Callable, batches: RecordBatches
) -> RecordBatches:
    total = np.zeros(shape, kind)
    for array in measure(batches):
        total += array
    yield pa.record_batch({"total": [total.tobytes()]})


def _decode_partial_sums(
    shape: tuple, kind: np.dtype, batches: RecordBatches
) -> Iterable[np.ndarray]:
    totals = (total.as_buffer() for batch in batches for total in batch["total"])
    return (np.frombuffer(total, kind).reshape(shape) for total in totals)
