"""Proportionate-fair (Pfair) scheduling of weighted sources (Baruah et al., 1996).

For a source with weight w, block j (zero-based) has release time floor(j / w) and deadline
ceil((j + 1) / w). Scheduling released blocks earliest deadline first meets every deadline, so each
source always deviates from its target by less than one block.

The schedule is computed in parallel over time spans. ``count_scheduled_before`` gives each task the
exact state of every source at the start of its span, so the result matches a sequential run.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.batches import concat_ranges
from ordermill.session import shuffle_partitions
from ordermill.sources.shipping import RecordBatches, map_batches

# Maximum sum of shares. Its product with ``_SLOT_BATCH_SIZE`` still fits in 63 bits.
MAX_CYCLE_LENGTH = 10**13

_SLOT_BATCH_SIZE = 2**16
# Scanning a slot during lookback is roughly this many times cheaper than scheduling it.
_LOOKBACK_PER_SLOT = 64


def build_schedule(
    spark: SparkSession,
    shares: Sequence[int],
    n_slots: int,
    span: int = _SLOT_BATCH_SIZE,
) -> DataFrame:
    """Return the scheduled ``stream`` and ``turn`` for each ``time`` below ``n_slots``.

    ``stream`` is an index into ``shares`` and ``turn`` is the block index within that stream.
    Each task looks back to the last release of the lowest-weight source. Spans grow with the
    lookback distance, so the lookback never costs more than scheduling the span.
    """
    max_lookback = min(n_slots, sum(shares) // min(shares, default=1))
    span = max(span, max_lookback // _LOOKBACK_PER_SLOT)
    n_partitions = max(1, min(-(-n_slots // span), shuffle_partitions(spark)))
    schedule_partition = partial(_schedule_spans, list(shares), span, n_slots)
    span_starts_df = spark.range(0, n_slots, span, n_partitions)
    return map_batches(
        span_starts_df, schedule_partition, "time long, stream long, turn long"
    )


def iter_schedule(
    shares: Sequence[int], start: int = 0
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(time, source, block)`` from ``start`` onwards, breaking ties by lowest source index."""
    cycle = sum(shares)
    scheduled = count_scheduled_before(shares, start)
    releases, ready_queue = defaultdict(list), []
    for source, share in enumerate(shares):
        releases[max(start, scheduled[source] * cycle // share)].append(source)
    for time in count(start):
        for source in releases.pop(time, ()):
            heapq.heappush(
                ready_queue,
                (deadline(scheduled[source], shares[source], cycle), source),
            )
        _, source = heapq.heappop(ready_queue)
        yield time, source, scheduled[source]
        scheduled[source] += 1
        releases[max(time + 1, scheduled[source] * cycle // shares[source])].append(
            source
        )


def count_scheduled_before(shares: Sequence[int], time: int) -> list[int]:
    """Return the number of blocks scheduled before ``time`` for each source.

    All blocks due by ``time`` have been scheduled. Each source has at most one more block that is
    released but not yet due. These have lower priority than due blocks, so they only fill idle slots.
    """
    cycle = sum(shares)
    due_counts = [share * time // cycle for share in shares]
    not_due_by_release = defaultdict(list)
    for source, (block, share) in enumerate(zip(due_counts, shares)):
        if (release := block * cycle // share) < time:
            not_due_by_release[release].append((deadline(block, share, cycle), source))
    scheduled = list(due_counts)
    ready_queue = []
    releases = sorted(not_due_by_release)
    for release, n_idle in zip(
        releases, _count_idle_slots(shares, due_counts, [*releases, time])
    ):
        for block in not_due_by_release[release]:
            heapq.heappush(ready_queue, block)
        for _ in range(n_idle):
            scheduled[heapq.heappop(ready_queue)[1]] += 1
    return scheduled


def deadline(block: int, share: int, cycle: int) -> int:
    """Return the deadline of ``block`` for a source with weight ``share / cycle``."""
    return -(-(block + 1) * cycle // share)


def _count_idle_slots(
    shares: Sequence[int], due_counts: list[int], times: list[int]
) -> list[int]:
    """Count the slots not used by due blocks between consecutive ``times``.

    Assumes ``times`` is ascending and no earlier slot is idle. The cumulative idle count is the
    running maximum of elapsed time minus the number of releases.
    """
    # Use Python integers because share * time can overflow 64 bits.
    cycle, exact_shares, due_counts = (
        sum(shares),
        np.array(shares, object),
        np.array(due_counts, object),
    )
    boundaries = np.array(times)
    idle_at_boundaries = [0]
    cumulative_idle = [0]
    for start in range(times[0], times[-1], _SLOT_BATCH_SIZE):
        end = min(start + _SLOT_BATCH_SIZE, times[-1])
        start_block, end_block = (
            np.minimum(-(-exact_shares * time // cycle), due_counts)
            for time in (start, end)
        )
        n_blocks = (end_block - start_block).astype(np.int64)
        offsets = np.where(
            n_blocks > 0, start_block * cycle - start * exact_shares, 0
        ).astype(np.int64)
        scaled_releases = (
            np.repeat(offsets, n_blocks)
            + concat_ranges(np.zeros_like(n_blocks), n_blocks) * cycle
        )
        releases_per_slot = np.bincount(
            scaled_releases // np.repeat(shares, n_blocks), minlength=end - start
        )
        slack = start - start_block.sum() + np.cumsum(1 - releases_per_slot)
        cumulative_idle = np.maximum.accumulate(np.maximum(slack, cumulative_idle[-1]))
        idle_at_boundaries.extend(
            cumulative_idle[
                boundaries[(start < boundaries) & (boundaries <= end)] - start - 1
            ]
        )
    return np.diff(idle_at_boundaries).tolist()


def _schedule_spans(
    shares: list[int], span: int, n_slots: int, batches: RecordBatches
) -> RecordBatches:
    for start in (start for batch in batches for start in batch["id"].to_pylist()):
        schedule = islice(iter_schedule(shares, start), min(span, n_slots - start))
        while chunk := list(islice(schedule, _SLOT_BATCH_SIZE)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))), ["time", "stream", "turn"]
            )
