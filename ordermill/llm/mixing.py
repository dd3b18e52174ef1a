"""Interleave sources by target weight, using the proportionate-fair schedule from ``pfair``.

In every prefix of the mixture, each source deviates from its target by less than one block. With
integer weights, the schedule has a period equal to their sum, so at most one cycle is computed.
Positions are computed from IDs and sources only, then joined back to the documents.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm import pfair
from ordermill.llm.rows import (
    pack_columns,
    unpack_columns,
    with_shuffled_rank,
    with_unique_key,
)
from ordermill.operators.skew import lookup
from ordermill.sources.workspace import materialise

Source = str | None

# Every task holds all per-source weights in memory, so the number of sources is capped.
MAX_SOURCES = 100_000

MIX_POSITION = "mix_position"

_SCHEDULE_COLUMNS = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "position",
    "selected",
)


def count_docs_by_source(docs: DataFrame) -> dict[Source, int]:
    """Return the document count per source. Null is treated as a separate source."""
    doc_counts = docs.groupBy("source").count().take(MAX_SOURCES + 1)
    if len(doc_counts) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources: group them before weighting them"
        )
    return dict(doc_counts)


def allocate_unimax_quotas(
    sizes: Mapping[Source, int], budget: int
) -> dict[Source, int]:
    """Allocate a document budget as evenly as source sizes allow, without repeating documents.

    This is UniMax (Chung et al., 2023) with one epoch. The quotas can be used as mixture weights.
    """
    quotas = {}
    for source in sorted(
        sizes, key=lambda source: (sizes[source], _source_sort_key(source))
    ):
        quotas[source] = min(
            sizes[source], math.ceil(budget / (len(sizes) - len(quotas)))
        )
        budget -= quotas[source]
    return quotas


def schedule_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    length: int | None = None,
    block_docs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add the mixture schedule columns to every document, without dropping rows.

    Each source is shuffled using ``seed`` and split into blocks of ``block_docs`` documents. Adds
    the source's ``target_weight``; the ``block`` with its ``release`` and ``deadline``, measured in
    blocks; ``selected``, true for documents in the first ``length`` positions; and the ``position``
    of each selected document. By default, the mixture ends when any source is exhausted; with a
    larger ``length``, that source's positions are left empty. Normalised weights are accurate to
    13 decimal places.

    Sources without a positive weight get null positions and are not selected. The null source uses
    ``weights[None]``. Duplicate rows each get their own position, deadline ties are broken by source
    sort order, and existing columns with the same names are overwritten.
    """
    return unpack_columns(
        _build_schedule(docs, weights, length, block_docs, seed), *_SCHEDULE_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    length: int | None = None,
    block_docs: int = 1,
    seed: int = 0,
    numbered: bool = False,
) -> DataFrame:
    """Return the documents selected by ``schedule_sources``, unchanged and sorted by position.

    Row order is not preserved across writes or shuffles. Set ``numbered`` to record it in a
    ``mix_position`` column, overwriting any existing column with that name.
    """
    scheduled_df = _build_schedule(docs, weights, length, block_docs, seed)
    mixed_df = scheduled_df.where("selected").orderBy("position")
    if numbered:
        return unpack_columns(
            mixed_df.withColumnRenamed("position", MIX_POSITION), MIX_POSITION
        )
    return unpack_columns(mixed_df)


def to_integer_weights(weights: Mapping[Source, float]) -> dict[Source, int]:
    """Scale positive weights to the smallest integers with the same ratios, sorted by source."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    exact_weights = {
        s: Fraction(str(weights[s]))
        for s in sorted(weights, key=_source_sort_key)
        if weights[s]
    }
    total = sum(exact_weights.values())
    exact_cycle = math.lcm(
        *((weight / total).denominator for weight in exact_weights.values())
    )
    cycle = min(exact_cycle, pfair.MAX_CYCLE_LENGTH)
    return {
        source: max(1, round(weight / total * cycle))
        for source, weight in exact_weights.items()
    }


def _build_schedule(
    docs: DataFrame,
    weights: Mapping[Source, float],
    length: int | None,
    block_docs: int,
    seed: int,
) -> DataFrame:
    if block_docs < 1:
        raise ValueError("block_docs must be at least 1")
    mixture = _Mixture(docs, to_integer_weights(weights), length, block_docs)
    df = pack_columns(
        docs, source=F.col("source"), draw=F.xxhash64(F.lit(f"mix {seed}"), "doc_id")
    )
    streams_df = F.broadcast(mixture.streams.select("planned", "stream"))
    df = df.join(streams_df, F.col("source").eqNullSafe(F.col("planned")), "left")
    base_key = F.struct(F.coalesce("stream", F.lit(-1)).alias("stream"), "draw")
    df = with_unique_key(df.withColumn("drawn", base_key), "drawn", "key")

    keys_df = pack_columns(
        df.select("key"), stream=F.col("key.drawn.stream"), draw=F.xxhash64("key")
    )
    ranks_df = unpack_columns(
        with_shuffled_rank(keys_df, "stream", "draw", "rank"), "stream", "rank"
    )
    positions_df = mixture.places(materialise(ranks_df)).select(
        "key", *_SCHEDULE_COLUMNS
    )
    return lookup(df, materialise(positions_df), "key", "inner")


class _Mixture:
    """Holds the weighted sources, indexed in ``streams``, and the required schedule prefix."""

    def __init__(
        self,
        docs: DataFrame,
        shares: dict[Source, int],
        length: int | None,
        block_docs: int,
    ):
        spark = docs.sparkSession
        doc_counts = count_docs_by_source(docs)
        sizes = [doc_counts.get(source, 0) for source in shares]
        stream_columns = {
            "planned": pa.array(shares, pa.string()),
            "stream": pa.array(range(len(shares)), pa.int64()),
            "share": pa.array(shares.values(), pa.int64()),
            "size": pa.array(sizes, pa.int64()),
        }
        self.streams = spark.createDataFrame(pa.table(stream_columns))
        self._cycle = max(1, sum(shares.values()))
        self._block_docs = block_docs

        # For each source, the deadline of the first block it has too few documents to fill.
        exhaustion_times = [
            pfair.deadline(size // block_docs, share, self._cycle)
            for size, share in zip(sizes, shares.values())
        ] or [0]
        n_slots = (
            min(exhaustion_times)
            if length is None
            else min(max(exhaustion_times), -(-length // block_docs))
        )
        schedule_df = pfair.build_schedule(
            spark, list(shares.values()), min(n_slots, self._cycle)
        )
        self._times = materialise(
            schedule_df.select(F.struct("stream", "turn").alias("visit"), "time")
        )
        self._length = self._first_vacancy() if length is None else length

    def places(self, ranks_df: DataFrame) -> DataFrame:
        """Add the columns described in ``schedule_sources`` to ``(stream, rank)`` rows."""
        is_selected = F.coalesce(F.col("position") < self._length, F.lit(False))
        return self._positioned(ranks_df).withColumns(
            {
                "target_weight": F.coalesce(F.col("share") / self._cycle, F.lit(0.0)),
                "release": self._over_weight("block", rounding="0"),
                "deadline": self._over_weight("block + 1", rounding="share - 1"),
                "position": F.when(is_selected, F.col("position")),
                "selected": is_selected,
            }
        )

    def _positioned(self, ranks_df: DataFrame) -> DataFrame:
        df = ranks_df.join(
            F.broadcast(self.streams.select("stream", "share")), "stream", "left"
        )
        df = df.withColumn("block", F.expr(f"rank div {self._block_docs}"))
        join_key = F.struct("stream", (F.col("block") % F.col("share")).alias("turn"))
        df = lookup(df.withColumn("visit", join_key), self._times, "visit", "left")
        # Positions that overflow 64 bits are out of range for any mixture and become null.
        time = F.try_multiply(F.expr("block div share"), F.lit(self._cycle)) + F.col(
            "time"
        )
        block_start = F.try_multiply(time, F.lit(self._block_docs))
        return df.withColumn("position", block_start + F.col("rank") % self._block_docs)

    def _first_vacancy(self) -> int:
        """Return the first position assigned to an exhausted source."""
        next_ranks_df = self.streams.select("stream", F.col("size").alias("rank"))
        return self._positioned(next_ranks_df).agg(F.min("position")).first()[0] or 0

    def _over_weight(self, block_expr: str, rounding: str) -> Column:
        """Divide ``block_expr`` by the source weight, using decimals to avoid 64-bit overflow."""
        return F.expr(
            f"(cast({block_expr} as decimal(19)) * {self._cycle} + {rounding}) div share"
        )


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""
