"""Deterministic, hash-based random sampling.

``rand(seed)`` depends on how rows are partitioned. These expressions hash a seed, a label and the
row key instead, so results are reproducible across clusters and task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


class SeededSampler:
    """Generates independent values per ``label``, determined by the seed and key columns."""

    def __init__(self, seed: int, *key: Column | str):
        self._seed = seed
        self._key = key

    def bits(self, label: str) -> Column:
        """Sample a uniform 64-bit integer."""
        return F.xxhash64(F.xxhash64(F.lit(f"{self._seed}:{label}")), *self._key)

    def fraction(self, label: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        random_bits = F.shiftrightunsigned(self.bits(label), 64 - _FRACTION_BITS)
        return (random_bits + 0.5) / float(2**_FRACTION_BITS)

    def integer(self, label: str, low: int, high: Column | int) -> Column:
        """Sample a uniform integer between ``low`` and ``high``, inclusive."""
        return F.pmod(self.bits(label), F.lit(high - low + 1)) + low

    def choice(self, label: str, options: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(options)), self.integer(label, 0, len(options) - 1).cast("int")
        )

    def normal(self, label: str, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.ln(self.fraction(f"{label} radius")))
        return mean + stddev * radius * F.cos(
            math.tau * self.fraction(f"{label} angle")
        )

    def permuted(self, label: str, position: Column, size: int) -> Column:
        """Map ``position`` through a random permutation of 0 to ``size - 1``.

        Each key has one permutation, so distinct positions for a key map to distinct values. This
        allows sampling without replacement while computing each row independently.

        The permutation is a Feistel network. Values are arranged in a square grid whose last row
        may be partial. Columns and rows are rotated alternately, each by its own random offset. A
        final rotation of the whole range makes the output distribution exactly uniform.
        """
        width = math.isqrt(size)
        full_rows, last_row_length = divmod(size, width)

        def rotate(
            value: Column, fixed_index: Column, length: Column, step: int
        ) -> Column:
            offset = F.shiftrightunsigned(
                F.xxhash64(self.bits(f"{label} {step}"), fixed_index), 2
            )
            return (value + offset) % length

        def rotate_column(row: Column, column: Column, step: int) -> Column:
            return rotate(
                row, column, (column < last_row_length).cast("long") + full_rows, step
            )

        row, column = F.call_function("div", position, F.lit(width)), position % width
        row = rotate_column(row, column, step=1)
        column = rotate(
            column,
            row,
            F.when(row < full_rows, width).otherwise(last_row_length),
            step=2,
        )
        row = rotate_column(row, column, step=3)
        return F.pmod(
            row * width + column - self.integer(label, 0, size - 1), F.lit(size)
        )
