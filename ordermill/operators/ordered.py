"""Skew-tolerant running aggregates and lag/lead values over ordered groups.

A window function processes each group in one task, which fails when a single group, or an ungrouped
table, holds much of the data. Here large groups are range-partitioned instead. The window runs on
each partition independently, and one summary row per partition propagates the result across
partition boundaries. The result is exact regardless of where the boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermill.operators.skew import large_groups, lookup
from ordermill.sources.workspace import materialise

_PARTITION_ID = "_slice"
_UNPARTITIONED_ID = -1


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the rows preceding or following the current row."""

    value: Column
    over_window: Callable[[Column, WindowSpec], Column]
    over_slice: Callable[[Column, Column, bool], Column]
    with_carry: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowAggregate:
    """Build a running sum that defaults to 0 when there are no values."""
    return WindowAggregate(
        value,
        over_window=lambda values, window: F.coalesce(
            F.sum(values).over(window), F.lit(0)
        ),
        over_slice=lambda values, sort_key, following: F.sum(values),
        with_carry=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def counted() -> WindowAggregate:
    """Build a running row count."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> WindowAggregate:
    """Build a running maximum that is null when there are no values."""
    return WindowAggregate(
        value,
        over_window=lambda values, window: F.max(values).over(window),
        over_slice=lambda values, sort_key, following: F.max(values),
        with_carry=F.greatest,
    )


def nearest_non_null(value: Column) -> WindowAggregate:
    """Build an aggregate that returns the non-null value nearest to the current row."""

    def get_boundary_value(values: Column, sort_key: Column, following: bool) -> Column:
        agg_func = F.min_by if following else F.max_by
        return agg_func(values, F.when(values.isNotNull(), sort_key))

    return WindowAggregate(
        value,
        over_window=lambda values, window: F.last(values, ignorenulls=True).over(
            window
        ),
        over_slice=get_boundary_value,
        with_carry=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, in ascending order within each group. Created by ``build_ordered_groups``."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_PARTITION_ID)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows that subsequent scans operate on."""
        return replace(self, _rows=self._rows.where(condition))

    def scan(
        self,
        before: Mapping[str, WindowAggregate] | None = None,
        after: Mapping[str, WindowAggregate] | None = None,
    ) -> OrderedGroups:
        """Add one column per aggregate, over the group's rows strictly before or after each row."""
        aggregates = [(name, agg, False) for name, agg in (before or {}).items()]
        aggregates += [(name, agg, True) for name, agg in (after or {}).items()]
        is_partitioned = _PARTITION_ID in self._rows.columns
        partition_cols = [*self._keys, _PARTITION_ID] if is_partitioned else self._keys
        windowed = self._rows.withColumns(
            {
                name: agg.over_window(
                    agg.value, _one_sided_window(partition_cols, self._order, following)
                )
                for name, agg, following in aggregates
            }
        )
        return replace(
            self,
            _rows=self._carry(windowed, aggregates) if is_partitioned else windowed,
        )

    def _carry(
        self, windowed: DataFrame, aggregates: list[tuple[str, WindowAggregate, bool]]
    ) -> DataFrame:
        partition_cols = [*self._keys, _PARTITION_ID]
        sort_key = F.struct(*self._order)
        summary_exprs = []
        carry_exprs = {}
        result_exprs = {}
        for name, agg, following in aggregates:
            carry_col = f"_carried_{name}"
            summary_exprs.append(
                agg.over_slice(agg.value, sort_key, following).alias(carry_col)
            )
            carry_exprs[carry_col] = agg.over_window(
                F.col(carry_col),
                _one_sided_window(self._keys, [_PARTITION_ID], following),
            )
            result_exprs[name] = agg.with_carry(F.col(name), F.col(carry_col))
        summaries = (
            self._rows.where(F.col(_PARTITION_ID) != _UNPARTITIONED_ID)
            .groupBy(*partition_cols)
            .agg(*summary_exprs)
        )
        carry_values = summaries.withColumns(carry_exprs)
        if not self._keys:
            # Without grouping keys there is at most one summary row per shuffle partition.
            carry_values = F.broadcast(carry_values)
        return (
            windowed.join(carry_values, partition_cols, "left")
            .withColumns(result_exprs)
            .drop(*carry_exprs)
        )


def build_ordered_groups(
    df: DataFrame,
    key: str | None,
    order_by: Sequence[str],
    sized_by: DataFrame | None = None,
) -> OrderedGroups:
    """Group rows by ``key``, or as a single group if it is None, in ascending ``order_by`` order.

    Uses a plain window when there are no large groups. If ``df`` is expensive to compute, pass a
    cheaper DataFrame with the same skewed keys as ``sized_by``.
    """
    if key is None:
        return OrderedGroups(_range_partition(df, order_by), [], order_by)
    sized_by = df if sized_by is None else sized_by
    skewed_keys = large_groups(sized_by, key).select(key)
    if skewed_keys.isEmpty():
        return OrderedGroups(df, [key], order_by)
    skewed_keys = materialise(skewed_keys)
    unpartitioned = lookup(df, skewed_keys, key, "left_anti", sized_by).withColumn(
        _PARTITION_ID, F.lit(_UNPARTITIONED_ID)
    )
    partitioned = _range_partition(
        lookup(df, skewed_keys, key, "left_semi", sized_by), [key, *order_by]
    )
    return OrderedGroups(unpartitioned.unionByName(partitioned), [key], order_by)


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, in ascending ``order_by`` order."""
    numbered = build_ordered_groups(df, None, order_by).scan(
        before={output_col: counted()}
    )
    return numbered.rows.withColumn(output_col, F.col(output_col) + first)


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Break ties by source partition id so that even identical rows spread across partitions.
    partitioned = df.repartitionByRange(*order_by, F.spark_partition_id())
    # Range bounds are resampled on each evaluation, so materialise to keep partition ids stable.
    return materialise(partitioned.withColumn(_PARTITION_ID, F.spark_partition_id()))


def _one_sided_window(
    keys: Sequence[str], order_by: Sequence[str], following: bool
) -> WindowSpec:
    # Reverse the sort for following rows, because an unboundedFollowing frame takes quadratic time.
    direction = F.desc if following else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)
