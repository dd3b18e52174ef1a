"""Optimiser barrier for isolating expensive expressions in a query plan."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def projection_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap columns for a ``select`` so they are evaluated once per row in a separate plan node.

    Spark collapses plain projections and pushes filters through them. This can duplicate an
    expensive expression, or fuse many into one generated method too large for the JVM to compile.
    Neither optimisation applies to generators, so the columns are emitted by a single-row one.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
