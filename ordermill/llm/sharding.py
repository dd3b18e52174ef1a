"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in Spark SQL expressions.

A row's shard depends only on its key and the shard count, so there is no hash ring or lookup table
to store. Going from n to n + 1 shards moves 1 / (n + 1) of the rows, all into the new shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.rows import pack_columns, unpack_columns, with_shuffled_rank

# The algorithm's 64-bit linear congruential generator. Spark raises on integer overflow, so the
# multiplier is split in two, with a negative low half that keeps each product within 63 bits.
_MULTIPLIER = 2862933555777941757
_HIGH_MULTIPLIER = (_MULTIPLIER >> 32) + 1
_LOW_MULTIPLIER = _MULTIPLIER - (_HIGH_MULTIPLIER << 32)
_LOW_BITS_MASK = 2**32 - 1

# A key needs about ln(shards) jumps. The probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128


def jump_hash(key: Column, shards: int) -> Column:
    """Return the zero-based shard for a 64-bit integer key."""
    if not 0 < shards < 2**31:
        raise ValueError(f"shards must be between 1 and 2**31 - 1, not {shards}")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        low = state["low"] * _LOW_MULTIPLIER + 1
        high = _low_half(
            F.shiftright(low, 32)
            + _low_half(state["high"] * _LOW_MULTIPLIER)
            + _low_half(state["low"] * _HIGH_MULTIPLIER)
        )
        target = F.floor(
            (state["target"] + 1) * (float(2**31) / (F.shiftright(high, 1) + 1))
        )
        next_state = make_state(high, _low_half(low), state["target"], target)
        return F.when(state["target"] < shards, next_state).otherwise(state)

    initial_state = make_state(
        F.shiftrightunsigned(key, 32), _low_half(key), F.lit(-1), F.lit(0)
    )
    jumps = F.sequence(F.lit(1), F.lit(min(shards, _MAX_JUMPS)))
    return F.aggregate(jumps, initial_state, jump)["shard"].cast("int")


def shard_for_key(key: Column | str, shards: int) -> Column:
    """Return the shard for a key of any type. Null is a valid key."""
    return jump_hash(F.xxhash64(key), shards)


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    id_col: str = "doc_id",
    seed: int = 0,
    order: str | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based position within the shard.

    ``key`` determines the shard and a seeded hash of ``id_col`` the order within it, so skewed keys
    are supported. All rows are kept: duplicates get the same shard and adjacent slots. Existing
    ``shard`` and ``slot`` columns are replaced, and empty input produces empty output.

    Set ``order`` to an integer position column, such as a mixture's, to sort slots by it instead,
    nulls last. Task balance then depends on how uniformly the positions are distributed.
    """
    sort_key = (
        F.xxhash64(F.lit(seed), id_col)
        if order is None
        else _scale_to_hash_range(df, order)
    )
    sharded = pack_columns(df, shard=shard_for_key(key, shards), draw=sort_key)
    return unpack_columns(
        with_shuffled_rank(sharded, "shard", "draw", "slot"), "shard", "slot"
    )


def find_moved_rows(
    df: DataFrame, shards: int, new_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with their ``shard`` and ``new_shard``."""
    old_shard = shard_for_key(key, shards)
    new_shard = shard_for_key(key, new_shards)
    sharded = df.withColumns({"shard": old_shard, "new_shard": new_shard})
    return sharded.where(F.col("shard") != F.col("new_shard"))


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard and sorted by slot. Large shards span multiple tasks."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _scale_to_hash_range(df: DataFrame, order: str) -> Column:
    """Shift positions into the high bits so that hash-range bucketing splits them in order."""
    position = F.col(order).cast("long")
    low, high = (
        bound or 0 for bound in df.agg(F.min(position), F.max(position)).first()
    )
    return F.coalesce(
        F.shiftleft(position - low, 63 - (high - low).bit_length()), F.lit(2**63 - 1)
    )


def _low_half(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_LOW_BITS_MASK))
