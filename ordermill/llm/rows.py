"""Helpers for passing input rows through an operator without column name collisions."""

from collections.abc import Callable
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.skew import lookup
from ordermill.session import shuffle_partitions
from ordermill.sources.workspace import materialise

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_INPUT_PREFIX = "given:"
_RANGES_PER_TASK = 4


def pack_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add working columns, prefixing the input column names to avoid collisions."""
    prefixed_names = (
        _INPUT_PREFIX + quote(name).replace(".", "%2E") for name in df.columns
    )
    return df.select("*", *columns.values()).toDF(*prefixed_names, *columns)


def unpack_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the input columns and keep ``extra_cols``, which replace inputs of the same name."""
    prefixed_names = _input_columns(df)
    names = (unquote(name.removeprefix(_INPUT_PREFIX)) for name in prefixed_names)
    column_map = dict(
        zip(
            (name.lower() if name.lower() in extra_cols else name for name in names),
            prefixed_names,
        )
    )
    column_map.update(zip(extra_cols, extra_cols))
    return df.select(*column_map.values()).toDF(*column_map)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def document_key() -> Column:
    """Build a non-null key that distinguishes documents even if ``doc_id`` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64(null_to_empty("text")).alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_shuffled_rank(
    df: DataFrame, group_col: str, hash_col: str, output_col: str
) -> DataFrame:
    """Rank packed rows from 0 within each non-null ``group_col`` by the 64-bit ``hash_col``.

    Groups may be heavily skewed. Hashes are uniform, so equal-width hash ranges spread any group
    evenly across tasks without sampling. Each range is ranked independently, then offset by the row
    count of the preceding ranges. Ties are broken by a hash of the row's content.
    """
    range_bits = (_RANGES_PER_TASK * shuffle_partitions(df.sparkSession)).bit_length()
    bucketed = df.withColumn("hash_range", F.shiftright(hash_col, 64 - range_bits))
    offset_window = Window.partitionBy(group_col).orderBy("hash_range")
    offsets = bucketed.groupBy(group_col, "hash_range").count()
    offsets = offsets.withColumn(
        "range_start", F.sum("count").over(offset_window) - F.col("count")
    )
    rank_window = Window.partitionBy(group_col, "hash_range").orderBy(
        hash_col, _content_hash(df)
    )
    ranked = bucketed.withColumn(output_col, F.row_number().over(rank_window) - 1)
    joined = ranked.join(offsets, [group_col, "hash_range"])
    return joined.select(
        *df.columns, (F.col("range_start") + F.col(output_col)).alias(output_col)
    )


def with_unique_key(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add a unique struct key to packed rows, derived from the non-null ``key`` column.

    Duplicate keys are disambiguated by a content hash, and identical rows by a row number. Only
    rows with duplicate keys are shuffled, and only identical rows share a window partition.
    """

    def add_struct_key(
        input_df: DataFrame, content_hash: Column, copy_number: Column
    ) -> DataFrame:
        fields = content_hash.cast("long").alias("content"), copy_number.alias("copy")
        return input_df.withColumn(output_col, F.struct(key, *fields))

    duplicate_keys = materialise(
        df.groupBy(key).count().where(F.col("count") > 1).select(key)
    )
    default_keyed = add_struct_key(df, F.lit(0), F.lit(0))
    if duplicate_keys.isEmpty():
        return default_keyed
    content_hash = _content_hash(df)
    copy_number = F.row_number().over(
        Window.partitionBy(key, content_hash).orderBy(key)
    )
    duplicates = add_struct_key(
        lookup(df, duplicate_keys, key, "left_semi"), content_hash, copy_number
    )
    return lookup(default_keyed, duplicate_keys, key, "left_anti").unionByName(
        duplicates
    )


def _input_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith(_INPUT_PREFIX)]


def _content_hash(df: DataFrame) -> Column:
    dtypes = df.select(*_input_columns(df)).dtypes
    hashable_cols = (
        name for name, dtype in dtypes if "map<" not in dtype and "variant" not in dtype
    )
    return F.xxhash64(F.lit(0), *hashable_cols)
