"""Synthetic text generators, document table builders and assertion helpers."""

from collections.abc import Iterable
from itertools import accumulate, product
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ka lo mi ren tu sha vi od el ür ño pra zé bo an".split()
VOCABULARY = "the of and to in is that for".split() + list(
    map("".join, product(*[_SYLLABLES] * 3))
)
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(2, len(VOCABULARY) + 2)))


def words(word_count: int, seed: int) -> list[str]:
    return Random(seed).choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=word_count)


def prose(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def document(doc_id: int | None, text: str | None, lang="en", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, (document(*row) for row in rows))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add ``column_names``, columns whose names may collide or need quoting, and a map column."""
    extra_columns = [
        F.lit("mine").alias(name)
        for name in ("row", "key", "count", "a.b`c", *column_names)
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("tags")
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def assert_native(df: DataFrame, capsys) -> None:
    plan = get_query_plan(df, capsys)
    assert not any(
        node in plan for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


def assert_matches_sql(
    result: DataFrame, data_dir: str, table: str, query: str
) -> None:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = connection.sql(query)
        assert to_multiset(result.select(*expected.columns)) == to_multiset(
            expected.fetchall()
        )
