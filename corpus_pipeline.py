"""Pipeline that converts raw documents into sharded training data.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages preserve the input columns. Mixing adds
``mix_position``, the training order, and sharding preserves that order within each shard. See each
operator for how it handles nulls, duplicate rows and empty tables.
"""

import argparse
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm import decontamination, mixing, quality, sharding, simhash
from ordermill.llm.corpus import read_table
from ordermill.llm.queries import SHARDS
from ordermill.session import build_session
from ordermill.sources.workspace import materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality.filter_by_quality(
        docs, quality.calibrate(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text leaks a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: Mapping[mixing.Source, float] | None = None,
) -> DataFrame:
    """Interleave sources for as long as they have enough documents to satisfy ``weights``.

    Weights default to the source sizes, which keeps every document. The order is added as
    ``mix_position``. Documents without a source are treated as one separate source.
    """
    weights = mixing.count_docs_by_source(docs) if weights is None else weights
    return mixing.mix_sources(docs, weights, numbered=True)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Slots are ordered by ``mix_position``. If that column is absent, the order is randomised.
    """
    order_column = mixing.MIX_POSITION if mixing.MIX_POSITION in docs.columns else None
    return sharding.assign_shards(docs, SHARDS, order=order_column)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into sharded training data."
    )
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args()
    sharding.write_shards(run(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
