"""Read the corpus tables, each stored as ``<name>.parquet`` in a shared directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables below. It may be a file or a directory, and may have extra columns.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality (1 for a good document, 0 for a bad one)
    - ``benchmark``: item_id, text, and optionally answer
    - ``pages``: page_id, url, html
    - ``conversations``: conv_id, turn, role, text
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
