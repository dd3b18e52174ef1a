"""Build the postcode dimension table and CSV exports from the raw postcode file."""

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.operators.postcodes import (
    live_postcodes,
    build_postcode_dimension,
    refresh_dimension,
)
from ordermill.sources.csv_files import csv_scan, csv_sink, export_csv, concat_csv_files
from ordermill.sources.files import Location
from ordermill.sources.versioned import VersionedTable

# Columns to read from the raw file, keyed by position.
RAW_FIELDS = {0: "postcode", 1: "status"}

POSTCODE_FILE = "postcodes.csv"


def read_live_postcodes(spark: SparkSession, raw_path: str) -> DataFrame:
    return live_postcodes(csv_scan(spark, raw_path, RAW_FIELDS))


def trim_postcode_file(
    spark: SparkSession, raw_path: str, output_path: str, single_file: bool = False
) -> VersionedTable:
    """Write the live postcodes as CSV part files with a header, overwriting any existing output.

    ``single_file`` also concatenates the parts into ``<output_path>/postcodes.csv`` for external
    consumers, streaming them through one process. Once that file exists, every run refreshes it.
    """
    output = csv_sink(read_live_postcodes(spark, raw_path), output_path)
    file = Location(spark, output_path) / POSTCODE_FILE
    if single_file or file.exists():
        concat_csv_files(output.files(), output.schema.names, file)
    return output


def export_postcodes(spark: SparkSession, raw_path: str, output_dir: str) -> DataFrame:
    """Replace just ``postcodes.csv`` in a folder that may hold other files, and read it back."""
    return export_csv(
        read_live_postcodes(spark, raw_path), f"{output_dir}/{POSTCODE_FILE}"
    )


def load_dimension(
    spark: SparkSession, raw_path: str, table_path: str
) -> VersionedTable:
    """Create or replace the dimension. This reassigns IDs, so use it before any orders exist."""
    dimension = build_postcode_dimension(read_live_postcodes(spark, raw_path))
    return VersionedTable(spark, table_path, schemas.POSTCODE_SCHEMA).replace(dimension)


def update_dimension(
    dimension: DataFrame, raw_path: str, table_path: str
) -> VersionedTable:
    """Merge a new postcode file into the dimension and write the result to ``table_path``.

    ``dimension`` may itself be read from ``table_path``.
    """
    spark = dimension.sparkSession
    refreshed = refresh_dimension(dimension, read_live_postcodes(spark, raw_path))
    return VersionedTable(spark, table_path).replace(refreshed)
