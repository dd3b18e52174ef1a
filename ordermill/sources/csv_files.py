"""CSV readers and writers that preserve field text exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources.files import Location
from ordermill.sources.versioned import VersionedTable
from ordermill.sources.workspace import scratch

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quote every field. Otherwise a row with a single null or blank field becomes a blank line, which
# readers skip.
_OUTPUT_OPTIONS = {**_DIALECT_OPTIONS, "header": True, "quoteAll": True}

# The parser fails the job on a line with more fields than this, even if none of them is read.
_MAX_COLUMNS = 1_000_000


def write_lines(df: DataFrame, path: str) -> str:
    """Write the ``line`` column as text files to a new directory and return its path."""
    df.select("line").write.text(path)
    return path


def csv_scan(spark: SparkSession, path: str, columns: Mapping[int, str]) -> DataFrame:
    """Read headerless CSV, mapping zero-based field positions to column names.

    Lines may have different field counts. Empty or missing fields are read as null.
    """
    schema = ", ".join(
        f"field_{position} string" for position in range(max(columns) + 1)
    )
    raw_df = spark.read.csv(
        path, schema, mode="PERMISSIVE", maxColumns=_MAX_COLUMNS, **_DIALECT_OPTIONS
    )
    return raw_df.select(
        *(F.col(f"field_{position}").alias(name) for position, name in columns.items())
    )


def open_csv_output(spark: SparkSession, path: str) -> VersionedTable:
    """Open a versioned CSV table with a header row."""
    return VersionedTable(spark, path, file_format="csv", options=_OUTPUT_OPTIONS)


def csv_sink(df: DataFrame, path: str) -> VersionedTable:
    """Overwrite the versioned CSV table at ``path``."""
    return open_csv_output(df.sparkSession, path).replace(df)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the single CSV file at ``path`` and read it back."""
    spark = df.sparkSession
    with scratch(spark) as staging_dir:
        df.write.options(**_OUTPUT_OPTIONS).csv(str(staging_dir))
        concat_csv_files(staging_dir.children(), df.columns, Location(spark, path))
    return spark.read.options(**_OUTPUT_OPTIONS).csv(str(path), df.schema)


def concat_csv_files(
    part_files: Sequence[Location], columns: Sequence[str], target: Location
) -> None:
    """Overwrite ``target`` with the concatenated CSV part files, keeping a single header."""
    header = ",".join('"' + name.replace('"', '""') + '"' for name in columns)
    target.replace_with(part_files, f"{header}\n".encode())
