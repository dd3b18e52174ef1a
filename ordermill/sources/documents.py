"""Read and write the sales report as a JSON document."""

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.sources.files import Location
from ordermill.sources.versioned import VersionedTable
from ordermill.sources.workspace import scratch

REPORT_FILE = "report.json"

_JSON_OPTIONS = {"multiLine": True, "ignoreNullFields": False, "mode": "FAILFAST"}


def open_report_document(spark: SparkSession, path: str) -> VersionedTable:
    """Open the versioned report, stored as one UTF-8 JSON object (compact or indented)."""
    return VersionedTable(
        spark, path, schemas.REPORT_SCHEMA, file_format="json", options=_JSON_OPTIONS
    )


def snapshot_write(report_df: DataFrame, path: str) -> VersionedTable:
    """Atomically replace the published report with a single-row report DataFrame.

    Earlier versions are retained. External readers can find the latest at ``<path>/report.json``.
    """
    spark = report_df.sparkSession
    document = open_report_document(spark, path).replace(report_df)
    (Location(spark, path) / REPORT_FILE).replace_with(document.files())
    return document


def export_report(report_df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``report.json`` in ``output_dir`` and read it back. Other files are unaffected."""
    spark = report_df.sparkSession
    report_file = Location(spark, output_dir) / REPORT_FILE
    with scratch(spark) as staging_dir:
        report_df.write.options(**_JSON_OPTIONS).json(str(staging_dir))
        report_file.replace_with(staging_dir.children())
    return spark.read.options(**_JSON_OPTIONS).json(
        str(report_file), schemas.REPORT_SCHEMA
    )


def snapshot_read(spark: SparkSession, path: str) -> DataFrame:
    """Read the published report as a single row without scanning the orders."""
    document = open_report_document(spark, path)
    if not document.exists:
        raise FileNotFoundError(f"no report has been published at {path}")
    return document.read()
