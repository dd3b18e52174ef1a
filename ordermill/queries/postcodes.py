"""Queries that ingest the raw postcode file and build the postcode dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import postcodes as operators
from ordermill.operators.report import report_entries, sales_report
from ordermill.plans import postcodes as jobs
from ordermill.queries.reports import SALES_REPORT_SQL
from ordermill.sources import csv_files
from ordermill.sources.documents import REPORT_FILE, export_report
from ordermill.sources.shop import InputTables
from ordermill.sources.workspace import new_work_dir


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the postcode and status of every record in the raw file."""
    return csv_files.csv_scan(spark, _write_raw_csv(spark, data_dir), jobs.RAW_FIELDS)


CSV_SCAN_SQL = """
SELECT texts[1] AS postcode, texts[2] AS status FROM (
    SELECT [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS texts
    FROM postcode_lines WHERE trim(line, ' ') <> ''
)
"""


def live_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postcodes with status ``live`` in the raw file."""
    return jobs.read_live_postcodes(spark, _write_raw_csv(spark, data_dir))


LIVE_POSTCODES_SQL = f"SELECT postcode FROM ({CSV_SCAN_SQL}) WHERE status = 'live'"


def postcode_file_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live postcodes as CSV with a header, and read the output back."""
    output_path = f"{new_work_dir(spark)}/live_postcodes"
    return jobs.trim_postcode_file(
        spark, _write_raw_csv(spark, data_dir), output_path
    ).read()


POSTCODE_FILE_TRIM_SQL = LIVE_POSTCODES_SQL


def fixed_address_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``report.json`` and ``postcodes.csv`` in a folder, and list what the files hold."""
    inputs = InputTables(spark, data_dir)
    output_dir = output_dir or new_work_dir(spark)
    report_df = report_entries(
        export_report(sales_report(inputs.orders, inputs.postcodes), output_dir)
    )
    exported_df = jobs.export_postcodes(
        spark, _write_raw_csv(spark, data_dir), output_dir
    )
    counts_df = exported_df.fillna("").groupBy("postcode").count()
    return report_df.select(F.lit(REPORT_FILE).alias("file_name"), "*").union(
        counts_df.select(F.lit(jobs.POSTCODE_FILE), F.lit("postcode"), "*")
    )


FIXED_ADDRESS_EXPORT_SQL = f"""
SELECT 'report.json' AS file_name, * FROM ({SALES_REPORT_SQL})
UNION ALL
SELECT 'postcodes.csv', 'postcode', coalesce(postcode, ''), count(*)
FROM ({LIVE_POSTCODES_SQL}) GROUP BY 3
"""


def postcode_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same dimension as ``postcode_dimension_load`` without writing a table."""
    return operators.build_postcode_dimension(live_postcodes(spark, data_dir))


POSTCODE_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY postcode) AS id, postcode
FROM ({LIVE_POSTCODES_SQL}) WHERE postcode IS NOT NULL
"""


def postcode_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys from 1 to live postcodes, write the dimension, and read it back."""
    table_path = f"{new_work_dir(spark)}/postcodes"
    return jobs.load_dimension(
        spark, _write_raw_csv(spark, data_dir), table_path
    ).read()


POSTCODE_DIMENSION_LOAD_SQL = POSTCODE_DIMENSION_SQL


def postcode_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newer raw file into the dimension, preserving IDs, then write and read it back."""
    dimension_df = InputTables(spark, data_dir).postcodes
    table_path = f"{new_work_dir(spark)}/postcodes"
    return jobs.update_dimension(
        dimension_df, _write_raw_csv(spark, data_dir), table_path
    ).read()


POSTCODE_DIMENSION_REFRESH_SQL = f"""
WITH live AS (SELECT DISTINCT postcode FROM ({LIVE_POSTCODES_SQL}) WHERE postcode IS NOT NULL)
SELECT id, postcode, if(postcode IN (FROM live), 'kept', 'retired') AS change_type FROM postcodes
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM postcodes) + row_number() OVER (ORDER BY postcode),
    postcode, 'added'
FROM live ANTI JOIN postcodes USING (postcode)
"""


def _write_raw_csv(spark: SparkSession, data_dir: str) -> str:
    """Write the raw postcode lines, stored as a table in ``data_dir``, to CSV files unchanged."""
    return csv_files.write_lines(
        InputTables(spark, data_dir).postcode_lines, f"{new_work_dir(spark)}/raw"
    )
