"""Individual sales metrics, report request responses and custom queries."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from ordermill.operators import metrics, requests
from ordermill.operators.questions import Question, answer
from ordermill.sources.shop import InputTables


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all orders."""
    return metrics.total_orders(InputTables(spark, data_dir).orders)


TOTAL_ORDERS_SQL = "SELECT count(*) AS total FROM sales_orders"


def total_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units ordered."""
    return metrics.total_units(InputTables(spark, data_dir).orders)


TOTAL_UNITS_SQL = (
    "SELECT coalesce(sum(order_quantity), 0)::BIGINT AS units FROM sales_orders"
)


def billing_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders whose billing and delivery postcodes match."""
    return metrics.billing_match_count(InputTables(spark, data_dir).orders)


BILLING_MATCH_COUNT_SQL = """
SELECT count(*) AS matching_postcodes FROM sales_orders WHERE delivery_postcode = billing_postcode
"""


def orders_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by stored product name."""
    return metrics.orders_by_product(InputTables(spark, data_dir).orders)


ORDERS_BY_PRODUCT_SQL = (
    "SELECT product_type, count(*) AS total FROM sales_orders GROUP BY 1"
)


def orders_by_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by delivery status, including null."""
    return metrics.orders_by_delivery_status(InputTables(spark, data_dir).orders)


ORDERS_BY_DELIVERY_STATUS_SQL = """
SELECT delivery_status, count(*) AS total FROM sales_orders GROUP BY 1
"""


def orders_by_dispatch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by dispatch status."""
    return metrics.orders_by_dispatch_status(InputTables(spark, data_dir).orders)


ORDERS_BY_DISPATCH_STATUS_SQL = """
SELECT dispatch_status, count(*) AS total FROM sales_orders GROUP BY 1
"""


def orders_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by customer age, youngest first."""
    return metrics.orders_by_age(InputTables(spark, data_dir).orders)


ORDERS_BY_AGE_SQL = (
    "SELECT customer_age, count(*) AS total FROM sales_orders GROUP BY 1"
)


def orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by day of month, across all months."""
    return metrics.orders_by_day(InputTables(spark, data_dir).orders)


ORDERS_BY_DAY_SQL = """
SELECT printf('%02d', day(order_date)) AS order_day, count(*) AS total FROM sales_orders GROUP BY 1
"""


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by month of year, across all years."""
    return metrics.orders_by_month(InputTables(spark, data_dir).orders)


ORDERS_BY_MONTH_SQL = """
SELECT printf('%02d', month(order_date)) AS order_month, count(*) AS total
FROM sales_orders GROUP BY 1
"""


def orders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by two-digit year."""
    return metrics.orders_by_year(InputTables(spark, data_dir).orders)


ORDERS_BY_YEAR_SQL = """
SELECT printf('%02d', year(order_date) % 100) AS order_year, count(*) AS total
FROM sales_orders GROUP BY 1
"""


def top_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five delivery postcodes by order count."""
    inputs = InputTables(spark, data_dir)
    return metrics.top_postcodes(inputs.orders, inputs.postcodes)


TOP_POSTCODES_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, id)::INT AS place, id, postcode, count(*) AS total
FROM sales_orders JOIN postcodes ON delivery_postcode = id
GROUP BY id, postcode
QUALIFY place <= 5
"""


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses to all order count requests."""
    inputs = InputTables(spark, data_dir)
    return requests.answer_total_requests(inputs.requests, inputs.orders)


ORDER_TOTALS_SQL = """
WITH asked AS (
    SELECT request_id, coalesce(replace(lower(type_arg), '_', ' '), 'all') AS product,
        coalesce(group_arg, 'false') AS grouped
    FROM report_requests WHERE route = 'total'
), selected AS (
    SELECT * FROM asked
    LEFT JOIN (SELECT product_type, count(*) AS total FROM sales_orders GROUP BY 1)
        ON product = 'all' OR product = lower(product_type)
)
SELECT request_id, 200 AS status, product_type AS entry, total
FROM selected WHERE grouped = 'true' AND total IS NOT NULL
UNION ALL
SELECT request_id, 200, 'total', coalesce(sum(total), 0)::BIGINT
FROM selected WHERE grouped = 'false' GROUP BY 1
UNION ALL
SELECT request_id, 422, NULL, NULL FROM asked WHERE grouped NOT IN ('true', 'false')
"""


def orders_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses to all requests for order counts by day of month, month or year."""
    inputs = InputTables(spark, data_dir)
    return requests.answer_period_requests(inputs.requests, inputs.orders)


ORDERS_BY_PERIOD_SQL = f"""
WITH periods (type_arg, period, total) AS (
    SELECT 'day', * FROM ({ORDERS_BY_DAY_SQL})
    UNION ALL SELECT 'month', * FROM ({ORDERS_BY_MONTH_SQL})
    UNION ALL SELECT 'year', * FROM ({ORDERS_BY_YEAR_SQL})
)
SELECT request_id, 200 AS status, period,
    row_number() OVER (PARTITION BY request_id ORDER BY period)::INT AS place, total
FROM report_requests JOIN periods USING (type_arg) WHERE route = 'sort'
UNION ALL
SELECT request_id, 422, NULL, NULL, NULL FROM report_requests
WHERE route = 'sort' AND coalesce(type_arg, '') NOT IN ('day', 'month', 'year')
"""


DEFAULT_QUERY_SPECS = {
    "sales by area and year": Question(
        ["total", "units"], group_by=["area", "order_year"]
    ),
    "young buyers of the newer model": Question(
        ["total", "avg:order_quantity", "distinct:delivery_postcode"],
        group_by=["order_month"],
        where=["customer_age:between:9,17"],
        product="model_4000",
    ),
    "most failed early dispatches": Question(
        group_by=["postcode"],
        where=[
            "delivery_status:eq:Unsuccessful",
            "dispatch_hour:le:4",
            "postcode:present",
        ],
        top=10,
    ),
}


def custom_query(
    spark: SparkSession,
    data_dir: str,
    specs: Mapping[str, Question] = DEFAULT_QUERY_SPECS,
) -> DataFrame:
    """Run named query specs and return one row per query, group and measure.

    Numeric results go in ``value``; other types, such as dates, go in ``text_value``.
    """
    inputs = InputTables(spark, data_dir)

    def to_struct(measure: StructField) -> Column:
        value_col = F.col(measure.name)
        is_numeric = isinstance(measure.dataType, NumericType)
        return F.struct(
            F.lit(measure.name).alias("measure"),
            (value_col if is_numeric else F.lit(None)).cast("double").alias("value"),
            (F.lit(None) if is_numeric else value_col)
            .cast("string")
            .alias("text_value"),
        )

    def run_and_unpivot(name: str, spec: Question) -> DataFrame:
        result_df = answer(inputs.orders, inputs.postcodes, spec)
        group_json = F.to_json(F.struct(*spec.group_by), {"ignoreNullFields": "false"})
        measures = (
            to_struct(field)
            for field in result_df.schema
            if field.name not in spec.group_by
        )
        return result_df.select(
            F.lit(name).alias("question"),
            group_json.alias("group_values"),
            F.inline(F.array(*measures)),
        )

    return reduce(DataFrame.unionByName, map(run_and_unpivot, specs, specs.values()))


CUSTOM_QUERY_SQL = """
WITH orders AS (
    SELECT *, upper(regexp_extract(postcode, '^ *([A-Za-z]+)', 1)) AS letters
    FROM sales_orders LEFT JOIN postcodes ON delivery_postcode = id
), answers (question, group_values, measures, amounts) AS (
    SELECT 'sales by area and year',
        json_object(
            'area', coalesce(nullif(letters, ''), 'unknown'), 'order_year', year(order_date)),
        ['total', 'units'], [count(*), coalesce(sum(order_quantity), 0)]::DOUBLE[]
    FROM orders GROUP BY 2
    UNION ALL
    SELECT 'young buyers of the newer model',
        json_object('order_month', strftime(order_date, '%Y-%m')),
        ['total', 'avg_order_quantity', 'distinct_delivery_postcode'],
        [count(*), avg(order_quantity), count(DISTINCT delivery_postcode)]
    FROM orders WHERE lower(product_type) = 'model 4000' AND customer_age BETWEEN 9 AND 17
    GROUP BY 2
    UNION ALL (
        SELECT 'most failed early dispatches', json_object('postcode', postcode), ['total'],
            [count(*)]
        FROM orders
        WHERE delivery_status = 'Unsuccessful' AND hour(dispatch_date) <= 4 AND postcode IS NOT NULL
        GROUP BY postcode ORDER BY count(*) DESC, postcode LIMIT 10
    )
)
SELECT question, group_values::VARCHAR AS group_values, unnest(measures) AS measure,
    unnest(amounts) AS value, NULL::VARCHAR AS text_value
FROM answers
"""
