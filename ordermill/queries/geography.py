"""Geographic analysis of orders by delivery and billing postcode."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import geography, links
from ordermill.sources.shop import InputTables


def top_postcodes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top five delivery postcodes by order count, with prior-month rank."""
    inputs = InputTables(spark, data_dir)
    return geography.top_postcodes_by_month(inputs.orders, inputs.postcodes)


TOP_POSTCODES_BY_MONTH_SQL = """
WITH ranked AS (
    SELECT date_trunc('month', order_date) AS month, id, postcode, count(*) AS total,
        row_number() OVER (PARTITION BY month ORDER BY total DESC, id)::INT AS place
    FROM sales_orders JOIN postcodes ON delivery_postcode = id GROUP BY 1, 2, 3
)
SELECT strftime(m.month, '%Y-%m') AS order_month, m.place, m.id, m.postcode, m.total,
    p.place AS previous_place
FROM ranked m LEFT JOIN ranked p ON p.id = m.id AND p.month = m.month - INTERVAL 1 MONTH
WHERE m.place <= 5
"""


def postcode_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders and the number of postcodes with orders by sector, district and area."""
    inputs = InputTables(spark, data_dir)
    return geography.area_rollup(inputs.orders, inputs.postcodes)


POSTCODE_AREA_ROLLUP_SQL = """
WITH tidied AS (
    SELECT id, replace(postcode, ' ', '') AS compact,
        if(regexp_full_match(compact, '[A-Za-z]+[0-9]{2,}[A-Za-z]{2}'), upper(compact), NULL) AS t
    FROM postcodes
), zones AS (
    SELECT id, unnest(['area', 'district', 'sector']) AS tier,
        unnest([regexp_extract(t, '[A-Z]+'), t[:-4], t[:-4] || ' ' || t[-3]]) AS zone
    FROM tidied
)
SELECT tier, coalesce(zone, 'unknown') AS zone_name, count(DISTINCT id) AS postcode_count,
    count(DISTINCT delivery_postcode) AS ordering_postcodes, count(delivery_postcode) AS total,
    coalesce(sum(order_quantity), 0)::BIGINT AS units
FROM zones LEFT JOIN sales_orders ON delivery_postcode = id
GROUP BY ALL
"""


def billing_delivery_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by billing area and delivery area."""
    inputs = InputTables(spark, data_dir)
    return geography.billing_delivery_flows(inputs.orders, inputs.postcodes)


BILLING_DELIVERY_FLOWS_SQL = """
WITH areas AS (
    SELECT id, nullif(upper(regexp_extract(postcode, '^ *([A-Za-z]+)', 1)), '') AS area
    FROM postcodes
)
SELECT coalesce(b.area, 'unknown') AS billing_area, coalesce(d.area, 'unknown') AS delivery_area,
    count(*) AS total, coalesce(sum(order_quantity), 0)::BIGINT AS units,
    count(*) FILTER (billing_postcode = delivery_postcode) AS same_postcode,
    total / sum(total) OVER (PARTITION BY delivery_area) AS share_of_delivery_area
FROM sales_orders
LEFT JOIN areas b ON billing_postcode = b.id
LEFT JOIN areas d ON delivery_postcode = d.id
GROUP BY 1, 2
"""


def postcode_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention of delivery postcodes, with cohorts by first order month."""
    return geography.cohort_retention(InputTables(spark, data_dir).orders)


POSTCODE_COHORT_RETENTION_SQL = """
WITH members AS (
    SELECT delivery_postcode, date_trunc('month', min(order_date)) AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM sales_orders WHERE delivery_postcode IS NOT NULL GROUP BY 1
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT delivery_postcode) AS active, active / cohort_size AS retention
FROM members JOIN sales_orders USING (delivery_postcode)
GROUP BY 1, 2, 3
"""


def postcode_sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all delivery postcodes by order count and compute their cumulative share of orders."""
    inputs = InputTables(spark, data_dir)
    return geography.sales_concentration(inputs.orders, inputs.postcodes)


POSTCODE_SALES_CONCENTRATION_SQL = """
SELECT *, row_number() OVER by_rank AS place, (sum(total) OVER by_rank)::BIGINT AS running_total,
    running_total / sum(total) OVER () AS running_share
FROM (
    SELECT id, count(*) AS total FROM sales_orders JOIN postcodes ON delivery_postcode = id
    GROUP BY id
)
WINDOW by_rank AS (ORDER BY total DESC, id)
"""


def linked_postcode_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph linking billing and delivery postcodes."""
    return links.linked_postcode_groups(InputTables(spark, data_dir).orders)


LINKED_POSTCODE_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([billing_postcode, delivery_postcode]) AS a,
        unnest([delivery_postcode, billing_postcode]) AS b
    FROM sales_orders WHERE billing_postcode <> delivery_postcode
), reached (origin, postcode_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = postcode_id WHERE b > origin
)
SELECT postcode_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reached GROUP BY 1
"""
