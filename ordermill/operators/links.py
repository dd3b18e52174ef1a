"""Connected components of the graph linking billing and delivery postcodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.components import connected_components
from ordermill.operators.skew import lookup


def linked_postcode_groups(orders: DataFrame) -> DataFrame:
    """Return each postcode id that shares an order with another, with its group's min id and size."""
    edges = orders.select(
        F.col("billing_postcode").alias("node"),
        F.col("delivery_postcode").alias("other"),
    )
    components = connected_components(edges.distinct())
    groups = components.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(components, groups, "root", "inner").select(
        F.col("node").alias("postcode_id"), "group_id", "group_size"
    )
