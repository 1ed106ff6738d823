"""Daily facts per product, and the product table beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_product_facts(curated: DataFrame) -> DataFrame:
    """Events, views, carts, purchases and revenue per date and product; events without a product form a group of their own."""

    def count_of(event_type: str) -> F.Column:
        return F.count_if(F.col("event_type") == event_type)

    revenue = F.sum(F.when(F.col("event_type") == "purchase", F.col("price")))
    return curated.groupBy("event_date", "product_id").agg(
        F.count(F.lit(1)).alias("events"),
        count_of("view").alias("views"),
        count_of("cart").alias("carts"),
        count_of("purchase").alias("purchases"),
        F.coalesce(revenue, F.lit(0.0)).alias("revenue"),
    )


def product_dimension(curated: DataFrame) -> DataFrame:
    """Category and brand of each product as its latest event has them, nulls included (ties: the later line)."""
    latest = F.max_by(F.struct("category_code", "brand"), F.struct("event_ts", "line_no"))
    products = curated.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(latest.alias("_latest"))
    return products.select("product_id", "_latest.*")
