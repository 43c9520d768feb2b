"""Product analytics: catalog price audits, daily sales trends and purchase transitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.analytics.consumers import filter_known_consumers
from tillstream.distributed.graph import page_rank
from tillstream.distributed.running import add_running_aggregates
from tillstream.functions.clock import DAY_MS, day_key, floor_to_interval
from tillstream.functions.money import (
    TOTAL_TYPE,
    coalesce_to_zero,
    sales_and_orders_aggs,
)
from tillstream.sources.scratch import materialize


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Return orders with a known consumer and a non-null product name."""
    return filter_known_consumers(orders).filter(F.isnotnull("product_name"))


def audit_prices(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare charged prices with list prices for every product in the catalog or the orders.

    The comparison columns are null for unlisted products and zero for products with no orders.
    """
    list_price = F.col("list_price")
    catalog_prices = catalog.select("product_name", F.col("price").alias("list_price"))
    order_prices = orders.select("product_name", "price").join(
        catalog_prices, "product_name", "left"
    )
    product_stats = (
        order_prices.unionByName(catalog_prices, allowMissingColumns=True)
        .groupBy("product_name", "list_price")
        .agg(
            F.count("price").alias("orders"),
            coalesce_to_zero(F.sum("price")).alias("sales"),
            F.count_if(F.col("price") < list_price).alias("below_list"),
            F.count_if(F.col("price") > list_price).alias("above_list"),
        )
    )
    return product_stats.withColumns(
        {
            "below_list": F.when(list_price.isNotNull(), F.col("below_list")),
            "above_list": F.when(list_price.isNotNull(), F.col("above_list")),
            "difference": (F.col("sales") - F.col("orders") * list_price).cast(
                TOTAL_TYPE
            ),
        }
    )


def compute_sales_trend(orders: DataFrame) -> DataFrame:
    """Compute daily sales per product, with 1-day and 7-day lags and a rolling 7-day total."""
    daily_totals = (
        orders.filter(F.isnotnull("product_name"))
        .groupBy("product_name", floor_to_interval("ts_ms", DAY_MS).alias("day_ms"))
        .agg(*sales_and_orders_aggs())
    )

    def sum_sales_between(start_offset_days: int, end_offset_days: int) -> Column:
        product_window = Window.partitionBy("product_name").orderBy("day_ms")
        return coalesce_to_zero(
            F.sum("sales").over(
                product_window.rangeBetween(
                    start_offset_days * DAY_MS, end_offset_days * DAY_MS
                )
            )
        )

    return daily_totals.select(
        "product_name",
        day_key("day_ms").alias("day_key"),
        "sales",
        "orders",
        sum_sales_between(-1, -1).alias("day_before_sales"),
        sum_sales_between(-7, -7).alias("week_before_sales"),
        sum_sales_between(-6, 0).alias("sales_7d"),
    )


def count_product_transitions(orders: DataFrame) -> DataFrame:
    """Count consecutive purchases by a consumer from ``source`` to a different ``target`` product.

    The count is returned as ``weight``. Timestamp ties are broken by product name.
    """
    purchases = (
        filter_purchases(orders).select("consumer", "ts_ms", "product_name").distinct()
    )
    with_previous = add_running_aggregates(
        purchases.withColumn("step", F.struct("ts_ms", "product_name")).select(
            "consumer", "step"
        ),
        group=["consumer"],
        order=["step.ts_ms", "step.product_name"],
        combine=F.max,
        columns={"previous": "step"},
        include_current=False,
    )
    return (
        with_previous.select(
            F.col("previous.product_name").alias("source"),
            F.col("step.product_name").alias("target"),
        )
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def compute_product_page_rank(orders: DataFrame) -> DataFrame:
    """Compute each purchased product's PageRank ``score`` in the purchase transition graph."""
    transitions = materialize(count_product_transitions(orders))
    endpoint_weights = transitions.selectExpr(
        "target AS node", "weight AS moves_in"
    ).unionByName(
        transitions.selectExpr("source AS node", "weight AS moves_out"),
        allowMissingColumns=True,
    )
    products = materialize(
        filter_purchases(orders)
        .select(F.col("product_name").alias("node"))
        .unionByName(endpoint_weights, allowMissingColumns=True)
        .fillna(0)
        .groupBy("node")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    ranked = products.join(page_rank(products.select("node"), transitions), "node")
    return ranked.withColumnRenamed("node", "product_name")
