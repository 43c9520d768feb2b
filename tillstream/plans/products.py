"""Jobs for product reporting, market basket analysis and recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import baskets, products
from tillstream.models.recommend import recommend
from tillstream.plans.inputs import (
    HISTORY_ORDERS_CTE,
    MODEL_CUTOFF,
    TOPIC_ORDERS_CTE,
    read_history_orders,
    read_topic_orders,
)
from tillstream.sources.tables import read_table

_PAIRS_CTE = f"""{HISTORY_ORDERS_CTE},
items AS (
  SELECT *, count(*) OVER (PARTITION BY product_name) AS holding
  FROM (SELECT DISTINCT consumer, day_no, product_name FROM history_orders
        WHERE consumer NOT IN ('', 'guest') AND product_name IS NOT NULL)),
pairs AS (
  SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS baskets,
    a.holding AS baskets_a, b.holding AS baskets_b
  FROM items a JOIN items b USING (consumer, day_no) WHERE a.product_name < b.product_name
  GROUP BY ALL HAVING count(*) >= 2)"""


def catalog_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charged prices with catalog prices, including unlisted and unsold products."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return products.audit_prices(read_topic_orders(spark, data_dir), catalog)


CATALOG_PRICE_AUDIT_SQL = f"""
WITH {TOPIC_ORDERS_CTE}
SELECT product_name, c.price AS list_price, count(o.price) AS orders,
  coalesce(sum(o.price), 0) AS sales,
  if(c.price IS NULL, NULL, count(*) FILTER (o.price < c.price)) AS below_list,
  if(c.price IS NULL, NULL, count(*) FILTER (o.price > c.price)) AS above_list,
  if(c.price IS NULL, NULL, coalesce(sum(o.price::DECIMAL(28, 2) - c.price), 0)) AS difference
FROM product_catalog c FULL JOIN topic_orders o USING (product_name)
GROUP BY product_name, c.price"""


def product_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per product, with 1-day and 7-day lags and a rolling 7-day total."""
    return products.compute_sales_trend(read_history_orders(spark, data_dir))


PRODUCT_SALES_TREND_SQL = f"""
WITH {HISTORY_ORDERS_CTE},
days AS (
  SELECT product_name, day_key, day_no, sum(price) AS sales, count(*) AS orders
  FROM history_orders GROUP BY ALL)
SELECT d.product_name, d.day_key, d.sales, d.orders,
  coalesce(sum(e.sales) FILTER (e.day_no = d.day_no - 1), 0) AS day_before_sales,
  coalesce(sum(e.sales) FILTER (e.day_no = d.day_no - 7), 0) AS week_before_sales,
  sum(e.sales) FILTER (e.day_no > d.day_no - 7) AS sales_7d
FROM days d
JOIN days e ON e.product_name = d.product_name AND e.day_no BETWEEN d.day_no - 7 AND d.day_no
GROUP BY 1, 2, 3, 4"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought by the same consumer on the same day, and compute their lift."""
    return baskets.find_co_purchased_pairs(read_history_orders(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_PAIRS_CTE}
SELECT *,
  baskets * (SELECT count(DISTINCT (consumer, day_no)) FROM items) / (baskets_a * baskets_b) AS lift
FROM pairs"""


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph."""
    return baskets.find_affinity_groups(read_history_orders(spark, data_dir))


PRODUCT_AFFINITY_GROUPS_SQL = f"""
WITH RECURSIVE {_PAIRS_CTE},
edges AS MATERIALIZED (
  SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
  FROM pairs WHERE 20 * baskets >= baskets_a + baskets_b - baskets),
reached AS (
  SELECT product_name, product_name AS other FROM items
  UNION SELECT product_name, there FROM reached JOIN edges ON here = other)
SELECT product_name, (SELECT count(*) FROM edges WHERE here = product_name) AS links,
  min(other) AS group_name, count(*) AS group_size
FROM reached GROUP BY product_name"""


def product_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over transitions between each consumer's consecutive purchases.

    A product scores highly when it is bought after products that are themselves often bought after
    others.
    """
    return products.compute_product_page_rank(read_history_orders(spark, data_dir))


def recommend_products(
    spark: SparkSession, data_dir: str, as_of: datetime = MODEL_CUTOFF
) -> DataFrame:
    """Recommend ten products per consumer, excluding those they had bought by ``as_of``."""
    return recommend(read_history_orders(spark, data_dir), as_of)
