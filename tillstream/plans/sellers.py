"""Jobs that process the marketplace seller sales feed."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import sellers
from tillstream.plans.inputs import CURRENT_WRITES_CTE
from tillstream.sources.tables import read_table
from tillstream.streaming.sellers import ResumedSellerTotals, SellerTotals

_SALES_CTE = """
sales AS (
  SELECT DISTINCT * FROM seller_sales WHERE seller IS NOT NULL AND total_price IS NOT NULL)"""


def _read_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    sales_df = read_table(spark, data_dir, "seller_sales")
    return sellers.deduplicate_sales(
        sales_df.select("sale_id", "seller", "total_price", *columns)
    )


def seller_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's total and sale count after deduplicating replayed sales."""
    return sellers.seller_totals(_read_sales(spark, data_dir))


SELLER_TOTALS_SQL = f"""
WITH {_SALES_CTE}
SELECT seller, sum(total_price) AS total_price, count(*) AS sale_count FROM sales GROUP BY seller"""


def seller_totals_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of per-seller totals and return its current values.

    Replayed sales are deduplicated no matter how late the duplicate arrives. Sales with a null
    seller or price are dropped.
    """
    return SellerTotals.over_table(spark, data_dir, output_dir)


SELLER_TOTALS_STREAM_SQL = SELLER_TOTALS_SQL


def resume_seller_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume from the stored seller totals, skipping sales that were already applied.

    Use this when a job has lost its checkpoint and must reprocess the feed. Each stored total
    records the last batch applied to it.
    """
    writes_df = read_table(spark, data_dir, "stored_totals")
    return ResumedSellerTotals.over_table(spark, data_dir, output_dir, writes=writes_df)


RESUME_SELLER_TOTALS_SQL = f"""
WITH {_SALES_CTE}, {CURRENT_WRITES_CTE},
held AS (
  SELECT total_key AS seller, amount, batch_id AS held_batch_id
  FROM current_writes WHERE store_name = 'seller_total'),
judged AS (
  SELECT *, held_batch_id IS NULL OR batch_id > held_batch_id AS applies
  FROM held FULL JOIN sales USING (seller))
SELECT seller, coalesce(amount, 0) + coalesce(sum(total_price) FILTER (applies), 0) AS total_price,
  count(*) FILTER (applies) AS applied_sales, count(*) FILTER (NOT applies) AS skipped_sales,
  greatest(held_batch_id, max(batch_id)) AS last_batch_id
FROM judged GROUP BY seller, amount, held_batch_id"""


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by total, with their individual and cumulative share of sales.

    Tied sellers get the same rank and cumulative total. The shares are null if the totals sum to
    zero.
    """
    return sellers.rank_sellers(seller_totals(spark, data_dir))


SELLER_RANKING_SQL = f"""
SELECT seller, total_price, rank() OVER w AS rank_no, sum(total_price) OVER w AS cumulative_total,
  total_price::DOUBLE / nullif(sum(total_price) OVER (), 0)::DOUBLE AS share,
  cumulative_total::DOUBLE / nullif(sum(total_price) OVER (), 0)::DOUBLE AS cumulative_share
FROM ({SELLER_TOTALS_SQL}) WINDOW w AS (ORDER BY total_price DESC)"""


def seller_daily_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's daily gross sales, refunds and running balance.

    Sales are assigned to UTC days by event time, regardless of when they arrived.
    """
    return sellers.build_daily_statements(_read_sales(spark, data_dir, "sold_at"))


SELLER_DAILY_STATEMENT_SQL = f"""
WITH {_SALES_CTE},
days AS (
  SELECT seller, strftime(make_timestamp(epoch_us(sold_at)), '%Y%m%d') AS day_key,
    count(*) AS sale_count,
    sum(greatest(total_price, 0)) AS takings, sum(greatest(-total_price, 0)) AS refunds
  FROM sales WHERE sold_at IS NOT NULL GROUP BY ALL)
SELECT *, sum(takings - refunds) OVER (PARTITION BY seller ORDER BY day_key) AS balance FROM days"""
