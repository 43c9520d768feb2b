"""Aggregate sales by marketplace seller. The feed replays batches, so it may contain duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.distributed.joins import lookup_join
from tillstream.distributed.running import add_running_aggregates
from tillstream.functions.clock import DAY_MS, day_key, floor_to_interval
from tillstream.functions.money import TOTAL_TYPE, total, sum_if
from tillstream.sources.scratch import materialize

SELLER_TOTAL = "seller_total"


def deduplicate_sales(feed: DataFrame) -> DataFrame:
    """Deduplicate sales and drop those with a null seller or price.

    Duplicates are identical in every column, and are removed map-side before the shuffle too.
    """
    return feed.filter(F.isnotnull("seller") & F.isnotnull("total_price")).distinct()


def seller_totals(
    sales: DataFrame, seller_col: str = "seller", amount_col: str = "total_price"
) -> DataFrame:
    """Compute the exact sum of ``amount_col`` and the ``sale_count`` for each seller."""
    return sales.groupBy(seller_col).agg(
        total(amount_col).alias(amount_col), F.count("*").alias("sale_count")
    )


def compute_incremental_totals(sales: DataFrame, stored_totals: DataFrame) -> DataFrame:
    """Sum each seller's sales from batches after their ``last_batch_id`` in ``stored_totals``."""
    return (
        lookup_join(
            sales,
            stored_totals.selectExpr("seller", "last_batch_id AS held"),
            ["seller"],
            "left",
        )
        .withColumn("applies", F.expr("held IS NULL OR batch_id > held"))
        .groupBy("seller")
        .agg(
            sum_if("applies", "total_price").alias("total_price"),
            F.expr("count_if(applies) AS applied_sales"),
            F.expr("count_if(NOT applies) AS skipped_sales"),
            F.expr("max(batch_id) FILTER (WHERE applies) AS last_batch_id"),
        )
    )


def rank_sellers(totals: DataFrame) -> DataFrame:
    """Rank sellers by descending total, with their individual and cumulative share of all sales.

    Ties are aggregated into one row before ranking. Sellers are never sorted in a single task.
    """
    totals = materialize(totals)
    tie_groups = totals.groupBy("total_price").agg(
        F.count("*").alias("sellers"), total("total_price").alias("tied_total")
    )
    ranks = add_running_aggregates(
        tie_groups,
        group=[],
        order=[F.desc("total_price")],
        combine=F.sum,
        columns={"sellers_so_far": "sellers", "cumulative_total": "tied_total"},
    )
    grand_total = totals.agg(F.sum("total_price").cast("double")).scalar()

    def compute_share(amount_col: str) -> Column:
        return F.try_divide(F.col(amount_col).cast("double"), grand_total)

    return lookup_join(totals, ranks, ["total_price"]).select(
        "seller",
        "total_price",
        (F.col("sellers_so_far") - F.col("sellers") + 1).alias("rank_no"),
        F.col("cumulative_total").cast(TOTAL_TYPE),
        compute_share("total_price").alias("share"),
        compute_share("cumulative_total").alias("cumulative_share"),
    )


def build_daily_statements(sales: DataFrame) -> DataFrame:
    """Compute gross sales, refunds and running balance per seller and UTC day, skipping undated sales."""
    daily_totals = (
        sales.filter(F.isnotnull("sold_at"))
        .groupBy(
            "seller", floor_to_interval("unix_millis(sold_at)", DAY_MS).alias("day_ms")
        )
        .agg(
            F.count("*").alias("sale_count"),
            sum_if("total_price > 0", "total_price").alias("takings"),
            sum_if("total_price < 0", "-total_price").alias("refunds"),
        )
    )
    # Pre-aggregation limits the window to one row per day, even for high-volume sellers.
    seller_window = Window.partitionBy("seller").orderBy("day_ms")
    balance = F.sum(F.col("takings") - F.col("refunds")).over(seller_window)
    return daily_totals.select(
        "seller",
        day_key("day_ms").alias("day_key"),
        "sale_count",
        "takings",
        "refunds",
        balance.cast(TOTAL_TYPE).alias("balance"),
    )
