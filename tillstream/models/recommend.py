"""Item-to-item product recommendations based on consecutive purchases.

A product's score for a consumer is its popularity (share of all purchases) plus its transition
weight from each product the consumer has bought. This is a sum over a few lists, so
:func:`tillstream.distributed.top_sums.get_top_items_by_sum` finds the exact top-k, taking every
transition into account.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.analytics.products import count_product_transitions, filter_purchases
from tillstream.distributed.joins import lookup_join
from tillstream.distributed.top_sums import COMMON, get_top_items_by_sum
from tillstream.functions.clock import to_epoch_ms
from tillstream.sources.scratch import materialize

# Shares are stored as fixed-point integers so that sums do not depend on row order.
FIXED_POINT_SCALE = 1 << 40

# Smoothing added to each product's total, so a few chance transitions do not get a high weight.
_PRIOR_TRANSITIONS = 10


def recommend(orders: DataFrame, cutoff: datetime, places: int = 10) -> DataFrame:
    """Return the top ``places`` products that each consumer had not bought before ``cutoff``."""
    training = filter_purchases(orders).filter(F.col("ts_ms") < to_epoch_ms(cutoff))
    purchases = materialize(training.select("consumer", "product_name").distinct())
    # Assign item IDs in name order, so that ties are broken by product name.
    sorted_products = _compute_popularity(purchases).orderBy("product_name")
    products = materialize(
        sorted_products.withColumn("item", F.monotonically_increasing_id())
    )
    item_ids = products.select("product_name", "item")

    def encode_products(
        df: DataFrame, name_col: str = "product_name", id_col: str = "item"
    ) -> DataFrame:
        return lookup_join(
            df, item_ids.toDF(name_col, id_col), [name_col], "left"
        ).drop(name_col)

    related = encode_products(find_related_products(training)).withColumnRenamed(
        "source", "source_name"
    )
    popularity = products.select(F.lit(COMMON).alias("source"), "item", "weight")
    item_weights = encode_products(related, "source_name", "source").unionByName(
        popularity
    )
    consumer_items = encode_products(purchases).withColumnRenamed("consumer", "owner")
    top_items = get_top_items_by_sum(
        materialize(consumer_items), materialize(item_weights), places
    )
    score = (F.col("weight") / FIXED_POINT_SCALE).alias("score")
    return lookup_join(top_items, item_ids, ["item"], "left").select(
        F.col("owner").alias("consumer"), "rank_no", "product_name", score
    )


def find_related_products(orders: DataFrame) -> DataFrame:
    """Return each pair's ``weight``: its smoothed share of ``source``'s undirected transitions."""
    symmetric_pairs = F.array(
        F.struct("source", F.col("target").alias("product_name")),
        F.struct(
            F.col("target").alias("source"), F.col("source").alias("product_name")
        ),
    )
    transitions = (
        count_product_transitions(orders)
        .select(F.inline(symmetric_pairs), "weight")
        .groupBy("source", "product_name")
        .agg(F.sum("weight").alias("moves"))
    )
    totals = transitions.groupBy("source").agg(F.sum("moves").alias("all_moves"))
    weight = _to_fixed_point(F.col("moves") / (F.col("all_moves") + _PRIOR_TRANSITIONS))
    return lookup_join(transitions, totals, ["source"]).select(
        "source", "product_name", weight
    )


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    share = F.col("count") / purchases.agg(F.count("*")).scalar()
    return (
        purchases.groupBy("product_name")
        .count()
        .select("product_name", _to_fixed_point(share))
    )


def _to_fixed_point(share: Column) -> Column:
    return F.ceil(share * FIXED_POINT_SCALE).alias("weight")
