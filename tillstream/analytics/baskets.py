"""Market basket analysis. A basket is the set of products one consumer orders on one UTC day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.analytics.products import filter_purchases
from tillstream.distributed.graph import connected_components
from tillstream.distributed.joins import lookup_join
from tillstream.distributed.pairs import find_frequent_pairs
from tillstream.functions.clock import DAY_MS
from tillstream.sources.scratch import materialize


def find_co_purchased_pairs(orders: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    items = _get_basket_items(orders)
    total_baskets = items.select("basket.*").distinct().agg(F.count("*")).scalar()
    expected_count = (
        F.col("baskets_a").cast("double") * F.col("baskets_b") / total_baskets
    )
    return _get_pairs_with_support(items).select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        "baskets",
        "baskets_a",
        "baskets_b",
        (F.col("baskets") / expected_count).alias("lift"),
    )


def find_affinity_groups(orders: DataFrame, inverse_min_jaccard: int = 20) -> DataFrame:
    """Group products into connected components of the co-purchase graph.

    Two products share an edge if they co-occur in at least two baskets with a Jaccard similarity
    of at least ``1 / inverse_min_jaccard``. Each group is named after its first product.
    """
    items = _get_basket_items(orders)
    union_count = F.col("baskets_a") + F.col("baskets_b") - F.col("baskets")
    edges = materialize(
        _get_pairs_with_support(items)
        .filter(F.col("baskets") * inverse_min_jaccard >= union_count)
        .select("a", "b")
    )

    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("links"))
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(
        F.count("*").alias("group_size")
    )
    connected_nodes = lookup_join(components, component_sizes, ["component"]).join(
        degrees, "node"
    )
    products = items.select(F.col("item").alias("node")).distinct()
    return products.join(connected_nodes, "node", "left").select(
        F.col("node").alias("product_name"),
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("component", "node").alias("group_name"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _get_basket_items(orders: DataFrame) -> DataFrame:
    day = F.floor(F.col("ts_ms") / DAY_MS).alias("day")
    items = filter_purchases(orders).select("consumer", day, "product_name").distinct()
    basket_key = F.struct(F.col("consumer").alias("owner"), "day").alias("basket")
    return materialize(items.select(basket_key, F.col("product_name").alias("item")))


def _get_pairs_with_support(items: DataFrame) -> DataFrame:
    """Return frequent pairs with each product's support count (baskets containing it)."""
    support_counts = items.groupBy("item").count()
    pairs = find_frequent_pairs(items)
    for side in ("a", "b"):
        pairs = lookup_join(pairs, support_counts.toDF(side, f"baskets_{side}"), [side])
    return pairs
