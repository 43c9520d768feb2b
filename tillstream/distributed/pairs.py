"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

Generating pairs is quadratic in basket size, which is only acceptable for small baskets. Three
techniques handle large baskets without dropping data:

* Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). A pair that occurs in two baskets
  occurs in one that is not the largest basket of either item. Each item's largest basket is
  therefore deferred, and only probed for candidate pairs found elsewhere. A single huge basket is
  never expanded into pairs.
* Bitmap merging. When an owner buys similar items every day, up to 64 baskets are merged into one,
  with a bitmap of days per item. Each pair is then generated once and its shared bits are counted.
* Tiling. The remaining items are hash-partitioned into tiles, and each pair of tiles gets its own
  join key, so no task has to process an entire basket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.distributed.joins import lookup_join
from tillstream.sources.scratch import materialize

TILE_ITEMS = 128

# Days per bitmap, limited by the number of bits in a bigint.
_STACK_DAYS = 64


def find_frequent_pairs(items: DataFrame, tile_size: int = TILE_ITEMS) -> DataFrame:
    """Return the item pairs ``a < b`` that occur in two or more ``baskets``.

    ``items`` must contain distinct ``(basket, item)`` rows, where a basket is a struct of ``owner``
    and ``day`` number. It is read several times and should be materialized.
    """
    single_tile_cols = {"days": F.lit(1).cast("bigint"), "tiles": F.lit(1)}
    basket_sizes = items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(F.col("size") > tile_size))
    if large_baskets.isEmpty():
        return _count_pairs(items.withColumns(single_tile_cols)).filter(
            F.col("baskets") >= 2
        )

    small_basket_items = items.join(large_baskets, "basket", "left_anti").withColumns(
        single_tile_cols
    )
    large_basket_items = materialize(items.join(large_baskets, "basket"))
    largest_by_item = materialize(
        large_basket_items.groupBy("item").agg(
            F.max(F.struct("size", "basket")).alias("widest")
        )
    )
    prefix_items = large_basket_items.join(largest_by_item, "item").filter(
        F.col("basket") != F.col("widest.basket")
    )
    merged_items = materialize(_stack(prefix_items))
    tile_counts = merged_items.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    pairs = _count_pairs(
        small_basket_items.unionByName(
            lookup_join(merged_items, tile_counts, ["basket"])
        )
    )
    return _add_deferred_basket_counts(
        pairs, largest_by_item, large_basket_items
    ).filter(F.col("baskets") >= 2)


def _stack(items: DataFrame) -> DataFrame:
    """Merge an owner's baskets when that yields fewer pairs, tracking each in a ``days`` bitmap."""
    merge_key = F.struct("basket.owner", F.floor(F.col("basket.day") / _STACK_DAYS))
    keyed_items = items.withColumn("stack", merge_key)
    # Approximate counts are enough: they only pick the strategy, and both give exact results.
    merged_cost = F.approx_count_distinct("item") ** 2
    unmerged_cost = F.count("*") ** 2 / F.approx_count_distinct("basket.day")
    groups_to_merge = (
        keyed_items.groupBy("stack")
        .agg(
            F.min("basket").alias("merged"), (merged_cost < unmerged_cost).alias("pays")
        )
        .filter("pays")
    )
    return (
        lookup_join(keyed_items, groups_to_merge, ["stack"], "left")
        .groupBy(F.coalesce("merged", "basket").alias("basket"), "item")
        .agg(
            F.expr(
                f"bit_or(shiftleft(1L, int(pmod(basket.day, {_STACK_DAYS})))) AS days"
            )
        )
    )


def _count_pairs(items: DataFrame) -> DataFrame:
    """Count item pairs within baskets, using a self-join on basket and tile pair."""
    tile, other_tile = F.col("tile"), F.col("other")
    tiled_items = (
        items.withColumn("tile", F.pmod(F.xxhash64("item"), "tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "basket",
            F.least(tile, other_tile),
            F.greatest(tile, other_tile),
            "item",
            "tile",
            "days",
        )
    )
    join_keys = ["basket", "low", "high"]
    matches_tile_pair = (F.col("tile_a") != F.col("tile_b")) | (
        F.col("low") == F.col("high")
    )
    shared_days = F.expr("bit_count(days_a & days_b)")
    return (
        tiled_items.toDF(*join_keys, "a", "tile_a", "days_a")
        .join(
            tiled_items.toDF(*join_keys, "b", "tile_b", "days_b").hint("merge"),
            join_keys,
        )
        .filter((F.col("a") < F.col("b")) & matches_tile_pair & (shared_days > 0))
        .groupBy("a", "b")
        .agg(F.sum(shared_days).alias("baskets"))
    )


def _add_deferred_basket_counts(
    pairs: DataFrame, largest_by_item: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add the co-occurrence that prefix filtering may have skipped for each pair.

    Only the smaller of the two items' largest baskets can contain both, so one probe is enough.
    """
    for side in ("a", "b"):
        pairs = pairs.join(largest_by_item.toDF(side, f"widest_{side}"), side, "left")
    probe_key = F.expr(
        """CASE WHEN widest_a <= widest_b THEN struct(widest_a.basket AS basket, b AS item)
                WHEN widest_a > widest_b THEN struct(widest_b.basket AS basket, a AS item) END"""
    )
    keyed_pairs = pairs.withColumn("probe", probe_key)
    memberships = large_basket_items.select(
        F.struct("basket", "item").alias("probe"), F.lit(1).alias("extra")
    )
    return keyed_pairs.join(memberships, "probe", "left").select(
        "a", "b", (F.col("baskets") + F.coalesce("extra", F.lit(0))).alias("baskets")
    )
