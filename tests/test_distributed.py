"""Test the skew-safe distributed primitives against brute-force implementations."""

import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import to_sorted_rows
from tests.samples import make_dataframe
from tillstream.distributed.as_of import compute_sums_as_of
from tillstream.distributed.graph import connected_components, page_rank
from tillstream.distributed.joins import lookup_join
from tillstream.distributed.pairs import find_frequent_pairs
from tillstream.distributed.ranking import limit_per_group
from tillstream.distributed.running import add_running_aggregates
from tillstream.distributed.top_sums import COMMON, get_top_items_by_sum
from tillstream.operators.sellers import compute_incremental_totals


@pytest.mark.parametrize("include_current", [True, False])
def test_running_sums_across_blocks(spark, include_current):
    rng = random.Random(2)
    rows, expected = [], []
    for group in (None, "a", "b"):
        positions = sorted(rng.sample(range(-3000, 3000), 400))
        values = [rng.randint(-9, 9) for _ in positions]
        sums = list(accumulate(values))
        rows += [(group, *pair) for pair in zip(positions, values)]
        expected += sums if include_current else [None, *sums[:-1]]
    rng.shuffle(rows)
    # Disable coalescing so that groups also span multiple sort partitions.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_dataframe(session, rows, "name string, position int, value bigint")
    columns = {"sum": "value"}
    result = add_running_aggregates(
        df, ["name"], ["position"], F.sum, columns, include_current, block_rows=7
    )
    assert [row[-1] for row in to_sorted_rows(result)] == expected


@pytest.mark.parametrize(("group", "include_current"), [(["name"], True), ([], False)])
def test_running_counts_across_sort_partitions(unbroadcast, group, include_current):
    df = unbroadcast.range(3000).selectExpr(
        "if(id % 10 < 2, id % 10, NULL) AS name", "id"
    )
    result = add_running_aggregates(
        df, group, [F.desc("id")], F.count, {"so_far": "*"}, include_current
    )
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("id")))
    assert to_sorted_rows(result) == to_sorted_rows(
        df.select("*", row_number if include_current else row_number - 1)
    )


@pytest.mark.parametrize("n", [3, 1200])
def test_limit_per_group_below_and_above_pushdown_threshold(spark, n):
    df = spark.range(3000).selectExpr("id >= 2 AS hot", "id")
    assert to_sorted_rows(limit_per_group(df, ["hot"], [F.desc("id")], n, "rank")) == [
        (False, 0, 2),
        (False, 1, 1),
        *((True, 3000 - rank, rank) for rank in range(n, 0, -1)),
    ]


@pytest.fixture
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled and a 10 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def test_lookup_join_splits_skewed_key_when_too_large_to_broadcast(unbroadcast):
    facts = unbroadcast.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup = unbroadcast.range(90_000).groupBy(F.col("id").alias("key")).count()
    joined = lookup_join(facts, lookup, ["key"], "left").agg(
        F.sum("count"), F.max("id")
    )
    assert joined.collect()[0][0] == 90_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_skew_join_applies_despite_downstream_aggregation_by_seller(unbroadcast):
    sales = unbroadcast.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS seller", "id AS batch_id", "1 AS total_price"
    )
    stored_state = unbroadcast.range(90_000).selectExpr(
        "id * 2 AS seller", "5 AS last_batch_id"
    )
    skipped = compute_incremental_totals(sales, stored_state).agg(
        F.sum("skipped_sales")
    )
    assert skipped.collect()[0][0] == 4
    assert "skew=true" in skipped._jdf.queryExecution().executedPlan().toString()


def to_basket_items(items):
    return items.select(F.struct("owner", "day").alias("basket"), "item")


@pytest.mark.parametrize("tile_items", [4, 1000])
def test_frequent_pairs_are_exact_for_small_and_large_baskets(spark, tile_items):
    rng = random.Random(5)
    sizes = [1, 2, 2, 3, 3, 4, 4, 4] * 4 + [5, 9, 9, 20, 20, 35]
    baskets = {
        (f"o{n % 5}", n): rng.sample(range(60), size) for n, size in enumerate(sizes)
    }
    # One owner buys from the same few items for months, in both small and large baskets.
    for day in range(-2, 130):
        baskets["daily", day] = rng.sample(range(52, 66), rng.randint(3, 12))
    counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    rows = [(*basket, item) for basket, items in baskets.items() for item in items]
    items = to_basket_items(
        make_dataframe(spark, rows, "owner string, day int, item int")
    )
    pairs = find_frequent_pairs(items, tile_items)
    assert to_sorted_rows(pairs) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= 2
    )


def test_single_huge_basket_is_not_exploded_into_pairs(spark):
    # Exploding this basket would produce five billion pairs.
    huge_basket = spark.range(100_000).selectExpr(
        "0 AS owner", "0 AS day", "int(id) AS item"
    )
    small_basket = make_dataframe(
        spark, [(0, 1, 5), (0, 1, 6), (0, 1, -1)], "owner int, day int, item int"
    )
    assert to_sorted_rows(
        find_frequent_pairs(to_basket_items(huge_basket.unionByName(small_basket)))
    ) == [(5, 6, 2)]


def test_connected_components_of_long_chain_star_and_clique(spark):
    nodes = random.Random(4).sample(range(1000), 300)
    chain = nodes[:200]
    star = nodes[200:294]
    clique = nodes[294:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges += combinations(clique, 2)
    components = connected_components(make_dataframe(spark, edges, "a int, b int"))
    expected = [
        (node, min(component))
        for component in (chain, star, clique)
        for node in component
    ]
    assert to_sorted_rows(components) == sorted(expected)


def exact_page_rank(nodes, edges):
    """Solve PageRank as a linear system. ``edges`` maps ``(source, target)`` to a weight."""
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edges.items():
        weights[index[source], index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = (weights / weights.sum(axis=1, keepdims=True)).T
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transition, teleport))
    )


@pytest.mark.parametrize(
    "edges",
    [{}, {(0, 1): 1, (1, 0): 1, (2, 0): 5, (2, 3): 1, (4, 2): 1, (5, 6): 2}],
    ids=["no edges", "closed cycle and dead ends"],
)
def test_page_rank_is_within_tolerance(spark, edges):
    nodes = make_dataframe(spark, [(node,) for node in range(8)], "node int")
    rows = [(*edge, weight) for edge, weight in edges.items()]
    scores = page_rank(
        nodes, make_dataframe(spark, rows, "source int, target int, weight bigint")
    )
    assert dict(to_sorted_rows(scores)) == pytest.approx(
        exact_page_rank(range(8), edges), rel=1e-4
    )


def test_page_rank_raises_when_not_converged(spark):
    nodes = make_dataframe(spark, [(0,), (1,), (2,)], "node int")
    edges = make_dataframe(
        spark, [(0, 1, 1), (1, 0, 1), (2, 0, 1)], "source int, target int, weight int"
    )
    with pytest.raises(RuntimeError, match="tolerance"):
        page_rank(nodes, edges, max_steps=6)


@pytest.mark.parametrize(
    ("greatest", "shard_entries"), [(1, 20_000), (3, 5_000), (1000, 20_000)]
)
def test_top_items_match_brute_force_with_long_lists_and_ties(
    spark, greatest, shard_entries
):
    rng = random.Random(greatest)
    lengths = {COMMON: 1500, 0: 1400, 1: 1100, 2: 900, 3: 700, 4: 300, 5: 3}
    weights_by_source = {
        source: {
            item: rng.randint(1, greatest) for item in rng.sample(range(1500), length)
        }
        for source, length in lengths.items()
    }
    items_by_owner = {
        f"o{n}": set(rng.sample(range(8), rng.randint(1, 6))) for n in range(60)
    }
    items_by_owner |= {
        "most": set(range(1497)),
        "all": set(range(1500)),
        "unlisted": {9000},
    }
    expected = []
    for owner, items in items_by_owner.items():
        sums = Counter(weights_by_source[COMMON])
        for source in items:
            sums.update(weights_by_source.get(source, {}))
        top_items = sorted(
            (-weight, item) for item, weight in sums.items() if item not in items
        )[:10]
        expected += [
            (owner, item, -weight, rank)
            for rank, (weight, item) in enumerate(top_items, 1)
        ]

    owned_items = [
        (owner, item) for owner, items in items_by_owner.items() for item in items
    ]
    entries = [
        (source, *entry)
        for source, weights in weights_by_source.items()
        for entry in weights.items()
    ]
    result = get_top_items_by_sum(
        make_dataframe(spark, owned_items, "owner string, item bigint"),
        make_dataframe(spark, entries, "source bigint, item bigint, weight bigint"),
        places=10,
        shard_entries=shard_entries,
    )
    assert to_sorted_rows(result) == sorted(expected)


def test_top_items_with_sources_missing_from_some_shards(spark):
    owned_items = make_dataframe(
        spark, [("ada", 0), ("ben", 7)], "owner string, item bigint"
    )
    entries = [(0, 1, 5), (0, 2, 6), (0, 3, 1), (COMMON, 3, 9)]
    entries = make_dataframe(
        spark, entries, "source bigint, item bigint, weight bigint"
    )
    result = get_top_items_by_sum(owned_items, entries, places=2, shard_entries=1)
    assert to_sorted_rows(result) == [
        ("ada", 2, 6, 2),
        ("ada", 3, 10, 1),
        ("ben", 3, 9, 1),
    ]


@pytest.mark.parametrize("first", [-20, 2**58])
def test_sums_as_of_match_brute_force_with_skewed_timestamps(spark, first):
    rng = random.Random(3)
    timestamps = [None, *range(first, first + 200, 3), *[first + 64] * 40]
    amounts = [
        (rng.choice("aaab"), rng.choice(timestamps[n % 2 :]), n) for n in range(600)
    ]
    amounts += [("c", first + 64, 5), ("d", None, 7)]
    queries = [(n, rng.choice("aabcde"), rng.choice(timestamps)) for n in range(600)]
    expected = []
    for n, key, query_ts in queries:
        if query_ts is not None:
            values = [
                v for k, ts, v in amounts if k == key and (ts is None or ts <= query_ts)
            ]
            expected.append((n, key, query_ts, sum(values) if values else None))
    result = compute_sums_as_of(
        make_dataframe(spark, queries, "n int, key string, instant bigint"),
        make_dataframe(spark, amounts, "key string, instant bigint, value int"),
        keys=["key"],
        measures=["value"],
    )
    assert to_sorted_rows(result) == expected
