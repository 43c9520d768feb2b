"""Test that approximate and iterative results match brute force within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import pairwise

import pytest

from tests.compare import assert_results_equal, to_sorted_rows
from tests.samples import (
    add_input_file,
    awkward_shop,
    make_dataframe,
    to_utc_datetime,
    make_order_line,
    messages,
)
from tests.test_distributed import exact_page_rank
from tillstream.analytics import regions
from tillstream.functions.clock import DAY_MS, MAX_TS_MS
from tillstream.plans.products import product_flow_rank
from tillstream.sources.tables import stream_table
from tillstream.streaming.job import EARLIEST
from tillstream.streaming.volumes import BestSellers


def get_edge_case_orders():
    return [
        (ts_ms, consumer, product, price, *location)
        for ts_ms, consumer, product, price, *location in awkward_shop()[
            "order_history"
        ]
        if price is not None and ts_ms is not None and 0 <= ts_ms <= MAX_TS_MS
    ]


def test_rolling_consumers(spark):
    rng = random.Random(1)
    orders = get_edge_case_orders() + [
        (
            rng.randrange(9) * DAY_MS,
            f"c{rng.randrange(40_000)}",
            "p",
            Decimal(1),
            "big",
            "P",
            "c",
        )
        for _ in range(60_000)
    ]
    consumers = defaultdict(list)
    for ts_ms, consumer, _, _, country, *_ in orders:
        if country is not None and consumer is not None:
            consumers[country, ts_ms // DAY_MS].append(consumer)

    estimates = to_sorted_rows(
        regions.estimate_rolling_consumers(
            make_dataframe(spark, orders, "order_history")
        )
    )

    assert len(estimates) == len(consumers)
    for estimate, (country, day) in zip(estimates, sorted(consumers)):
        weekly_consumers = {
            name for lag in range(7) for name in consumers.get((country, day - lag), [])
        }
        assert estimate[:3] == (
            country,
            f"{to_utc_datetime(day * DAY_MS):%Y%m%d}",
            len(consumers[country, day]),
        )
        for value, exact in zip(
            estimate[3:], (len(set(consumers[country, day])), len(weekly_consumers))
        ):
            assert value >= 1 and abs(value - exact) <= max(2, 0.05 * exact)


def test_rolling_consumers_ignore_duplicates_and_row_order(spark):
    # Daily cardinality is high enough for a full sketch in one country; only weekly cardinality is in the other.
    orders = spark.range(0, 40_000, 1, 1).selectExpr(
        f"id % 7 * {DAY_MS} AS ts_ms",
        "string(id) AS consumer",
        "string(id < 6000) AS country",
    )
    duplicated = (
        orders.unionByName(orders).repartition(5).sortWithinPartitions("consumer")
    )
    assert_results_equal(
        *(
            regions.estimate_rolling_consumers(df).drop("orders")
            for df in (orders, duplicated)
        )
    )


def test_price_quantiles(spark):
    rng = random.Random(1)
    # Adjacent prices in this range become equal when cast to double.
    orders = get_edge_case_orders() + [
        (0, "c", "p", Decimal(10**18 - rng.randint(1, 10**6)) / 100, "big", "P", "c")
        for _ in range(100_000)
    ]
    prices = defaultdict(list)
    for *_, price, country, province, _ in orders:
        if country is not None and province is not None:
            prices[country, province].append(price)

    estimates = to_sorted_rows(
        regions.estimate_price_quantiles(make_dataframe(spark, orders, "order_history"))
    )

    assert len(estimates) == len(prices)
    for country, province, count, min_price, *quantiles, max_price in estimates:
        sorted_prices = sorted(prices[country, province])
        assert (count, min_price, max_price) == (
            len(sorted_prices),
            sorted_prices[0],
            sorted_prices[-1],
        )
        assert quantiles == sorted(quantiles)
        for q, price in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(sorted_prices, price)
            upper_rank = bisect_right(sorted_prices, price)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (q + 0.002) * count and upper_rank >= (q - 0.002) * count
            )


def test_best_sellers_when_products_exceed_sketch_capacity(spark, tmp_path):
    base_counts = {"steady": 150, "between": 110, "under": 70, "": 400}
    batches = [
        Counter(base_counts),
        Counter(base_counts),
        Counter(base_counts | {"late": 450}),
    ]
    job = BestSellers(spark, f"{tmp_path}/out")
    for batch_no, batch in enumerate(batches):
        batch.update(f"rare{batch_no}-{n}" for n in range(15_000 - batch.total()))
        products = list(batch.elements())
        random.Random(batch_no).shuffle(products)
        add_input_file(
            tmp_path,
            "order_messages",
            messages([make_order_line(0, product=p) for p in products]),
        )
        result = job.catch_up(
            stream_table(spark, str(tmp_path), job.source), start_at=EARLIEST
        )

    exact_counts = sum(batches, Counter())
    estimates = to_sorted_rows(result)
    assert {product for _, product, *_ in estimates} - {"between"} == {
        "steady",
        "late",
        "",
    }
    for day, product, volume, day_orders in estimates:
        assert (day, day_orders) == ("19700101", 45_000)
        assert abs(volume - exact_counts[product]) <= 0.001 * day_orders


def test_flow_rank(spark, awkward_dir):
    purchases = sorted(
        (consumer, ts_ms, product)
        for ts_ms, consumer, product, *_ in get_edge_case_orders()
        if consumer not in (None, "", "guest") and product is not None
    )
    transitions = [
        (a[2], b[2]) for a, b in pairwise(purchases) if a[0] == b[0] and a[2] != b[2]
    ]
    products = sorted({product for *_, product in purchases})
    outgoing, incoming = map(Counter, zip(*transitions))
    scores = exact_page_rank(products, Counter(transitions))
    assert to_sorted_rows(product_flow_rank(spark, awkward_dir)) == [
        (name, incoming[name], outgoing[name], pytest.approx(scores[name], rel=1e-4))
        for name in products
    ]
