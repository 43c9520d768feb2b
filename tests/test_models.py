"""Test that models beat simple baselines on held-out orders, without data leakage."""

import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tests.compare import assert_results_equal, to_sorted_rows
from tests.samples import make_dataframe
from tillstream.analytics.products import filter_purchases
from tillstream.functions.clock import DAY_MS, HOUR_MS, to_epoch_ms
from tillstream.models import forecast
from tillstream.models.city_profiles import cluster_cities
from tillstream.models.recommend import (
    FIXED_POINT_SCALE,
    recommend,
    find_related_products,
)
from tillstream.models.repeat_purchase import predict_repeat_purchase
from tillstream.plans.inputs import MODEL_CUTOFF, read_history_orders

CUTOFF_MS = to_epoch_ms(MODEL_CUTOFF)
ANONYMOUS_CONSUMERS = (None, "", "guest")


@pytest.fixture(params=["shop", "awkward"])
def tables(request):
    return request.param


@pytest.fixture
def orders(spark, request, tables):
    return read_history_orders(spark, request.getfixturevalue(f"{tables}_dir"))


def test_forecast(orders, tables):
    counts = Counter(
        (country, province, (ts_ms - CUTOFF_MS) // DAY_MS)
        for ts_ms, *_, country, province, _ in to_sorted_rows(orders)
        if None not in (country, province)
    )
    provinces = sorted(
        {(country, province) for country, province, day in counts if day < 0}
    )

    rows = to_sorted_rows(forecast.forecast_orders(orders, MODEL_CUTOFF))

    assert [(*row[:3], *row[4:]) for row in rows] == [
        (
            *location,
            f"202312{11 + day}",
            counts[*location, day % 7 - 7],
            counts[*location, day],
        )
        for location in provinces
        for day in range(14)
    ]
    predicted, baseline, actual = np.array([row[3:] for row in rows]).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if tables == "shop":
        assert ((predicted - actual) ** 2).sum() <= 0.9 * (
            (baseline - actual) ** 2
        ).sum()


def test_forecast_ignores_volume_spikes_and_outlier_dates(spark):
    counts = {day: 200 if day % 7 == 5 else 100 for day in range(-28, 0)} | {-9: 5000}
    daily_orders = make_dataframe(
        spark, [*counts.items(), (-19_700, 1)], "day bigint, orders bigint"
    )
    predicted = forecast.forecast_daily_orders(
        forecast.remove_outlier_days(daily_orders), 7
    )
    assert predicted == pytest.approx([100] * 5 + [200, 100])


def test_order_weights_decay_with_age(spark):
    ages = {"new": 1, "old": 1 + 2 * forecast.HALF_LIFE_DAYS}
    rows = [
        (CUTOFF_MS - days * DAY_MS, "X", province) for province, days in ages.items()
    ]
    orders = make_dataframe(
        spark, rows, "ts_ms bigint, country string, province string"
    )
    sums = (
        forecast.forecast_orders(orders, MODEL_CUTOFF)
        .groupBy("province")
        .sum("forecast_orders")
    )
    (_, new_total), (_, old_total) = to_sorted_rows(sums)
    assert old_total == pytest.approx(new_total / 4) and old_total > 0


def test_city_clusters(orders, tables):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for ts_ms, _, _, _, *location in to_sorted_rows(orders):
        hourly_counts[tuple(location)][ts_ms // HOUR_MS % 24] += 1
    cities = sorted(
        city
        for city, counts in hourly_counts.items()
        if None not in city and counts.sum() >= 20
    )

    rows = to_sorted_rows(cluster_cities(orders))

    assert [row[:4] for row in rows] == [
        (*city, hourly_counts[city].sum()) for city in cities
    ]
    profiles = np.array(
        [hourly_counts[city] / hourly_counts[city].sum() for city in cities]
    )
    labels = np.array([row[4] for row in rows])
    reported_dist = np.array([row[5] for row in rows])
    assert set(labels) <= set(range(6))
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    assigned_dist = np.linalg.norm(
        profiles - [centroids[label] for label in labels], axis=1
    )
    nearest_dist = np.min(
        [np.linalg.norm(profiles - c, axis=1) for c in centroids.values()], axis=0
    )
    assert reported_dist == pytest.approx(assigned_dist, abs=1e-6)
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.95
    if tables == "shop":
        assert (assigned_dist**2).sum() <= 0.75 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def test_single_city_is_its_own_centroid(spark):
    orders = make_dataframe(
        spark, [(0, "ada", "lamp", Decimal(1), "X", "P", "hub")] * 20, "order_history"
    )
    assert to_sorted_rows(cluster_cities(orders)) == [("X", "P", "hub", 20, 0, 0.0)]


def test_recommendations(orders, tables):
    training = defaultdict(set)
    holdout = defaultdict(set)
    for ts_ms, consumer, product, *_ in to_sorted_rows(orders):
        if consumer not in ANONYMOUS_CONSUMERS and product is not None:
            (training if ts_ms < CUTOFF_MS else holdout)[consumer].add(product)
    buyer_counts = Counter(
        product for purchased in training.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    for consumer, *entry in to_sorted_rows(recommend(orders, MODEL_CUTOFF)):
        recommendations[consumer].append(entry)

    assert recommendations.keys() == training.keys()
    hits = baseline_hits = 0
    for consumer, entries in recommendations.items():
        unseen = [product for product in popular if product not in training[consumer]]
        ranks, products, scores = map(list, zip(*entries))
        assert ranks == list(range(1, len(unseen[:10]) + 1))
        assert len(set(products) & set(unseen)) == len(products)
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
        hits += not holdout[consumer].isdisjoint(products)
        baseline_hits += not holdout[consumer].isdisjoint(unseen[:10])
    if tables == "shop":
        assert hits > baseline_hits >= 50


def test_recommendations_match_brute_force_scoring(orders):
    training = filter_purchases(orders).filter(orders.ts_ms < CUTOFF_MS)
    purchases = to_sorted_rows(training.select("consumer", "product_name").distinct())
    products_by_consumer = defaultdict(set)
    weights_by_source = defaultdict(dict)
    for consumer, product in purchases:
        products_by_consumer[consumer].add(product)
    for source, product, weight in to_sorted_rows(find_related_products(training)):
        weights_by_source[source][product] = weight
    buyer_counts = Counter(product for _, product in purchases)
    popularity = {
        product: math.ceil(n / len(purchases) * FIXED_POINT_SCALE)
        for product, n in buyer_counts.items()
    }

    expected = []
    for consumer, products in products_by_consumer.items():
        scores = Counter(popularity)
        for source in products:
            scores.update(weights_by_source[source])
        top_items = sorted(
            (-score, name) for name, score in scores.items() if name not in products
        )[:10]
        expected += [
            (consumer, n, name, -score / FIXED_POINT_SCALE)
            for n, (score, name) in enumerate(top_items, 1)
        ]
    assert to_sorted_rows(recommend(orders, MODEL_CUTOFF)) == expected


def test_recommendations_are_limited_to_available_candidates(spark):
    purchases = [("ada", "lamp"), ("ada", "mat"), ("ben", "lamp"), ("guest", "fan")]
    orders = make_dataframe(
        spark, [(0, *p, Decimal(1), "X", "P", "c") for p in purchases], "order_history"
    )
    assert to_sorted_rows(recommend(orders, MODEL_CUTOFF).drop("score")) == [
        ("ben", 1, "mat")
    ]


def test_repeat_purchase(orders, tables):
    history, repeat_buyers = defaultdict(list), set()
    for ts_ms, consumer, *_ in to_sorted_rows(orders):
        if consumer not in ANONYMOUS_CONSUMERS and ts_ms < CUTOFF_MS:
            history[consumer].append(ts_ms)
        elif ts_ms < CUTOFF_MS + 14 * DAY_MS:
            repeat_buyers.add(consumer)

    rows = to_sorted_rows(predict_repeat_purchase(orders, MODEL_CUTOFF))

    assert [(*row[:3], row[4]) for row in rows] == [
        (name, len(history[name]), max(history[name]), name in repeat_buyers)
        for name in sorted(history)
    ]
    probabilities = np.array([row[3] for row in rows])
    labels = np.array([row[4] for row in rows])
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    if tables == "shop":
        roc_auc = (
            np.sign(probabilities[labels, None] - probabilities[~labels]).mean() + 1
        ) / 2
        assert roc_auc >= 0.8
        assert abs(probabilities.mean() - labels.mean()) <= 0.1


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (forecast.forecast_orders, ["actual_orders"]),
        (recommend, []),
        (predict_repeat_purchase, ["ordered_again"]),
    ],
)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, awkward_dir, model, outcome
):
    orders = read_history_orders(spark, awkward_dir)
    training = orders.filter(orders.ts_ms < CUTOFF_MS)
    assert_results_equal(
        *(model(df, MODEL_CUTOFF).drop(*outcome) for df in (orders, training))
    )
