"""Batch processing of multi-key lookup requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.distributed.as_of import compute_sums_as_of
from tillstream.distributed.joins import lookup_join
from tillstream.functions.clock import floor_to_interval
from tillstream.functions.keys import split_request_keys
from tillstream.functions.money import TOTAL_TYPE
from tillstream.operators.parsing import add_day_key, add_region_hour_key
from tillstream.operators.volumes import LAST_MINUTE, SlidingWindows
from tillstream.sources.scratch import materialize

DAY_SALES = "day_sales"
DAY_ORDERS = "day_orders"
REGION_HOUR_SALES = "region_hour_sales"
PRODUCT_VOLUME = "product_volume"

# The measure returned by each service. A product's volume is its order count.
MEASURES = {
    DAY_SALES: "sales",
    DAY_ORDERS: "orders",
    REGION_HOUR_SALES: "sales",
    PRODUCT_VOLUME: "orders",
}

# Composite key identifying a total across services. Both daily services use the ``day_sales``
# store. ``start_ms`` is the window start for product volumes and 0 otherwise.
SERVICE_KEY = ["store", "request_key", "start_ms"]


def filter_by_service(requests: DataFrame, *services: str) -> DataFrame:
    """Return the requests made to any of the given services."""
    return requests.filter(F.col("service").isin(*services))


def explode_request_keys(
    requests: DataFrame, key_col: str = "request_key", keep_empty: bool = False
) -> DataFrame:
    """Explode each request's ``args`` into one row per key, with a zero-based ``key_pos``.

    With ``keep_empty``, a request without keys produces one row with a null key.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return requests.select(
        "*", explode(split_request_keys("args")).alias("key_pos", key_col)
    ).drop("args")


def drop_missing(results: DataFrame, value_col: str) -> DataFrame:
    """Drop results where ``value_col`` is null, so an unknown key is not mistaken for zero."""
    return results.filter(F.isnotnull(value_col))


def lookup_days(
    requests: DataFrame, daily_totals: DataFrame, *measures: str
) -> DataFrame:
    """Look up the daily ``measures`` for each requested day. Unknown days are omitted."""
    results = _join_daily_totals(
        explode_request_keys(requests, "day_key"), daily_totals
    )
    return drop_missing(results, measures[0]).select(
        "request_id", "key_pos", "day_key", *measures
    )


def build_daily_replies(requests: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Build each daily request's reply: a JSON array of ``[day, value]`` pairs in request order."""
    request_keys = explode_request_keys(
        filter_by_service(requests, DAY_SALES, DAY_ORDERS), "day_key", keep_empty=True
    )
    value = F.when(
        F.col("service") == DAY_SALES, F.col("sales").cast("string")
    ).otherwise(F.col("orders").cast("string"))
    # A matched day key is always eight digits, so it needs no JSON escaping.
    pair = F.concat(F.lit('["'), "day_key", F.lit('",'), value, F.lit("]"))
    matched_pair = F.when(
        F.isnotnull("orders"), F.struct("key_pos", pair.alias("pair"))
    )
    # The collected list is bounded by the request's args, which already fit in a single value.
    aggregated = (
        _join_daily_totals(request_keys, daily_totals)
        .groupBy("request_id", "service")
        .agg(
            F.count("day_key").cast("int").alias("keys_asked"),
            F.sort_array(F.collect_list(matched_pair)).alias("found"),
        )
    )
    return aggregated.select(
        "request_id",
        "service",
        "keys_asked",
        F.size("found").alias("keys_found"),
        F.concat(F.lit("["), F.array_join("found.pair", ","), F.lit("]")).alias(
            "reply"
        ),
    )


def lookup_region_hours(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """Look up ``sales`` for each requested city-hour key, returning null for unknown keys."""
    request_keys = explode_request_keys(requests, "region_hour_key")
    results = lookup_join(request_keys, totals, ["region_hour_key"], "left")
    return results.select("request_id", "key_pos", "region_hour_key", "sales")


def resolve_request_windows(
    requests: DataFrame, windows: SlidingWindows = LAST_MINUTE
) -> DataFrame:
    """Return each requested ``product_name`` with the latest ``window_end`` at request time."""
    windowed = requests.withColumn("window_end", windows.last_end("requested_at"))
    return explode_request_keys(windowed, "product_name")


def lookup_volumes(
    requests: DataFrame, volumes: DataFrame, windows: SlidingWindows = LAST_MINUTE
) -> DataFrame:
    """Look up each requested product's volume in the last completed window, defaulting to 0."""
    request_keys = resolve_request_windows(requests, windows)
    return lookup_join(
        request_keys, volumes, ["product_name", "window_end"], "left"
    ).select(
        "request_id",
        "key_pos",
        "product_name",
        "window_end",
        F.coalesce("volume", F.lit(0)).alias("volume"),
    )


def lookup_stored_totals(requests: DataFrame, current_totals: DataFrame) -> DataFrame:
    """Serve sales requests from the current values in the totals store.

    Unknown days are omitted; unknown city-hour keys return a row with a null amount.
    """
    request_keys = explode_request_keys(
        filter_by_service(requests, DAY_SALES, REGION_HOUR_SALES)
    )
    totals = current_totals.withColumnsRenamed(
        {"store_name": "service", "total_key": "request_key"}
    )
    return (
        lookup_join(request_keys, totals, ["service", "request_key"], "left")
        .filter(F.isnotnull("amount") | (F.col("service") == REGION_HOUR_SALES))
        .select("request_id", "key_pos", "service", "request_key", "amount", "batch_id")
    )


def extract_service_keys(
    requests: DataFrame, windows: SlidingWindows = LAST_MINUTE
) -> DataFrame:
    """Explode requests to the four services into one row per key, with its :data:`SERVICE_KEY`."""
    service = F.col("service")
    start_ms = (
        floor_to_interval("unix_millis(requested_at)", windows.slide_ms)
        - windows.length_ms
    )
    return explode_request_keys(filter_by_service(requests, *MEASURES)).withColumns(
        {
            "store": F.when(service == DAY_ORDERS, DAY_SALES).otherwise(service),
            "start_ms": F.when(service == PRODUCT_VOLUME, start_ms).otherwise(0),
        }
    )


def explode_orders_by_service_key(
    orders: DataFrame, time_zone: str = "UTC", windows: SlidingWindows = LAST_MINUTE
) -> DataFrame:
    """Explode each order into one row per :data:`SERVICE_KEY` under which requests can see it.

    A window is only queried during the slide interval after it ends. Orders that arrived by the
    window end are visible to all those requests, so they get a null ``instant`` and can be
    pre-aggregated before the shuffle. Orders that arrived after that interval are never visible
    and are dropped from the window. ``sales`` is null for window rows.
    """

    def build_key(store: str, key_col: str, start_ms: Column) -> Column:
        parts = F.lit(store), F.col(key_col), start_ms.cast("bigint")
        return F.struct(*(part.alias(name) for part, name in zip(parts, SERVICE_KEY)))

    latest_start_ms = floor_to_interval("ts_ms", windows.slide_ms)
    offsets_ms = range(0, windows.length_ms, windows.slide_ms)
    keys = F.array(
        build_key(DAY_SALES, "day_key", F.lit(0)),
        build_key(REGION_HOUR_SALES, "region_hour_key", F.lit(0)),
        *(
            build_key(PRODUCT_VOLUME, "product_name", latest_start_ms - ms)
            for ms in offsets_ms
        ),
    )
    keyed_orders = add_region_hour_key(add_day_key(orders, time_zone), time_zone)
    arrival_us = F.col("instant")
    end_us = (F.col("start_ms") + windows.length_ms) * 1000
    is_window = F.col("store") == PRODUCT_VOLUME
    return (
        keyed_orders.select(F.inline(keys), *_arrival_columns())
        .filter(
            ~is_window
            | arrival_us.isNull()
            | (arrival_us < end_us + windows.slide_ms * 1000)
        )
        .withColumn("instant", F.when(~is_window | (arrival_us > end_us), arrival_us))
        .withColumn("sales", F.when(~is_window, F.col("sales")))
    )


def build_service_replies(results: DataFrame) -> DataFrame:
    """Build replies from service keys and their totals, populating only each service's measure.

    Unknown days are omitted, unknown city-hour keys return null, and unknown products return 0.
    """
    is_sales_request = F.col("service").isin(DAY_SALES, REGION_HOUR_SALES)
    return results.filter(F.isnotnull("orders") | (F.col("store") != DAY_SALES)).select(
        "request_id",
        "key_pos",
        "service",
        "request_key",
        F.when(is_sales_request, F.col("sales")).alias("sales"),
        F.when(~is_sales_request, F.coalesce("orders", F.lit(0))).alias("orders"),
    )


def lookup_days_as_of(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each requested day's totals over the orders received as of the request time."""
    arrivals = materialize(add_day_key(orders).select("day_key", *_arrival_columns()))
    results = add_totals_as_of(
        explode_request_keys(requests, "day_key"), arrivals, ["day_key"]
    )
    matched = drop_missing(results, "orders")
    return matched.select("request_id", "key_pos", "day_key", "sales", "orders")


def add_totals_as_of(
    request_keys: DataFrame, arrivals: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add cumulative ``sales`` and ``orders`` for each row's key as of its ``requested_at``.

    ``arrivals`` holds those measures and an ``instant`` in epoch microseconds, which is null for
    rows visible to every request. Both totals are null if nothing had arrived yet.

    Arrivals and requests are merged into one timeline per key and summed in time buckets, which
    avoids joining requests to individual orders. Both inputs are scanned multiple times.
    """
    request_keys = request_keys.withColumn("instant", F.unix_micros("requested_at"))
    results = compute_sums_as_of(request_keys, arrivals, key_cols, ["sales", "orders"])
    return results.withColumn("sales", F.col("sales").cast(TOTAL_TYPE))


def _arrival_columns() -> list[Column]:
    """Return the columns that map an order to an ``arrivals`` row for :func:`add_totals_as_of`."""
    arrival_us = F.unix_micros("received_at").alias("instant")
    return [arrival_us, F.col("price").alias("sales"), F.lit(1).alias("orders")]


def _join_daily_totals(request_keys: DataFrame, daily_totals: DataFrame) -> DataFrame:
    return lookup_join(request_keys, daily_totals, ["day_key"], "left")
