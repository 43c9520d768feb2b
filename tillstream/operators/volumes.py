"""Sales volume per product over sliding event-time windows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.distributed.ranking import aggregate_top_n
from tillstream.functions.clock import MINUTE_MS, SECOND_MS, floor_to_interval


@dataclass(frozen=True)
class SlidingWindows:
    """Epoch-aligned windows that start every ``slide_ms``, with inclusive start and exclusive end."""

    length_ms: int = MINUTE_MS
    slide_ms: int = 20 * SECOND_MS

    def __post_init__(self):
        if not 0 < self.slide_ms <= self.length_ms or self.length_ms % self.slide_ms:
            raise ValueError(
                "a window's length must be a positive multiple of its slide"
            )

    def starts_holding(self, epoch_ms_col: str) -> Column:
        """Explode ``epoch_ms_col`` into the start (epoch ms) of each window that contains it."""
        last_start = floor_to_interval(epoch_ms_col, self.slide_ms)
        first_start = last_start - (self.length_ms - self.slide_ms)
        return F.explode(F.sequence(first_start, last_start, F.lit(self.slide_ms)))

    def last_end(self, timestamp_col: str) -> Column:
        """Return the latest window end at or before ``timestamp_col``."""
        return F.timestamp_millis(
            floor_to_interval(f"unix_millis({timestamp_col})", self.slide_ms)
        )

    def shifted(self, timestamp_col: str, num_windows: int | str) -> Column:
        """Shift ``timestamp_col`` by ``num_windows`` window lengths."""
        return F.expr(
            f"timestamp_millis(unix_millis({timestamp_col}) + {num_windows} * {self.length_ms}L)"
        )


LAST_MINUTE = SlidingWindows()


def sliding_product_volume(
    orders: DataFrame,
    windows: SlidingWindows = LAST_MINUTE,
    quantity: str | None = None,
) -> DataFrame:
    """Compute each product's ``volume`` for every window in which it has orders.

    Each order counts as one unit unless a ``quantity`` column is given.
    """
    return _count_by_window_start(
        orders.withColumn("start_ms", windows.starts_holding("ts_ms")),
        windows,
        quantity,
    )


def compute_watermarked_product_volume(
    orders: DataFrame, watermark: str, windows: SlidingWindows = LAST_MINUTE
) -> DataFrame:
    """Compute sliding product volume on a stream, with a ``watermark`` delay such as "1 minute".

    Once the watermark passes a window, Spark evicts its state and drops late orders. A single
    order dated far in the future makes all subsequent orders late.
    """
    durations = (f"{ms} milliseconds" for ms in (windows.length_ms, windows.slide_ms))
    return (
        orders.withColumn("event_time", F.timestamp_millis("ts_ms"))
        .withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", *durations), "product_name")
        .agg(F.count("*").alias("volume"))
        .select("window.start", "window.end", "product_name", "volume")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
    )


def compute_volume_for_windows(
    orders: DataFrame, requested: DataFrame, windows: SlidingWindows = LAST_MINUTE
) -> DataFrame:
    """Compute ``volume`` for only the ``requested`` (``product_name``, ``window_end``) pairs.

    Orders are pre-aggregated into slots of one slide interval, then summed per requested window.
    This shuffles much less data than exploding every order into all of its windows.
    """
    slot = floor_to_interval("ts_ms", windows.slide_ms).alias("slot_ms")
    slot_volumes = orders.groupBy("product_name", slot).agg(
        F.count("*").alias("volume")
    )
    first_ms, last_ms = (
        F.unix_millis("window_end") - offset_ms
        for offset_ms in (windows.length_ms, windows.slide_ms)
    )
    return (
        requested.select("product_name", "window_end")
        .distinct()
        .withColumn(
            "slot_ms", F.explode(F.sequence(first_ms, last_ms, F.lit(windows.slide_ms)))
        )
        .join(slot_volumes, ["product_name", "slot_ms"])
        .groupBy("product_name", "window_end")
        .agg(F.sum("volume").alias("volume"))
    )


def get_top_products_per_window(volumes: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` products by volume in each window, with the window's total volume."""
    volume = F.sum("volume").alias("volume")
    totals = {"window_volume": "volume"}
    ranked = aggregate_top_n(
        volumes, ["window_start"], ["product_name"], [volume], "volume", top_n, totals
    )
    return ranked.select(
        "window_start", "rank_no", "product_name", "volume", "window_volume"
    )


def detect_surges(
    volumes: DataFrame, windows: SlidingWindows, min_volume: int, factor: int
) -> DataFrame:
    """Find volumes of at least ``min_volume`` and ``factor`` times the volume one window length earlier."""
    volume, lag = F.col("volume"), F.col("lag")
    return (
        volumes.withColumn("lag", F.explode(F.lit([0, 1])))
        .groupBy(
            windows.shifted("window_start", "lag").alias("window_start"), "product_name"
        )
        .agg(
            F.sum(volume * (1 - lag)).alias("volume"),
            F.sum(volume * lag).alias("previous_volume"),
        )
        .filter((volume >= min_volume) & (volume >= factor * F.col("previous_volume")))
    )


def compute_on_time_product_volume(
    orders: DataFrame, windows: SlidingWindows = LAST_MINUTE, grace_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute product volume from the orders received before each window's end plus ``grace_ms``.

    Unlike with a watermark, lateness depends only on an order's own event and arrival times, so
    it is independent of other orders and of micro-batch boundaries.
    """
    windowed = orders.withColumn("start_ms", windows.starts_holding("ts_ms"))
    cutoff_ms = F.col("start_ms") + (windows.length_ms + grace_ms)
    return _count_by_window_start(
        windowed.filter(F.unix_millis("received_at") < cutoff_ms), windows
    )


def find_late_orders(
    orders: DataFrame, windows: SlidingWindows = LAST_MINUTE, grace_ms: int = MINUTE_MS
) -> DataFrame:
    """Return orders that :func:`compute_on_time_product_volume` treats as late, with ``missed_windows``."""
    first_cutoff_ms = (
        floor_to_interval("ts_ms", windows.slide_ms) + windows.slide_ms + grace_ms
    )
    closed_windows = (
        F.floor((F.unix_millis("received_at") - first_cutoff_ms) / windows.slide_ms) + 1
    )
    missed_windows = F.least(
        closed_windows, F.lit(windows.length_ms // windows.slide_ms)
    )
    return orders.withColumn("missed_windows", missed_windows).filter(
        F.col("missed_windows") > 0
    )


def with_window_bounds(volumes: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Replace ``start_ms`` with ``window_start`` and ``window_end`` timestamps."""
    return volumes.selectExpr(
        "timestamp_millis(start_ms) AS window_start",
        f"timestamp_millis(start_ms + {windows.length_ms}) AS window_end",
        "product_name",
        "volume",
    )


def _count_by_window_start(
    windowed: DataFrame, windows: SlidingWindows, quantity: str | None = None
) -> DataFrame:
    """Aggregate product volume by window start, a much cheaper key than Spark's window struct."""
    volume = F.sum(quantity) if quantity else F.count("*")
    volumes = windowed.groupBy("start_ms", "product_name").agg(volume.alias("volume"))
    return with_window_bounds(volumes, windows)
