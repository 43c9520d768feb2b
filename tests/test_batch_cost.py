"""The cost of a micro-batch depends on its own size, not on the amount of stored state."""

from decimal import Decimal

import pytest

from tests.compare import to_sorted_rows
from tests.samples import (
    START_MS,
    make_dataframe,
    to_utc_datetime,
    make_order_line,
    messages,
)
from tillstream.functions.clock import HOUR_MS
from tillstream.sources.sinks import KeyedTable
from tillstream.streaming.sellers import ResumedSellerTotals, SellerTotals
from tillstream.streaming.sessions import ConsumerSessions
from tillstream.streaming.volumes import Leaderboard, ProductVolumes, SurgeAlerts


@pytest.fixture
def rows_read_by(stages_of):
    """Return a function that runs an action and counts the rows its tasks read from files."""

    def count_input_records(label, action):
        return sum(stage.inputRecords() for stage in stages_of(label, action))

    return count_input_records


def store(job, batch_id, rows):
    job.store(job.prepare(make_dataframe(job.spark, rows, job.source)), batch_id)


@pytest.mark.parametrize(
    "job_class", [ProductVolumes, Leaderboard, SurgeAlerts, ConsumerSessions]
)
def test_late_orders_do_not_scan_stored_windows(
    spark, tmp_path, rows_read_by, job_class
):
    def make_orders(count):
        return messages(
            [
                make_order_line(START_MS - n % 50 * HOUR_MS, f"c{n}", f"p{n}")
                for n in range(count)
            ]
        )

    job = job_class(spark, str(tmp_path))
    store(job, 0, make_orders(2000))
    assert rows_read_by("batch", lambda: store(job, 1, make_orders(50))) == 0
    assert rows_read_by("result", job.result().collect) >= 2000


@pytest.mark.parametrize("job_class", [SellerTotals, ResumedSellerTotals])
def test_rows_read_do_not_grow_with_seller_count(
    spark, tmp_path, rows_read_by, job_class
):
    def make_sales(count, batch_id):
        return [
            (n * 2 + batch_id, f"s{n}", Decimal(1), None, batch_id)
            for n in range(count)
        ]

    def measure_rows_read(num_sellers):
        writes = [
            (n, "seller_total", f"s{n}", 0, Decimal(1), to_utc_datetime(0))
            for n in range(num_sellers)
        ]
        seed_args = [make_dataframe(spark, writes, "stored_totals")] * (
            job_class is ResumedSellerTotals
        )
        job = job_class(spark, f"{tmp_path}/{num_sellers}", *seed_args)
        job._seed()
        store(job, 0, make_sales(num_sellers, 0))
        return rows_read_by(num_sellers, lambda: store(job, 1, make_sales(20, 1)))

    assert measure_rows_read(3000) <= measure_rows_read(300) < 300


def test_reading_recent_windows_prunes_older_windows(spark, tmp_path, rows_read_by):
    job = Leaderboard(spark, str(tmp_path))
    store(
        job,
        0,
        messages(
            [make_order_line(START_MS - HOUR_MS, product=f"p{n}") for n in range(1000)]
        ),
    )
    store(job, 1, messages([make_order_line(START_MS)]))
    recent_df = job.result(since=to_utc_datetime(START_MS)).select(
        "product_name", "window_volume"
    )
    assert rows_read_by("board", recent_df.collect) <= 3
    assert to_sorted_rows(recent_df) == [("lamp", 1)]


def test_lookup_prunes_with_thousands_of_periods(spark, tmp_path, rows_read_by):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, minute bigint", ["id"], "minute"
    )
    batches = [
        spark.range(n * 3000, (n + 1) * 3000).selectExpr("id", "id minute")
        for n in range(3)
    ]
    for batch_id, batch_df in enumerate(batches):
        table.write(batch_id, batch_df)
    matched_df = table.lookup(
        spark.createDataFrame(batches[0].union(batches[2]).toArrow())
    )
    assert rows_read_by("lookup", matched_df.collect) == 6000
    assert matched_df.count() == 6000
