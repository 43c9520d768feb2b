"""Tests for streaming job startup and table state between micro-batches."""

import itertools
import os
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.compare import to_sorted_rows
from tests.samples import (
    SAMPLE_ORDER_LINES,
    START_MS,
    add_input_file,
    make_dataframe,
    to_utc_datetime,
    make_order_line,
    messages,
)
from tillstream.functions.clock import DAY_MS, MINUTE_MS
from tillstream.operators import lookups, parsing, volumes
from tillstream.operators.volumes import SlidingWindows
from tillstream.sources.tables import stream_table
from tillstream.streaming.ingest import RawArchive
from tillstream.streaming.job import EARLIEST, LATEST
from tillstream.streaming.live import LiveVolumes
from tillstream.streaming.publishing import CheckoutFeeder
from tillstream.streaming.requests import RequestReplies, poll_daily_totals
from tillstream.streaming.service import LiveService, OrderService
from tillstream.streaming.sessions import ConsumerSessions
from tillstream.streaming.totals import DailyChangelog, DailyTotals, RegionHourTotals
from tillstream.streaming.volumes import (
    FinalVolumes,
    OnTimeVolumes,
    ProductVolumes,
    SurgeAlerts,
)

TOPIC = "order_messages"


def run_micro_batch(job, batch_no, lines, received_ms=START_MS):
    """Run one micro-batch through a job without starting a streaming query."""
    batch_df = make_dataframe(
        job.spark, messages(lines, received_ms=received_ms), TOPIC
    )
    job.store(job.prepare(batch_df), batch_no)


@pytest.mark.parametrize("job_class", [DailyTotals, DailyChangelog])
def test_backlog_is_skipped_only_on_first_start(spark, tmp_path, job_class):
    def process_available():
        job = job_class(spark, f"{tmp_path}/out")
        return to_sorted_rows(
            job.catch_up(stream_table(spark, str(tmp_path), TOPIC)).select("sales")
        )

    add_input_file(tmp_path, TOPIC, messages([make_order_line(0, price="100")]))
    assert process_available() == []
    add_input_file(tmp_path, TOPIC, messages([make_order_line(0, price="2")]))
    assert process_available() == [(Decimal("2.00"),)]


def test_multi_batch_backlog_is_fully_processed_or_fully_skipped(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillstream.sources.tables._BATCH_BYTES_PER_CORE", 1)
    for _ in range(3):
        add_input_file(tmp_path, TOPIC, messages([make_order_line(0)]))
    jobs = {
        start_at: RawArchive(spark, f"{tmp_path}/{start_at}")
        for start_at in (EARLIEST, LATEST)
    }
    for start_at, job in jobs.items():
        job.catch_up(stream_table(spark, str(tmp_path), TOPIC), start_at)
    add_input_file(tmp_path, TOPIC, messages([make_order_line(0)]))
    jobs[LATEST].drain(str(tmp_path))
    batches = {
        start_at: to_sorted_rows(job.archive.read().select("batch_no"))
        for start_at, job in jobs.items()
    }
    assert batches == {EARLIEST: [(0,), (1,), (2,)], LATEST: [(1,)]}


def test_requests_before_first_start_are_skipped(spark, tmp_path):
    stored_total = (1, "day_sales", "19700101", 0, Decimal(5), to_utc_datetime(0))
    stored_totals_df = make_dataframe(spark, [stored_total], "stored_totals")

    def send_request(request_id):
        add_input_file(
            tmp_path,
            "lookup_requests",
            [(request_id, "day_sales", "19700101", to_utc_datetime(0))],
        )
        job = RequestReplies(spark, f"{tmp_path}/out", stored_totals_df)
        return job.catch_up(stream_table(spark, str(tmp_path), job.source)).select(
            "request_id"
        )

    assert to_sorted_rows(send_request(1)) == []
    assert to_sorted_rows(send_request(2)) == [(2,)]


def test_lookup_values_are_read_from_job_directory(spark, tmp_path):
    stored_total = (1, "day_sales", "19700101", 0, Decimal(5), to_utc_datetime(0))
    stored_totals_df = make_dataframe(spark, [stored_total], "stored_totals")
    requests_df = make_dataframe(
        spark, [(1, "day_sales", "19700101", to_utc_datetime(0))], "lookup_requests"
    )
    input_files = (
        RequestReplies(spark, str(tmp_path), stored_totals_df)
        .prepare(requests_df)
        .inputFiles()
    )
    assert input_files and all(f"{tmp_path}/values/" in path for path in input_files)


def test_directory_reuse_with_different_job_or_timezone_is_rejected(spark, tmp_path):
    add_input_file(tmp_path, TOPIC, [])
    job_dir = f"{tmp_path}/out"
    DailyTotals(spark, job_dir, "+08:00").drain(str(tmp_path))
    for other_job in (
        DailyTotals(spark, job_dir, "-08:00"),
        RegionHourTotals(spark, job_dir, "+08:00"),
    ):
        with pytest.raises(ValueError, match="belongs to DailyTotals"):
            other_job.drain(str(tmp_path))


def test_directory_with_legacy_layout_is_rejected(spark, tmp_path):
    add_input_file(tmp_path, TOPIC, [])
    (tmp_path / "_STARTED.ProductVolumes.60000.20000").touch()
    with pytest.raises(ValueError, match="layout2"):
        ProductVolumes(spark, str(tmp_path)).drain(str(tmp_path))


def test_job_config_is_isolated_from_caller_session(spark, tmp_path, monkeypatch):
    def spy_start(writer):
        captured_confs.append(spark.conf.getAll)
        return original_start(writer)

    def capture_batch_conf(batch_df, batch_no):
        captured_confs.append(batch_df.sparkSession.conf.getAll)
        job._skip(batch_df, batch_no)

    add_input_file(tmp_path, TOPIC, [])
    original_conf = spark.conf.getAll
    captured_confs = []
    original_start = DataStreamWriter.start
    monkeypatch.setattr(DataStreamWriter, "start", spy_start)
    job = DailyChangelog(spark, f"{tmp_path}/out")
    job.store = capture_batch_conf
    job.drain(str(tmp_path))
    caller_conf_at_start, job_conf = captured_confs
    assert caller_conf_at_start == spark.conf.getAll == original_conf
    assert job_conf["spark.sql.shuffle.partitions"] == "4"
    assert (
        job_conf["spark.sql.session.timeZone"]
        == original_conf["spark.sql.session.timeZone"]
    )


@pytest.mark.parametrize("job_class", [ProductVolumes, OrderService])
def test_batch_is_read_from_source_once(spark, tmp_path, job_class):
    for lines in (SAMPLE_ORDER_LINES[:4], SAMPLE_ORDER_LINES[4:]):
        add_input_file(tmp_path, TOPIC, messages(lines))
    stream_df = stream_table(spark, str(tmp_path), TOPIC, files_per_batch=1)
    query = job_class(spark, f"{tmp_path}/out").start(stream_df, start_at=EARLIEST)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [4, 4]


def test_service_reads_only_batches_committed_to_all_tables(spark, tmp_path):
    service = OrderService(spark, str(tmp_path))
    lookup_keys = {
        "day_orders": "19700101",
        "region_hour_sales": "hub_P_X_1970010100",
        "product_volume": "lamp",
    }
    request_rows = [
        (n, name, key, to_utc_datetime(20_000))
        for n, (name, key) in enumerate(lookup_keys.items())
    ]

    def query_service():
        replies_df = service.answer(
            make_dataframe(spark, request_rows, "lookup_requests")
        )
        return [sales or orders for *_, sales, orders in to_sorted_rows(replies_df)]

    run_micro_batch(service, 0, [make_order_line(0)])
    run_micro_batch(service.products, 1, [make_order_line(0)])
    run_micro_batch(service.regions, 1, [make_order_line(0)])
    assert query_service() == [1, 1, 1]
    run_micro_batch(service, 1, [make_order_line(0)])
    assert query_service() == [2, 2, 2]


def test_requests_get_point_in_time_totals_exactly_once_after_crash(spark, tmp_path):
    def add_order_and_requests(first_request_id, offset_seconds):
        received_ms = START_MS + 1000 * offset_seconds
        request_times = enumerate(
            [to_utc_datetime(received_ms), to_utc_datetime(received_ms - 1)],
            first_request_id,
        )
        request_rows = [
            (request_id, "day_orders", "19700101", ts)
            for request_id, ts in request_times
        ]
        add_input_file(
            tmp_path, TOPIC, messages([make_order_line(0)], received_ms=received_ms)
        )
        add_input_file(tmp_path, "lookup_requests", request_rows)

    def start_query(job, trigger_interval=None):
        streams = (
            stream_table(spark, str(tmp_path), name)
            for name in (TOPIC, "lookup_requests")
        )
        return job.start(job.together(*streams), trigger_interval, EARLIEST)

    def simulate_crash(*_):
        raise RuntimeError("simulated crash")

    add_order_and_requests(10, offset_seconds=1)
    failing_job, job = (LiveService(spark, f"{tmp_path}/out") for _ in range(2))
    failing_job.days.add_orders = simulate_crash
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        start_query(failing_job).awaitTermination()
    add_order_and_requests(20, offset_seconds=2)
    query = start_query(job, trigger_interval="100 milliseconds")
    try:
        query.processAllAvailable()
        add_input_file(
            tmp_path, TOPIC, messages([make_order_line(0)], received_ms=START_MS + 3000)
        )
        query.processAllAvailable()
        mid_run_request = (
            30,
            "day_orders",
            "19700101",
            to_utc_datetime(START_MS + 3000),
        )
        add_input_file(tmp_path, "lookup_requests", [mid_run_request])
        query.processAllAvailable()
    finally:
        query.stop()
    job.drain(str(tmp_path))
    replies = to_sorted_rows(job.result().select("request_id", "orders"))
    assert replies == [(10, 1), (20, 2), (21, 1), (30, 3)]


def test_producer_and_consumer_resume_independently(spark, tmp_path):
    catalog_df = make_dataframe(spark, [("lamp", Decimal(2))], "product_catalog")
    producer = CheckoutFeeder(spark, f"{tmp_path}/feeder", catalog_df)
    consumer = DailyTotals(spark, f"{tmp_path}/consumer")

    def publish_checkouts(first_id):
        products = enumerate(["lamp", "unlisted"], first_id)
        add_input_file(
            tmp_path,
            "checkouts",
            [(n, 0, "ada", name, "X,P,hub") for n, name in products],
        )
        producer.drain(str(tmp_path))

    publish_checkouts(0)
    consumer.catch_up(producer.messages(), EARLIEST)
    publish_checkouts(2)
    assert to_sorted_rows(producer.account(consumer.result())) == [
        ("19700101", 4, 2, 1, 2)
    ]
    updated_totals_df = consumer.catch_up(producer.messages())
    assert to_sorted_rows(producer.account(updated_totals_df)) == [
        ("19700101", 4, 2, 2, 4)
    ]


def test_final_volumes_handle_out_of_order_delivery_without_data_loss(spark, tmp_path):
    job = FinalVolumes(spark, str(tmp_path))

    def get_window_volumes():
        return to_sorted_rows(job.result().select("product_name", "volume", "is_final"))

    run_micro_batch(
        job,
        0,
        [
            make_order_line(START_MS),
            make_order_line(START_MS + 999 * DAY_MS, product="future"),
        ],
    )
    assert get_window_volumes() == [("future", 1, False)] * 3 + [("lamp", 1, False)] * 3
    run_micro_batch(
        job, 1, [make_order_line(0, product="late")], received_ms=START_MS + 100_000
    )
    run_micro_batch(job, 2, [make_order_line(START_MS)])
    assert get_window_volumes()[3:] == [
        ("lamp", 2, False),
        ("lamp", 2, True),
        ("lamp", 2, True),
    ]
    assert to_sorted_rows(job.late.rows().select("product_name", "missed_windows")) == [
        ("late", 3)
    ]


def test_stored_totals_keep_batch_number_and_previous_value(spark, tmp_path):
    job = RegionHourTotals(spark, str(tmp_path))
    run_micro_batch(
        job,
        0,
        [make_order_line(0, price="5"), make_order_line(0, place=("X", "P", "quiet"))],
    )
    run_micro_batch(job, 1, [make_order_line(1, price="-5")])
    assert to_sorted_rows(job.totals.current().drop("hour_key")) == [
        ("hub_P_X_1970010100", Decimal("0.00"), 2, Decimal("5.00"), 1, 1),
        ("quiet_P_X_1970010100", Decimal("1.00"), 1, None, None, 0),
    ]


def test_changelog_emits_only_days_updated_by_each_batch(spark, tmp_path):
    job = DailyChangelog(spark, f"{tmp_path}/out")
    for lines in (
        SAMPLE_ORDER_LINES[:4],
        SAMPLE_ORDER_LINES[4:7],
        SAMPLE_ORDER_LINES[7:],
    ):
        add_input_file(tmp_path, TOPIC, messages(lines))
        changes_df = job.catch_up(
            stream_table(spark, str(tmp_path), TOPIC), start_at=EARLIEST
        )
    assert to_sorted_rows(
        changes_df.select("batch_no", "day_key", "sales", "orders")
    ) == [
        (0, "20220314", Decimal("37.50"), 3),
        (0, "20220315", Decimal("80.00"), 1),
        (1, "20220315", Decimal("97.60"), 4),
        (2, "20220314", Decimal("38.49"), 4),
    ]


def test_late_order_merges_two_sessions(spark, tmp_path):
    job = ConsumerSessions(spark, str(tmp_path))
    boundary_columns = ["first_ts_ms", "last_ts_ms"]
    run_micro_batch(
        job,
        0,
        [
            make_order_line(0),
            make_order_line(60 * MINUTE_MS),
            make_order_line(90 * MINUTE_MS + 1),
        ],
    )
    assert job.result().count() == 3
    run_micro_batch(job, 1, [make_order_line(30 * MINUTE_MS)])
    assert to_sorted_rows(job.result().select(*boundary_columns)) == [
        (0, 3_600_000),
        (5_400_001, 5_400_001),
    ]


def test_late_orders_retract_surge_alerts(spark, tmp_path):
    job = SurgeAlerts(spark, str(tmp_path))
    run_micro_batch(job, 0, [make_order_line(START_MS)] * 5)
    assert job.result().count() == 3
    assert job.result(since=to_utc_datetime(START_MS)).count() == 1
    run_micro_batch(job, 1, [make_order_line(START_MS - MINUTE_MS)] * 2)
    assert job.result().isEmpty()
    assert job.result(since=to_utc_datetime(START_MS)).isEmpty()


def test_orders_with_missed_windows_are_written_to_late_table(spark, tmp_path):
    job = OnTimeVolumes(spark, str(tmp_path))
    ages_s = {"fresh": 60, "one": 80, "two": 100, "all": 120, "ancient": 9999}
    run_micro_batch(
        job,
        0,
        [
            make_order_line(START_MS - 1000 * age, product=name)
            for name, age in ages_s.items()
        ],
    )
    missed_windows_df = job.late.rows().select("product_name", "missed_windows")
    assert dict(to_sorted_rows(missed_windows_df)) == {
        "one": 1,
        "two": 2,
        "all": 3,
        "ancient": 3,
    }
    window_counts_df = job.result().groupBy("product_name").count()
    assert dict(to_sorted_rows(window_counts_df)) == {"fresh": 3, "one": 2, "two": 1}


def test_watermark_drops_orders_for_closed_windows(spark, tmp_path):
    updates = []
    for lines in (SAMPLE_ORDER_LINES[:7], SAMPLE_ORDER_LINES[7:]):
        add_input_file(tmp_path, TOPIC, messages(lines))
        orders_df = parsing.parse_orders(stream_table(spark, str(tmp_path), TOPIC))
        writer = volumes.compute_watermarked_product_volume(
            orders_df, "1 minute"
        ).writeStream
        writer.outputMode("update").foreachBatch(
            lambda batch_df, _: updates.extend(to_sorted_rows(batch_df))
        )
        writer.trigger(availableNow=True).option(
            "checkpointLocation", f"{tmp_path}/checkpoint"
        )
        writer.start().awaitTermination()
    assert len(updates) == 13
    assert sum(volume for *_, volume in updates) == 3 * 7


def test_window_length_must_be_multiple_of_slide():
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindows(length_ms=50_000, slide_ms=20_000)


def test_polling_reads_only_committed_batches(spark, tmp_path):
    # Each batch adds one order to each of 20 days, so its output spans multiple files.
    days = range(20)
    for _ in range(3):
        add_input_file(
            tmp_path, TOPIC, messages([make_order_line(day * DAY_MS) for day in days])
        )
    day_keys = [f"197001{day + 1:02}" for day in days]
    request_rows = [
        (request_id, "day_orders", " ".join(day_keys), to_utc_datetime(0))
        for request_id in range(5)
    ]
    requests_df = make_dataframe(spark, request_rows, "lookup_requests")
    job = DailyTotals(spark, f"{tmp_path}/out")
    query = job.start(stream_table(spark, str(tmp_path), TOPIC, 1), start_at=EARLIEST)

    polls_df = poll_daily_totals(job, query, requests_df, every_seconds=0.1)

    poll_counts = to_sorted_rows(
        polls_df.groupBy("poll_no", "batches_seen", "orders").count()
    )
    assert all(
        orders == batches_seen and count == len(days)
        for _, batches_seen, orders, count in poll_counts
    )
    progress = [batches_seen for _, batches_seen, *_ in poll_counts]
    assert progress == sorted(progress)
    assert progress[0] < progress[-1] == 3
    replies_df = lookups.build_daily_replies(
        requests_df, polls_df.filter(polls_df.poll_no == poll_counts[-1][0])
    )
    expected_reply = "[" + ",".join(f'["{key}",3]' for key in day_keys) + "]"
    assert to_sorted_rows(replies_df.select("reply")) == [(expected_reply,)] * len(
        request_rows
    )


def test_refreshes_include_every_order_when_batches_are_slow(spark, tmp_path):
    for minute in (0, 2):
        message_rows = messages(
            [make_order_line(0, product=f"p{minute}")], received_ms=minute * MINUTE_MS
        )
        add_input_file(tmp_path, TOPIC, message_rows)
        os.utime(max((tmp_path / f"{TOPIC}.parquet").iterdir()), (minute, minute))
    fake_clock = itertools.count(step=120).__next__
    job = LiveVolumes(
        spark, f"{tmp_path}/out", SlidingWindows(slide_ms=1_000), fake_clock
    )
    refreshes_df = job.refresh_until_idle(
        stream_table(spark, str(tmp_path), TOPIC, 1), EARLIEST
    )
    assert to_sorted_rows(refreshes_df.select("refresh_no", "product_name")) == [
        (0, "p0"),
        (1, "p2"),
    ]


def test_live_volumes_expire_when_stream_is_idle(spark, tmp_path):
    add_input_file(
        tmp_path,
        TOPIC,
        messages([make_order_line(0, product="old")], received_ms=START_MS - 50_000),
    )
    add_input_file(tmp_path, TOPIC, messages([make_order_line(0, product="new")] * 2))

    def refresh(elapsed_seconds):
        now = START_MS / 1000 + elapsed_seconds
        job = LiveVolumes(
            spark, f"{tmp_path}/out", SlidingWindows(slide_ms=2_000), lambda: now
        )
        volumes_df = job.refresh(
            stream_table(spark, str(tmp_path), TOPIC), times=1, start_at=EARLIEST
        )
        return dict(to_sorted_rows(volumes_df.select("product_name", "volume")))

    assert refresh(0) == {"old": 1, "new": 2}
    assert refresh(20) == {"new": 2}
    assert refresh(60) == {}


def test_skipped_backlog_does_not_count_as_refresh(spark, tmp_path):
    add_input_file(tmp_path, TOPIC, messages([make_order_line(0)]))
    job = LiveVolumes(spark, f"{tmp_path}/out", SlidingWindows(slide_ms=2_000))
    job.refresh(stream_table(spark, str(tmp_path), TOPIC), times=2)
    assert job.live.last_batch() >= 2
