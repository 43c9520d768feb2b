"""Jobs shuffle and write a bounded number of rows per order, regardless of order density."""

import random
from decimal import Decimal

from tests.compare import to_sorted_rows
from tests.samples import (
    START_MS,
    make_dataframe,
    to_utc_datetime,
    make_order_line,
    messages,
)
from tillstream.models.recommend import recommend
from tillstream.plans.inputs import MODEL_CUTOFF
from tillstream.streaming.service import LiveService


def count_records_written(stages):
    return sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)


def test_recommend_does_not_shuffle_consumer_product_cross_join(spark, stages_of):
    rng = random.Random(5)
    num_consumers = 3000
    num_products = 400
    rows = [
        (ts_ms, f"c{consumer}", f"p{product}", Decimal(1), "X", "P", "hub")
        for consumer in range(num_consumers)
        for ts_ms, product in enumerate(rng.sample(range(num_products), 6))
    ]
    orders_df = make_dataframe(spark, rows, "order_history")
    stages = stages_of(
        "recommend", lambda: recommend(orders_df, MODEL_CUTOFF).toArrow()
    )
    assert count_records_written(stages) < 25 * len(rows)


def test_live_service_writes_bounded_rows_per_order_with_auto_broadcast_disabled(
    spark, tmp_path, stages_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    timestamps = range(START_MS, START_MS + 200_000, 10)
    orders = [
        messages([make_order_line(ts_ms)], ts_ms, ts_ms)[0] for ts_ms in timestamps
    ]
    key_by_service = {"day_orders": "20231225", "product_volume": "lamp"}
    requests = [
        (ts_ms + n, service, key, to_utc_datetime(ts_ms))
        for ts_ms in timestamps[::100]
        for n, (service, key) in enumerate(key_by_service.items())
    ]
    job = LiveService(session, str(tmp_path))
    batch_df = job.together(
        make_dataframe(session, orders, "order_messages"),
        make_dataframe(session, requests, "lookup_requests"),
    )
    stages = stages_of("batch", lambda: job.store(job.prepare(batch_df), 0))
    assert count_records_written(stages) < 3 * len(orders)
    replies = dict(to_sorted_rows(job.result().select("request_id", "orders")))
    assert len(replies) == len(requests)
    assert (replies[START_MS + 70_000], replies[START_MS + 70_001]) == (7001, 6000)
