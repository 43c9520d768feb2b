"""Check that streaming results are independent of micro-batch boundaries, input order and crashes."""

import inspect
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_results_equal, run_duckdb_query
from tests.samples import add_input_file, awkward_shop
from tillstream.plans.registry import get_reference_sql
from tillstream.sources.sinks import BatchTable
from tillstream.sources.tables import read_table, stream_table
from tillstream.streaming.ingest import FeedQuality, OrderIngest, RawArchive
from tillstream.streaming.job import EARLIEST, AppendJob
from tillstream.streaming.publishing import CheckoutPublisher
from tillstream.streaming.requests import RequestReplies
from tillstream.streaming.sellers import ResumedSellerTotals, SellerTotals
from tillstream.streaming.service import OrderService
from tillstream.streaming.sessions import ConsumerSessions
from tillstream.streaming.totals import DailyTotals, RegionHourTotals
from tillstream.streaming.volumes import (
    FinalVolumes,
    Leaderboard,
    OnTimeVolumes,
    ProductVolumes,
    SurgeAlerts,
)

STREAMS = {
    "order_service_answers": OrderService,
    "top_products_per_window_stream": Leaderboard,
    "product_surge_alerts_stream": SurgeAlerts,
    "resume_seller_totals": ResumedSellerTotals,
    "seller_totals_stream": SellerTotals,
    "on_time_product_volume_stream": OnTimeVolumes,
    "final_product_volume_stream": FinalVolumes,
    "daily_totals_stream": DailyTotals,
    "region_hour_totals_stream": RegionHourTotals,
    "sliding_product_volume_stream": ProductVolumes,
    "consumer_sessions_stream": ConsumerSessions,
    "ingest_order_stream": OrderIngest,
    "feed_quality_stream": FeedQuality,
    "request_stream_lookup": RequestReplies,
    "read_order_stream": RawArchive,
    "publish_checkouts_stream": CheckoutPublisher,
}


def crash_after_next_write(job):
    """Make the job fail immediately after writing a batch to any of its tables."""
    for attribute in vars(getattr(job, "outbox", job)).values():
        if isinstance(attribute, BatchTable):
            attribute.write = crash_after(attribute.write)


def crash_after_next_batch(job):
    """Make the job fail after writing a batch to all its tables, before the checkpoint commit."""
    job.store = crash_after(job.store)


def delete_checkpoint_commit(job, batch_id):
    """Delete a batch's commit files to simulate a crash between a built-in sink write and its commit."""
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        Path(job.folder, "checkpoint", "commits", filename).unlink()


def crash_after(func):
    def wrapper(*args):
        func(*args)
        raise RuntimeError("simulated crash")

    return wrapper


@pytest.fixture(scope="module")
def finished_jobs(spark, side_by_side, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")

    def run(name):
        """Process the input as three interleaved batches, crashing during the second and after the third."""
        job_class, data_dir = STREAMS[name], root / name
        options = {}
        if "writes" in inspect.signature(job_class).parameters:
            options["writes"] = read_table(spark, awkward_dir, "stored_totals")
        if job_class is CheckoutPublisher:
            options["catalog"] = read_table(spark, awkward_dir, "product_catalog")

        def create_job(split_index=None):
            if split_index is not None:
                add_input_file(
                    data_dir,
                    job_class.source,
                    awkward_shop()[job_class.source][split_index::3],
                )
            return job_class(spark, f"{data_dir}/out", **options)

        def process_available_input(job):
            stream_df = stream_table(
                spark, str(data_dir), job.source, files_per_batch=1
            )
            job.start(stream_df, start_at=EARLIEST).awaitTermination()

        def run_with_crash(job, batch_id, inject_failure):
            if isinstance(job, AppendJob):
                process_available_input(job)
                delete_checkpoint_commit(job, batch_id)
            else:
                inject_failure(job)
                with pytest.raises(StreamingQueryException, match="simulated crash"):
                    process_available_input(job)

        process_available_input(create_job(0))
        run_with_crash(create_job(1), 1, crash_after_next_write)
        process_available_input(create_job())
        run_with_crash(create_job(2), 2, crash_after_next_batch)
        job = create_job()
        process_available_input(job)
        return job

    return side_by_side(test_result_survives_cuts_and_crashes, run)


@pytest.mark.parametrize("name", STREAMS)
def test_result_survives_cuts_and_crashes(spark, finished_jobs, awkward_dir, name):
    job = finished_jobs[(name,)].result()
    expected = run_duckdb_query(get_reference_sql(name), awkward_dir)
    if isinstance(job, OrderService):
        result_df = job.answer(read_table(spark, awkward_dir, "lookup_requests"))
    else:
        result_df = job.archive.rows() if isinstance(job, RawArchive) else job.result()
    assert_results_equal(result_df.select(*expected.schema.names), expected)
    if hasattr(job, "quarantine"):
        expected_quarantine = run_duckdb_query(
            get_reference_sql("quarantine_order_lines"), awkward_dir
        )
        assert_results_equal(job.quarantine.rows(), expected_quarantine)
