"""Tests that file streams read old and partitioned files and skip exactly the initial backlog."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_results_equal, to_sorted_rows, run_duckdb_query
from tests.samples import add_input_file, make_order_line, messages
from tillstream.plans.registry import JOBS, get_reference_sql
from tillstream.sources import text
from tillstream.sources.tables import read_table, stream_table
from tillstream.streaming.job import EARLIEST, LATEST
from tillstream.streaming.totals import DailyTotals

TOPIC = "order_messages"


@pytest.mark.parametrize("as_text", [False, True])
def test_stream_processes_month_old_file(spark, tmp_path, as_text):
    input_dir = tmp_path / f"{TOPIC}.parquet"
    input_dir.mkdir()
    for age_days in (0, 30):
        if as_text:
            (input_dir / f"{age_days}.txt").write_text(make_order_line(0))
            stream_df = text.read_order_stream(spark, str(input_dir))
        else:
            add_input_file(tmp_path, TOPIC, messages([make_order_line(0)]))
            stream_df = stream_table(spark, str(tmp_path), TOPIC)
        os.utime(max(input_dir.iterdir()), (time.time() - age_days * 86_400,) * 2)
        totals_df = DailyTotals(spark, f"{tmp_path}/out").catch_up(stream_df, EARLIEST)
    assert to_sorted_rows(totals_df.select("orders")) == [(2,)]


@pytest.mark.parametrize(
    ("failing", "restart_at"),
    [
        ("tillstream.streaming.totals.DailyTotals._skip", LATEST),
        ("tillstream.streaming.totals.DailyTotals._skip", EARLIEST),
        ("tillstream.sources.files.touch", LATEST),
    ],
)
def test_backlog_cutoff_is_unchanged_after_crash(
    spark, tmp_path, monkeypatch, failing, restart_at
):
    def process_available(start_at):
        stream_df = stream_table(spark, str(tmp_path), TOPIC, files_per_batch=1)
        return DailyTotals(spark, f"{tmp_path}/out").catch_up(stream_df, start_at)

    def simulate_crash(*_):
        raise ConnectionError("simulated crash")

    for _ in range(3):
        add_input_file(tmp_path, TOPIC, messages([make_order_line(0, price="100")]))
    with monkeypatch.context() as patch, pytest.raises(
        (StreamingQueryException, ConnectionError)
    ):
        patch.setattr(failing, simulate_crash)
        process_available(LATEST)
    add_input_file(tmp_path, TOPIC, messages([make_order_line(0, price="2")]))
    assert to_sorted_rows(process_available(restart_at).select("sales", "orders")) == [
        (2, 1)
    ]


@pytest.mark.parametrize(
    ("job", "partitioned_by"),
    [
        ("daily_totals_stream", {TOPIC: "extra"}),
        (
            "request_stream_lookup",
            {"lookup_requests": "service", "stored_totals": "store_name"},
        ),
    ],
)
def test_stream_reads_partitioned_tables(
    spark, awkward_dir, tmp_path, job, partitioned_by
):
    for table_name, partition_column in partitioned_by.items():
        df = read_table(spark, awkward_dir, table_name).withColumn(
            "extra", F.hash("*") % 2
        )
        df.write.partitionBy(partition_column).parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    assert_results_equal(
        JOBS[job](spark, str(tmp_path)),
        run_duckdb_query(get_reference_sql(job), awkward_dir),
    )
