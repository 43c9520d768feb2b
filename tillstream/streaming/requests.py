"""Long-running lookups that serve a request stream or repeatedly poll a fixed set of requests."""

import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators import lookups, versions
from tillstream.sources.scratch import write_table
from tillstream.sources.sinks import BatchTable
from tillstream.streaming.job import AppendJob
from tillstream.streaming.totals import DailyTotals

POLL_SECONDS = 10


class RequestReplies(AppendJob):
    """Answer each streamed request once from the versioned store ``writes``.

    The store's current values are computed at job start rather than per batch, and saved as a
    snapshot in the job's folder. The stream is joined to that snapshot and appended to ``replies``.
    """

    source = "lookup_requests"
    table = "replies"
    schema = (
        "request_id bigint, key_pos int, service string, request_key string, "
        "amount decimal(18,2), batch_id bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, writes: DataFrame):
        super().__init__(spark, folder)
        self.writes = writes

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        totals_df = versions.get_current_totals(
            versions.filter_sales_writes(self.writes)
        )
        return lookups.lookup_stored_totals(
            stream_df, _write_snapshot(totals_df, f"{self.folder}/values")
        )


def poll_daily_totals(
    job: DailyTotals,
    query: StreamingQuery,
    requests_df: DataFrame,
    every_seconds: float = POLL_SECONDS,
) -> DataFrame:
    """Poll the requested days' totals periodically while ``query`` runs, and once after it ends.

    Each poll captures the number of committed batches, ``batches_seen``, and reads only those, so
    it sees a consistent snapshot despite concurrent writes. It writes one row per matched day, even
    if requested multiple times, to the job's ``polls`` table, which is returned.
    :func:`~tillstream.operators.lookups.build_daily_replies` converts a poll's rows into replies.
    """
    polls_table = BatchTable(
        job.spark,
        f"{job.folder}/polls",
        "poll_no bigint, batches_seen bigint, day_key string, sales decimal(28,2), orders bigint",
    )
    daily_requests_df = lookups.filter_by_service(
        requests_df, lookups.DAY_SALES, lookups.DAY_ORDERS
    )
    day_keys_df = (
        lookups.explode_request_keys(daily_requests_df, "day_key")
        .select("day_key")
        .distinct()
    )
    day_keys_df = _write_snapshot(day_keys_df, f"{job.folder}/polled_days")

    def poll() -> None:
        poll_no = polls_table.next_batch()
        batches_seen = job.totals.next_batch()
        metadata_cols = {"poll_no": F.lit(poll_no), "batches_seen": F.lit(batches_seen)}
        polls_table.write(
            poll_no,
            job.totals.lookup(day_keys_df, before=batches_seen).withColumns(
                metadata_cols
            ),
        )

    terminated = False
    while not terminated:
        next_poll_at = time.monotonic() + every_seconds
        poll()
        terminated = query.awaitTermination(max(next_poll_at - time.monotonic(), 0.01))
    poll()
    return polls_table.rows()


def _write_snapshot(df: DataFrame, folder: str) -> DataFrame:
    """Write a snapshot in the job's folder. Unlike a scratch table, it must last the whole run."""
    return write_table(df, f"{folder}/{uuid4().hex}")
