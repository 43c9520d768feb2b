"""Base classes that manage a streaming job's folder, checkpoint and starting position.

The three job types differ in how they store state:

* :class:`AppendJob` is stateless and writes final rows through Spark's built-in Parquet sink.
* :class:`AggregateJob` keeps low-cardinality keys, such as days, in Spark's state store and
  upserts their aggregates.
* :class:`TableJob` merges each micro-batch into stored tables. It suits high-cardinality keys that
  may never expire, such as per-product windows, which would fill the executors' state stores.
"""

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.sources import files
from tillstream.sources.scratch import resolve_job_folder
from tillstream.sources.sinks import KeyedTable
from tillstream.sources.tables import stream_table

log = logging.getLogger(__name__)

EARLIEST = "earliest"
LATEST = "latest"

_STARTED_MARKER_PREFIX = "_STARTED."


class StreamJob(ABC):
    """Base class for a streaming query and the tables that it maintains.

    Spark replays an interrupted batch from the checkpoint with the same rows, and table writes are
    idempotent per batch number. This gives exactly-once results across restarts that use the same
    folder.

    ``identity_params`` are settings that affect the meaning of stored rows, such as a time zone.
    Restarting in the same folder with a different job or different values raises an error.
    """

    source = "order_messages"
    # Storage layout version. Increment it when stored rows change meaning, to reject older folders.
    layout = 1
    spark_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str, *identity_params: object):
        self.spark = spark
        self.folder = folder
        param_slugs = (
            re.sub(r"[^\w+=-]+", "_", str(value)).strip("_")
            for value in identity_params
        )
        layout_suffix = [f"layout{self.layout}"] if self.layout > 1 else []
        self._identity = ".".join([type(self).__name__, *param_slugs, *layout_suffix])

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Unused columns are pruned from the source scan."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables. Partial batches are never visible."""

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataStreamWriter:
        """Build the writer for the prepared stream."""

    def _backlog_writer(self, df: DataFrame) -> DataStreamWriter:
        """Build the writer for a skipped backlog, whose batches are committed with no rows."""
        return self._writer(df)

    def _seed(self) -> None:
        """Write the initial state, if any. Runs again if the first start is interrupted."""

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        start_at: str = LATEST,
        name: str | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if omitted.

        On the first start, ``start_at`` selects the earliest or latest position in the stream.
        Later starts resume from the checkpoint. ``name`` labels the query in Spark's logs and
        metrics. The query runs in a cloned session.
        """
        if start_at not in (EARLIEST, LATEST):
            raise ValueError(
                f"start_at is {EARLIEST!r} or {LATEST!r}, not {start_at!r}"
            )
        stored_identity = _read_started_marker(self.spark, self.folder)
        if stored_identity not in (None, self._identity):
            raise ValueError(
                f"{self.folder} belongs to {stored_identity}, not to {self._identity}"
            )
        if stored_identity is None:
            log.info("first start of %s, at the %s row", self._identity, start_at)
            self._seed()
            if start_at == LATEST or self._logs_first_batch("offsets"):
                self._skip_backlog(stream_df, name)
            files.touch(
                self.spark, f"{self.folder}/{_STARTED_MARKER_PREFIX}{self._identity}"
            )
        writer = self._writer(
            _with_isolated_session(self.prepare(stream_df), self.spark_settings)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return self._launch(writer.trigger(**trigger), name)

    def catch_up(self, stream_df: DataFrame, start_at: str = LATEST) -> DataFrame:
        """Run the job to completion with an ``availableNow`` trigger and return the result."""
        self.start(stream_df, start_at=start_at).awaitTermination()
        return self.result()

    def drain(self, data_dir: str, name: str | None = None) -> None:
        """Consume all unprocessed rows of the job's source table in ``data_dir``."""
        stream_df = stream_table(self.spark, data_dir, self.source)
        self.start(stream_df, start_at=EARLIEST, name=name).awaitTermination()

    @classmethod
    def over_table(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        **options,
    ) -> DataFrame:
        """Drain the job's source table in ``data_dir`` and return the result."""
        job = cls(spark, resolve_job_folder(spark, output_dir), **options)
        job.drain(data_dir)
        return job.result()

    def _skip_backlog(self, stream_df: DataFrame, name: str | None) -> None:
        """Commit the existing backlog as batch 0 without reading it.

        Spark logs a batch's end offsets before running it, so every retry uses the same backlog
        boundary as the first attempt.
        """
        if not self._logs_first_batch("commits"):
            empty_df = _with_isolated_session(
                self.prepare(stream_df.filter(F.lit(False))), self.spark_settings
            )
            self._launch(
                self._backlog_writer(empty_df).trigger(once=True), name
            ).awaitTermination()

    def _logs_first_batch(self, log_name: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/checkpoint/{log_name}/0")

    def _launch(self, writer: DataStreamWriter, name: str | None) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.queryName(name) if name else writer).start()


class AppendJob(StreamJob):
    """A job that appends rows with the given ``schema`` to the plain Parquet table ``table``."""

    table: str
    schema: str

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/{self.table}"
        )

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{self.table}"
        )


class TableJob(StreamJob):
    """A job that passes each micro-batch to :meth:`store` through ``foreachBatch``."""

    spark_settings = {
        # Batches are cached only briefly, and compression costs nearly as much as parsing.
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
        # A small batch would otherwise write a file for every shuffle partition.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # The default timestamp encoding is slow to write and has no column statistics.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of the prepared stream. Implementations must be idempotent."""

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.outputMode("update").foreachBatch(self.store)

    def _backlog_writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.outputMode("update").foreachBatch(self._skip)

    def _skip(self, batch_df: DataFrame, batch_no: int) -> None:
        """Skip a batch without reading it."""


class AggregateJob(TableJob):
    """A job whose ``prepare`` aggregates the stream by low-cardinality keys, such as days or hours.

    Spark manages the state and emits the rows updated by each batch, which are then upserted.
    """

    schema: str
    keys: list[str]

    # Every state partition costs a task and files in each batch. The input is still read and
    # pre-aggregated by the whole cluster.
    spark_settings = {**TableJob.spark_settings, "spark.sql.shuffle.partitions": "4"}

    def __init__(self, spark: SparkSession, folder: str, *identity_params: object):
        super().__init__(spark, folder, *identity_params)
        self.totals = KeyedTable(spark, f"{folder}/totals", self.schema, self.keys)

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        if self.totals.holds(batch_no):
            self._skip(batch_df, batch_no)
        else:
            self.totals.write(batch_no, batch_df)

    def result(self) -> DataFrame:
        return self.totals.rows()

    def _skip(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write to the noop sink, since Spark only updates its state when a batch is evaluated."""
        batch_df.write.format("noop").mode("append").save()


def get_job_class_name(spark: SparkSession, folder: str) -> str | None:
    """Return the class name of the job that owns ``folder``, or None if none has started there."""
    identity = _read_started_marker(spark, folder)
    return identity and identity.partition(".")[0]


def _read_started_marker(spark: SparkSession, folder: str) -> str | None:
    markers = (
        name
        for name in files.child_names(spark, folder)
        if name.startswith(_STARTED_MARKER_PREFIX)
    )
    return next((name.removeprefix(_STARTED_MARKER_PREFIX) for name in markers), None)


def _with_isolated_session(
    stream_df: DataFrame, settings: Mapping[str, str]
) -> DataFrame:
    """Rebind the stream to a cloned session so that ``settings`` do not affect other queries."""
    shared_session = stream_df.sparkSession
    view_name = f"stream_{uuid4().hex}"
    stream_df.createTempView(view_name)
    try:
        # Unlike a new session, a clone keeps the caller's settings, views and data sources.
        cloned_session = SparkSession(
            shared_session.sparkContext, shared_session._jsparkSession.cloneSession()
        )
        for name, value in settings.items():
            cloned_session.conf.set(name, value)
        return cloned_session.table(view_name)
    finally:
        shared_session.catalog.dropTempView(view_name)
