"""Parquet tables with atomic, idempotent writes of numbered batches.

``foreachBatch`` may deliver a batch twice, and Spark's Parquet sink cannot update rows. These
tables solve both problems with plain Spark writes. Each write goes to a new folder named after
its batch range, and is committed by creating an empty marker file next to that folder::

    totals/from_0/batches_17_17_<random>/part-00000.parquet
    totals/from_0/batches_17_17_<random>.done

Files are never overwritten or deleted, so readers see a consistent snapshot while a job writes.
Each table supports only one writer at a time.
"""

import logging
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import reduce
from itertools import groupby, repeat
from operator import or_
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.sources import files

log = logging.getLogger(__name__)

# Streaming batch numbers start at 0, so the initial state is stored as the batch before that.
SEED_BATCH = -1

# Batches per group folder. Grouping keeps directory listings small for long-running jobs.
_GROUP_BATCHES = 1024

# Maximum number of period ranges in a lookup filter. Ranges are split at the largest gaps.
_PERIOD_RANGES = 24

_GROUP_NAME_PATTERN = re.compile(r"from_(-?\d+)")
_MARKER_NAME_PATTERN = re.compile(r"(batches_(-?\d+)_(-?\d+)_[0-9a-f]+)\.done")
_SINGLE_BATCH_PATTERN = re.compile(r"batches_(-?\d+)_\1_[0-9a-f]+")
_SINGLE_BATCH_JVM_PATTERN = r"batches_(?<batch>-?\d+)_\k<batch>_[0-9a-f]+"


class _BatchFolder(NamedTuple):
    first: int
    last: int
    path: str


def _get_group_start(folder: _BatchFolder) -> int:
    return folder.last - folder.last % _GROUP_BATCHES


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes. Spark recomputes partitions lost with an executor."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class BatchTable:
    """An append-only table that stores each row's batch number in ``batch_no``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(f"{schema}, batch_no bigint")

    def last_batch(self) -> int | None:
        """Return the latest committed batch number, or None if there is none."""
        return next((folder.last for folder in self._folders()), None)

    def next_batch(self) -> int:
        """Return the batch number for the next run of a non-streaming job."""
        last_batch_no = self.last_batch()
        return 0 if last_batch_no is None else last_batch_no + 1

    def holds(self, batch_no: int) -> bool:
        """Return whether a batch is already committed, e.g. when it is replayed after a crash."""
        last_batch_no = self.last_batch()
        if last_batch_no is None or batch_no > last_batch_no:
            return False
        if batch_no not in (last_batch_no, SEED_BATCH):
            raise ValueError(
                f"{self.path} is at batch {last_batch_no} and cannot take batch {batch_no}: "
                "a table must stay with the checkpoint that filled it"
            )
        log.info("%s holds batch %d already", self.path, batch_no)
        return True

    def write(self, batch_no: int, rows: DataFrame) -> None:
        """Write a batch's declared columns, unless the batch is already committed."""
        if not self.holds(batch_no):
            self._save(batch_no, batch_no, rows.withColumn("batch_no", F.lit(batch_no)))

    def read(self, since: int = SEED_BATCH, before: int | None = None) -> DataFrame:
        """Read all rows written by batches from ``since`` (inclusive) to ``before`` (exclusive).

        Only the first and last groups are read batch by batch. Each group in between is read
        through a single path.
        """
        boundary_folders = []
        group_paths = []
        uncommitted_names = []
        for group_start, folders in groupby(
            self._folders(since, before, merged=False), _get_group_start
        ):
            if not boundary_folders or group_start < since:
                boundary_folders += folders
            else:
                group_paths.append(f"{self.path}/from_{group_start}")
                committed_names = {folder.path.rpartition("/")[2] for folder in folders}
                names = (
                    match[0]
                    for match in self._children(group_paths[-1], _SINGLE_BATCH_PATTERN)
                )
                uncommitted_names += (
                    name for name in names if name not in committed_names
                )
        if not group_paths:
            return self._scan(boundary_folders)
        folder_name = F.regexp_extract(
            "_metadata.file_path", f"/({_SINGLE_BATCH_JVM_PATTERN})/[^/]+$", 1
        )
        groups_df = self.spark.read.schema(self.schema).parquet(
            *map(files.literal, group_paths),
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
        )
        return self._scan(boundary_folders).union(
            groups_df.filter(~folder_name.isin("", *uncommitted_names))
        )

    def latest(self) -> DataFrame:
        """Return the latest batch's rows, for tables where each batch is a full snapshot."""
        next_batch_no = self.next_batch()
        return self.read(since=next_batch_no - 1, before=next_batch_no).drop("batch_no")

    def rows(self) -> DataFrame:
        """Return all rows, without the ``batch_no`` column."""
        return self.read().drop("batch_no")

    def _save(self, first_batch_no: int, last_batch_no: int, rows: DataFrame) -> None:
        group_start = last_batch_no - last_batch_no % _GROUP_BATCHES
        folder = f"{self.path}/from_{group_start}/batches_{first_batch_no}_{last_batch_no}_{uuid4().hex}"
        rows.selectExpr(*self._typed(self.schema.names)).write.parquet(folder)
        files.touch(self.spark, f"{folder}.done")
        log.info("wrote %s", folder)

    def _scan(self, folders: Sequence[_BatchFolder]) -> DataFrame:
        if folders:
            paths = [files.literal(folder.path) for folder in folders]
            return self.spark.read.schema(self.schema).parquet(*paths)
        # LIMIT 0 lets the optimizer detect an empty relation and prune joins and unions with it.
        return self.spark.sql(
            f"SELECT {', '.join(self._typed(repeat('NULL')))} LIMIT 0"
        )

    def _typed(self, exprs: Iterable[str]) -> list[str]:
        return [
            f"CAST({expr} AS {field.dataType.simpleString()}) AS {field.name}"
            for field, expr in zip(self.schema, exprs)
        ]

    def _folders(
        self, since: int = SEED_BATCH, before: int | None = None, merged: bool = True
    ) -> Iterator[_BatchFolder]:
        """Yield committed folders, newest first, covering each batch in the range exactly once."""
        upper_bound = math.inf if before is None else before
        group_starts = [
            int(match[1]) for match in self._children(self.path, _GROUP_NAME_PATTERN)
        ]
        for group_start in sorted(group_starts, reverse=True):
            if not since - _GROUP_BATCHES < group_start < upper_bound:
                continue
            for folder in self._complete_in(group_start):
                is_eligible = since <= folder.first and (
                    merged or folder.first == folder.last
                )
                if is_eligible and folder.last < upper_bound:
                    upper_bound = folder.first
                    yield folder

    def _complete_in(self, group_start: int) -> list[_BatchFolder]:
        """List a group's committed folders, newest first, breaking ties by widest batch range."""
        path = f"{self.path}/from_{group_start}"
        markers = self._children(path, _MARKER_NAME_PATTERN)
        folders = [
            _BatchFolder(int(match[2]), int(match[3]), f"{path}/{match[1]}")
            for match in markers
        ]
        return sorted(
            folders, key=lambda folder: (-folder.last, folder.first, folder.path)
        )

    def _children(self, path: str, pattern: re.Pattern) -> Iterator[re.Match]:
        return filter(None, map(pattern.fullmatch, files.child_names(self.spark, path)))


class KeyedTable(BatchTable):
    """An upsert table. Each batch has at most one row per key, and the latest batch wins.

    :meth:`read` returns the table's changelog, and :meth:`rows` returns its current state.

    ``period`` names a numeric or digit-string column that is derived from the key and increases as
    the feed progresses, such as the hour. Files are sorted by period and key, and lookups filter on
    the period to avoid a full table scan. Every ``merge_every`` folders are compacted into one,
    recursively, which keeps the number of folders to read logarithmic in the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        period: str | None = None,
        merge_every: int = 16,
    ):
        if merge_every < 2:
            raise ValueError("a merge takes at least two folders")
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.period = period
        self.merge_every = merge_every

    def write(self, batch_no: int, rows: DataFrame) -> None:
        """Upsert a batch, unless it is already committed."""
        if (
            batch_no > 0
            and batch_no % self.merge_every == 0
            and not self.holds(batch_no)
        ):
            self._merge_before(batch_no)
        super().write(batch_no, rows)

    def insert_new(self, batch_no: int, rows: DataFrame) -> None:
        """Insert only the rows whose keys are not already in the table."""
        if not self.holds(batch_no):
            with self._for_lookup(rows):
                existing_df = self.lookup(rows, before=batch_no)
                self.write(batch_no, rows.join(existing_df, self.keys, "left_anti"))

    def current(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key with its ``batch_no``, unaffected by later writes."""
        return self._newest(list(self._folders(before=before)))

    def rows(self) -> DataFrame:
        """Return the latest row per key, without the ``batch_no`` column."""
        return self.current().drop("batch_no")

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the current rows that match ``keys_df`` on the key columns it contains."""
        folders = list(self._folders(before=before))
        if not folders:
            return self._scan(folders)
        join_keys = [key for key in self.keys if key in keys_df.columns]
        stored_df = self._scan(folders).filter(self._in_periods_of(keys_df))
        matched_df = stored_df.join(
            keys_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        return self._newest(folders, matched_df)

    def _for_lookup(self, rows: DataFrame) -> AbstractContextManager:
        """Cache ``rows`` for a lookup, unless the table is empty and the lookup won't read them."""
        return nullcontext() if self.last_batch() is None else cached(rows)

    def _in_periods_of(self, keys_df: DataFrame) -> Column:
        if not self.period:
            return F.lit(True)
        period_window = Window.orderBy("first")
        gap = F.col("first").try_cast("double") - F.col("before").try_cast("double")
        starts = sorted(
            keys_df.select(F.col(self.period).alias("first"))
            .distinct()
            .dropna()
            .withColumn("before", F.lag("first").over(period_window))
            .withColumn("last", F.max("first").over(Window.partitionBy()))
            .orderBy(F.desc_nulls_first(gap))
            .take(_PERIOD_RANGES)
        )
        ends = [start.before for start in starts[1:]] + [
            start.last for start in starts[:1]
        ]
        range_filters = [
            F.col(self.period).between(row.first, end) for row, end in zip(starts, ends)
        ]
        return reduce(or_, range_filters, F.lit(False))

    def _newest(
        self, folders: Sequence[_BatchFolder], rows: DataFrame | None = None
    ) -> DataFrame:
        rows = self._scan(folders) if rows is None else rows
        if len(folders) > 1:
            value_columns = (
                name for name in self.schema.names if name not in self.keys
            )
            rows = rows.groupBy(*self.keys).agg(
                *(self._fold(name).alias(name) for name in value_columns)
            )
        return rows.selectExpr(*self._typed(self.schema.names))

    def _fold(self, column: str) -> Column:
        """Return the aggregate expression that computes a column's current value for a key."""
        return F.max_by(column, "batch_no")

    def _merge_before(self, batch_no: int) -> None:
        num_batches = self.merge_every
        while batch_no % (num_batches * self.merge_every) == 0:
            num_batches *= self.merge_every
        first_batch_no = batch_no - num_batches
        rows = self._newest(list(self._folders(since=first_batch_no)))
        if self.period:
            # Range-partition so that a lookup for a late order reads only its period's files.
            rows = rows.repartitionByRange(self.period, *self.keys)
        self._save(first_batch_no, batch_no - 1, rows)

    def _save(self, first_batch_no: int, last_batch_no: int, rows: DataFrame) -> None:
        if self.period:
            rows = rows.sortWithinPartitions(self.period, *self.keys)
        super()._save(first_batch_no, last_batch_no, rows)


class MergeOnReadTable(KeyedTable):
    """Merge-on-read running totals, where the cost of writing a batch depends only on its size.

    A batch writes its increments without reading stored rows, regardless of the age or number of
    its keys. Reads, lookups and compactions aggregate each key's rows with the functions in
    ``measures``, such as ``F.sum`` and ``F.max``. Compaction keeps the number of rows to read per
    key logarithmic in the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        measures: Mapping[str, Callable[[str], Column]],
        period: str | None = None,
    ):
        super().__init__(spark, path, schema, keys, period)
        self.measures = measures

    def _fold(self, column: str) -> Column:
        return self.measures.get(column, F.max)(column)


Combine = Callable[[Column, Column], Column]


def plus(increment: Column, previous: Column) -> Column:
    """Add an increment to the previous sum or count, treating null (a new key) as zero."""
    return increment + F.coalesce(previous, F.lit(0))


class TotalsTable(KeyedTable):
    """Merge-on-write running totals, where every stored version is a cumulative total.

    Each batch reads the periods it updates, so this works best with few keys per period.
    ``measures`` maps each column to the function that combines it with its stored value:
    :func:`plus`, ``F.least`` or ``F.greatest``. Declare a ``previous_<measure>`` column to also
    store the previous value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        measures: Mapping[str, Combine],
        period: str | None = None,
    ):
        super().__init__(spark, path, schema, keys, period)
        self.measures = measures

    def add(self, batch_no: int, increments_df: DataFrame) -> None:
        """Merge a batch's increments (one row per key) into the totals. A replay is a no-op."""
        if self.holds(batch_no):
            return
        with self._for_lookup(increments_df):
            previous_df = self.lookup(increments_df, before=batch_no).selectExpr(
                *self.keys, *(f"{name} AS previous_{name}" for name in self.measures)
            )
            updated_columns = {
                name: combine(F.col(name), F.col(f"previous_{name}"))
                for name, combine in self.measures.items()
            }
            self.write(
                batch_no,
                increments_df.join(previous_df, self.keys, "left").withColumns(
                    updated_columns
                ),
            )
