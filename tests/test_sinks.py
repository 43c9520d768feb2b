"""Tests for idempotent table sinks and job scratch directories."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import to_sorted_rows
from tests.samples import make_dataframe
from tillstream.sources import files, scratch
from tillstream.sources.sinks import (
    BatchTable,
    MergeOnReadTable,
    KeyedTable,
    TotalsTable,
    plus,
)

KEY_VALUE_SCHEMA = "key int, value bigint"


def test_replayed_batch_is_ignored_and_older_batch_is_rejected(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert to_sorted_rows(table.rows()) == []
    for batch_no, value in [(0, 1), (1, 2), (1, 3)]:
        table.write(batch_no, make_dataframe(spark, [(0, value)], KEY_VALUE_SCHEMA))
    assert to_sorted_rows(table.read()) == [(0, 1, 0), (0, 2, 1)]
    with pytest.raises(ValueError, match="checkpoint"):
        table.write(0, make_dataframe(spark, [(0, 4)], KEY_VALUE_SCHEMA))


def test_uncommitted_write_is_invisible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "touch", raise_connection_error)
        table.write(0, make_dataframe(spark, [(1, 1)], KEY_VALUE_SCHEMA))
    assert list(tmp_path.rglob("*.parquet"))
    assert table.last_batch() is None
    table.write(0, make_dataframe(spark, [(1, 1), (2, 2)], KEY_VALUE_SCHEMA))
    assert to_sorted_rows(table.rows()) == [(1, 1), (2, 2)]


def test_table_path_supports_special_characters(spark, tmp_path):
    table = BatchTable(spark, f"{tmp_path}/sales, [2024] {{新}} 100%", KEY_VALUE_SCHEMA)
    for batch_no in range(2):
        table.write(batch_no, make_dataframe(spark, [(batch_no, 1)], KEY_VALUE_SCHEMA))
    assert to_sorted_rows(table.rows()) == [(0, 1), (1, 1)]


def test_table_with_long_history_lists_only_required_batches(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"])
    batch_numbers = [1023, 1025, 2049, 3073, 4096, 5121]
    for batch_no in batch_numbers:
        table.write(
            batch_no,
            make_dataframe(spark, [(0, batch_no), (batch_no, 1)], KEY_VALUE_SCHEMA),
        )
    listed_dirs = []
    original_child_names = files.child_names

    def spy_child_names(session, path):
        listed_dirs.append(path.rpartition("/")[2])
        return original_child_names(session, path)

    monkeypatch.setattr(files, "child_names", spy_child_names)
    assert to_sorted_rows(table.rows()) == [
        (0, 5121),
        *((batch_no, 1) for batch_no in batch_numbers),
    ]
    assert listed_dirs == [tmp_path.name, "from_5120", "from_4096", "from_3072"]
    batch_range_df = (
        table.read(since=1024, before=4096).filter("key = 0").select("value")
    )
    assert to_sorted_rows(batch_range_df) == [(1025,), (2049,), (3073,)]


def test_each_complete_batch_group_is_read_as_one_path(spark, tmp_path, monkeypatch):
    def spy_literal(path):
        read_paths.append(path)
        return original_literal(path)

    monkeypatch.setattr("tillstream.sources.sinks._GROUP_BATCHES", 4)
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"], merge_every=4
    )
    for batch_no in range(9):
        if batch_no == 2:
            with monkeypatch.context() as patch:
                patch.setattr(files, "touch", lambda *_: None)
                table.write(
                    batch_no, make_dataframe(spark, [(0, -1)], KEY_VALUE_SCHEMA)
                )
        table.write(batch_no, make_dataframe(spark, [(0, batch_no)], KEY_VALUE_SCHEMA))
    read_paths, original_literal = [], files.literal
    monkeypatch.setattr(files, "literal", spy_literal)
    assert to_sorted_rows(table.read()) == [(0, n, n) for n in range(9)]
    assert len(read_paths) == 3
    assert to_sorted_rows(table.read(since=3, before=7)) == [
        (0, n, n) for n in range(3, 7)
    ]


def test_increments_are_aggregated_once_across_compactions_and_replays(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], {"value": F.sum}, period="key"
    )
    table.merge_every = 2
    for batch_no in (0, 1, 2, 2, 3, 4, 4):
        table.write(
            batch_no,
            make_dataframe(
                spark, [(-1, 10**batch_no), (batch_no, 1)], KEY_VALUE_SCHEMA
            ),
        )
    assert to_sorted_rows(table.rows()) == [(-1, 11111), *((n, 1) for n in range(5))]
    assert to_sorted_rows(
        table.lookup(make_dataframe(spark, [(-1,)], "key int"), before=3)
    ) == [(-1, 111, 2)]


def test_compaction_preserves_values_history_and_earlier_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"], merge_every=2
    )
    rng, state, snapshots = random.Random(3), {}, []
    for batch_no in range(9):
        upserts = dict.fromkeys(rng.sample(range(8), 3), batch_no)
        table.write(
            batch_no, make_dataframe(spark, list(upserts.items()), KEY_VALUE_SCHEMA)
        )
        state |= upserts
        snapshots.append((table.rows(), sorted(state.items())))
    for snapshot_df, expected in snapshots[2::2]:
        assert to_sorted_rows(snapshot_df) == expected
    assert table.read().count() == 27
    assert len({path.rsplit("/", 1)[0] for path in table.rows().inputFiles()}) == 2


def test_compacted_files_are_clustered_by_period(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = KeyedTable(
        session, str(tmp_path), "key int, day int", ["key"], "day", merge_every=2
    )
    for batch_no in range(3):
        keys_df = session.range(batch_no, 8000, 3)
        table.write(batch_no, keys_df.selectExpr("id AS key", "id div 100 AS day"))
    file_days_df = (
        table.current(before=2)
        .select(F.input_file_name().alias("file"), "day")
        .distinct()
    )
    assert file_days_df.select("day").distinct().count() == 80
    assert (
        max(count for _, count in to_sorted_rows(file_days_df.groupBy("file").count()))
        <= 20
    )


def test_totals_combine_with_stored_values_across_periods(spark, tmp_path):
    schema = "key int, day int, value bigint, peak bigint"
    table = TotalsTable(
        spark,
        str(tmp_path),
        f"{schema}, previous_value bigint",
        keys=["key"],
        measures={"value": plus, "peak": F.greatest},
        period="day",
    )
    batches = [{1: 5, 25: 7}, {25: -7, 300: 1}, {key: 2 for key in range(1, 301, 12)}]
    sums, peaks, previous_sums = Counter(), {}, {}
    for batch_no, batch in enumerate(batches):
        increments_df = make_dataframe(
            spark, [(k, k // 10, v, v) for k, v in batch.items()], schema
        )
        table.add(batch_no, increments_df)
        table.add(batch_no, increments_df)
        for key, value in batch.items():
            previous_sums[key], peaks[key] = sums.get(key), max(
                value, peaks.get(key, value)
            )
            sums[key] += value
    assert to_sorted_rows(table.rows()) == [
        (key, key // 10, sums[key], peaks[key], previous_sums[key])
        for key in sorted(sums)
    ]


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    scratch_path = scratch.new_scratch_path(
        make_fake_session("yarn", "hdfs:///shared/"), "job"
    )
    assert scratch_path.startswith("hdfs:///shared/tillstream/job-")


def test_cluster_without_checkpoint_dir_is_rejected():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_fake_session("yarn", None))
