"""Test incremental merges of messages into the order history."""

from decimal import Decimal

import pytest

from tests.compare import to_sorted_rows
from tests.samples import add_input_file, make_dataframe, make_order_line, messages
from tillstream.functions.clock import DAY_MS
from tillstream.operators.history import OrderHistory
from tillstream.sources.tables import read_table


def test_merge_is_idempotent_and_compacts_day_partitions(spark, tmp_path, monkeypatch):
    def list_files_by_day():
        paths = history.rows().inputFiles()
        return sorted((path.split("day=")[1].partition("/")[0], path) for path in paths)

    def raise_connection_error(*_):
        raise ConnectionError

    history = OrderHistory(spark, str(tmp_path))
    seed_rows = [
        (ts_ms, "ada", "lamp", Decimal(1), "X", "P", "hub")
        for ts_ms in (0, 0, DAY_MS, None)
    ]
    messages_df = make_dataframe(
        spark,
        messages(
            [make_order_line(0), "?", make_order_line(0), make_order_line(2 * DAY_MS)]
        ),
        "order_messages",
    )
    history.seed(make_dataframe(spark, seed_rows, "order_history"))
    seeded_files = dict(list_files_by_day())

    history.fold(messages_df.filter("message_id < 2"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(history.days, "write", raise_connection_error)
        history.fold(messages_df)
    assert history.rows().count() == 5
    history.fold(messages_df.union(messages_df))
    merged_files = list_files_by_day()
    history.seed(make_dataframe(spark, seed_rows, "order_history"))
    history.fold(messages_df)

    assert list_files_by_day() == merged_files
    unchanged = [(day, path == seeded_files.get(day)) for day, path in merged_files]
    assert unchanged == [
        ("19700101", False),
        ("19700102", True),
        ("19700103", False),
        ("unknown", True),
    ]
    assert [n for (n,) in to_sorted_rows(history.rows().select("message_id"))] == [
        None
    ] * 4 + [0, 2, 3]
    assert to_sorted_rows(history.quarantine.read().select("line", "reason")) == [
        ("?", "too_few_fields")
    ]


def test_finding_affected_partitions_needs_no_extra_scan(spark, tmp_path, stages_of):
    def count_rows_read(table_name, action):
        stages = stages_of(
            table_name, lambda: action(read_table(spark, str(tmp_path), table_name))
        )
        return sum(stage.inputRecords() for stage in stages)

    history = OrderHistory(spark, f"{tmp_path}/out")
    count = 2000
    add_input_file(
        tmp_path,
        "order_history",
        [(0, "ada", "lamp", Decimal(1), "X", "P", "hub")] * count,
    )
    add_input_file(
        tmp_path, "order_messages", messages([make_order_line(DAY_MS)] * count)
    )
    assert count_rows_read("order_history", history.seed) == count
    assert count_rows_read("order_messages", history.fold) < 5 * count
    assert history.rows().count() == 2 * count


def test_merge_handles_empty_input_malformed_lines_and_duplicate_ids(spark, tmp_path):
    def merge_messages(rows):
        history.fold(make_dataframe(spark, rows, "order_messages"))
        return to_sorted_rows(history.rows().select("day_key", "message_id"))

    history = OrderHistory(spark, str(tmp_path))
    history.seed(make_dataframe(spark, [], "order_history"))
    assert merge_messages([]) == []
    # The line with a valid timestamp and an invalid price is synthetic.
    malformed = messages([None, "", make_order_line(5 * DAY_MS, price="?")])
    duplicates = messages([make_order_line(0)], 7) * 2 + messages(
        [make_order_line(DAY_MS)], 7
    )
    merged = merge_messages(
        [*malformed, *duplicates, (None, None, make_order_line(0), None, None)]
    )
    assert merged == [("19700101", None), ("19700101", 7), ("19700102", 7)]
    assert to_sorted_rows(history.days.read().select("day_key", "batch_no")) == [
        ("19700101", 0),
        ("19700102", 0),
    ]
    assert to_sorted_rows(history.quarantine.rows().select("message_id", "reason")) == [
        (2, "bad_price")
    ]
