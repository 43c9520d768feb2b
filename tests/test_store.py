"""Tests for reruns and retries against stored totals."""

from decimal import Decimal

import pytest

from tests.compare import assert_results_equal, to_sorted_rows, run_duckdb_query
from tests.samples import make_dataframe, make_order_line
from tillstream.operators.deliveries import (
    IdempotentTotals,
    compute_delivery_corrections,
)
from tillstream.operators.merging import DailyStore, RegionHourStore
from tillstream.plans import store


@pytest.mark.parametrize(
    ("job", "store_class"),
    [
        (store.merge_region_hour_store, RegionHourStore),
        (store.backfill_daily_totals, DailyStore),
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, tmp_path, job, store_class):
    table = store_class(spark, str(tmp_path)).totals
    job(spark, awkward_dir, str(tmp_path))
    first_run_df = table.read()
    job(spark, awkward_dir, str(tmp_path))
    assert_results_equal(table.read(), first_run_df)


def test_compaction_is_idempotent_and_preserves_current_values(
    spark, awkward_dir, tmp_path
):
    has_dropped_rows = "superseded_writes > 0 OR expired_versions > 0"
    first_report_df = store.compact_totals_store(spark, awkward_dir, str(tmp_path))
    assert not first_report_df.filter(has_dropped_rows).isEmpty()
    assert (
        store.compact_totals_store(spark, str(tmp_path))
        .filter(has_dropped_rows)
        .isEmpty()
    )
    current_df = store.current_totals(spark, str(tmp_path))
    assert_results_equal(
        current_df, run_duckdb_query(store.CURRENT_TOTALS_SQL, awkward_dir)
    )


def test_restored_table_includes_unchanged_keys(spark, awkward_dir, tmp_path):
    changes_df = store.restore_totals_to_time(spark, awkward_dir, str(tmp_path))
    change_by_key = dict(to_sorted_rows(changes_df.select("total_key", "change")))
    restored_keys = {
        key for _, key, *_ in to_sorted_rows(store.current_totals(spark, str(tmp_path)))
    }
    assert "old" in restored_keys and "old" not in change_by_key
    assert "new" not in restored_keys and change_by_key["new"] == "delete"


def test_batch_retry_replaces_previous_attempt(spark, tmp_path):
    totals = IdempotentTotals(spark, str(tmp_path))

    def apply_deliveries(*deliveries):
        rows = [
            (
                message_id,
                batch_id,
                attempt,
                make_order_line(0, price=price, place=("X", "P", city)),
            )
            for message_id, (batch_id, attempt, city, price) in enumerate(deliveries)
        ]
        totals.apply(make_dataframe(spark, rows, "batch_deliveries"))
        return {
            key[0]: tuple(values) for key, *values in to_sorted_rows(totals.result())
        }

    assert apply_deliveries(
        (1, 1, "a", "1"), (1, 1, "b", "2"), (2, 1, "a", "4"), (3, 1, "c", "8")
    ) == {
        "a": (Decimal(5), 2, 2, Decimal(1)),
        "b": (Decimal(2), 1, 1, None),
        "c": (Decimal(8), 1, 3, None),
    }
    expected_after_retry = {
        "a": (Decimal(20), 2, 2, Decimal(16)),
        "c": (Decimal(8), 1, 3, None),
    }
    assert apply_deliveries((1, 2, "a", "16")) == expected_after_retry
    assert (
        apply_deliveries((1, 1, "a", "1"), (1, 1, "b", "2"), (3, 1, "c", "8"))
        == expected_after_retry
    )


def test_corrections_add_missing_order_and_reverse_duplicate(spark):
    def make_delivery(message_id, batch_id, attempt, city):
        return (
            message_id,
            batch_id,
            attempt,
            make_order_line(0, price="2.50", place=("X", "P", city)),
        )

    deliveries = [
        make_delivery(1, 1, 1, "lost"),
        make_delivery(2, 1, 1, "fine"),
        make_delivery(2, 1, 2, "fine"),
    ]
    deliveries += [
        make_delivery(3, 1, 2, "doubled"),
        make_delivery(3, 2, 1, "doubled"),
    ] * 2
    assert to_sorted_rows(
        compute_delivery_corrections(
            make_dataframe(spark, deliveries, "batch_deliveries")
        )
    ) == [
        ("doubled_P_X_1970010100", Decimal("-2.50"), -1),
        ("lost_P_X_1970010100", Decimal("2.50"), 1),
    ]
