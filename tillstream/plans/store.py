"""Jobs that read, maintain and resume from the versioned totals store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import versions
from tillstream.operators.history import OrderHistory
from tillstream.operators.merging import DailyStore, RegionHourStore
from tillstream.plans.inputs import (
    CURRENT_WRITES_CTE,
    DAY_OR_UNKNOWN_SQL,
    HISTORY_ORDERS_CTE,
    TOPIC_ORDERS_CTE,
    read_history_orders,
    read_topic_orders,
)
from tillstream.sources.scratch import resolve_job_folder, write_table
from tillstream.sources.tables import read_table

# Default timestamp for a point-in-time restore: the start of the topic.
RESTORE_POINT = datetime(2023, 12, 25, tzinfo=UTC)

_VERSIONS_CTE = """
last_writes AS (
  SELECT *, count(*) OVER batch AS writes FROM stored_totals
  WINDOW batch AS (PARTITION BY store_name, total_key, batch_id)
  QUALIFY write_id = max(write_id) OVER batch),
versions AS (
  SELECT *, (row_number() OVER w)::INT AS version_no, lead(amount) OVER w AS previous_amount
  FROM last_writes WINDOW w AS (PARTITION BY store_name, total_key ORDER BY batch_id DESC))"""


def current_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each key.

    Uses the last write of the highest batch ID, even if an older batch was written later.
    """
    return versions.get_current_totals(
        read_table(spark, data_dir, "stored_totals")
    ).drop("write_id")


CURRENT_TOTALS_SQL = f"""
WITH {CURRENT_WRITES_CTE}
SELECT store_name, total_key, batch_id, amount, make_timestamp(epoch_us(written_at)) AS written_at
FROM current_writes"""


def totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 versions per key, each with its amount and the previous amount."""
    return versions.get_totals_history(read_table(spark, data_dir, "stored_totals"))


TOTALS_HISTORY_SQL = f"""
WITH {_VERSIONS_CTE}
SELECT store_name, total_key, batch_id, version_no, amount, previous_amount
FROM versions WHERE version_no <= 1000"""


def compact_totals_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compacted copy of the store and return a report of what was dropped.

    Each key retains the last write of each of its latest 1,000 batches, so current values are
    unchanged. The copy is written to ``output_dir`` under the same table name.
    """
    writes_df = read_table(spark, data_dir, "stored_totals")
    path = f"{resolve_job_folder(spark, output_dir)}/stored_totals.parquet"
    return versions.build_compaction_report(
        writes_df, write_table(versions.compact(writes_df), path)
    )


COMPACT_TOTALS_STORE_SQL = f"""
WITH {_VERSIONS_CTE}
SELECT store_name, total_key,
  count(*) FILTER (version_no <= 1000) AS kept_versions,
  sum(writes - 1)::BIGINT AS superseded_writes,
  count(*) FILTER (version_no > 1000) AS expired_versions,
  min(batch_id) FILTER (version_no <= 1000) AS oldest_batch_id,
  max(batch_id) AS newest_batch_id, arg_max(amount, batch_id) AS amount
FROM versions GROUP BY store_name, total_key"""


def restore_totals_to_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = RESTORE_POINT,
) -> DataFrame:
    """Write a snapshot of the totals at ``as_of`` and return the keys that are rolled back.

    Use this to undo a bad run. A key that did not exist at that time is marked ``delete``; any
    other change is marked ``revert``. The source store and its history are not modified.
    """
    writes_df = read_table(spark, data_dir, "stored_totals")
    path = f"{resolve_job_folder(spark, output_dir)}/stored_totals.parquet"
    return versions.compute_restore_changes(
        writes_df, write_table(versions.get_totals_as_of(writes_df, as_of), path)
    )


RESTORE_TOTALS_TO_TIME_SQL = f"""
WITH {CURRENT_WRITES_CTE},
restored AS (
  SELECT * FROM stored_totals WHERE written_at <= TIMESTAMPTZ '{RESTORE_POINT}'
  QUALIFY row_number() OVER (
    PARTITION BY store_name, total_key ORDER BY batch_id DESC, write_id DESC) = 1)
SELECT store_name, total_key, if(r.write_id IS NULL, 'delete', 'revert') AS change,
  c.amount AS current_amount, r.batch_id AS restored_batch_id, r.amount AS restored_amount
FROM current_writes c LEFT JOIN restored r USING (store_name, total_key)
WHERE c.write_id IS DISTINCT FROM r.write_id"""


def store_write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's conflicting and stale writes.

    A conflicting write means that replaying a batch produced a different amount. A stale write
    arrived after a newer batch, which indicates concurrent writers.
    """
    return versions.audit_writes(read_table(spark, data_dir, "stored_totals"))


STORE_WRITE_AUDIT_SQL = """
WITH compared AS (
  SELECT *,
    lag(amount) OVER (PARTITION BY store_name, total_key, batch_id ORDER BY write_id)
      AS replaced_amount,
    max(batch_id) OVER (PARTITION BY store_name, total_key ORDER BY epoch_us(written_at)
      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM stored_totals)
SELECT write_id, store_name, total_key, batch_id,
  coalesce(replaced_amount <> amount, false) AS conflicting, replaced_amount,
  coalesce(newest_before > batch_id, false) AS stale,
  CASE WHEN stale THEN newest_before END AS newer_batch_id
FROM compared WHERE conflicting OR stale"""


def reconcile_sales_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's stored sales against the sum of its stored city-hour sales."""
    return versions.reconcile_sales(read_table(spark, data_dir, "stored_totals"))


RECONCILE_SALES_STORES_SQL = f"""
WITH {CURRENT_WRITES_CTE},
days AS (
  SELECT total_key AS day_key, amount, batch_id FROM current_writes WHERE store_name = 'day_sales'),
regions AS (
  SELECT regexp_extract(total_key, '_([0-9]{{8}})[0-9][0-9]$', 1) AS day_key,
    sum(amount) AS amount, max(batch_id) AS batch_id, count(*) AS region_keys
  FROM current_writes WHERE store_name = 'region_hour_sales' GROUP BY ALL)
SELECT day_key, coalesce(d.amount, 0) AS day_sales, d.batch_id AS day_batch_id,
  coalesce(r.amount, 0) AS region_sales, r.batch_id AS region_batch_id,
  coalesce(region_keys, 0) AS region_keys, day_sales - region_sales AS difference
FROM days d FULL JOIN regions r USING (day_key)"""


def merge_region_hour_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the topic's orders into the stored city-hour sales, skipping batches already applied.

    Each key tracks the last source batch applied to it, so reruns on the same ``output_dir`` are
    idempotent.
    """
    store = RegionHourStore(spark, resolve_job_folder(spark, output_dir))
    store.seed(read_table(spark, data_dir, "stored_totals"))
    store.merge(read_topic_orders(spark, data_dir))
    return store.totals.rows()


MERGE_REGION_HOUR_STORE_SQL = f"""
WITH {TOPIC_ORDERS_CTE}, {CURRENT_WRITES_CTE},
held AS (
  SELECT total_key AS region_hour_key, amount, batch_id AS held_batch_id
  FROM current_writes WHERE store_name = 'region_hour_sales'),
fresh AS (
  SELECT region_hour_key, price, batch_id FROM topic_orders LEFT JOIN held USING (region_hour_key)
  WHERE held_batch_id IS NULL OR batch_id > held_batch_id)
SELECT region_hour_key, amount AS stored_sales, count(price) AS new_orders,
  coalesce(amount, 0) + coalesce(sum(price), 0) AS sales,
  greatest(held_batch_id, max(batch_id)) AS last_batch_id
FROM held FULL JOIN fresh USING (region_hour_key) GROUP BY region_hour_key, amount, held_batch_id"""


def backfill_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute daily sales from the history and the topic, overwriting those days' stored values.

    Use this to repair totals from source data. Days with no orders keep their stored values.
    """
    store = DailyStore(spark, resolve_job_folder(spark, output_dir))
    store.seed(read_table(spark, data_dir, "stored_totals"))
    store.backfill(
        read_history_orders(spark, data_dir), read_topic_orders(spark, data_dir)
    )
    return store.totals.rows()


BACKFILL_DAILY_TOTALS_SQL = f"""
WITH {TOPIC_ORDERS_CTE}, {HISTORY_ORDERS_CTE}, {CURRENT_WRITES_CTE},
held AS (SELECT total_key AS day_key, amount FROM current_writes WHERE store_name = 'day_sales'),
all_orders AS (
  SELECT day_key, price, 'history' AS origin FROM history_orders
  UNION ALL SELECT day_key, price, 'topic' FROM topic_orders)
SELECT day_key, coalesce(sum(price), amount) AS sales,
  count(*) FILTER (origin = 'history') AS history_orders,
  count(*) FILTER (origin = 'topic') AS topic_orders, amount AS stored_sales
FROM held FULL JOIN all_orders USING (day_key) GROUP BY day_key, amount"""


def fold_orders_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the topic's orders into a copy of the typed order history, partitioned by day.

    A rerun on the same ``output_dir`` adds only new messages and rewrites only the affected days.
    """
    history = OrderHistory(spark, resolve_job_folder(spark, output_dir))
    history.seed(read_table(spark, data_dir, "order_history"))
    history.fold(read_table(spark, data_dir, "order_messages"))
    return history.rows()


FOLD_ORDERS_INTO_HISTORY_SQL = f"""
WITH {TOPIC_ORDERS_CTE}
SELECT {DAY_OR_UNKNOWN_SQL} AS day_key, message_id,
  ts_ms, consumer, product_name, price, country, province, city
FROM (FROM topic_orders UNION ALL BY NAME FROM order_history)"""
