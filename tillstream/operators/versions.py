"""The versioned totals store: a journal in which each write records a key's full total.

The key is (``store_name``, ``total_key``). Writes are ordered by ``batch_id`` and then by
``write_id``. Write time never determines precedence, because an old batch can arrive late.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.distributed.joins import lookup_join
from tillstream.distributed.ranking import limit_per_group
from tillstream.distributed.running import add_running_aggregates
from tillstream.functions.clock import to_epoch_ms
from tillstream.functions.keys import extract_hour_key
from tillstream.functions.money import total, sum_if
from tillstream.operators.lookups import DAY_SALES, REGION_HOUR_SALES

KEY = ["store_name", "total_key"]

# Maximum number of versions retained per key.
MAX_VERSIONS = 1000


def changelog_to_writes(
    changelog: DataFrame, store_name: str, key_col: str, amount_col: str
) -> DataFrame:
    """Convert a streaming job's changelog to journal writes, using micro-batch numbers as ids.

    A streaming job writes each key once per batch and does not record a write timestamp.
    """
    return changelog.select(
        F.col("batch_no").alias("write_id"),
        F.lit(store_name).alias("store_name"),
        F.col(key_col).alias("total_key"),
        F.col("batch_no").alias("batch_id"),
        F.col(amount_col).alias("amount"),
        F.lit(None).cast("timestamp").alias("written_at"),
    )


def filter_sales_writes(writes: DataFrame) -> DataFrame:
    """Keep the writes to the daily and region-hour sales stores."""
    return writes.filter(F.col("store_name").isin(DAY_SALES, REGION_HOUR_SALES))


def get_current_totals(writes: DataFrame) -> DataFrame:
    """Return the latest write for each key, by ``batch_id`` and then ``write_id``."""
    return (
        writes.groupBy(*KEY)
        .agg(F.max(_write_struct()).alias("write"))
        .select(*KEY, "write.*")
    )


def get_initial_state(writes: DataFrame, store_name: str, key_col: str) -> DataFrame:
    """Return one store's current ``amount`` and ``batch_id``, with its keys in ``key_col``."""
    current = get_current_totals(writes.filter(F.col("store_name") == store_name))
    return current.select(F.col("total_key").alias(key_col), "amount", "batch_id")


def get_latest_versions(
    writes: DataFrame, max_versions: int = MAX_VERSIONS
) -> DataFrame:
    """Return the last write in each of a key's latest batches; ``version_no`` 1 is the newest."""
    versions = writes.groupBy(*KEY, "batch_id").agg(
        *(
            F.max_by(name, "write_id").alias(name)
            for name in ("write_id", "amount", "written_at")
        )
    )
    return limit_per_group(
        versions, KEY, [F.desc("batch_id")], max_versions, "version_no"
    )


def get_totals_history(
    writes: DataFrame, max_versions: int = MAX_VERSIONS
) -> DataFrame:
    """Return the retained versions of each key, each with the previous version's amount."""
    previous_amount = F.lead("amount").over(
        Window.partitionBy(*KEY).orderBy(F.desc("batch_id"))
    )
    return (
        get_latest_versions(writes, max_versions + 1)
        .select(
            *KEY,
            "batch_id",
            "version_no",
            "amount",
            previous_amount.alias("previous_amount"),
        )
        .filter(F.col("version_no") <= max_versions)
    )


def compact(writes: DataFrame, max_versions: int = MAX_VERSIONS) -> DataFrame:
    """Return the journal without superseded writes and expired versions."""
    return get_latest_versions(writes, max_versions).select(*writes.columns)


def build_compaction_report(writes: DataFrame, compacted: DataFrame) -> DataFrame:
    """Report the retained versions, superseded writes and expired versions for each key."""
    stats_before = writes.groupBy(*KEY).agg(
        F.count("*").alias("writes"), F.count_distinct("batch_id").alias("versions")
    )
    stats_after = compacted.groupBy(*KEY).agg(
        F.count("*").alias("kept_versions"),
        F.min("batch_id").alias("oldest_batch_id"),
        F.max("batch_id").alias("newest_batch_id"),
        F.max_by("amount", "batch_id").alias("amount"),
    )
    return stats_before.join(stats_after, KEY, "left").select(
        *KEY,
        "kept_versions",
        (F.col("writes") - F.col("versions")).alias("superseded_writes"),
        (F.col("versions") - F.col("kept_versions")).alias("expired_versions"),
        "oldest_batch_id",
        "newest_batch_id",
        "amount",
    )


def get_totals_as_of(writes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest write for each key among those written at or before ``as_of``."""
    is_visible = F.col("written_at") <= F.timestamp_millis(F.lit(to_epoch_ms(as_of)))
    return get_current_totals(writes.filter(is_visible)).select(*writes.columns)


def compute_restore_changes(writes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the keys that restoring ``snapshot`` would ``delete`` or ``revert``."""
    restored = snapshot.selectExpr(
        *KEY,
        *(f"{name} AS restored_{name}" for name in ("write_id", "batch_id", "amount")),
    )
    return (
        get_current_totals(writes)
        .join(restored, KEY, "left")
        .filter(~F.col("write_id").eqNullSafe(F.col("restored_write_id")))
        .select(
            *KEY,
            F.when(F.isnull("restored_write_id"), "delete")
            .otherwise("revert")
            .alias("change"),
            F.col("amount").alias("current_amount"),
            "restored_batch_id",
            "restored_amount",
        )
    )


def audit_writes(writes: DataFrame) -> DataFrame:
    """Find writes that changed a batch's amount (``conflicting``) or arrived after a newer batch."""
    enriched = _add_latest_prior_batch(writes).join(
        _get_overwritten_amounts(writes), "write_id", "left"
    )
    is_conflicting = F.coalesce(
        F.col("replaced_amount") != F.col("amount"), F.lit(False)
    )
    is_stale = F.coalesce(F.col("newest_before") > F.col("batch_id"), F.lit(False))
    return enriched.filter(is_conflicting | is_stale).select(
        "write_id",
        *KEY,
        "batch_id",
        is_conflicting.alias("conflicting"),
        "replaced_amount",
        is_stale.alias("stale"),
        F.when(is_stale, F.col("newest_before")).alias("newer_batch_id"),
    )


def reconcile_sales(writes: DataFrame) -> DataFrame:
    """Compare each day's stored sales with the sum of its stored region-hour sales.

    The two stores are written separately, so a ``difference`` at equal batch ids means that one
    lost or double-counted a batch. Keys without an hour are grouped under an empty ``day_key``.
    """
    is_day = F.col("store_name") == DAY_SALES
    region_day_key = F.substring(extract_hour_key("total_key"), 1, 8)
    return (
        get_current_totals(filter_sales_writes(writes))
        .withColumn("is_day", is_day)
        .groupBy(
            F.when(is_day, F.col("total_key"))
            .otherwise(region_day_key)
            .alias("day_key")
        )
        .agg(
            sum_if("is_day", "amount").alias("day_sales"),
            F.expr("max(batch_id) FILTER (WHERE is_day) AS day_batch_id"),
            sum_if("NOT is_day", "amount").alias("region_sales"),
            F.expr("max(batch_id) FILTER (WHERE NOT is_day) AS region_batch_id"),
            F.expr("count_if(NOT is_day) AS region_keys"),
            total("if(is_day, amount, -amount)").alias("difference"),
        )
    )


def _write_struct() -> Column:
    """Pack a write into a struct that sorts by ``batch_id`` and then ``write_id``."""
    return F.struct("batch_id", "write_id", "amount", "written_at")


def _get_overwritten_amounts(writes: DataFrame) -> DataFrame:
    """Return the amount each write replaced, for the few (key, batch) pairs with multiple writes."""
    rewritten_batches = (
        writes.groupBy(*KEY, "batch_id").count().filter(F.col("count") > 1)
    )
    rewrites = lookup_join(writes, rewritten_batches, [*KEY, "batch_id"], "left_semi")
    return add_running_aggregates(
        rewrites.withColumn("write", F.struct("write_id", "amount")),
        group=[*KEY, "batch_id"],
        order=["write_id"],
        combine=F.max,
        columns={"replaced": "write"},
        include_current=False,
    ).select("write_id", F.col("replaced.amount").alias("replaced_amount"))


def _add_latest_prior_batch(writes: DataFrame) -> DataFrame:
    """Add the highest ``batch_id`` already stored for the key at the time of each write.

    Timestamp ties are broken by ``batch_id``, so simultaneous writes never mark each other stale.
    """
    return add_running_aggregates(
        writes,
        group=KEY,
        order=["written_at", "batch_id", "write_id"],
        combine=F.max,
        columns={"newest_before": "batch_id"},
        include_current=False,
    )
