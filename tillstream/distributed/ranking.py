"""Top-N rows per group, computed without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT = "_salt"
_IS_TOTAL = "_is_total"


def limit_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``n`` rows of each group and number them from 1 in ``rank_col``.

    For a small ``n``, Spark drops the other rows before the shuffle. Above the window group limit
    threshold, the groups are salted and each salt bucket is limited to ``n`` rows first.
    """
    conf = df.sparkSession.conf
    if n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = 4 * int(conf.get("spark.sql.shuffle.partitions"))
        salted_df = df.withColumn(
            _SALT, F.pmod(F.xxhash64(*df.columns), F.lit(num_salts))
        )
        df = _rank_and_limit(salted_df, [*group, _SALT], order, n, rank_col).drop(
            _SALT, rank_col
        )
    return _rank_and_limit(df, group, order, n, rank_col)


def aggregate_top_n(
    df: DataFrame,
    group: Sequence[str],
    member: Sequence[str],
    aggregates: Sequence[Column],
    by: str,
    n: int,
    totals: dict[str, str],
) -> DataFrame:
    """Aggregate each member of a group and keep the top ``n``, ordered by ``by`` descending.

    Ties are broken by the member columns, and ``rank_no`` starts at 1. ``totals``, such as
    ``{"country_sales": "sales"}``, adds group-level aggregates. These are computed as one subtotal
    row per group, so the input is read once and only the top rows reach the final window.
    """
    grouping_sets = [[*group, *member], list(group)]
    aggregated_df = df.groupingSets(grouping_sets, *group, *member).agg(
        *aggregates, F.grouping(member[0]).alias(_IS_TOTAL)
    )
    ranked_df = limit_per_group(
        aggregated_df, group, [F.desc(_IS_TOTAL), F.desc(by), *member], n + 1, "rank_no"
    )
    group_window = Window.partitionBy(*group).orderBy("rank_no")
    group_totals = {
        output: F.first(name).over(group_window) for output, name in totals.items()
    }
    return (
        ranked_df.withColumns(group_totals)
        .filter(F.col(_IS_TOTAL) == 0)
        .withColumn("rank_no", F.col("rank_no") - 1)
        .drop(_IS_TOTAL)
    )


def _rank_and_limit(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
