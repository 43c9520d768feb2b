"""Running aggregates over groups that are too large for a single window partition."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.distributed.joins import lookup_join
from tillstream.sources.scratch import materialize

BLOCK_ROWS = 50_000

_POSITION = "_position"
_BLOCK = "_block"
_OFFSET = "_offset"

# Size of each partition's ID range, as documented for monotonically_increasing_id.
_POSITIONS_PER_PARTITION = 2**33


def add_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    combine: Callable[[str], Column],
    columns: Mapping[str, str],
    include_current: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add running aggregates, such as ``{"running_sales": "sales"}``, ordered by ``order``.

    A distributed sort splits the rows into blocks of at most ``block_rows``, regardless of skew.
    Each block is aggregated independently, starting from a carry-in row that summarizes all earlier
    blocks. For a large group, only the per-block aggregates are shuffled to a single task.

    ``order`` must be unique within a group, and ``combine`` must be able to merge its own partial
    results, as ``F.sum`` and ``F.max`` can. The sort runs eagerly.

    For a running row count, pass ``F.count`` and, for example, ``{"running_count": "*"}``. The
    count is derived from sort positions, which avoids a second shuffle of the rows.
    """
    # Materialize the positions, since recomputing the sort could change partition boundaries.
    sorted_df = df.orderBy(*group, *order).withColumn(
        _POSITION, F.monotonically_increasing_id()
    )
    materialized_df = materialize(sorted_df)

    input_cols = list(dict.fromkeys(columns.values()))
    if combine is F.count and input_cols == ["*"]:
        return _add_running_count(
            materialized_df, group, list(columns), include_current
        )

    blocked_df = materialized_df.withColumn(
        _BLOCK, F.expr(f"{_POSITION} div {block_rows}")
    )
    prior_blocks_window = (
        Window.partitionBy(*group)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = (
        blocked_df.groupBy(*group, _BLOCK)
        .agg(*(combine(name).alias(name) for name in input_cols))
        .withColumns(
            {name: combine(name).over(prior_blocks_window) for name in input_cols}
        )
        .dropna("all", subset=input_cols)
    )

    running_window = (
        Window.partitionBy(*group, _BLOCK)
        .orderBy(F.asc_nulls_first(_POSITION))
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
    )
    return (
        blocked_df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumns(
            {
                output: combine(name).over(running_window)
                for output, name in columns.items()
            }
        )
        .filter(F.isnotnull(_POSITION))
        .drop(_POSITION, _BLOCK)
    )


def _add_running_count(
    materialized_df: DataFrame,
    group: Sequence[str],
    output_cols: Sequence[str],
    include_current: bool,
) -> DataFrame:
    """Add running counts from each partition's consecutive positions and an offset per group."""
    blocked_df = materialized_df.withColumn(
        _BLOCK, F.expr(f"{_POSITION} div {_POSITIONS_PER_PARTITION}")
    )
    count_at_block_end = F.sum(F.count("*")).over(
        Window.partitionBy(*group).orderBy(_BLOCK)
    )
    offsets = blocked_df.groupBy(*group, _BLOCK).agg(
        (count_at_block_end - F.max(_POSITION)).alias(_OFFSET)
    )
    running_count = F.col(_POSITION) + F.col(_OFFSET) - (0 if include_current else 1)
    return (
        lookup_join(blocked_df, materialize(offsets), [*group, _BLOCK])
        .withColumns(dict.fromkeys(output_cols, running_count))
        .drop(_POSITION, _BLOCK, _OFFSET)
    )
