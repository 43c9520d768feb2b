"""Point-in-time (as-of) sums that shuffle each row only once."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_IS_QUERY = "_asks"
_SLICE = "_slice"
_LANE = "_lane"


def compute_sums_as_of(
    queries: DataFrame, facts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add per-key sums of ``measures`` to each query row, as of its ``instant`` (inclusive).

    ``instant`` is a bigint timestamp. Facts with a null timestamp count as an opening balance, and
    query rows with a null timestamp or key are dropped. A sum with no matching facts is null.

    Rows are range-partitioned into time slices of similar size to spread a hot key across tasks.
    Each slice of a key is summed independently, starting from a carry-in row with the total of all
    earlier slices. Both inputs are read several times and should be cached or materialized.
    """
    is_query = F.col(_IS_QUERY) == 1
    has_timestamp = F.isnotnull("instant")
    aggs = [
        *(F.sum(name).alias(name) for name in measures),
        F.max(_IS_QUERY).alias(_IS_QUERY),
    ]
    valid_queries = queries.dropna(subset=[*keys, "instant"]).withColumn(
        _IS_QUERY, F.lit(1)
    )
    facts = facts.select(*keys, "instant", *measures, F.lit(0).alias(_IS_QUERY))
    combined_df = valid_queries.unionByName(facts, allowMissingColumns=True)

    initial_sums = (
        combined_df.filter(is_query | ~has_timestamp).groupBy(*keys).agg(*aggs)
    )
    initial_sums = _select_queried_sums(initial_sums, measures).withColumn(
        _SLICE, F.lit(-1)
    )
    sliced_df = _assign_time_slices(combined_df.filter(has_timestamp), queries.columns)

    partition_cols = [*keys, _SLICE, _LANE]
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = (
        sliced_df.unionByName(initial_sums, allowMissingColumns=True)
        .groupBy(*partition_cols)
        .agg(*aggs)
        .withColumns({name: F.sum(name).over(prior_slices_window) for name in measures})
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.asc_nulls_first("instant"), _IS_QUERY)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced_df.filter(is_query | F.isnull(_LANE))
        .unionByName(
            _select_queried_sums(carry_in_df, measures), allowMissingColumns=True
        )
        .withColumns({name: F.sum(name).over(running_window) for name in measures})
        .filter(is_query)
        .select(*queries.columns, *measures)
    )


def _select_queried_sums(sums: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the sums needed by at least one query row, marked as fact rows."""
    queried_sums = sums.filter(F.col(_IS_QUERY) == 1).dropna(
        "all", subset=list(measures)
    )
    return queried_sums.withColumn(_IS_QUERY, F.lit(0))


def _assign_time_slices(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    """Assign each row to a time slice, with roughly one slice per shuffle partition.

    A heavily skewed timestamp becomes a slice boundary. Its facts end one slice, where only their
    sum is needed. Its query rows start the next slice and are salted by a hash of ``salt_cols``.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probabilities = F.expr(
        f"array({', '.join(f'{n / num_partitions}D' for n in range(num_partitions))})"
    )
    quantiles = df.agg(
        F.percentile_approx("instant", probabilities, 4 * num_partitions)
    ).first()[0]
    boundaries = sorted(set(quantiles or [0]))
    # The first boundary starts the first bucket, and Bucketizer requires at least two buckets.
    splits = [-math.inf, *sorted({*map(float, boundaries[1:]), 2.0**64}), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="instant", outputCol=_SLICE
    ).transform(df)
    timestamp = F.col("instant")
    boundary = F.expr(
        f"array({', '.join(f'{boundary}L' for boundary in boundaries)})[int({_SLICE})]"
    )
    is_past_boundary = (timestamp > boundary) | (
        (timestamp == boundary) & (F.col(_IS_QUERY) == 1)
    )
    return bucketed_df.withColumns(
        {
            _SLICE: F.col(_SLICE).cast("int") * 2 + is_past_boundary.cast("int"),
            _LANE: F.when(
                timestamp == boundary,
                F.pmod(F.xxhash64(*salt_cols), F.lit(num_partitions)),
            ),
        }
    )
