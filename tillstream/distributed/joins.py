"""Skew-tolerant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_JOIN_KEY = "_lookup_key"


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, which may have skewed keys, to an aggregate with one row per key.

    Adaptive query execution (AQE) broadcasts the aggregate if it is small at runtime, and otherwise
    splits skewed partitions. Skew handling requires both sides to come directly from a shuffle,
    which an aggregate already partitioned by the join key does not. Joining on a struct of the keys
    forces a shuffle on both sides. Struct equality also makes the join null-safe.
    """
    join_key = F.struct(*keys)
    keyed_lookup = lookup.withColumn(_JOIN_KEY, join_key).drop(*keys)
    return (
        facts.withColumn(_JOIN_KEY, join_key)
        .join(keyed_lookup, _JOIN_KEY, how)
        .drop(_JOIN_KEY)
    )
