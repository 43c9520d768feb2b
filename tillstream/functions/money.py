"""Exact monetary amounts. Decimal sums, unlike double sums, do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def coalesce_to_zero(amount: Column) -> Column:
    """Replace a null amount with zero and cast the result to ``TOTAL_TYPE``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: str) -> Column:
    """Return an aggregate expression for the exact sum of ``amount``."""
    return F.expr(f"CAST(sum({amount}) AS {TOTAL_TYPE})")


def sum_if(condition: str, amount: str) -> Column:
    """Return the exact sum over the rows matching ``condition``, or zero if none match."""
    return F.expr(
        f"CAST(coalesce(sum({amount}) FILTER (WHERE {condition}), 0) AS {TOTAL_TYPE})"
    )


def sales_and_orders_aggs() -> list[Column]:
    """Return aggregate expressions for ``sales`` (sum of ``price``) and ``orders`` (row count)."""
    return [total("price").alias("sales"), F.count("*").alias("orders")]
