"""Permissive and strict batch loading of order lines into a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import sum_if
from tillstream.operators import parsing
from tillstream.sources.scratch import write_table
from tillstream.sources.sinks import cached


def load_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write orders to ``orders`` and rejected lines to ``quarantine``; return the orders."""
    rejected_line = F.when(parsing.is_rejected(), F.col("line"))
    with cached(
        parsing.classify_lines(lines).withColumn("line", rejected_line)
    ) as classified:
        write_table(parsing.get_rejected_lines(classified), f"{output_dir}/quarantine")
        orders = classified.filter(parsing.is_accepted()).drop("line", "status")
        return write_table(orders, f"{output_dir}/orders")


def validate_batches(messages: DataFrame) -> DataFrame:
    """Report whether each source batch is free of rejected lines, and the totals it would load."""
    # One min per reason keeps this a hash aggregate; a min over strings would sort all rows.
    reasons = parsing.REJECT_REASONS
    batch_stats = (
        parsing.classify_lines(messages)
        .withColumn("accepted", parsing.is_accepted())
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(parsing.is_rejected()).alias("bad_lines"),
            F.count_if("accepted").alias("orders"),
            sum_if("accepted", "price").alias("sales"),
            *(
                F.expr(f"min(message_id) FILTER (WHERE status = '{r}') AS {r}")
                for r in reasons
            ),
        )
    )
    first_bad_id = f"least({', '.join(reasons)})"
    reason_cases = " ".join(f"WHEN {reason} THEN '{reason}'" for reason in reasons)
    return batch_stats.selectExpr(
        "batch_id",
        "messages",
        "bad_lines",
        "bad_lines = 0 AS passed",
        f"{first_bad_id} AS first_bad_message_id",
        f"CASE {first_bad_id} {reason_cases} END AS first_reason",
        "if(passed, orders, 0) AS loaded_orders",
        "if(passed, sales, 0) AS loaded_sales",
    )


def load_valid_batches(messages: DataFrame, output_dir: str) -> DataFrame:
    """Load only batches with no rejected lines, and return validation results for every batch.

    Orders from valid batches are written to ``orders``, all messages from failed batches are
    written unchanged to ``retry``, and the validation results to ``verdicts``.
    """
    results = write_table(validate_batches(messages), f"{output_dir}/verdicts")
    failed_ids = results.filter(~F.col("passed")).select("batch_id")
    passed_messages = messages.join(failed_ids, "batch_id", "left_anti").select(
        *messages.columns
    )
    failed_messages = messages.join(failed_ids, "batch_id", "left_semi").select(
        *messages.columns
    )
    write_table(
        parsing.parse_orders(passed_messages, strict=True), f"{output_dir}/orders"
    )
    write_table(failed_messages, f"{output_dir}/retry")
    return results
