"""Tests that results are unchanged when Spark tasks fail partway through and are retried."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.compare import to_sorted_rows
from tillstream.distributed.running import add_running_aggregates
from tillstream.sources.sinks import BatchTable, TotalsTable, plus

NUM_ROWS = 2000


def make_flaky_dataframe(spark):
    """Return a ``(key, value)`` DataFrame whose four tasks each fail late in the first attempt."""

    def fail_on_first_attempt(key):
        if key % (NUM_ROWS // 4) == 450 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of a task")
        return 1

    keys_df = spark.range(0, NUM_ROWS, 1, 4).toDF("key")
    return keys_df.withColumn("value", F.udf(fail_on_first_attempt, "bigint")("key"))


def test_task_retries_do_not_duplicate_rows(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "key bigint, value bigint")
    table.write(0, make_flaky_dataframe(spark))
    assert to_sorted_rows(table.rows()) == [(key, 1) for key in range(NUM_ROWS)]


def test_task_retries_do_not_double_count_increments(spark, tmp_path):
    table = TotalsTable(
        spark, str(tmp_path), "key bigint, value bigint", ["key"], {"value": plus}
    )
    for batch_no in range(2):
        table.add(batch_no, make_flaky_dataframe(spark))
    assert to_sorted_rows(table.rows()) == [(key, 2) for key in range(NUM_ROWS)]


def test_task_retries_do_not_change_running_sums(spark):
    sums_df = add_running_aggregates(
        make_flaky_dataframe(spark), [], ["key"], F.sum, {"sum": "value"}, block_rows=64
    )
    assert to_sorted_rows(sums_df) == [(key, 1, key + 1) for key in range(NUM_ROWS)]
