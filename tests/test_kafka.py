"""Test the pipeline from checkouts through Kafka to daily totals, using a file-backed fake broker."""

import json
import sys
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.compare import assert_results_equal, to_sorted_rows, run_duckdb_query
from tillstream.cli import main
from tillstream.plans.inputs import parsed_lines_sql
from tillstream.plans.publishing import (
    PUBLISH_CHECKOUTS_SQL,
    PUBLISH_ROUTED_MESSAGES_SQL,
)
from tillstream.sources import kafka
from tillstream.streaming.totals import DailyTotals


class FakeKafkaTopic(DataSource):
    """A single-partition topic with Kafka's options and columns. The bootstrap server is a directory."""

    def schema(self):
        return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

    def writer(self, schema, overwrite):
        assert self.options["kafka.acks"] == "1"
        return FakeKafkaWriter(Path(self.options["kafka.bootstrap.servers"]))

    def simpleStreamReader(self, schema):
        assert self.options["startingOffsets"] == "earliest"
        return FakeKafkaReader(
            Path(self.options["kafka.bootstrap.servers"], self.options["subscribe"])
        )


class FakeCommitMessage(WriterCommitMessage):
    def __init__(self, records):
        self.records = records


class FakeKafkaWriter(DataSourceWriter):
    def __init__(self, folder):
        self.folder = folder

    def write(self, iterator):
        return FakeCommitMessage([row.asDict() for row in iterator])

    def commit(self, messages):
        for record in (record for message in messages for record in message.records):
            with (self.folder / record["topic"]).open("a") as log_file:
                print(json.dumps(record), file=log_file)


class FakeKafkaReader(SimpleDataSourceStreamReader):
    def __init__(self, log_path):
        self.log = log_path

    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        records = [
            (
                record["key"].encode(),
                record["value"].encode(),
                0,
                offset,
                datetime.now(UTC),
            )
            for offset, record in enumerate(read_log_records(self.log))
        ]
        return iter(records[start["offset"] :]), {"offset": len(records)}


def read_log_records(log_path):
    return [json.loads(line) for line in log_path.read_text().splitlines()]


@pytest.fixture
def broker(spark, tmp_path, monkeypatch):
    # Spark workers cannot import this module, so pickle its classes by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FakeKafkaTopic)
    monkeypatch.setattr(kafka, "FORMAT", FakeKafkaTopic.name())
    return tmp_path


@pytest.mark.parametrize(
    "publish",
    ["publish --kafka", "stream publisher --start-at earliest --catch-up --send"],
)
def test_daily_totals_count_published_checkouts_exactly_once(
    spark, awkward_dir, broker, publish
):
    def run_cli(command):
        main([*command.split(), "--topic", "orders"], spark)

    for _ in range(2):
        run_cli(
            f"{publish} {broker} --input {awkward_dir} --output {broker}/outbox --partitions 3"
        )
    assert {record["partition"] for record in read_log_records(broker / "orders")} == {
        0
    }
    catch_up_flags = "--start-at earliest --catch-up"
    run_cli(
        f"stream daily_totals --kafka {broker} --output {broker}/out {catch_up_flags}"
    )

    expected_sql = f"""
        WITH published AS ({PUBLISH_CHECKOUTS_SQL}), {parsed_lines_sql("published")}
        SELECT day_key, sum(price) AS sales, count(*) AS orders FROM topic_orders GROUP BY ALL"""
    totals = DailyTotals(spark, f"{broker}/out").result().drop("first_received_at")
    assert_results_equal(totals, run_duckdb_query(expected_sql, awkward_dir))


def test_routed_messages_preserve_order_within_partitions(spark, awkward_dir, broker):
    path_flags = f"--kafka {broker} --input {awkward_dir} --output {broker}/outbox"
    main(f"publish --table order_messages --partitions 4 {path_flags}".split(), spark)
    published = [
        (row["partition"], row["key"], row["value"])
        for row in read_log_records(broker / "test")
    ]
    expected_sql = f"SELECT partition_no, send_no, msg_key, line FROM ({PUBLISH_ROUTED_MESSAGES_SQL})"
    expected = [
        (row[0], *row[2:])
        for row in to_sorted_rows(run_duckdb_query(expected_sql, awkward_dir))
    ]
    assert sorted(published, key=lambda record: record[0]) == expected
