"""Tests for the command-line interface."""

import pytest

from tests.compare import to_sorted_rows
from tests.samples import SAMPLE_ORDER_LINES, add_input_file, to_utc_datetime, messages
from tillstream.cli import main
from tillstream.plans.registry import JOBS
from tillstream.streaming.registry import STREAMS


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands IN, TEXT and OUT to directories and returns stdout lines."""
    add_input_file(tmp_path / "in", "order_messages", messages(SAMPLE_ORDER_LINES))
    request = (1, "day_sales", "20220315 19990101 20220314", to_utc_datetime(0))
    add_input_file(tmp_path / "in", "lookup_requests", [request])
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "orders.txt").write_text(
        "\n".join([*SAMPLE_ORDER_LINES, "", "?"]), "utf-8"
    )
    placeholder_dirs = {
        name: f"{tmp_path}/{name.lower()}" for name in ("IN", "TEXT", "OUT")
    }

    def run_command(command):
        main([placeholder_dirs.get(arg, arg) for arg in command.split()], spark)
        return capsys.readouterr().out.splitlines()

    return run_command


def test_list_describes_every_job_and_stream(run):
    described_names = {line.split()[0] for line in run("list") if len(line.split()) > 3}
    assert described_names == {*JOBS, *STREAMS}


def test_service_writes_replies_and_a_queryable_store(spark, run):
    result_path = run("run order_service_replies --name shop --input IN --output OUT")[
        -1
    ]
    assert to_sorted_rows(spark.read.parquet(result_path)) == [
        (1, "day_sales", 3, 2, '[["20220315",97.60],["20220314",38.49]]')
    ]
    assert (
        run("ask day_orders 20220315 19990101 20220315 --store OUT")
        == ["20220315\t4"] * 2
    )


def test_stream_starts_at_latest_by_default(run):
    run("stream daily_totals --input IN --output OUT --catch-up")
    assert run("ask day_sales 20220315 --store OUT") == []


def test_region_hour_totals_use_configured_time_zone(run):
    run(
        "stream region_hour_totals --input IN --output OUT --catch-up --start-at earliest "
        "--zone Asia/Shanghai"
    )
    assert run(
        "ask region_hour_sales 石桥_南岭_岚国_2022031515 nowhere --store OUT"
    ) == [
        "石桥_南岭_岚国_2022031515\t94.50",
        "nowhere\tnull",
    ]


def test_ask_returns_product_volumes_as_of_timestamp(run):
    run("stream product_volumes --input IN --output OUT --catch-up --start-at earliest")
    output_lines = run(
        "ask product_volume Drum 风筝线 Kite --store OUT --as-of 2022-03-15T07:00:45"
    )
    assert output_lines == ["Drum\t1", "风筝线\t2", "Kite\t0"]


def test_serve_from_text_files_supports_all_lookups(spark, run, tmp_path):
    run("serve --text TEXT --requests IN --output OUT --catch-up --start-at earliest")
    request = (2, "day_orders", "20220315", to_utc_datetime(0))
    add_input_file(tmp_path / "in", "lookup_requests", [request])
    run("serve --text TEXT --requests IN --output OUT --catch-up")
    replies_df = spark.read.parquet(f"{tmp_path}/out/replies/*/*/*.parquet")
    assert to_sorted_rows(replies_df.select("request_id", "orders")) == [(2, 4)]
    assert run("ask region_hour_sales 柳湾_北原_岚国_2022031415 --store OUT") == [
        "柳湾_北原_岚国_2022031415\t0.99"
    ]
    assert run("ask product_volume Drum --store OUT --as-of 2022-03-15T07:00:45") == [
        "Drum\t1"
    ]


def test_history_lists_versions_written_by_stream(run, tmp_path):
    run("stream daily_totals --input IN --output OUT --catch-up --start-at earliest")
    add_input_file(tmp_path / "in", "order_messages", messages(SAMPLE_ORDER_LINES[-1:]))
    run("stream daily_totals --input IN --output OUT --catch-up")
    versions = ["1\t39.48\t38.49", "0\t38.49\tnull"]
    assert run("history day_sales 20220314 --store OUT") == versions
    assert run("history day_sales 20220314 --store OUT --versions 1") == versions[:1]
    with pytest.raises(SystemExit, match="no ProductVolumes stream"):
        run("ask product_volume Drum --store OUT")


def test_load_aggregates_orders_and_quarantines_malformed_lines(spark, run, tmp_path):
    totals_df = spark.read.parquet(run("load --text TEXT --output OUT")[-1])
    assert to_sorted_rows(
        totals_df.filter("orders > 1").select("product_name", "orders")
    ) == [
        ("Kite", 3),
        ("风筝线", 2),
    ]
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/out/quarantine")) == [
        ("?", 1, "too_few_fields")
    ]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("ask day_sales 20220315 --store OUT", "no DailyTotals stream"),
        (
            "run daily_sales --input IN --output OUT --as-of 2024-01-01",
            "takes no --as-of",
        ),
        (
            "stream seller_totals --kafka broker:9092 --output OUT",
            "not the order topic",
        ),
    ],
)
def test_invalid_commands_exit_with_descriptive_errors(run, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(command)
