"""Tests that the core jobs prune columns, push down filters and avoid extra shuffles."""

import re

import pytest

from tillstream.plans.registry import JOBS

# Job name -> (shuffle count, columns read by each scan).
EXPECTED_PLANS = {
    "parse_orders": (0, ["message_id,line"]),
    "explode_request_keys": (0, ["request_id,service,args"]),
    "price_from_catalog": (0, ["checkout_id,product_name", "product_name,price"]),
    "daily_totals": (1, ["line"]),
    "region_hour_sales": (1, ["line"]),
    "sliding_product_volume": (1, ["line"]),
    "batch_daily_subtotals": (1, ["line,batch_id"]),
    "late_order_restatements": (1, ["line,received_at"]),
    "lookup_daily_sales": (1, ["request_id,service,args", "line"]),
    "daily_totals_changelog": (2, ["line,batch_id"]),
    "intraday_running_sales": (2, ["line"]),
    "seller_totals": (2, ["sale_id,seller,total_price"]),
    "top_cities_per_hour": (2, ["ts_ms,price,country,province,city"]),
}


@pytest.fixture
def plan_of(spark, shop_dir, capsys):
    def explain(name):
        JOBS[name](spark, shop_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_PLANS)
def test_shuffle_count_and_column_pruning(plan_of, name):
    plan = plan_of(name)
    shuffle_count = len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
    scan_columns = [
        ",".join(re.findall(r"(\w+):", schema))
        for schema in re.findall("ReadSchema: (.*)", plan)
    ]
    assert (shuffle_count, scan_columns) == EXPECTED_PLANS[name]
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


def test_daily_totals_are_not_broadcast_above_threshold(spark, shop_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    JOBS["lookup_daily_sales"](session, shop_dir).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_line_is_split_only_once(plan_of):
    assert plan_of("daily_totals").count("split(") == 1


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("lookup_daily_sales", "EqualTo(service,day_sales)"),
        ("product_sales_trend", "GreaterThanOrEqual(ts_ms,0)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, condition):
    assert any(
        condition in filters
        for filters in re.findall("PushedFilters: .*", plan_of(name))
    )


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 4, Partial", plan_of("top_cities_per_hour"))
