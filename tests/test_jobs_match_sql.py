"""Check each job against its documented schema and reference SQL, including edge-case and empty tables."""

import re
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.compare import assert_results_equal, run_duckdb_query
from tillstream.plans.registry import JOBS, get_reference_sql

JOB_DOCS = Path(__file__).parents[1].joinpath("docs", "jobs.md").read_text("utf-8")
DOCUMENTED_COLUMNS = dict(
    re.findall(r"### (\w+).*?Returns: `(.*?)`", JOB_DOCS, re.DOTALL)
)

CASES = [
    (name, tables)
    for tables in ("awkward", "shop", "empty")
    for name in JOBS
    if get_reference_sql(name) or tables == "empty"
]


@pytest.fixture(scope="module")
def folders(shop_dir, awkward_dir, empty_dir):
    return {"shop": shop_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, side_by_side, folders):
    return side_by_side(
        test_job, lambda name, tables: JOBS[name](spark, folders[tables]).toArrow()
    )


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job(results, folders, name, tables):
    result = results[name, tables].result()
    schema = from_arrow_schema(result.schema)
    columns = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    assert columns == DOCUMENTED_COLUMNS[name]
    if tables == "empty":
        assert result.num_rows == 0
    else:
        assert result.num_rows > 0
        assert_results_equal(
            result, run_duckdb_query(get_reference_sql(name), folders[tables])
        )


def test_docs_list_every_job():
    assert list(DOCUMENTED_COLUMNS) == list(JOBS)
