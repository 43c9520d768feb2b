"""Helpers for writing, reading and querying corpus tables without Spark."""

import hashlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillstream.llm.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<double>": pa.list_(pa.float32()),
}


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are empty and missing columns are null."""
    for table_name, ddl in SCHEMAS.items():
        columns = map(str.split, ddl.split(","))
        schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns})
        rows = [
            dict(zip(schema.names, row)) for row in rows_by_table.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a table as a list of row tuples."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(Path(data_dir, f"{table_name}.parquet"))
            )
        return connection.sql(query).to_arrow_table()


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()


def uses_python(df) -> bool:
    """Return whether the DataFrame's physical plan runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        node in plan for node in ("EvalPython", "InPandas", "InArrow", "ExistingRDD")
    )
