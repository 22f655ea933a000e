"""Helpers for building small DataFrames and comparing results regardless of row order."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reportflow.sources.datasets import SCHEMAS


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts (nulls optional). ``schema`` is a table name or DDL."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_table(data_dir, name, rows):
    """Append ``rows`` to a table in ``data_dir`` as a new Parquet part file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def load_table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def collect_tuples(df, *columns):
    """Collect a DataFrame as plain tuples, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in (path.stem for path in Path(data_dir).glob("*.parquet")):
            if name in sql:
                connection.register(name, load_table(data_dir, name))
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, comparing floats with relative ``tolerance``."""

    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 1000)
        return a == b

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, sql, tolerance=1e-9):
    """Assert that the columns, types and rows match the DuckDB result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_same_rows(_normalize_rows(actual), _normalize_rows(expected), tolerance)
    return actual.num_rows


def _normalize_rows(table):
    """Convert rows to tuples, parsing ``issue_detail`` so comparisons ignore JSON formatting."""
    rows = table.to_pylist()
    if "issue_detail" in table.column_names:
        for row in rows:
            row["issue_detail"] = sorted(json.loads(row["issue_detail"]).items())
    return [tuple(row.values()) for row in rows]
