"""Helpers to compare Spark results against DuckDB on the same tables and inspect query plans."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from clicksieve.schemas import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the `with` block."""
    plans = []
    original_write = ClassicDataFrame.write.fget

    def capture_plan(df: DataFrame):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write(df)

    with patch.object(ClassicDataFrame, "write", property(capture_plan)):
        yield plans


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order, with a 1e-9 tolerance for doubles."""
    actual = _normalize_table(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for field in actual.schema:
        if actual[field.name].equals(expected[field.name]):
            continue
        pairs = zip(actual[field.name].to_pylist(), expected[field.name].to_pylist())
        for index, (actual_value, expected_value) in enumerate(pairs):
            assert _values_match(
                actual_value, expected_value
            ), f"{actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _normalize_table(table: pa.Table) -> pa.Table:
    schema = pa.schema(
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    sort_keys = [
        (field.name, "ascending")
        for field in schema
        if not pa.types.is_floating(field.type)
    ]
    return table.cast(schema).sort_by(sort_keys)
