"""Helpers for running DuckDB reference queries and comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL for ``job`` from its sibling ``_sql`` module, if any."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run ``sql`` with each NAME.parquet file or folder in ``folder`` registered as view NAME."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def parse_logged_reports(caplog) -> dict[str, list[list[str]]]:
    """Map each logged report's title to its rows, split on whitespace."""
    reports = (message.splitlines() for message in caplog.messages)
    return {
        lines[0]: [row.split() for row in lines[2:]]
        for lines in reports
        if len(lines) > 1
    }


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, comparing doubles with a tolerance."""
    actual = result.toArrow()
    assert _schema_signature(actual.schema) == _schema_signature(expected.schema)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _schema_signature(schema: pa.Schema) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type).id)
        for field in schema
    ]


def _sorted_rows(table: pa.Table) -> list[list]:
    """Sort rows by non-double columns first so that rounding errors do not affect the order."""
    is_double = [
        type_id == pa.float64().id for _, type_id in _schema_signature(table.schema)
    ]
    sort_order = sorted(range(table.num_columns), key=is_double.__getitem__)
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [str(row[index]) for index in sort_order])


def _close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-9)
    return got == wanted
