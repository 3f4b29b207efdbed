"""Column expression helpers, all independent of the session time zone and ANSI mode."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    from_json,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def is_finite_sql(expr: str) -> str:
    """Return a SQL predicate that is true unless ``expr`` is null, NaN or infinite."""
    return f"abs(double({expr})) < double('inf')"


def array_literal(
    values: Sequence | np.ndarray, data_type: str = "array<double>"
) -> Column:
    """Return a list or matrix as a single literal; ``lit`` builds one expression per element."""
    python_values = values.tolist() if isinstance(values, np.ndarray) else values
    return from_json(lit(json.dumps(python_values)), data_type)


def matrix(values: Sequence | np.ndarray) -> Column:
    """Return a matrix as a literal array of its rows."""
    return array_literal(values, "array<array<double>>")


def value_on_first_row(df: DataFrame, key: str, value: Column) -> Column:
    """Return ``value`` for the row of ``df`` with the minimum ``key``, and null for all others.

    This lets a result include its model without duplicating it on every row.
    """
    return when(col(key) == df.agg(F.min(key)).scalar(), value)


def time_bucket(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the timestamp's bucket index, in intervals of ``bucket_seconds`` since the epoch."""
    return floor(unix_seconds(timestamp_col) / bucket_seconds)


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of ``timestamp_col``."""
    return date_from_unix_date(time_bucket(timestamp_col, _SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp_col: str) -> Column:
    """Truncate ``timestamp_col`` to the UTC hour."""
    return timestamp_seconds(time_bucket(timestamp_col, 3600) * 3600)
