"""Skew-aware joins between rows and their per-key aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, zeroifnull

from farflung.workspace import materialize

# Assumes narrow rows, for which this gives a broadcast hash table of about 50 MB.
MAX_BROADCAST_KEYS = 400_000

# A key with at most this many rows cannot overload a task, regardless of partitioning.
MAX_LIGHT_ROWS = 10_000


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    key: str,
    predicate: str = "true",
    how: str = "inner",
    weight: str = "1",
) -> DataFrame:
    """Join ``rows`` (inner or left) with ``summary``: one narrow row per key, with its ``n_rows``.

    Only keys that satisfy ``predicate`` are matched. A small summary is broadcast in full.
    Otherwise only hot keys are broadcast. Each holds over ``1 / MAX_BROADCAST_KEYS`` of the rows,
    so there are at most ``MAX_BROADCAST_KEYS`` of them. Rows with hot keys are never shuffled,
    whether or not they satisfy ``predicate``; the rest use a sort-merge join. A summary row that
    contains arrays counts as ``weight`` narrow rows, so the broadcast size limit still holds.
    """
    summary = materialize(summary.filter(f"({predicate}) OR n_rows > {MAX_LIGHT_ROWS}"))
    n_keys, n_rows = summary.agg(
        zeroifnull(F.sum(expr(weight))), F.sum("n_rows")
    ).first()
    if n_keys <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(summary.filter(predicate)), key, how)
    skew_threshold = expr(weight) * (n_rows / MAX_BROADCAST_KEYS)
    is_hot = col("n_rows") > greatest(skew_threshold, lit(MAX_LIGHT_ROWS))
    hot_keys = summary.filter(is_hot)
    light_keys = summary.filter(~is_hot).filter(predicate)
    light_joined = rows.join(broadcast(hot_keys), key, "left_anti").join(
        light_keys.hint("merge"), key, how
    )
    hot_rows = rows.join(broadcast(hot_keys), key, "left_semi")
    return hot_rows.join(broadcast(hot_keys.filter(predicate)), key, how).unionByName(
        light_joined
    )
