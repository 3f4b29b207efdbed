"""Deduplication and upserts for records whose corrections arrive with a higher revision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by


def get_latest_revisions(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the row with the highest ``revision`` per key, preserving nulls. Supports streaming.

    Rows with the same key and revision must be exact duplicates. Uses an aggregation instead of a
    window so that a hot key is reduced to one row per task before the shuffle.
    """
    agg_exprs = (
        max_by(name, "revision").alias(name)
        for name in df.columns
        if name not in key_cols
    )
    return df.groupBy(*key_cols).agg(*agg_exprs)


def upsert(
    target_df: DataFrame | None, updates_df: DataFrame, *key_cols: str
) -> DataFrame:
    """Upsert ``updates_df``, which must have unique keys, using null-safe key matching."""
    if target_df is None:
        return updates_df
    update_keys_df = updates_df.select(
        *(col(name).alias(f"changed_{name}") for name in key_cols)
    )
    join_condition = [col(name).eqNullSafe(col(f"changed_{name}")) for name in key_cols]
    return target_df.join(update_keys_df, join_condition, "left_anti").union(
        updates_df.select(target_df.columns)
    )
