"""Outlier selection on rows with a precomputed distance. Tied rows are always treated alike."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    percentile_approx,
)

from farflung.frames import broadcast_if_small, with_bounded_fan_in
from farflung.functions.columns import array_literal
from farflung.operators.ranking import (
    filter_top_n_candidates,
    largest,
    get_top_n_per_group,
    with_cumulative_weight,
)
from farflung.workspace import materialize


@dataclass(frozen=True)
class Rule:
    """Flag rows whose ``distance`` exceeds the ``top_n``-th largest, counting duplicates.

    With fewer than ``top_n`` rows, the threshold is the minimum distance. ``inclusive`` also flags
    rows equal to the threshold, and a ``margin`` below 1 lowers the cutoff by that factor.
    """

    distance: str = "sq_dist"
    inclusive: bool = True
    top_n: int = 100
    margin: float = 1.0

    def __post_init__(self):
        if self.top_n < 1:
            raise ValueError("top_n must be positive.")

    def flags(self, threshold: Column | float | None) -> Column:
        """Return the outlier predicate, which is null if the distance or threshold is null."""
        return self.is_beyond(col(self.distance), lit(threshold).cast("double"))

    def is_beyond(
        self, distance: Column | float, threshold: Column | float
    ) -> Column | bool:
        """Compare a distance with a threshold; accepts scalars or columns."""
        cutoff = threshold * self.margin
        return distance >= cutoff if self.inclusive else distance > cutoff

    def find_threshold(self, scored_df: DataFrame) -> float | None:
        """Return the outlier threshold for ``scored_df``, or None if it is empty."""
        candidates_df = filter_top_n_candidates(
            scored_df.select(self.distance), self.distance, self.top_n
        )
        return min(largest(candidates_df, self.distance, self.top_n), default=None)


@dataclass(frozen=True)
class Outliers:
    """Flagged ``rows``, with a ``threshold`` column, and the top distances in descending order."""

    rows: DataFrame
    top_distances: list[float]

    @property
    def threshold(self) -> float | None:
        """The smallest of the top distances, or None if the input was empty."""
        return min(self.top_distances, default=None)

    def rank(self, distance_col: str) -> Column:
        """Return a flagged row's 1-based rank by descending distance, like SQL ``RANK``."""
        return array_position(
            array_literal(self.top_distances), col(distance_col)
        ).cast("int")


def flag_farthest(scored_df: DataFrame, rule: Rule) -> Outliers:
    """Apply ``rule`` to the whole DataFrame.

    One pass prunes rows per task and materializes the rest, from which the threshold is computed.
    """
    candidates_df = materialize(
        filter_top_n_candidates(
            scored_df, rule.distance, rule.top_n, margin=rule.margin
        )
    )
    distances = largest(candidates_df, rule.distance, rule.top_n)
    threshold = lit(min(distances, default=None)).cast("double")
    return Outliers(
        candidates_df.filter(rule.flags(threshold)).withColumn("threshold", threshold),
        distances,
    )


def flag_farthest_per_group(
    scored_df: DataFrame, rule: Rule, group_col: str
) -> DataFrame:
    """Apply ``rule`` like ``flag_farthest``, separately for each non-null ``group_col`` value."""
    candidates_df = materialize(
        filter_top_n_candidates(
            scored_df, rule.distance, rule.top_n, group_col, rule.margin
        )
    )
    distance_desc = desc_nulls_last(rule.distance)
    top_df = get_top_n_per_group(
        candidates_df.select(group_col, rule.distance),
        rule.top_n,
        distance_desc,
        by=[group_col],
    )
    thresholds_df = top_df.groupBy(group_col).agg(
        F.min(rule.distance).alias("threshold")
    )
    return _filter_by_threshold(
        candidates_df, materialize(thresholds_df), rule, group_col
    )


def flag_farthest_fraction(
    scored_df: DataFrame, distance_col: str, group_col: str, denominator: int
) -> DataFrame:
    """Return the farthest ``1 / denominator`` of each group's rows, rounded up and including ties.

    Adds ``group_rows`` and the exact ``threshold``. A quantile sketch with bounded rank error gives
    a safe lower bound for each threshold, so only the rows at or above it need to be ranked.
    """
    lower_bound = percentile_approx(
        distance_col, max(1 - 2 / denominator, 0.0), 4 * denominator
    )
    grouped = with_bounded_fan_in(scored_df).groupBy(group_col)
    bounds_df = materialize(
        grouped.agg(count("*").alias("group_rows"), lower_bound.alias("_floor"))
    )
    candidates_df = materialize(
        scored_df.join(broadcast_if_small(bounds_df), group_col)
        .filter(col(distance_col) >= col("_floor"))
        .drop("_floor")
    )
    n_outliers = expr(f"(group_rows + {denominator - 1}) div {denominator}")
    thresholds_df = _nth_largest(
        candidates_df.withColumn("n", n_outliers), distance_col, group_col
    )
    return _filter_by_threshold(
        candidates_df, thresholds_df, Rule(distance_col), group_col
    )


def flag_above_quantile(
    scored_df: DataFrame, distance_col: str, quantile: float, accuracy: int = 10_000
) -> DataFrame:
    """Return the rows at or above an approximate distance quantile, added as ``threshold``.

    The threshold's relative rank error is at most ``1 / accuracy``.
    """
    approx_quantile = percentile_approx(distance_col, quantile, accuracy)
    threshold = with_bounded_fan_in(scored_df).agg(approx_quantile).first()[0]
    flagged_df = scored_df.filter(Rule(distance_col).flags(threshold))
    return flagged_df.withColumn("threshold", lit(threshold).cast("double"))


def _nth_largest(df: DataFrame, distance_col: str, group_col: str) -> DataFrame:
    """Return each group's n-th largest distance, or its minimum if it has fewer than n rows.

    ``n`` is a column of ``df``.
    """
    counts_df = (
        df.dropna(subset=distance_col)
        .groupBy(group_col, "n", (-col(distance_col)).alias("nearness"))
        .count()
    )
    ranked_df = with_cumulative_weight(counts_df, "nearness", "count", [group_col])
    top_df = ranked_df.filter(col("weight_below") < col("n"))
    return materialize(
        top_df.groupBy(group_col).agg(F.abs(F.max("nearness")).alias("threshold"))
    )


def _filter_by_threshold(
    scored_df: DataFrame, thresholds_df: DataFrame, rule: Rule, group_col: str
) -> DataFrame:
    joined_df = scored_df.join(broadcast_if_small(thresholds_df), group_col).select(
        *scored_df.columns, "threshold"
    )
    return joined_df.filter(rule.flags(col("threshold")))
