"""Naive NumPy reference for features, distances and K-means, independent of the library."""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pytest

from farflung.plans.common_sql import (
    CONN_IS_COMPLETE,
    CONN_IS_USABLE,
    FACT_IS_USABLE,
    LINE_PARSING_CTES,
)
from farflung.sources.layouts import CONNECTIONS, FACTS
from tests.comparing import run_sql

_INPUT_QUERIES = {
    "fact_lines": f"WITH {LINE_PARSING_CTES} FROM fact_parsed",
    "conn_lines": f"WITH {LINE_PARSING_CTES} FROM conn_parsed JOIN conn_lines USING (line_id, file_name)",
    "facts": f"FROM trans_facts WHERE {FACT_IS_USABLE}",
    "connections": f"FROM net_connections WHERE {CONN_IS_USABLE}",
    "complete_connections": f"FROM net_connections WHERE {CONN_IS_COMPLETE}",
    "feed": f"SELECT DISTINCT * FROM conn_feed WHERE {CONN_IS_USABLE}",
    "complete_feed": f"SELECT DISTINCT * FROM conn_feed WHERE {CONN_IS_COMPLETE}",
    "fact_centres": "FROM fact_centres WHERE set_name = 'live'",
    "conn_centres": "FROM conn_centres WHERE set_name = 'live'",
    "embeddings": """FROM embeddings
        WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64""",
}

Rows = list[dict]


@cache
def load(folder: str, name: str) -> Rows:
    """Return a job's expected input rows, ordered by ID."""
    return run_sql(folder, f"{_INPUT_QUERIES[name]} ORDER BY 1").to_pylist()


def close(expected):
    """Return a matcher for ``expected`` within floating-point tolerance."""
    return pytest.approx(expected, rel=1e-6, abs=1e-6)


def fact_numbers(rows: Rows) -> np.ndarray:
    return np.array([[row[name] for name in FACTS.features] for row in rows], float)


def conn_numbers(rows: Rows) -> np.ndarray:
    return np.array(
        [[row[name] for name in CONNECTIONS.numeric] for row in rows], float
    )


def _one_hot_encode(rows: Rows, column: str, categories: list[str]) -> np.ndarray:
    return np.array(
        [[row[column] == value for value in categories] for row in rows], float
    )


def encode_drop_last(rows: Rows) -> np.ndarray:
    blocks = []
    for column in CONNECTIONS.categorical:
        counts = Counter(row[column] for row in rows)
        categories = sorted(counts, key=lambda value: (-counts[value], value.encode()))
        blocks.append(_one_hot_encode(rows, column, categories[:-1]))
    return np.hstack([conn_numbers(rows), *blocks])


def encode_full(rows: Rows, fit_rows: Rows | None = None) -> np.ndarray:
    blocks = [
        _one_hot_encode(
            rows,
            column,
            sorted({row[column] for row in fit_rows or rows}, key=str.encode),
        )
        for column in CONNECTIONS.categorical
    ]
    numeric_features = conn_numbers(rows)
    return np.hstack([numeric_features[:, :1], *blocks, numeric_features[:, 1:]])


def deviations(points: np.ndarray, ddof: int) -> np.ndarray:
    return (points - points[0]).std(axis=0, ddof=ddof if len(points) > 1 else 0)


def sample_divisors(points: np.ndarray) -> np.ndarray:
    return np.where(np.ptp(points, axis=0) > 0, deviations(points, 1), np.inf)


def population_divisors(points: np.ndarray) -> np.ndarray:
    return np.where(np.ptp(points, axis=0) > 0, deviations(points, 0), 1)


def scale_to_unit_std(points: np.ndarray) -> np.ndarray:
    return points / sample_divisors(points)


def zscores(points: np.ndarray, fit_points: np.ndarray | None = None) -> np.ndarray:
    fit_points = points if fit_points is None else fit_points
    return (points - fit_points.mean(axis=0)) / population_divisors(fit_points)


def assign(points: np.ndarray, centres, divisors=1.0) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre and its squared distance."""
    sq_dists = np.array(
        [(((points - centre) / divisors) ** 2).sum(axis=1) for centre in centres]
    )
    return sq_dists.argmin(axis=0), sq_dists.min(axis=0)


def kmeans_step(points: np.ndarray, centres, divisors=1.0) -> np.ndarray:
    """Run one K-means iteration and return the updated centres."""
    clusters, _ = assign(points, centres, divisors)
    groups = (points[clusters == cluster] for cluster in range(len(centres)))
    return np.array(
        [
            group.mean(axis=0) if len(group) else centre
            for group, centre in zip(groups, centres)
        ]
    )


def top_n_threshold(distances: np.ndarray, top_n: int = 100) -> float:
    return np.sort(distances)[-top_n:][0]


def weighted_entropy(clusters: np.ndarray, rows: Rows) -> float:
    """Return the mean label entropy weighted by cluster size, ignoring unlabelled rows."""
    labelled = [
        (cluster, row["label"])
        for cluster, row in zip(clusters, rows)
        if row["label"] is not None
    ]
    sizes = Counter(cluster for cluster, _ in labelled)
    counts = Counter(labelled)
    return -sum(
        n * np.log(n / sizes[cluster]) for (cluster, _), n in counts.items()
    ) / len(labelled)


def assert_good_fit(points: np.ndarray, centres, k: int) -> None:
    """Assert that the centres have roughly converged and cost no more than k random points.

    There must be k centres, or one per distinct point if there are fewer than k.
    """
    assert len(centres) == min(k, len(np.unique(points + 0.0, axis=0)))
    cost = assign(points, centres)[1].mean()
    assert assign(points, kmeans_step(points, centres))[1].mean() >= 0.9 * cost - 1e-9
    rng = np.random.default_rng(0)
    baseline_costs = [
        assign(points, rng.permutation(points)[:k])[1].mean() for _ in range(3)
    ]
    assert cost <= np.median(baseline_costs) + 1e-9
