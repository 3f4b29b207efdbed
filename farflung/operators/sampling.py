"""Deterministic sampling and random projections for inspecting clustered data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

from farflung.functions.columns import quoted


def in_sample(key_col: str, probability: float, seed: int) -> Column:
    """Return a Bernoulli sampling predicate based on a hash of the unique ``key_col``.

    Unlike ``DataFrame.sample``, this selects the same rows regardless of partitioning or row
    order, so it is also stable across task retries.
    """
    if not 0 <= probability <= 1:
        raise ValueError("The probability must lie between 0 and 1.")
    return shiftrightunsigned(xxhash64(lit(seed), key_col), 11) < round(
        probability * 2**53
    )


def generate_projection_matrix(
    n_features: int, n_components: int, seed: int
) -> np.ndarray:
    """Generate a standard normal matrix with its ``n_features`` rows normalized to unit length."""
    values = np.random.default_rng(seed).standard_normal((n_features, n_components))
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def project(
    input_cols: Sequence[str], projection: np.ndarray, output_cols: Sequence[str]
) -> list[Column]:
    """Multiply the row vector of ``input_cols`` by ``projection`` to produce ``output_cols``."""
    projected_cols = []
    for name, weights in zip(output_cols, projection.T.tolist(), strict=True):
        terms = (
            f"{quoted(column)} * {weight!r}D"
            for column, weight in zip(input_cols, weights)
        )
        projected_cols.append(expr(" + ".join(terms)).alias(name))
    return projected_cols
