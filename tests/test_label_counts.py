"""Label counts are aggregated map-side during the nearest-centre search."""

import numpy as np
import pytest

from farflung import FeatureSpec, KMeans
from farflung.operators import nearest, sweeps
from farflung.operators.kmeans import KMeansFit


@pytest.mark.parametrize("ks", [[], [30], [5, 30, 60, 90]])
def test_label_counts_are_exact_without_exploding_per_model(
    spark, monkeypatch, capsys, ks
):
    monkeypatch.setattr(nearest, "MAX_COORDINATES", 200)
    monkeypatch.setattr(sweeps, "materialize", lambda df: df)
    df = spark.range(0, 20_000, 1, 2).selectExpr(
        "nullif(id % 101, 7) AS x", "id % 97 AS y", "string(nullif(id % 4, 0)) AS kind"
    )
    space = FeatureSpec(("x", "y")).fit(df)
    rng = np.random.default_rng(0)
    fits = [
        KMeansFit(KMeans(k), rng.integers(0, 100, (k, 2)).astype(float)) for k in ks
    ]

    counts_df = sweeps.count_labels(df, space, fits, "kind")
    assigned_df = sweeps.assign_to_fits(df.dropna(), space, fits)
    expected_df = assigned_df.groupBy("model", "cluster", "kind").count()
    assert counts_df.columns == ["model", "cluster", "kind", "n_rows"]
    assert sorted(counts_df.collect()) == sorted(expected_df.collect())
    counts_df.explain()
    assert "Generate" not in capsys.readouterr().out
