"""Test nearest-neighbour search against brute-force inner products."""

import math

import numpy as np
import pytest

from farflung.frames import create_small_dataframe
from farflung.llm import int8_tiles, neighbours, queries
from farflung.llm.int8_tiles import (
    QuantisedVectors,
    estimate_products,
    top_k_inner_products,
)
from farflung.llm.neighbours import nearest_neighbours
from tests.llm import plainly

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def reference_neighbours(rows, k=20):
    vectors = {n: np.array(vector, np.float32).astype(float) for n, vector in rows}
    for query_id, query in sorted(
        item for item in vectors.items() if item[0] % 20 == 0
    ):
        candidates = (
            (n, v) for n, v in vectors.items() if n != query_id and len(v) == len(query)
        )
        ranked = sorted((-(query * vector).cumsum()[-1], n) for n, vector in candidates)
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        )


def make_edge_case_rows():
    """Return vectors with widely varying norms, gaps below int8 precision, and 1/3 duplicates."""
    rng = np.random.default_rng(0)
    scaled = rng.normal(size=(300, 8)) * 10.0 ** rng.integers(-30, 2, (300, 1))
    clustered = 20 + rng.normal(size=(100, 8)) * 1e-4
    vectors = rng.permutation(np.vstack([scaled, clustered, np.full((200, 8), -15.0)]))
    return list(enumerate(vectors.tolist(), -100))


def test_perfect_recall_on_sample_embeddings(spark, datasets):
    rows = plainly.table(datasets["small"], "embeddings", "vec_id", "embedding")
    result_df = queries.embedding_neighbours(spark, datasets["small"])
    assert sorted(result_df.collect()) == list(reference_neighbours(rows))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]


def test_ties_duplicates_and_varying_norms_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 100)
    monkeypatch.setattr(neighbours, "MERGE_FAN_IN", 7)
    rows = make_edge_case_rows()
    result_df = queries.embedding_neighbours(
        spark, {"embeddings": create_small_dataframe(spark, rows, VECTORS_SCHEMA)}
    )
    assert sorted(result_df.collect()) == list(reference_neighbours(rows))


def test_invalid_vectors_duplicate_ids_and_fewer_than_k_candidates(spark):
    valid_rows = [(0, [1, 2]), (1, [-1, 0]), (2, [2, -1]), (20, [3e38, 3e38])]
    valid_rows += [(40, [1, 2, 3]), (5, [1.0])]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [math.inf, 1]]
    rows = valid_rows + [
        (60 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)
    ]
    rows += [(None, [1, 1]), (0, [1, 2]), (1, [5, 5])]
    vectors_df = create_small_dataframe(
        spark, [(*row, 0, 0) for row in rows], f"{VECTORS_SCHEMA}, score int, block int"
    )

    result_df = queries.embedding_neighbours(spark, {"embeddings": vectors_df})
    assert sorted(result_df.collect()) == list(reference_neighbours(valid_rows))
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).collect() == []
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).collect() == []


@pytest.mark.parametrize("width", [1, 64, 2000])
def test_quantisation_error_bounds_hold_and_are_tight(width):
    rng = np.random.default_rng(width)
    query_vectors, candidates = (
        rng.normal(size=(n, width)) * rng.lognormal(size=(n, 1)) for n in (30, 200)
    )
    estimates, scales, error_bounds = estimate_products(
        QuantisedVectors.of(query_vectors), QuantisedVectors.of(candidates)
    )

    assert QuantisedVectors.of(query_vectors).codes.dtype == np.int8
    assert (
        np.abs(estimates * scales[:, None] - query_vectors @ candidates.T).max(axis=1)
        <= error_bounds
    ).all()
    max_norm = np.linalg.norm(candidates, axis=1).max()
    assert (
        error_bounds < 0.03 * np.linalg.norm(query_vectors, axis=1) * max_norm
    ).all()


@pytest.mark.parametrize("tile_rows", [7, 64, 4096])
def test_pruning_preserves_top_k_for_any_tile_size(monkeypatch, tile_rows):
    monkeypatch.setattr(int8_tiles, "_TILE_ROWS", tile_rows)
    monkeypatch.setattr(int8_tiles, "_TILE_QUERIES", 8)
    ids, vectors = map(np.array, zip(*make_edge_case_rows()))
    vectors = vectors.astype(np.float32)
    batches = top_k_inner_products(ids[::20], vectors[::20], ids, vectors, 20)
    actual = [
        (ids[20 * query], n, score)
        for batch in batches
        for query, n, score in zip(*batch)
    ]
    assert actual == [
        (query, n, score)
        for query, _, n, score in reference_neighbours(make_edge_case_rows())
    ]
