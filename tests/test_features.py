"""Tests for feature assembly, encoding and scaling, on inputs small enough to verify by hand."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from farflung import Encoding, FeatureSpace, FeatureSpec, KMeans, Scaling
from farflung.operators import categories, spark_ml


def collect_vectors(df, space: FeatureSpace) -> list[list[float]]:
    return [
        vector for (vector,) in space.spec.usable(df).select(space.vector()).collect()
    ]


@pytest.fixture
def mixed(spark):
    rows = [
        (1, "b", [0.5, 1.0], "x"),
        (2, "a", [0.0, 1.0], ""),
        (4, "b", [3.0, 1.0], "x"),
    ]
    rows += [
        (0, "c", [2.0, 1.0], "x"),
        (None, "z", [1.0, 1.0], "x"),
        (9, "z", [1.0], "x"),
    ]
    return spark.createDataFrame(
        rows, "n int, kind string, pair array<double>, tag string"
    )


def make_mixed_spec(scaling: Scaling, encoding: Encoding) -> FeatureSpec:
    columns = ("n", "kind", "pair", "tag")
    return FeatureSpec(columns, scaling, ("kind", "tag"), encoding, {"pair": 2})


def test_numeric_and_array_columns_are_assembled_in_order(spark):
    schema = "hour int, `a.b` double, v array<float>"
    df = spark.createDataFrame([(18, 1.0, [0.0, 10.0, 0.5])], schema)
    space = FeatureSpec(("hour", "a.b", "v"), arrays={"v": 3}).fit(df)
    assert collect_vectors(df, space) == [[18, 1, 0, 10, 0.5]]


def test_unit_deviation_does_not_centre_and_zeroes_constants(spark):
    df = spark.createDataFrame([(1, 0.1), (2, 0.1), (4, 0.1)], "x int, same double")
    scaled = collect_vectors(
        df, FeatureSpec(("x", "same"), Scaling.UNIT_DEVIATION).fit(df)
    )
    assert np.allclose(scaled, [[0.654654, 0], [1.309307, 0], [2.618615, 0]])


def test_zscores_are_stable_with_large_offset_and_leave_constants_unscaled(spark):
    schema = "x bigint, same double"
    df = spark.createDataFrame([(10**15 + 1, 0.1), (10**15 + 3, 0.1)], schema)
    space = FeatureSpec(("x", "same"), Scaling.ZSCORE).fit(df)
    assert collect_vectors(df, space) == [[-1, 0], [1, 0]]
    assert collect_vectors(spark.createDataFrame([(10**15, 2.1)], schema), space) == [
        [-2, 2]
    ]


@pytest.mark.parametrize(
    ("encoding", "expected"),
    [
        (Encoding.DROP_LAST, [[1, 0], [0, 1], [1, 0], [0, 0], [0, 0]]),
        (Encoding.FULL, [[0, 1, 0], [1, 0, 0], [0, 1, 0], [0, 0, 1], [0, 0, 0]]),
    ],
)
def test_one_hot_encoding_with_unseen_category(spark, encoding, expected):
    df = spark.createDataFrame(zip("babc?"), "kind string")
    spec = FeatureSpec(("kind",), categorical=("kind",), encoding=encoding)
    assert collect_vectors(df, spec.fit(df.filter("kind <> '?'"))) == expected


@pytest.mark.parametrize("scaling", Scaling)
@pytest.mark.parametrize("encoding", Encoding)
def test_expanded_compact_vectors_match_dense_vectors(mixed, scaling, encoding):
    space = make_mixed_spec(scaling, encoding).fit(mixed.filter("kind <> 'c'"))
    compact = space.scaled_vectors()
    list_array = (
        space.spec.usable(mixed).select(compact.column).toArrow()[0].combine_chunks()
    )
    assert compact.reader.points(list_array).tolist() == collect_vectors(mixed, space)


def test_sparse_and_spark_ml_vectors_match_dense_vectors(mixed):
    spec = make_mixed_spec(Scaling.UNIT_DEVIATION, Encoding.DROP_LAST)
    space = spec.fit(mixed)
    prepared_df = spark_ml.prepare_ml_input(mixed, spec)
    dense = collect_vectors(mixed, space)

    sparse_rows = space.with_sparse_vector(spec.usable(mixed)).collect()
    sparse = [list(zip(row.positions, row.entries, strict=True)) for row in sparse_rows]
    assert sparse == [
        [pair for pair in enumerate(vector) if pair[1]] for vector in dense
    ]
    transformed_df = spark_ml.fit_pipeline(prepared_df, spec, KMeans()).transform(
        prepared_df
    )
    features = transformed_df.select(vector_to_array("features")).collect()
    assert np.allclose([vector for (vector,) in features], dense)


def test_feature_space_save_load_round_trip(spark, mixed, tmp_path):
    space = make_mixed_spec(Scaling.ZSCORE, Encoding.FULL).fit(mixed)
    space.save(spark, str(tmp_path / "space"))
    assert FeatureSpace.load(spark, str(tmp_path / "space")) == space


def test_too_many_categories_raises_instead_of_truncating(mixed, monkeypatch):
    monkeypatch.setattr(categories, "MAX_CATEGORY_VALUES", 4)
    with pytest.raises(ValueError, match="category values"):
        make_mixed_spec(Scaling.NONE, Encoding.FULL).fit(mixed)
