"""Cluster models, either fitted from data or built from analyst-supplied centres.

``assign`` adds the nearest centre and its distance to valid rows of a batch or streaming DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    ifnull,
    inline,
    lit,
    posexplode,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from farflung.frames import cached, collect_bounded, create_small_dataframe
from farflung.functions.columns import array_literal, matrix, value_on_first_row, quoted
from farflung.kernels.matching import MATCH_TYPE
from farflung.operators.features import FeatureSpace, FeatureSpec
from farflung.operators.kmeans import KMeans, fit_all
from farflung.operators.nearest import MAX_COORDINATES, VectorColumn, sliced
from farflung.operators.points import CachedPoints, packed_points
from farflung.sources.sinks import Saveable
from farflung.workspace import materialize


def scaled_points(
    rows: DataFrame, space: FeatureSpace
) -> AbstractContextManager[CachedPoints]:
    """Cache the scaled vectors of the valid ``rows`` for fitting."""
    return packed_points(
        space.spec.usable(rows), space.scaled_vectors(), n_rows=space.n_rows
    )


@contextmanager
def fitted_points(
    rows: DataFrame, spec: FeatureSpec
) -> Iterator[tuple[FeatureSpace, CachedPoints]]:
    """Fit ``spec`` and yield the feature space and cached points, evaluating ``rows`` only once.

    Intended for expensive input, such as parsed text. Features are cached only until packed.
    """
    with ExitStack() as stack:
        with cached(rows.select(*map(quoted, spec.columns))) as features_df:
            space = spec.fit(features_df)
            if space.n_rows is None:
                space = replace(space, n_rows=spec.usable(features_df).count())
            points = stack.enter_context(scaled_points(features_df, space))
        yield space, points


@dataclass(frozen=True)
class ClusterModel(Saveable):
    """A feature space and its cluster centres. Cluster indices are zero-based."""

    space: FeatureSpace
    centres: np.ndarray

    @classmethod
    def fit(
        cls, rows: DataFrame, space: FeatureSpace, settings: KMeans
    ) -> ClusterModel:
        """Fit a model on the valid ``rows``; if there are none, the model has no centres."""
        with scaled_points(rows, space) as points:
            return cls.of_points(space, points, settings)

    @classmethod
    def of_points(
        cls, space: FeatureSpace, points: CachedPoints, settings: KMeans
    ) -> ClusterModel:
        """Fit a model on cached points that are already in ``space``."""
        fits = fit_all(points, [settings])
        return cls(space, fits[0].centres) if fits else cls.empty(space)

    @classmethod
    def empty(cls, space: FeatureSpace) -> ClusterModel:
        """Return a model with no centres, which assigns no rows."""
        return cls(space, np.empty((0, space.width)))

    def assign(self, rows: DataFrame, keep_unusable: bool = False) -> DataFrame:
        """Add ``cluster``, ``sq_dist`` and ``dist``; invalid rows are dropped or get nulls."""
        vectors = self.space.scaled_vectors()
        return _assign_clusters(
            rows, self.space.spec, vectors, self.centres, keep_unusable
        )

    def centres_column(self, rows: DataFrame, key_col: str) -> Column:
        """Return a column with all ``centres`` on the row with the lowest key, null elsewhere."""
        return value_on_first_row(rows, key_col, matrix(self.centres)).alias("centres")

    def to_dict(self) -> dict[str, Any]:
        return {"space": self.space.to_dict(), "centres": self.centres.tolist()}

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> ClusterModel:
        space = FeatureSpace.from_dict(data["space"])
        return cls(space, np.array(data["centres"], float).reshape(-1, space.width))


@dataclass(frozen=True)
class CentreSet(Saveable):
    """Analyst-supplied centres in raw units, sorted by ``ids``.

    Distances divide each feature's difference by its standard deviation in ``space``. A space
    fitted on empty input has no standard deviations, so no rows can be assigned.
    """

    space: FeatureSpace
    name: str
    ids: list[int]
    centres: np.ndarray

    def assign(self, rows: DataFrame, keep_unusable: bool = False) -> DataFrame:
        """Like ``ClusterModel.assign``, but also add ``centre_id``; ties go to the lowest id."""
        centres = self.centres[:0] if self.space.n_rows == 0 else self.centres
        assigned_df = _assign_clusters(
            rows, self.space.spec, self.space.raw_vectors(), centres, keep_unusable
        )
        centre_id = get(array_literal(self.ids, "array<bigint>"), "cluster")
        return assigned_df.withColumn("centre_id", centre_id)

    def assign_incomplete(self, rows: DataFrame) -> DataFrame:
        """Add ``centre_id`` and ``sq_dist`` using only the finite features of each row.

        Also adds the names of the ``missing_features``, and ``filled_features`` with missing values
        imputed from the assigned centre. A row with no finite features gets nulls.
        """
        spec = self.space.spec
        values = transform(
            spec.numbers(), lambda value: when(F.abs(value) < math.inf, value)
        )
        match = lit(None).cast(MATCH_TYPE)
        if self.space.n_rows != 0:
            match = replace(self.space.raw_vectors(), column=values).nearest_partly(
                self.centres
            )
        cluster = col("_match.cluster")
        names = array_literal(spec.columns, "array<string>")
        output_cols = {
            "missing_features": F.filter(
                names, lambda _, i: col("_values")[i].isNull()
            ),
            "centre_id": get(array_literal(self.ids, "array<bigint>"), cluster),
            "sq_dist": col("_match.sq_dist"),
            "filled_features": zip_with(
                "_values", matrix(self.centres)[cluster], ifnull
            ),
        }
        matched_df = rows.withColumns({"_values": values, "_match": match})
        return matched_df.withColumns(output_cols).drop("_values", "_match")

    def explain(self, assigned_df: DataFrame, key_col: str) -> DataFrame:
        """Break down each assigned row's squared distance into a ``share`` per ``feature``."""
        spec = self.space.spec
        position = col("position")
        centre_value = matrix(self.centres)[col("cluster")][position]
        scaled_diff = (col("row_value") - centre_value) * array_literal(
            self.space.factors
        )[position]
        exploded_df = assigned_df.select(
            "*", posexplode(spec.numbers()).alias("position", "row_value")
        )
        return exploded_df.select(
            key_col,
            array_literal(spec.columns, "array<string>")[position].alias("feature"),
            "centre_id",
            "row_value",
            centre_value.alias("centre_value"),
            try_divide(scaled_diff * scaled_diff, "sq_dist").alias("share"),
        )

    def points(self, rows: DataFrame) -> AbstractContextManager[CachedPoints]:
        """Cache the valid ``rows`` as points in raw units, for refining these centres."""
        valid_df = self.space.spec.usable(rows)
        return packed_points(
            valid_df, self.space.raw_vectors(), n_rows=self.space.n_rows
        )

    def to_dict(self) -> dict[str, Any]:
        base_data = ClusterModel(self.space, self.centres).to_dict()
        return base_data | {"name": self.name, "ids": self.ids}

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> CentreSet:
        base_model = ClusterModel.from_dict(data)
        return cls(base_model.space, data["name"], data["ids"], base_model.centres)


def read_centre_sets(df: DataFrame, space: FeatureSpace) -> list[CentreSet]:
    """Collect centre sets, sorted by name, from ``set_name``, ``centre_id`` and feature columns."""
    centres_df = df.select(
        "set_name", "centre_id", space.spec.numbers().alias("centre")
    )
    centre_rows = sorted(
        collect_bounded(centres_df, "centres", MAX_COORDINATES // space.width)
    )
    centre_sets = []
    for name, set_rows in groupby(centre_rows, lambda row: row.set_name):
        _, ids, coordinates = zip(*set_rows)
        centre_sets.append(CentreSet(space, name, list(ids), np.array(coordinates)))
    return centre_sets


def assign_to_centre_sets(
    rows: DataFrame, centre_sets: Sequence[CentreSet], top_n: int | None = None
) -> DataFrame:
    """Return each valid row once per set, with ``model`` (set index), ``cluster`` and ``sq_dist``.

    The sets must share a feature space, and the input is scanned once. With ``top_n``, most rows
    outside each set's ``top_n`` farthest (including ties) are pruned early.
    """
    space = centre_sets[0].space
    matches = space.raw_vectors().nearest_in_each(
        [s.centres for s in centre_sets], top_n
    )
    return explode_matches(space.spec.usable(rows), matches)


def explode_matches(rows: DataFrame, matches: Column) -> DataFrame:
    """Explode ``matches`` into one row per match, flattening the struct fields into columns."""
    return (
        rows.withColumn("_matches", matches)
        .select("*", inline("_matches"))
        .drop("_matches")
    )


def describe_centre_sets(
    spark: SparkSession, centre_sets: Sequence[CentreSet]
) -> DataFrame:
    """Return the ``set_name`` and size ``k`` for each ``model`` of ``assign_to_centre_sets``."""
    records = ((index, s.name, len(s.ids)) for index, s in enumerate(centre_sets))
    return create_small_dataframe(spark, records, "model int, set_name string, k int")


def _assign_clusters(
    rows: DataFrame,
    spec: FeatureSpec,
    vectors: VectorColumn,
    centres: np.ndarray,
    keep_unusable: bool,
) -> DataFrame:
    if not len(centres):
        rows = rows.filter(lit(keep_unusable))
    elif keep_unusable:
        vectors = replace(vectors, column=when(spec.is_usable(rows), vectors.column))
    else:
        rows = spec.usable(rows)
    sq_dist = col("_match.sq_dist")
    output_cols = {
        "cluster": col("_match.cluster"),
        "sq_dist": sq_dist,
        "dist": sqrt(sq_dist),
    }
    return (
        _with_nearest_centre(rows, vectors, centres)
        .withColumns(output_cols)
        .drop("_match")
    )


def _with_nearest_centre(
    rows: DataFrame, vectors: VectorColumn, centres: np.ndarray
) -> DataFrame:
    """Add ``_match``. A model that exceeds the broadcast limit takes one pass per chunk."""
    chunks = sliced(centres)
    match = vectors.nearest(chunks.pop(0)) if chunks else lit(None).cast(MATCH_TYPE)
    rows = rows.withColumn("_match", match)
    best = col("_match")
    candidate = col("_rival")
    for offset, chunk in chunks.items():
        rows = rows if rows.isStreaming else materialize(rows)
        reindexed = candidate.withField("cluster", candidate.cluster + offset)
        new_best = when(candidate.sq_dist < best.sq_dist, reindexed).otherwise(best)
        rows = rows.withColumn("_rival", vectors.nearest(chunk))
        rows = rows.withColumn("_match", new_best).drop("_rival")
    return rows
