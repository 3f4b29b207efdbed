"""Feature vector assembly, one-hot encoding and scaling.

A ``FeatureSpec`` configures the features. Fitting it returns a ``FeatureSpace``, whose vectors are
plain column expressions that work on any batch or streaming DataFrame with the same columns.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from enum import StrEnum
from functools import cached_property
from itertools import groupby, islice
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    get,
    lit,
    transform,
    zip_with,
)

from farflung.frames import collect_bounded
from farflung.functions.columns import array_literal, is_finite_sql, quoted
from farflung.kernels.reading import FeatureExpander, PointReader
from farflung.operators.categories import (
    Encoding,
    count_values,
    one_hot,
    vocabulary_index,
)
from farflung.operators.nearest import VectorColumn
from farflung.operators.statistics import compute_moments, compute_cumulative_moments
from farflung.sources.sinks import Saveable


class Scaling(StrEnum):
    """Feature scaling method."""

    NONE = "none"
    UNIT_DEVIATION = "unit_deviation"
    """Divide by the sample standard deviation without centring; a constant feature becomes 0."""
    ZSCORE = "zscore"
    """Subtract the mean and divide by the population standard deviation, or by 1 if that is 0."""


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration for building feature vectors.

    ``columns`` are assembled in order. A numeric column takes one position, a column in ``arrays``
    takes its configured length, and a column in ``categorical`` takes one per one-hot indicator.
    """

    columns: tuple[str, ...]
    scaling: Scaling = Scaling.NONE
    categorical: tuple[str, ...] = ()
    encoding: Encoding = Encoding.FULL
    arrays: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self):
        if not self.columns or not {*self.categorical, *self.arrays} <= set(
            self.columns
        ):
            raise ValueError(
                "columns must list every feature, categorical and array ones too."
            )

    def is_usable(self, df: DataFrame) -> Column:
        """Return a predicate for valid features: no null, NaN, infinity or wrong-length array."""
        dtypes, conditions = dict(df.dtypes), []
        for name in self.columns:
            column = quoted(name)
            if name in self.arrays:
                conditions.append(f"size({column}) = {self.arrays[name]}")
                conditions.append(
                    f"forall({column}, entry -> {is_finite_sql('entry')})"
                )
            elif name in self.categorical or dtypes.get(name) in ("int", "bigint"):
                conditions.append(f"{column} IS NOT NULL")
            else:
                conditions.append(is_finite_sql(column))
        return expr(" AND ".join(conditions))

    def usable(self, df: DataFrame) -> DataFrame:
        """Filter to the rows with valid features."""
        return df.filter(self.is_usable(df))

    def numbers(self, columns: Iterable[str] | None = None) -> Column:
        """Assemble the numeric features in ``columns`` (default: all) into an array of doubles."""
        numeric_cols = (
            name for name in columns or self.columns if name not in self.categorical
        )
        exprs = []
        for is_array, names in groupby(numeric_cols, lambda name: name in self.arrays):
            if is_array:
                exprs += [f"cast({quoted(name)} AS array<double>)" for name in names]
            else:
                exprs.append(
                    f"array({', '.join(f'double({quoted(name)})' for name in names)})"
                )
        return expr(" || ".join(exprs)) if exprs else array_literal([])

    def fit(self, df: DataFrame) -> FeatureSpace:
        """Learn the category values, means and deviations from the usable ``rows``."""
        df = self.usable(df)
        counts = count_values(df, self.categorical, self.encoding)
        vocabularies = {name: list(values) for name, values in counts.items()}
        if self.scaling == Scaling.NONE:
            return FeatureSpace(self, vocabularies)

        moments_df = compute_moments(df, self.numbers()).select(
            "position", "n_rows", "mean", "std_pop"
        )
        numeric_stats = sorted(moments_df.collect())
        n_rows = numeric_stats[0].n_rows if numeric_stats else df.count()
        if not n_rows:
            return FeatureSpace(self, vocabularies, n_rows=0)
        return self._scaled_space(n_rows, numeric_stats, counts)

    def fit_growing(self, df: DataFrame, step_col: str) -> dict[int, FeatureSpace]:
        """Fit on an expanding window ending at each value of ``step_col``, using shared passes."""
        if self.categorical or self.scaling == Scaling.NONE:
            raise ValueError("Only scaled numbers can be fitted step by step.")
        moments_df = compute_cumulative_moments(
            self.usable(df), self.numbers(), step_col
        )
        stats_df = moments_df.select(step_col, "position", "n_rows", "mean", "std_pop")
        stats_rows = sorted(collect_bounded(stats_df, "means and deviations"))
        spaces = {}
        for step, (*numeric_stats,) in groupby(stats_rows, lambda row: row[step_col]):
            spaces[step] = self._scaled_space(
                numeric_stats[0].n_rows, numeric_stats, {}
            )
        return spaces

    def _scaled_space(
        self,
        n_rows: int,
        numeric_stats: Iterable[Row],
        counts: Mapping[str, Mapping[str, int]],
    ) -> FeatureSpace:
        vocabularies = {name: list(values) for name, values in counts.items()}
        numeric_moments = ((row.mean, row.std_pop) for row in numeric_stats)
        moments = []
        for name in self.columns:
            if name in counts:
                moments += [
                    _indicator_moments(n, n_rows) for n in counts[name].values()
                ]
            else:
                moments += islice(numeric_moments, self.arrays.get(name, 1))
        means, stddevs = np.array(moments).reshape(-1, 2).T
        if self.scaling == Scaling.UNIT_DEVIATION and n_rows > 1:
            stddevs *= math.sqrt(n_rows / (n_rows - 1))
        return FeatureSpace(
            self, vocabularies, n_rows, means.tolist(), stddevs.tolist()
        )


def _indicator_moments(n_ones: int, n_rows: int) -> tuple[float, float]:
    """Derive a 0/1 column's mean and population standard deviation from counts, without a scan."""
    return n_ones / n_rows, math.sqrt(n_ones * (n_rows - n_ones)) / n_rows


@dataclass(frozen=True)
class FeatureSpace(Saveable):
    """A fitted ``FeatureSpec``. ``n_rows`` is None if no statistics were needed."""

    spec: FeatureSpec
    vocabularies: Mapping[str, list[str]]
    n_rows: int | None = None
    means: list[float] | None = None
    deviations: list[float] | None = None

    @cached_property
    def positions(self) -> dict[str, range]:
        """The index range of each input column in the feature vector."""
        vocab_sizes = {name: len(values) for name, values in self.vocabularies.items()}
        positions, start = {}, 0
        for name in self.spec.columns:
            positions[name] = range(
                start, start + vocab_sizes.get(name, self.spec.arrays.get(name, 1))
            )
            start = positions[name].stop
        return positions

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return self.positions[self.spec.columns[-1]].stop

    @cached_property
    def offsets(self) -> np.ndarray:
        """The centring offset subtracted at each position."""
        is_centred = self.spec.scaling == Scaling.ZSCORE and self.means is not None
        return np.array(self.means) if is_centred else np.zeros(self.width)

    @cached_property
    def factors(self) -> np.ndarray:
        """The scale factor applied at each position after centring."""
        if self.deviations is None:
            return np.ones(self.width)
        zero_variance_factor = 1.0 if self.spec.scaling == Scaling.ZSCORE else 0.0
        return np.array(
            [1 / std if std else zero_variance_factor for std in self.deviations]
        )

    def vector(self) -> Column:
        """Return a valid row's encoded and scaled vector; unseen categories set no indicator."""
        encoded = self._in_order(
            self.spec.numbers, lambda name: one_hot(name, self.vocabularies[name])
        )
        if self.spec.scaling == Scaling.NONE:
            return encoded
        # Use transform: generating code per position would exceed the JVM's compilation limit.
        offsets = array_literal(self.offsets)
        factors = array_literal(self.factors)
        return transform(encoded, lambda value, i: (value - offsets[i]) * factors[i])

    def with_sparse_vector(self, df: DataFrame) -> DataFrame:
        """Add ``vector`` in sparse form: ascending ``positions`` and their non-zero ``entries``.

        The dense vector is never built. Z-scores are unsupported, as centring destroys sparsity.
        """
        if self.spec.scaling == Scaling.ZSCORE:
            raise ValueError("Centred vectors are not sparse.")
        positions = self._in_order(
            lambda names: array_literal(self._positions_of(names), "array<int>"),
            lambda name: array(self._indicator(name)),
        )
        values = self._in_order(self.spec.numbers, lambda _: array_literal([1.0]))
        factors = array_literal(self.factors)
        scaled = zip_with(
            values, positions, lambda value, pos: value * get(factors, pos)
        )
        return df.withColumn("_scaled", scaled).select(
            *map(quoted, df.columns),
            F.filter(positions, lambda _, index: col("_scaled")[index] != 0).alias(
                "positions"
            ),
            F.filter("_scaled", lambda entry: entry != 0).alias("entries"),
        )

    def scaled_vectors(self) -> VectorColumn:
        """Return ``vector`` for computing distances, serialized compactly and expanded per task."""
        indicators = (
            array(self._indicator(name).cast("double")) for name in self.vocabularies
        )
        compact_vector = concat(self.spec.numbers(), *indicators)
        numeric_cols = (
            name for name in self.spec.columns if name not in self.vocabularies
        )
        expander = FeatureExpander(
            self._positions_of(numeric_cols), self.offsets, self.factors
        )
        return VectorColumn(compact_vector, PointReader(self.width, expansion=expander))

    def raw_vectors(self) -> VectorColumn:
        """Return unscaled vectors for centres in raw units; scaling applies to the differences."""
        if self.vocabularies:
            raise ValueError("Categories have no raw units.")
        return VectorColumn(
            self.spec.numbers(), PointReader(self.width, scale=self.factors)
        )

    def count_unseen(self) -> Column:
        """Count the out-of-vocabulary categorical values in each row."""
        indices = (
            vocabulary_index(values, name) for name, values in self.vocabularies.items()
        )
        return sum(((index == 0).cast("int") for index in indices), lit(0))

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> FeatureSpace:
        spec_data = data["spec"]
        spec = FeatureSpec(
            tuple(spec_data["columns"]),
            Scaling(spec_data["scaling"]),
            tuple(spec_data["categorical"]),
            Encoding(spec_data["encoding"]),
            spec_data["arrays"],
        )
        return cls(**{**data, "spec": spec})

    def _in_order(
        self,
        numeric_fn: Callable[[Iterable[str]], Column],
        categorical_fn: Callable[[str], Column],
    ) -> Column:
        """Concatenate, in order, one array per run of numeric columns or categorical column."""
        arrays = []
        for is_categorical, names in groupby(
            self.spec.columns, lambda n: n in self.vocabularies
        ):
            arrays += (
                map(categorical_fn, names) if is_categorical else [numeric_fn(names)]
            )
        return concat(*arrays)

    def _positions_of(self, columns: Iterable[str]) -> list[int]:
        return [position for name in columns for position in self.positions[name]]

    def _indicator(self, col_name: str) -> Column:
        """Return the vector position of a row's active one-hot indicator, or -1 if it has none."""
        vocab_index = vocabulary_index(self.vocabularies[col_name], col_name)
        return array_literal([-1, *self.positions[col_name]], "array<int>")[vocab_index]
