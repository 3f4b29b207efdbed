"""Cached feature vectors for iterative K-means passes.

Vectors are packed once into compressed blocks. Duplicates collapse into one weighted point and
nearby points are co-located, so most centres can be pruned from the search. Each pass broadcasts
the centres of any number of models and returns per-cluster totals, so large clusters and heavily
duplicated rows do not cause task skew. The blocks are cached on top of a checkpoint, from which
they are reloaded if an executor is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    lit,
    min_by,
    spark_partition_id,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from farflung.frames import cached, get_num_partitions, small_batches
from farflung.kernels import blocks, packing
from farflung.kernels.blocks import NUM_LEADING_TOTALS, Centres
from farflung.kernels.geometry import PointBlock, Scale
from farflung.kernels.reading import PointReader, as_matrix
from farflung.operators.nearest import (
    VectorColumn,
    sliced,
    split_into_broadcast_batches,
)
from farflung.operators.ranking import largest
from farflung.workspace import materialize

# Up to this many values (32 MB), per-partition totals are collected without aggregating first.
MAX_UNREDUCED_VALUES = 1 << 22

# Up to this many rows per core, the data is too sparse to benefit from spatial partitioning.
_MAX_ROWS_TO_BALANCE = 40_000
_MIN_ROWS_PER_TASK = 5_000
_COORDINATES_PER_TASK = 1 << 26

# Regions vary in size and cost, so each task needs many of them to balance the load.
_REGIONS_PER_TASK, _MAX_REGIONS = 16, 1024
_SAMPLED_PER_REGION = 32

_VECTOR = ArrayType(DoubleType())
_BLOCKS = "group bigint, n_points bigint, n_bytes bigint, payload binary, hashes binary"
_PIECES = "group bigint, region bigint, n_points bigint, n_bytes bigint, payload binary"
_SEARCHED_BLOCKS = f"{_BLOCKS}, clusters binary, sq_dists binary"
_DRAWN = "model bigint, slot bigint, time double, point array<double>"
_TOTALS = (
    StructType().add("model", "long").add("cluster", "long").add("totals", _VECTOR)
)
_NEAR_TOTALS = StructType([*_TOTALS]).add("sq_dist", "double")


@dataclass(frozen=True)
class ClusterStats:
    """Per-cluster statistics for one set of ``centres``, computed in a single pass."""

    centres: np.ndarray
    sizes: np.ndarray
    sq_dist_sums: np.ndarray
    dist_sums: np.ndarray
    sums: np.ndarray

    @property
    def n_rows(self) -> int:
        """The total row count across all clusters."""
        return int(self.sizes.sum())

    @property
    def cost(self) -> float:
        """The mean squared distance of the rows to their centres."""
        return float(self.sq_dist_sums.sum()) / self.n_rows

    @property
    def mean_dist(self) -> float:
        """The mean distance of the rows to their centres."""
        return float(self.dist_sums.sum()) / self.n_rows

    @property
    def means(self) -> np.ndarray:
        """Cluster means, keeping the centre if a cluster is empty or only rounding differs."""
        means = self.sums / np.maximum(self.sizes, 1)[:, None]
        unchanged = (self.sizes == 0)[:, None] | np.isclose(
            means, self.centres, rtol=1e-15, atol=0
        )
        return np.where(unchanged, self.centres, means)


@dataclass(frozen=True)
class CachedPoints:
    """Cached blocks of points. ``scale`` multiplies per-feature differences in distances."""

    blocks: DataFrame
    width: int
    scale: Scale
    n_partitions: int

    def tally(
        self, models: Sequence[Centres], measure: bool = True
    ) -> list[ClusterStats]:
        """Compute cluster stats for each model. Distances may be skipped unless ``measure``."""
        kernel = partial(blocks.tally, measure=measure)
        stats = []
        for batch, totals in self._passes(models, kernel, _TOTALS):
            if self._is_much(sum(len(centres) for centres in batch.values())):
                totals = self._reduce(totals)
            stats += self._fetch(totals, batch)
        return stats

    def tally_trimmed(
        self, centres: np.ndarray, top_n: int, margin: float
    ) -> ClusterStats:
        """Aggregate the points below ``margin`` times the ``top_n``-th largest squared distance.

        Runs in a single pass: each task's farthest points stay unaggregated until the
        threshold is known, while all others are aggregated immediately.
        """
        kernel = partial(blocks.tally_near, top_n=top_n, margin=margin)
        ((batch, result_df),) = self._passes([Centres(centres)], kernel, _NEAR_TOTALS)
        with cached(result_df) as totals:
            sq_dist = col("sq_dist")
            n_copies = expr(f"int(least(totals[0], {top_n}))")
            exploded = explode(array_repeat(sq_dist, n_copies)).alias("sq_dist")
            threshold = min(
                largest(totals.select(exploded), "sq_dist", top_n), default=0.0
            )
            inliers_df = totals.filter(
                sq_dist.isNull() | (sq_dist < margin * threshold)
            )
            return self._fetch(self._reduce(inliers_df), batch)[0]

    def farthest(self, centres: np.ndarray, top_n: int) -> DataFrame:
        """Return ``sq_dist`` and ``dist`` to ``centres`` of each task's ``top_n`` farthest rows."""
        kernel = partial(blocks.farthest, top_n=top_n)
        ((_, result_df),) = self._passes([Centres(centres)], kernel, "sq_dist double")
        return result_df.withColumn("dist", sqrt("sq_dist"))

    @contextmanager
    def rescaled(
        self, offsets: np.ndarray, factors: np.ndarray, max_group: int
    ) -> Iterator[CachedPoints]:
        """Cache groups up to ``max_group`` as group 0, rescaled to ``(x - offsets) * factors``.

        Points stay in their blocks, which avoids rereading, shuffling or sorting the input.
        """
        kernel = partial(packing.rescale, offsets=offsets, factors=factors)
        with cached(
            self.blocks.filter(col("group") <= max_group).mapInArrow(kernel, _BLOCKS)
        ) as blocks_df:
            yield CachedPoints(blocks_df, self.width, 1.0, self.n_partitions)

    def draw(
        self,
        models: Sequence[Centres],
        quotas: Sequence[np.ndarray],
        seeds: Sequence[Sequence[int]],
    ) -> list[np.ndarray]:
        """For each model, sample up to a quota of points per cluster, weighted by squared distance."""
        kernel = partial(blocks.draw, quotas=quotas, seeds=seeds)
        samples = []
        for batch, candidates_df in self._passes(
            models, kernel, _DRAWN, with_hashes=True
        ):
            if self._is_much(sum(quotas[model_id].sum() for model_id in batch)):
                agg_exprs = F.min("time").alias("time"), min_by("point", "time").alias(
                    "point"
                )
                candidates_df = candidates_df.groupBy("model", "slot").agg(*agg_exprs)
            table = candidates_df.toArrow().sort_by("time")
            for model_rows in (
                table.filter(table["model"].to_numpy() == model_id)
                for model_id in batch
            ):
                _, first_indices = np.unique(
                    model_rows["slot"].to_numpy(), return_index=True
                )
                samples.append(
                    as_matrix(model_rows["point"].combine_chunks(), self.width)[
                        first_indices
                    ]
                )
        return samples

    def _passes(
        self,
        models: Sequence[Centres],
        kernel: Callable,
        schema: StructType | str,
        with_hashes: bool = False,
    ) -> Iterator[tuple[dict[int, np.ndarray], DataFrame]]:
        """Apply ``kernel`` to broadcast-sized batches of models, keyed by model index.

        A model that exceeds the limit on its own is sent in slices. Each slice except the last
        needs an extra pass that materializes the best matches so far.
        """
        for batch in map(
            dict,
            split_into_broadcast_batches(
                list(enumerate(models)), lambda item: item[1].coordinates.size
            ),
        ):
            blocks_df, last_slices = self.blocks, {}
            for model_id, model in batch.items():
                slices = sliced(model.coordinates).items()
                *leading_slices, last_slices[model_id] = (
                    model._replace(first=n, coordinates=c) for n, c in slices
                )
                for model_slice in leading_slices:
                    search = partial(blocks.search, model=model_slice, scale=self.scale)
                    group_df = blocks_df.filter(col("group") == model.group)
                    blocks_df = materialize(
                        group_df.mapInArrow(search, _SEARCHED_BLOCKS)
                    )
            blocks_df = blocks_df if with_hashes else blocks_df.drop("hashes")
            result_df = blocks_df.mapInArrow(
                partial(kernel, models=last_slices, scale=self.scale), schema
            )
            yield {
                model_id: model.coordinates for model_id, model in batch.items()
            }, result_df

    def _is_much(self, rows_per_task: int) -> bool:
        n_values = self.n_partitions * rows_per_task * (NUM_LEADING_TOTALS + self.width)
        return n_values > MAX_UNREDUCED_VALUES

    def _reduce(self, totals: DataFrame) -> DataFrame:
        sums = ", ".join(
            f"sum(totals[{index}])" for index in range(NUM_LEADING_TOTALS + self.width)
        )
        return totals.groupBy("model", "cluster").agg(expr(f"array({sums}) AS totals"))

    def _fetch(
        self, totals: DataFrame, models: dict[int, np.ndarray]
    ) -> list[ClusterStats]:
        table = totals.toArrow()
        model_ids = table["model"].to_numpy()
        cluster_ids = table["cluster"].to_numpy()
        values = as_matrix(
            table["totals"].combine_chunks(), NUM_LEADING_TOTALS + self.width
        )
        stats = []
        for model_id, centres in models.items():
            cluster_totals = np.zeros((len(centres), values.shape[1]))
            np.add.at(
                cluster_totals,
                cluster_ids[model_ids == model_id],
                values[model_ids == model_id],
            )
            sizes, sq_dists, dists = cluster_totals[:, :NUM_LEADING_TOTALS].T
            sums = cluster_totals[:, NUM_LEADING_TOTALS:]
            stats.append(
                ClusterStats(centres, sizes.astype(np.int64), sq_dists, dists, sums)
            )
        return stats


@contextmanager
def packed_points(
    rows: DataFrame,
    vectors: VectorColumn,
    group: str | None = None,
    n_rows: int | None = None,
) -> Iterator[CachedPoints]:
    """Cache the ``vectors`` of ``rows`` as ``CachedPoints`` for the duration of a ``with`` block.

    The integer column ``group`` splits the points into groups with separate models; by default
    all points are in group 0. Given an approximate row count, one shuffle balances the partitions
    and, for large inputs, co-locates nearby points. Without ``n_rows``, rows are packed in their
    existing partitions. The fitted models are the same either way.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    reader = vectors.reader
    is_large = n_rows is not None and n_rows > cores * _MAX_ROWS_TO_BALANCE
    if n_rows is not None and not is_large:
        rows = rows.repartition(min(cores, n_rows // _MIN_ROWS_PER_TASK + 1))
    group_key = col(group) if group else lit(0)
    keyed_df = rows.select(
        group_key.cast("bigint").alias("group"),
        vectors.column.alias("vector"),
        xxhash64(vectors.column if vectors.source is None else vectors.source).alias(
            "hash"
        ),
    )
    if group:
        keyed_df = keyed_df.sortWithinPartitions("group")
    if is_large:
        # Use a multiple of the core count so passes do not wait on a partial last wave of tasks.
        n_tasks = cores * math.ceil(
            n_rows * reader.width / (cores * _COORDINATES_PER_TASK)
        )
        packed_df = _pack_by_region(
            keyed_df, reader, _select_landmarks(rows, vectors, n_rows, n_tasks), n_tasks
        )
    else:
        packed_df = keyed_df.mapInArrow(partial(packing.pack, reader=reader), _BLOCKS)
    with small_batches(rows.sparkSession), cached(materialize(packed_df)) as blocks_df:
        yield CachedPoints(
            blocks_df, reader.width, reader.scale, get_num_partitions(blocks_df)
        )


def _pack_by_region(
    keyed_df: DataFrame, reader: PointReader, landmarks: np.ndarray, n_tasks: int
) -> DataFrame:
    """Partition the regions around ``landmarks`` round-robin, salting them if there are too few."""
    split_by_region = partial(packing.cut_by_region, reader=reader, landmarks=landmarks)
    salt = spark_partition_id() % max(n_tasks * _REGIONS_PER_TASK // len(landmarks), 1)
    partition_id = (salt * len(landmarks) + col("region")) % n_tasks
    return (
        keyed_df.mapInArrow(split_by_region, _PIECES)
        .withColumn("task", partition_id.cast("int"))
        .repartitionById(n_tasks, "task")
        .sortWithinPartitions("group", "region")
        .mapInArrow(partial(packing.pack_pieces, reader=reader), _BLOCKS)
    )


def _select_landmarks(
    rows: DataFrame, vectors: VectorColumn, n_rows: int, n_tasks: int
) -> np.ndarray:
    """Select region landmarks from a bounded sample, in descending order of estimated cost.

    Landmarks only affect partitioning. Outliers are the most expensive rows to process in a
    pass, so they get smaller regions.
    """
    reader = vectors.reader
    n_regions = max(
        n_tasks * _REGIONS_PER_TASK,
        n_rows // packing.min_points_per_block(reader.width),
    )
    n_sampled = min(
        min(n_regions, _MAX_REGIONS) * _SAMPLED_PER_REGION, 2 * reader.rows_at_once
    )
    sampled = (
        rows.sample(min(n_sampled / n_rows, 1.0), 0).select(vectors.column).toArrow()
    )
    if not len(sampled):
        return np.zeros((1, reader.width))
    distinct = np.unique(as_matrix(sampled[0].combine_chunks(), reader.width), axis=0)
    sample = PointBlock(
        reader.expand(np.random.default_rng(0).permutation(distinct)), reader.scale
    )

    n_outliers = math.ceil(n_sampled / _SAMPLED_PER_REGION / 4)
    random_points = sample.points[: 3 * n_outliers]
    outliers = sample.points[
        np.argsort(-sample.assign(random_points)[1])[::8][:n_outliers]
    ]
    landmarks = np.vstack([random_points, outliers])
    regions, sq_dists = sample.assign(landmarks)
    costs = np.bincount(
        regions, np.sqrt(sq_dists) + np.sqrt(sq_dists).mean(), len(landmarks)
    )
    return landmarks[np.argsort(-costs)]
