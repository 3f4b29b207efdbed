"""A table partitioned by key range that applies upserts by rewriting only affected partitions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, try_divide

from farflung.frames import collect_bounded
from farflung.functions.columns import quoted
from farflung.operators.revisions import get_latest_revisions, upsert
from farflung.sources.sinks import ResultFolder
from farflung.workspace import resolve_hadoop_path, materialize

ROWS_PER_RANGE = 10_000_000

_RANGE = "key_range"


@dataclass(frozen=True)
class MergedTable:
    """A table of records with an integer ``key`` and a ``revision`` (null if never corrected).

    Each merge that changes data writes a new version to ``folder`` with only the changed key ranges.
    A range is read from the latest committed version that contains it, so merges are atomic.
    """

    spark: SparkSession
    folder: str
    key: str

    def exists(self) -> bool:
        """Return whether ``create`` has completed."""
        return bool(self._versions.finished())

    def create(
        self,
        history_df: DataFrame,
        updates_df: DataFrame,
        rows_per_range: int = ROWS_PER_RANGE,
    ) -> None:
        """Write the history with updates applied, in ranges of about ``rows_per_range`` rows."""
        base_df = history_df.withColumn("revision", lit(None).cast("int"))
        avg_key_gap = try_divide(
            F.max(self.key).cast("double") - F.min(self.key), count("*")
        )
        range_width = least(
            greatest(avg_key_gap, lit(1.0)) * rows_per_range, lit(2.0**62)
        )
        self._layout.put(
            "width", history_df.agg(range_width.cast("bigint").alias("width"))
        )
        self._layout.put("columns", base_df.limit(0))
        self._add_version(
            upsert(base_df, get_latest_revisions(updates_df, self.key), self.key)
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert revisions that are newer than the stored ones; skip the write if there are none.

        This makes merges idempotent and independent of the order in which updates arrive.
        """
        latest_df = materialize(get_latest_revisions(updates_df, self.key))
        stored_df = self.read(self._ranges_of(latest_df)).dropna(subset="revision")
        stored_df = stored_df.select(self.key, col("revision").alias("_stored"))
        joined_df = latest_df.join(stored_df, self.key, "left")
        changes_df = materialize(
            joined_df.filter("_stored IS NULL OR revision > _stored")
        )
        if affected_ranges := self._ranges_of(changes_df):
            self._add_version(upsert(self.read(affected_ranges), changes_df, self.key))

    def read(self, ranges: Collection[int] | None = None) -> DataFrame:
        """Return the current records in the given key ``ranges`` (default: all)."""
        latest_paths = {}
        for version_path in self._versions.finished().values():
            fs, pattern = resolve_hadoop_path(self.spark, f"{version_path}/{_RANGE}=*")
            for path in (
                status.getPath().toString() for status in fs.globStatus(pattern)
            ):
                latest_paths[int(path.rpartition("=")[2])] = path
        paths = [
            path
            for range_id, path in latest_paths.items()
            if ranges is None or range_id in ranges
        ]
        empty_df = self._layout.latest("columns")
        return (
            self.spark.read.schema(empty_df.schema).parquet(*paths)
            if paths
            else empty_df
        )

    def _add_version(self, df: DataFrame) -> None:
        name = f"version-{len(self._versions.finished()):06d}"
        self._versions.put(name, df.withColumn(_RANGE, self._range), [_RANGE])

    def _ranges_of(self, df: DataFrame) -> set[int]:
        range_ids_df = df.select(self._range).distinct()
        return {range_id for (range_id,) in collect_bounded(range_ids_df, "ranges")}

    @cached_property
    def _range(self) -> Column:
        return expr(
            f"{quoted(self.key)} div {self._layout.latest('width').first().width}"
        )

    @property
    def _layout(self) -> ResultFolder:
        return ResultFolder(self.spark, f"{self.folder}/layout")

    @property
    def _versions(self) -> ResultFolder:
        return ResultFolder(self.spark, f"{self.folder}/versions")
