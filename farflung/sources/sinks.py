"""Output sinks. They never overwrite or delete data: writing to an existing path is an error."""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farflung.frames import create_small_dataframe
from farflung.workspace import resolve_hadoop_path

_FINISHED = "_FINISHED"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new Parquet table and return that table."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Saveable(ABC):
    """Base class for models persisted as one JSON document on any Spark-supported file system."""

    @abstractmethod
    def to_dict(self) -> dict[str, Any]:
        """Return all model parameters as JSON-serialisable values."""

    @classmethod
    @abstractmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Self:
        """Deserialise a model from the output of ``to_dict``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        self.to_frame(spark).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model, which reproduces the original's results bit for bit."""
        return cls.from_frame(spark.read.text(path))

    @classmethod
    def kept_in(cls, store: ResultFolder, build_model: Callable[[], Self]) -> Self:
        """Load the model from ``store``, building and saving it first if it is missing."""
        model_df = store.get_or_put(
            cls.__name__, lambda: build_model().to_frame(store.spark)
        )
        return cls.from_frame(model_df)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model as JSON in a single-row DataFrame."""
        return create_small_dataframe(
            spark, [(json.dumps(self.to_dict()),)], "value string"
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> Self:
        """Deserialise a model from the output of ``to_frame``."""
        return cls.from_dict(json.loads(df.first().value))


@dataclass(frozen=True)
class ResultFolder:
    """A store of named Parquet results that become visible only once committed.

    Each attempt writes to a unique path and adds a commit marker on completion. An interrupted job
    therefore exposes no partial results, and needs neither cleanup nor the atomic rename that
    object stores lack. Only one job at a time may write to a directory.
    """

    spark: SparkSession
    path: str

    def finished(self, name: str = "*") -> dict[str, str]:
        """Return a mapping of committed result names to paths, sorted by name."""
        fs, pattern = resolve_hadoop_path(
            self.spark, f"{self.path}/{name}/*/{_FINISHED}"
        )
        attempt_paths = (
            status.getPath().getParent() for status in fs.globStatus(pattern) or []
        )
        return dict(
            sorted(
                (path.getParent().getName(), path.toString()) for path in attempt_paths
            )
        )

    def put(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` under ``name``, unless that result is already committed."""
        if self.finished(name):
            return
        attempt_path = f"{self.path}/{name}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(attempt_path)
        fs, marker_path = resolve_hadoop_path(self.spark, f"{attempt_path}/{_FINISHED}")
        fs.create(marker_path).close()

    def get_or_put(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return the named result, building and writing it first if it is not yet committed."""
        if not self.finished(name):
            self.put(name, build_df())
        return self.latest(name)

    def read(self, schema: str | StructType, name: str = "*") -> DataFrame:
        """Read the named result, or all committed results by default."""
        paths = self.finished(name).values()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def latest(self, name: str = "*") -> DataFrame | None:
        """Return the named result (by default the last in name order), or None if there is none."""
        paths = list(self.finished(name).values())
        return self.spark.read.parquet(paths[-1]) if paths else None
