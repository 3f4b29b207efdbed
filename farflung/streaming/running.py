"""Run streaming queries and persist their results with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from farflung.frames import cached
from farflung.operators.revisions import get_latest_revisions
from farflung.sources.sinks import ResultFolder
from farflung.workspace import new_job_path

_STATE = "spark.sql.streaming.stateStore"

# Default to RocksDB because state with one key per record outgrows the JVM heap.
_STATE_DEFAULTS = {
    f"{_STATE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
}

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose model, checkpoint and output must stay together in ``folder``.

    By default, the query processes all available data and stops. With ``every_seconds``, it
    triggers at that interval until it is stopped.
    """

    spark: SparkSession
    folder: str
    every_seconds: int = 0

    @classmethod
    def open(
        cls, spark: SparkSession, job_name: str, folder: str | None, every_seconds: int
    ) -> StreamJob:
        """Resume the job in ``folder``, or start in a new folder if none is given."""
        return cls(spark, folder or new_job_path(spark, job_name), every_seconds)

    @property
    def models(self) -> ResultFolder:
        """The store for models fitted on historical data in the first run and reused afterwards."""
        return ResultFolder(self.spark, f"{self.folder}/model")

    def append(
        self,
        stream: DataFrame,
        partition_by: Sequence[str] = (),
        on_append: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Append the stream to the Parquet table ``folder``/table and return that table.

        With ``every_seconds`` set, ``on_append`` is called with the table as the query progresses.
        """
        path = f"{self.folder}/table"

        def read_output() -> DataFrame:
            return self.spark.read.schema(stream.schema).parquet(path)

        writer = stream.writeStream.format("parquet").option("path", path)
        on_progress = on_append and (lambda: on_append(read_output()))
        self._run(writer.partitionBy(*partition_by), on_progress)
        return read_output()

    def keep_current(self, stream: DataFrame, merge: Merge) -> DataFrame:
        """Merge each micro-batch into a small versioned table and return the latest version.

        ``merge`` builds a new version from the previous one (initially None) and a batch. Versions
        are immutable, so readers always see a complete snapshot and replayed batches are skipped.
        """
        versions = self._store_batches(
            stream, lambda batch, _, store: merge(store.latest(), batch)
        )
        latest = versions.latest()
        if latest is None:
            return merge(None, self.spark.createDataFrame([], stream.schema))
        return latest

    def keep_aggregate(self, stream: DataFrame, *key: str) -> DataFrame:
        """Persist only each batch's changed rows and return the latest aggregate per ``key``."""

        def with_revision(
            batch: DataFrame, batch_id: int, _: ResultFolder | None = None
        ) -> DataFrame:
            return batch.withColumn("revision", lit(batch_id).cast("bigint"))

        changes = self._store_batches(stream, with_revision).read(
            with_revision(stream, 0).schema
        )
        return get_latest_revisions(changes, *key).select(stream.columns)

    def _store_batches(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame, int, ResultFolder], DataFrame],
    ) -> ResultFolder:
        """Persist ``transform(changed rows, batch ID, earlier results)`` for each micro-batch."""
        path = f"{self.folder}/batches"

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            store = ResultFolder(batch.sparkSession, path)
            with cached(batch) as cached_batch:
                # Spark commits state as rows are computed, so evaluate even already stored batches.
                cached_batch.count()
                store.put(
                    f"batch-{batch_id:012d}", transform(cached_batch, batch_id, store)
                )

        self._run(stream.writeStream.outputMode("update").foreachBatch(process_batch))
        return ResultFolder(self.spark, path)

    def _run(
        self, writer: DataStreamWriter, on_progress: Callable | None = None
    ) -> None:
        interval = self.every_seconds
        trigger = (
            {"processingTime": f"{interval} seconds"}
            if interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)
        with _use_state_store_defaults(self.spark):
            query = writer.start()
        try:
            last_timestamp = None
            while interval and on_progress and not query.awaitTermination(interval):
                if (
                    progress := query.lastProgress
                ) and progress.timestamp != last_timestamp:
                    last_timestamp = progress.timestamp
                    on_progress()
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store options.

    A query copies the session config when it starts, so the options can safely be unset afterwards.
    """
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_DEFAULTS[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
