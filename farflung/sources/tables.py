"""Batch and streaming readers for named input tables."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farflung.sources.lines import read_text_lines, with_file_name

# Process a backlog in micro-batches of this size, so that a failure reprocesses at most one batch.
_BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class TextFiles:
    """Raw text files used in place of a job's ``*_lines`` input table."""

    path: str

    def path_of(self, name: str) -> str:
        """Return the path, raising ``ValueError`` unless ``name`` is a ``*_lines`` table."""
        if not name.endswith("_lines"):
            raise ValueError(f"Text files cannot stand for the table {name}.")
        return self.path


# A job's input source: a directory of NAME.parquet tables, DataFrames by name, or text files.
Tables = str | os.PathLike | Mapping[str, DataFrame] | TextFiles


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read the named table."""
    if isinstance(tables, Mapping):
        return tables[name]
    if isinstance(tables, TextFiles):
        return read_text_lines(spark, tables.path_of(name))
    return spark.read.parquet(f"{tables}/{name}.parquet")


def stream_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read the named table as a stream of its existing and new files."""
    if isinstance(tables, Mapping):
        return tables[name]
    reader = spark.readStream.option("maxBytesPerTrigger", _BATCH_BYTES)
    if isinstance(tables, TextFiles):
        return with_file_name(reader.text(tables.path_of(name)))
    schema = read_table(spark, tables, name).schema
    # The streaming source rejects a single file's path, but a glob matches a file or a directory.
    return reader.schema(schema).parquet(f"{tables}/{{{name}.parquet}}")
