"""Streaming deduplication with no limit on how late a duplicate can arrive."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def drop_copies(stream: DataFrame, *key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row. The state store holds only the keys seen.

    On a stream, ``dropDuplicates`` shuffles every row without partial aggregation, so a row resent
    millions of times would skew one task. Each Arrow batch is therefore deduplicated map-side first.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = keys.group_by(key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )
