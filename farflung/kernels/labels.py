"""Map-side label counts per cluster for multiple models."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from farflung.kernels.geometry import PointBlock
from farflung.kernels.packing import Batches
from farflung.kernels.reading import PointReader
from farflung.kernels.tiles import Tiles


def count(
    batches: Batches, reader: PointReader, models: Mapping[int, np.ndarray]
) -> Batches:
    """Aggregate (vector, label) rows into partial (model, cluster, label, n_rows) counts."""
    for batch in _coalesce_batches(batches, reader):
        points = reader.points(batch["vector"])
        labels = batch["label"].dictionary_encode()
        # The cost of sorting into tiles grows with feature count; the savings, with model count.
        if len(models) >= reader.width:
            search_index, order = Tiles.of(points, np.ones(len(points)), reader.scale)
        else:
            search_index = PointBlock(points, reader.scale)
            order = slice(None)
        codes = labels.indices.to_numpy()[order]
        n_labels = len(labels.dictionary)
        for model_id, centres in models.items():
            keys, counts = np.unique_counts(
                search_index.nearest(centres) * n_labels + codes
            )
            yield pa.record_batch(
                {
                    "model": np.full(len(keys), model_id, np.int32),
                    "cluster": (keys // n_labels).astype(np.int32),
                    "label": labels.dictionary.take(keys % n_labels),
                    "n_rows": counts,
                }
            )


def _coalesce_batches(batches: Batches, reader: PointReader) -> Batches:
    """Concatenate batches up to the number of rows that fit in a task's memory."""
    buffer, n_rows = [], 0
    for chunk in (
        batch[rows] for batch in batches for rows in reader.portions(len(batch))
    ):
        if n_rows + len(chunk) > reader.rows_at_once:
            combined = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            n_rows = 0
            yield from combined.to_batches()
        buffer.append(chunk)
        n_rows += len(chunk)
    if n_rows:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
