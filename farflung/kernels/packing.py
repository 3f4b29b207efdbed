"""``mapInArrow`` kernels that pack (group, vector, hash) rows into blocks of tiles.

Tiles are more compact when a block contains many nearby points. Large tables are therefore first
split by region into *fragments*, which a shuffle then co-locates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farflung.kernels.geometry import PointBlock, Scale, chunk_slices
from farflung.kernels.reading import PointReader, as_matrix
from farflung.kernels.tiles import Tiles

_WORTHWHILE_POINTS = 1 << 15
_WORTHWHILE_COORDINATES = 1 << 18

_CODEC = "lz4"
_REGION_LOOKUP_CHUNK_ROWS = 8192

Batches = Iterator[pa.RecordBatch]


class _BlockFragment(NamedTuple):
    """Rows from one group and region, each laid out as count, hash, then vector."""

    group: int
    region: int
    rows: np.ndarray


def min_points_per_block(width: int) -> int:
    """Return the number of points needed to amortize the fixed per-block overhead of a pass.

    High-dimensional points cost more each, so fewer are needed. Small blocks keep regions separate,
    and most indicator columns are constant within a region, so a pass can skip them.
    """
    return min(_WORTHWHILE_POINTS, _WORTHWHILE_COORDINATES // width + 1)


def pack(batches: Batches, reader: PointReader) -> Batches:
    """Pack a partition's rows into compressed blocks of deduplicated points with counts."""
    return (
        _serialize_block(fragment, reader)
        for fragment in _coalesce_fragments(_read_fragments(batches, reader), reader)
    )


def cut_by_region(
    batches: Batches, reader: PointReader, landmarks: np.ndarray
) -> Batches:
    """Split rows into compressed fragments by nearest landmark, merging duplicate rows."""
    for group, _, rows in _coalesce_fragments(_read_fragments(batches, reader), reader):
        chunks = (
            reader.expand(rows[idx, 2:])
            for idx in chunk_slices(len(rows), _REGION_LOOKUP_CHUNK_ROWS)
        )
        regions = np.concatenate(
            [PointBlock(chunk, reader.scale).nearest(landmarks) for chunk in chunks]
        )
        order, (region_ids, sizes) = regions.argsort(), np.unique(
            regions, return_counts=True
        )
        fragments = (
            rows.take(order[start:stop], 0)
            for start, stop in pairwise([0, *sizes.cumsum()])
        )
        yield pa.record_batch(
            {
                "group": np.full(len(region_ids), group),
                "region": region_ids,
                "n_points": sizes,
                "n_bytes": sizes * rows[0].nbytes,
                "payload": [_compress(fragment.T) for fragment in fragments],
            }
        )


def pack_pieces(batches: Batches, reader: PointReader) -> Batches:
    """Like ``pack``, but for fragments already sorted by group and region."""
    fragments = (
        _BlockFragment(
            row["group"], row["region"], _decompress(row).reshape(-1, row["n_points"]).T
        )
        for row in iter_stored_rows(batches)
    )
    return (
        _serialize_block(fragment, reader)
        for fragment in _coalesce_fragments(fragments, reader)
    )


def rescale(batches: Batches, offsets: np.ndarray, factors: np.ndarray) -> Batches:
    """Shift and scale the points in each block, and assign all blocks to group 0."""
    for row in iter_stored_rows(batches):
        serialized = load_tiles(row, 1.0).rescaled(offsets, factors).to_numbers()
        content = {"payload": _compress(serialized), "hashes": bytes(row["hashes"])}
        yield pa.RecordBatch.from_pylist(
            [row | content | {"group": 0, "n_bytes": serialized.nbytes}]
        )


def iter_stored_rows(batches: Batches) -> Iterator[dict]:
    """Yield each block or fragment as a dict, without copying its binary columns."""
    for batch in batches:
        for scalars in zip(*batch.columns):
            values = (
                v.as_buffer() if isinstance(v, pa.BinaryScalar) else v.as_py()
                for v in scalars
            )
            yield dict(zip(batch.column_names, values))


def load_tiles(block: dict, scale: Scale) -> Tiles:
    """Decompress and deserialize the tiles of a stored block."""
    return Tiles.from_numbers(_decompress(block), scale)


def _read_fragments(batches: Batches, reader: PointReader) -> Iterator[_BlockFragment]:
    for chunk in (
        batch[rows] for batch in batches for rows in reader.portions(len(batch))
    ):
        keys = chunk["group"].to_numpy()
        hashes = chunk["hash"].to_numpy() & (1 << 52) - 1
        vectors = as_matrix(chunk["vector"], reader.width)
        rows = np.column_stack([np.ones(len(keys)), hashes, vectors])
        for key in np.unique(keys):
            yield _BlockFragment(key, 0, rows[keys == key])


def _coalesce_fragments(
    fragments: Iterable[_BlockFragment], reader: PointReader
) -> Iterator[_BlockFragment]:
    """Merge consecutive fragments from the same group, up to the block size limit.

    The buffer is also flushed at a region boundary once it reaches ``min_points_per_block`` rows.
    """
    buffer, n_rows = [], 0
    for fragment in fragments:
        if buffer and (
            fragment.group != buffer[-1].group
            or n_rows + len(fragment.rows) > reader.rows_at_once
            or (
                fragment.region != buffer[-1].region
                and n_rows >= min_points_per_block(reader.width)
            )
        ):
            merged = _merge_fragments(buffer)
            buffer = []
            n_rows = 0
            yield merged
        buffer.append(fragment)
        n_rows += len(fragment.rows)
    if buffer:
        yield _merge_fragments(buffer)


def _merge_fragments(fragments: list[_BlockFragment]) -> _BlockFragment:
    """Concatenate ``fragments``, sort by hash and merge adjacent duplicates, summing counts."""
    rows = np.empty(
        (sum(len(fragment.rows) for fragment in fragments), fragments[0].rows.shape[1])
    )
    np.concatenate([fragment.rows for fragment in fragments], out=rows)
    rows = rows.take(rows[:, 1].argsort(), 0)
    run_starts = np.flatnonzero(
        np.append(True, (rows[1:, 1:] != rows[:-1, 1:]).any(axis=1))
    )
    rows[run_starts, 0] = np.add.reduceat(rows[:, 0], run_starts)
    return fragments[0]._replace(rows=rows.take(run_starts, 0))


def _serialize_block(fragment: _BlockFragment, reader: PointReader) -> pa.RecordBatch:
    tiles, order = Tiles.of(
        reader.expand(fragment.rows[:, 2:]), fragment.rows[:, 0], reader.scale
    )
    serialized = tiles.to_numbers()
    metadata = {
        "group": fragment.group,
        "n_points": len(order),
        "n_bytes": serialized.nbytes,
    }
    content = {
        "payload": _compress(serialized),
        "hashes": fragment.rows[order, 1].tobytes(),
    }
    return pa.RecordBatch.from_pylist([metadata | content])


def _compress(array: np.ndarray) -> bytes:
    return pa.compress(pa.py_buffer(array.ravel()), _CODEC, asbytes=True)


def _decompress(row: dict) -> np.ndarray:
    return np.frombuffer(pa.decompress(row["payload"], row["n_bytes"], _CODEC))
