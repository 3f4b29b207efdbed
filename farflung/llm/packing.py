"""Pack documents into fixed-length token sequences with little padding and no truncation.

Documents are sharded by a hash of key and text, which mixes the sources and makes the result
independent of the input partitioning. Text is smaller than its token ids, so the single shuffle
happens before encoding. Each shard is then encoded and packed independently by best-fit decreasing.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from farflung.llm.best_fit import best_fit_decreasing
from farflung.llm.bpe import make_codec_factory, sanitize_utf8
from farflung.llm.bpe_codec import PORTION_BYTES
from farflung.llm.texts import (
    split_bytes,
    limit_arrow_batch_bytes,
    lengths_to_offsets,
    portions,
    ranges,
)
from farflung.llm.vocabulary import Ranks

_SHARDS_PER_TASK = 8
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: ``length`` tokens per sequence and about ``shard_bytes`` of text per shard.

    ``end_id`` is the end-of-document and padding token. It defaults to the largest token id plus 1.
    """

    length: int = 2048
    end_id: int | None = None
    shard_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if min(self.length, self.shard_bytes) < 1:
            raise ValueError(f"Unusable settings: {self}")


def pack_documents(
    docs: DataFrame,
    ranks: Ranks,
    config: PackingConfig = PackingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode full texts and return one row per packed sequence, keyed by ``shard`` and ``pack``.

    Only documents longer than a sequence are split, into full sequences plus a remainder.
    ``input_ids`` and ``position_ids`` are matrix rows of little-endian integers (see
    ``as_matrix``). Positions restart at each segment and are 0 in the padding, which follows the
    first ``n_tokens`` ids. Segment i spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and comes
    from document ``doc_ids[i]``, starting at token offset ``doc_offsets[i]``.

    A null or empty text produces only the end id. Duplicate rows are all packed, and null keys are
    preserved. Other columns are ignored. Empty input produces no sequences.
    """
    spark = docs.sparkSession
    texts = docs.select(col(key).alias("id"), sanitize_utf8(text).alias("text"))
    n_bytes = docs.agg(F.sum(coalesce(octet_length(text), lit(0)) + 1)).first()[0] or 1
    n_shards = math.ceil(n_bytes / config.shard_bytes)
    cores = spark.sparkContext.defaultParallelism
    n_tasks = min(n_shards, cores * math.ceil(n_shards / (cores * _SHARDS_PER_TASK)))
    end_id = max(ranks.values()) + 1 if config.end_id is None else config.end_id
    dtype = np.dtype(
        "<u2" if max(*ranks.values(), end_id, config.length - 1) < 1 << 16 else "<u4"
    )
    open_codec = make_codec_factory(spark, ranks)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_codec() as codec:
            for shard, shard_batches in groupby(
                _split_by_shard(batches), itemgetter(0)
            ):
                n_packs = 0
                for table in _coalesce_shard_batches(
                    map(itemgetter(1), shard_batches), 2 * config.shard_bytes
                ):
                    chunks = (
                        p
                        for c in table["text"].chunks
                        for p in portions(c, PORTION_BYTES)
                    )
                    tokens, doc_lengths = _concat_with_end_ids(
                        map(codec.encode, chunks), end_id, dtype
                    )
                    for columns in _pack_sequences(
                        table["id"], tokens, doc_lengths, config.length, end_id
                    ):
                        pack_ids = n_packs + np.arange(len(columns["n_tokens"]))
                        key_columns = {
                            "shard": np.full(len(pack_ids), shard),
                            "pack": pack_ids,
                        }
                        yield pa.record_batch(key_columns | columns)
                        n_packs += len(pack_ids)

    limit_arrow_batch_bytes(spark)
    sharded_df = texts.withColumn("shard", pmod(xxhash64("id", "text"), lit(n_shards)))
    sharded_df = sharded_df.repartitionById(n_tasks, col("shard").cast("int"))
    return sharded_df.sortWithinPartitions("shard", "id", "text").mapInArrow(
        pack_partition,
        "shard bigint, pack bigint, n_tokens int, input_ids binary, position_ids binary, "
        f"cu_seqlens array<int>, doc_ids array<{texts.dtypes[0][1]}>, doc_offsets array<bigint>",
    )


def write_packed_sequences(packed_df: DataFrame, path: str) -> DataFrame:
    """Write packed sequences as a new Parquet table, in row groups that a trainer can stream."""
    options = {"compression": "zstd", "parquet.block.size": 16 << 20}
    packed_df.write.options(**options).parquet(path)
    return packed_df.sparkSession.read.schema(packed_df.schema).parquet(path)


def as_matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Decode an ``input_ids`` or ``position_ids`` column into a matrix with ``length`` columns.

    The dtype is uint16 if all ids and positions fit, and uint32 otherwise.
    """
    rows = column.to_pylist()
    itemsize = len(rows[0]) // length if rows else 2
    return np.frombuffer(b"".join(rows), f"<u{itemsize}").reshape(len(rows), length)


def _split_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        runs = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        for shard, start, n_rows in zip(*runs):
            yield shard, batch.slice(start, n_rows)


def _coalesce_shard_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Combine a shard's batches into one table, or several if duplicate rows make it oversized."""

    def assign_table_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + 1
            )
            runs = np.unique(
                offsets[:-1] // max_bytes, return_index=True, return_counts=True
            )
            yield from (
                (table_id, batch.slice(start, n)) for table_id, start, n in zip(*runs)
            )
            bytes_seen = offsets[-1]

    for _, group in groupby(assign_table_ids(), itemgetter(0)):
        yield pa.Table.from_batches(map(itemgetter(1), group))


def _concat_with_end_ids(
    encoded: Iterable[pa.ListArray], end_id: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each document; return the concatenated tokens and document lengths."""
    tokens, doc_lengths = [], []
    for ids in encoded:
        offsets = ids.offsets.to_numpy()
        tokens.append(
            np.insert(ids.values.to_numpy().astype(dtype), offsets[1:], end_id)
        )
        doc_lengths.append(np.diff(offsets) + 1)
    return np.concatenate(tokens), np.concatenate(doc_lengths)


def _pack_sequences(
    keys: pa.ChunkedArray,
    tokens: np.ndarray,
    doc_lengths: np.ndarray,
    length: int,
    pad_id: int,
) -> Iterator[dict[str, pa.Array]]:
    """Split documents into segments, bin-pack them, and yield the sequence columns in batches."""
    n_segments = -(-doc_lengths // length)
    doc_indices = np.arange(len(doc_lengths)).repeat(n_segments)
    doc_offsets = ranges(np.zeros_like(n_segments), n_segments) * length
    sizes = np.minimum(doc_lengths[doc_indices] - doc_offsets, length)
    starts = lengths_to_offsets(doc_lengths)[doc_indices] + doc_offsets
    bins = best_fit_decreasing(sizes, length)
    order = np.lexsort((-sizes, bins))
    batch_ids = bins[order] // max(1, _TOKENS_PER_BATCH // length)
    for segment_ids in np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1):
        row_indices = bins[segment_ids] - bins[segment_ids[0]]
        row_offsets = lengths_to_offsets(np.bincount(row_indices))
        yield _build_sequence_matrices(
            tokens, starts[segment_ids], sizes[segment_ids], row_indices, length, pad_id
        ) | {
            "doc_ids": pa.ListArray.from_arrays(
                row_offsets, keys.take(doc_indices[segment_ids]).combine_chunks()
            ),
            "doc_offsets": pa.ListArray.from_arrays(
                row_offsets, doc_offsets[segment_ids]
            ),
        }


def _build_sequence_matrices(
    tokens: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    row_indices: np.ndarray,
    length: int,
    pad_id: int,
) -> dict[str, pa.Array]:
    """Copy the token segments at ``starts`` into matrix rows; ``row_indices`` must be ascending."""
    row_offsets = lengths_to_offsets(np.bincount(row_indices))
    segment_offsets = lengths_to_offsets(sizes)
    ends = (segment_offsets[1:] - segment_offsets[row_offsets[row_indices]]).astype(
        np.int32
    )
    ids = np.full((len(row_offsets) - 1, length), pad_id, tokens.dtype)
    positions = np.zeros_like(ids)
    position_range = np.arange(length, dtype=tokens.dtype)
    for row, end, size, source_start in np.column_stack(
        [row_indices, ends, sizes, starts]
    ).tolist():
        ids[row, end - size : end] = tokens[source_start : source_start + size]
        positions[row, end - size : end] = position_range[:size]
    row_numbers = np.arange(len(row_offsets))
    return {
        "n_tokens": pa.array(ends[row_offsets[1:] - 1]),
        "input_ids": split_bytes(ids, row_numbers * ids.strides[0]).cast(pa.binary()),
        "position_ids": split_bytes(positions, row_numbers * ids.strides[0]).cast(
            pa.binary()
        ),
        "cu_seqlens": pa.ListArray.from_arrays(
            row_offsets + row_numbers, np.insert(ends, row_offsets[:-1], 0)
        ),
    }
