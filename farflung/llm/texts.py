"""Helpers for processing whole texts in size-bounded chunks and tokenizing them in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, sha2, unhex

WHITE_SPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 2 << 20

Arrays = Iterator[pa.Array]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOWER_CASE_TABLE = bytes(range(256)).lower()


def null_to_empty(column: str) -> Column:
    """Cast ``column`` to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of ``text``, for use as a compact shuffle key."""
    return unhex(sha2(text, 256))


def map_texts(
    text: Column,
    transform: Callable[[Arrays], Arrays],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``transform`` as an Arrow UDF, called once per task on chunks of UTF-8 texts."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from transform(
            chunk for batch in batches for chunk in portions(batch, chunk_bytes)
        )
        # Python workers are reused across tasks, so an idle worker would retain the freed memory.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_bytes(SparkSession.active())
    return arrow_udf(transform_batches, return_type)(text)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit from 64 MB to 4 MB, unless the session already sets it.

    Each batch of texts is held in several copies, in JVM off-heap memory and in the Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def portions(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Arrays:
    """Yield binary chunks of whole texts, each under ``max_bytes`` excluding its first text."""
    texts = texts.cast(pa.large_binary())
    return (
        texts[row_slice]
        for row_slice in chunk_by_size(pc.binary_length(texts).to_numpy(), max_bytes)
    )


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose ``sizes`` sum to about ``target_size``."""
    chunk_starts = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def concat_bytes(texts: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their byte offsets."""
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` at ``offsets`` into a zero-copy binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of several texts; text i spans ``bounds[i]:bounds[i + 1]``.

    ``codes`` holds each word's index into ``distinct``, in text order. ``starts`` and ``ends`` hold
    its byte offsets in the concatenated texts.
    """

    codes: np.ndarray
    distinct: pa.LargeBinaryArray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.LargeBinaryArray, separators: bytes = WHITE_SPACE
    ) -> TokenizedTexts:
        """Tokenize ``texts`` by lowercasing A-Z and splitting on the ASCII ``separators``."""
        data, offsets = concat_bytes(texts)
        in_word = np.frombuffer(
            data.translate(bytes(b not in separators for b in range(256))), bool
        )
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
        is_boundary[offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        words = split_bytes(
            data.translate(_LOWER_CASE_TABLE, separators),
            lengths_to_offsets(ends - starts),
        )
        encoded = words.dictionary_encode()
        bounds = np.searchsorted(starts, offsets)
        return cls(encoded.indices.to_numpy(), encoded.dictionary, bounds, starts, ends)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike codes, hashes are stable across tasks."""
        distinct_hashes = map(
            xxhash.xxh3_64_intdigest, self.distinct.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(distinct_hashes, np.uint64, len(self.distinct))[self.codes]


def chain_hashes(earlier: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each 64-bit sequence hash with the next element, using the SplitMix64 multipliers."""
    mixed = (earlier ^ (earlier >> np.uint64(30))) * np.uint64(
        0xBF58476D1CE4E5B9
    ) + following
    return (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
