"""Byte-level BPE encoding and decoding as map-only transformations, with tiktoken-compatible ids.

All transformations preserve every row, including duplicates, and overwrite existing columns with
the same names as their outputs. Texts are never truncated, and empty input produces empty output.
Special tokens are not recognized: they are encoded as ordinary text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from farflung.llm.bpe_codec import PORTION_BYTES, Codec
from farflung.llm.texts import Arrays, map_texts, null_to_empty
from farflung.llm.vocabulary import Ranks, build_vocabulary_tables


def encode_texts(docs: DataFrame, ranks: Ranks, text_col: str = "text") -> DataFrame:
    """Add an ``ids`` column with each text's token ids; null or empty text gives an empty array."""
    open_codec = make_codec_factory(docs.sparkSession, ranks)

    def encode(chunks: Arrays) -> Arrays:
        with open_codec() as codec:
            yield from map(codec.encode, chunks)

    return docs.withColumn(
        "ids", map_texts(sanitize_utf8(text_col), encode, "array<int>", PORTION_BYTES)
    )


def decode_ids(df: DataFrame, ranks: Ranks, ids_col: str = "ids") -> DataFrame:
    """Decode the token ids in ``ids_col`` into a binary ``decoded`` column.

    A null or empty array decodes to empty bytes. An array with a null or unknown id gives null.
    """
    open_codec = make_codec_factory(df.sparkSession, ranks)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with open_codec() as codec:
            yield from map(codec.decode, batches)

    return df.withColumn("decoded", decode(ids_col))


def encode_and_decode(
    docs: DataFrame, ranks: Ranks, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one Python worker for round-trip validation."""
    open_codec = make_codec_factory(docs.sparkSession, ranks)

    def round_trip(chunks: Arrays) -> Arrays:
        with open_codec() as codec:
            for ids in map(codec.encode, chunks):
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["ids", "decoded"]
                )

    return_type = "struct<ids: array<int>, decoded: binary>"
    result = map_texts(sanitize_utf8(text_col), round_trip, return_type, PORTION_BYTES)
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def sanitize_utf8(text_col: str) -> Column:
    """Replace nulls in ``text_col`` with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(null_to_empty(text_col))


def make_codec_factory(
    spark: SparkSession, ranks: Ranks
) -> Callable[[], closing[Codec]]:
    """Broadcast the vocabulary and return a factory that tasks call to open a codec.

    The broadcast is a few MB regardless of corpus size.
    """
    tables = spark.sparkContext.broadcast(build_vocabulary_tables(ranks))
    return lambda: closing(Codec(tables.value))
