"""Per-task BPE encoder and decoder, implemented as queries on an in-process DuckDB database."""

from __future__ import annotations

import heapq
import string
from collections.abc import Callable, Mapping
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from farflung.llm.texts import split_bytes, concat_bytes, chunk_by_size
from farflung.llm.vocabulary import SPLIT_PATTERN

PORTION_BYTES = 4 << 20

# The query rewrites all rows of a word for each merge, so its cost is quadratic in word length.
MAX_QUERY_WORD_BYTES = 512

_ROWS_PER_QUERY = 150_000
_MAX_REMEMBERED_BYTES = 32 << 20

# Byte classes. Non-ASCII bytes and control characters other than newline are treated as unknown.
_UNKNOWN, _SPACE, _LINE_BREAK, _SIGN, _LETTER = range(5)
_KINDS = {" ": _SPACE, "\n": _LINE_BREAK} | dict.fromkeys(
    string.digits + string.punctuation, _SIGN
)
_KINDS |= dict.fromkeys(string.ascii_letters, _LETTER)
_KIND_OF_BYTE = bytes(_KINDS.get(chr(byte), _UNKNOWN) for byte in range(256))

# Each row holds a token, its position in a word and the next token. Each iteration finds every
# word's lowest-rank merge (leftmost on ties), drops the pair's first row and updates its neighbours.
CONTRACT_WORDS = """
WITH RECURSIVE state(word, place, token, following, is_final) AS (
    SELECT word, place, token, following, false FROM symbols
    UNION ALL
    SELECT word,
           CASE WHEN place > cut THEN place - 1 ELSE place END,
           CASE WHEN place = cut + 1 THEN merged ELSE token END,
           CASE WHEN place = cut - 1 THEN merged ELSE following END,
           cut IS NULL
    FROM state LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS cut
        FROM (
            SELECT word, min(merged::BIGINT * 4294967296 + place) AS best
            FROM state JOIN merges ON token = head AND following = tail
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT is_final AND place IS DISTINCT FROM cut
)
SELECT word, token FROM state WHERE is_final ORDER BY word, place
"""

SPELL_TEXTS = """
SELECT text, CASE WHEN count(digits) = count(*)
                  THEN unhex(string_agg(digits, '' ORDER BY place)) END AS bytes
FROM symbols LEFT JOIN spellings USING (token)
GROUP BY text
"""


class Codec:
    """Encodes and decodes using the tables from ``build_vocabulary_tables``. Close it after use."""

    def __init__(self, tables: Mapping[str, pa.Table]) -> None:
        self._spellings = (
            tables["tokens"]["bytes"].cast(pa.large_binary()).combine_chunks()
        )
        self._tokens = tables["tokens"]["token"].combine_chunks()
        self._byte_tokens = self._look_up(
            split_bytes(bytes(range(256)), np.arange(257))
        ).to_numpy()
        self._phrases = _EncodingCache()
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.from_arrow(tables["merges"]).create("merges")
        tokens = self._db.from_arrow(tables["tokens"])
        tokens.select("token, hex(bytes) AS digits").create("spellings")

    def close(self) -> None:
        """Close the database and release its memory."""
        self._db.close()

    def encode(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode valid UTF-8 texts as token ids, reusing cached results for repeated phrases."""
        phrases, text_offsets = _split_phrases(texts)
        return _concatenate_lists(
            self._phrases.get(phrases, self._encode_phrases), text_offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        chunks = [
            self._spell(ids[rows]) for rows in chunk_by_size(lengths, _ROWS_PER_QUERY)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    def _spell(self, ids: pa.ListArray) -> pa.BinaryArray:
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        text_ids = np.arange(len(ids), dtype=np.int32)
        tokens = ids.flatten()
        positions = np.arange(len(tokens), dtype=np.int32)
        result = self._query(
            SPELL_TEXTS, text=text_ids.repeat(lengths), place=positions, token=tokens
        )
        decoded = (
            result["bytes"]
            .take(pc.index_in(text_ids, result["text"]))
            .cast(pa.binary())
        )
        return pc.if_else(lengths == 0, b"", decoded.combine_chunks())

    def _encode_phrases(self, phrases: pa.LargeBinaryArray) -> pa.ListArray:
        strings = phrases.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        split = regex.compile(SPLIT_PATTERN).findall
        words = pa.array(
            [split(phrase) for phrase in strings], pa.list_(pa.large_binary())
        )
        dict_encoded = words.values.dictionary_encode()
        return _concatenate_lists(
            self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices),
            words.offsets,
        )

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode distinct words. A word already in the vocabulary maps directly to its token."""
        exact_matches = self._look_up(words)
        lengths = pc.binary_length(words).to_numpy()
        is_token = exact_matches.is_valid().to_numpy(zero_copy_only=False)
        short_indexes = np.flatnonzero(~is_token & (lengths <= MAX_QUERY_WORD_BYTES))
        long_indexes = np.flatnonzero(~is_token & (lengths > MAX_QUERY_WORD_BYTES))
        chunks = [
            pa.ListArray.from_arrays(
                np.arange(is_token.sum() + 1), exact_matches.drop_null()
            )
        ]
        for rows in chunk_by_size(lengths[short_indexes], _ROWS_PER_QUERY):
            chunks.append(self._contract(words.take(short_indexes[rows])))
        long_word_tokens = [
            _bpe_merge_with_heap(word.as_py(), self._ranks)
            for word in words.take(long_indexes)
        ]
        chunks.append(pa.array(long_word_tokens, pa.list_(pa.int32())))
        order = np.concatenate([np.flatnonzero(is_token), short_indexes, long_indexes])
        return pa.concat_arrays(chunks).take(np.argsort(order))

    def _contract(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        data, offsets = concat_bytes(words)
        word_ids = np.arange(len(words), dtype=np.int32).repeat(np.diff(offsets))
        tokens = self._byte_tokens[np.frombuffer(data, np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        positions = np.arange(len(data), dtype=np.int32)
        result = self._query(
            CONTRACT_WORDS,
            word=word_ids,
            place=positions,
            token=tokens,
            following=next_tokens,
        )
        result_offsets = np.searchsorted(
            result["word"].to_numpy(), np.arange(len(words) + 1)
        )
        return pa.ListArray.from_arrays(
            result_offsets, result["token"].combine_chunks()
        )

    def _look_up(self, words: pa.LargeBinaryArray) -> pa.Int32Array:
        return self._tokens.take(pc.index_in(words, self._spellings))

    def _query(self, statement: str, **symbols: np.ndarray | pa.Array) -> pa.Table:
        self._db.register("symbols", pa.table(symbols))
        return self._db.sql(statement).to_arrow_table()

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return dict(zip(self._spellings.to_pylist(), self._tokens.to_pylist()))


class _EncodingCache:
    """Cache of token ids by byte string, cleared when it exceeds its size limit."""

    def __init__(self) -> None:
        self._forget()

    def get(
        self, keys: pa.Array, compute: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of all ``keys``, calling ``compute`` on the distinct cache misses."""
        if self._keys.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        dict_encoded = keys.dictionary_encode()
        positions = (
            pc.index_in(dict_encoded.dictionary, self._keys)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        missing_keys = dict_encoded.dictionary.filter(positions < 0)
        if len(missing_keys):
            positions[positions < 0] = len(self._keys) + np.arange(len(missing_keys))
            self._ids = pa.concat_arrays([self._ids, compute(missing_keys)])
            self._keys = pa.concat_arrays([self._keys, missing_keys])
        return self._ids.take(positions).take(dict_encoded.indices)

    def _forget(self) -> None:
        self._keys = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))


def _split_phrases(
    texts: pa.LargeBinaryArray,
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts at guaranteed ``SPLIT_PATTERN`` boundaries; return phrases and per-text offsets.

    Boundaries fall before a space adjacent to a visible character, between a letter and a known
    non-letter, and after an isolated line break. Most phrases are a single word, and the regex only
    needs to run on distinct phrases.
    """
    data, offsets = concat_bytes(texts)
    kinds = np.frombuffer(data.translate(_KIND_OF_BYTE), np.uint8)
    prev_kinds = np.roll(kinds, 1)
    next_kinds = np.roll(kinds, -1)
    prev_kinds[offsets[offsets < len(data)]], next_kinds[offsets[offsets > 0] - 1] = (
        _UNKNOWN,
        _UNKNOWN,
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (
        (kinds == _LINE_BREAK) & (prev_kinds >= _SIGN) & (next_kinds >= _SIGN)
    )
    is_boundary[:-1] |= (kinds == _SPACE) & (
        (prev_kinds >= _SIGN) | (next_kinds >= _SIGN)
    )
    is_boundary[:-1] |= (
        (prev_kinds == _LETTER) & (kinds != _LETTER) & (kinds != _UNKNOWN)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return split_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def _concatenate_lists(
    lists: pa.ListArray, offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _bpe_merge_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply the same merges as ``CONTRACT_WORDS``, in the same order, in O(n log n) time."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_merge(boundary: int) -> None:
        if boundary in start_by_end and boundary in end_by_start:
            rank = ranks.get(word[start_by_end[boundary] : end_by_start[boundary]])
            if rank is not None:
                heapq.heappush(
                    merge_heap,
                    (rank, start_by_end[boundary], boundary, end_by_start[boundary]),
                )

    for boundary in range(1, len(word)):
        push_merge(boundary)
    while merge_heap:
        _, start, boundary, end = heapq.heappop(merge_heap)
        if end_by_start.get(start) == boundary and end_by_start.get(boundary) == end:
            del end_by_start[boundary], start_by_end[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_merge(start)
            push_merge(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
