"""A hash index of the word n-grams in benchmark items, used to scan texts for matches."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farflung.llm.texts import TokenizedTexts, chain_hashes, lengths_to_offsets, ranges

SPAN = (
    "struct<start_word: bigint, end_word: bigint, start_byte: bigint, end_byte: bigint>"
)
FINDINGS = f"struct<n_words: bigint, spans: array<{SPAN}>, items: array<string>>"

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())


class NgramIndex(NamedTuple):
    """An index of the word n-grams in a set of benchmark items.

    For each word of the items, ``codes`` holds its index in ``vocabulary`` and ``owners`` holds its
    item's index in ``names``. ``windows`` maps each n-gram size to three arrays: the sorted hashes
    of the distinct n-grams, each n-gram's offsets into the third array, and the start positions of
    all occurrences.
    """

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    owners: np.ndarray
    names: pa.StringArray
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(
        cls, names: pa.StringArray, texts: pa.LargeBinaryArray, width: int
    ) -> NgramIndex:
        """Index all n-grams of ``width`` words; a shorter non-empty item is a single n-gram."""
        words = TokenizedTexts.of(texts, _SEPARATORS)
        sizes = np.minimum(words.counts, width)
        windows = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            item_ids = np.flatnonzero(sizes == size)
            starts = ranges(words.bounds[item_ids], words.counts[item_ids] - size + 1)
            hashes = _hash_windows(words.codes, starts, size)
            order = np.argsort(hashes)
            hashes, starts = hashes[order], starts[order]
            is_duplicate = _windows_equal(
                words.codes, starts[1:], words.codes, starts[:-1], size
            )
            offsets = np.flatnonzero(np.concatenate([[True], ~is_duplicate, [True]]))
            windows[size] = (
                hashes[offsets[:-1]],
                offsets.astype(np.int32),
                starts.astype(np.int32),
            )
        return cls(
            words.distinct, words.codes, words.owners().astype(np.int32), names, windows
        )

    def scan(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        """Return each text's ``FINDINGS``: word count, maximal matching spans and matched items."""
        words = TokenizedTexts.of(texts, _SEPARATORS)
        codes = (
            pc.index_in(words.distinct, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        word_text_ids = words.owners()
        positions = np.arange(len(codes))
        # An n-gram cannot contain an out-of-vocabulary word or cross a text boundary.
        stops = np.where(codes < 0, positions, words.bounds[1:][word_text_ids])
        max_sizes = np.minimum.accumulate(stops[::-1])[::-1] - positions

        is_hit = np.zeros(len(codes), bool)
        pairs = [np.empty(0, np.int64)]
        for size, (_, offsets, indexed_starts) in self.windows.items():
            starts, ngram_ids = self._occurrences(
                codes, np.flatnonzero(max_sizes >= size), size
            )
            for step in range(size):
                is_hit[starts + step] = True
            text_ids, ngram_ids = np.divmod(
                np.unique(word_text_ids[starts] << 32 | ngram_ids), 1 << 32
            )
            n_occurrences = offsets[ngram_ids + 1] - offsets[ngram_ids]
            item_ids = self.owners[
                indexed_starts[ranges(offsets[ngram_ids], n_occurrences)]
            ]
            pairs.append(text_ids.repeat(n_occurrences) << 32 | item_ids)

        text_ids, item_ids = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
        item_names = _group_by_text(text_ids, self.names.take(item_ids), len(texts))
        fields = [
            pa.array(words.counts),
            _find_hit_spans(texts, words, word_text_ids, is_hit),
            item_names,
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "spans", "items"])

    def _occurrences(
        self, codes: np.ndarray, starts: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``starts`` that exactly match an indexed n-gram, and those n-grams' ids."""
        indexed_hashes, offsets, indexed_starts = self.windows[size]
        hashes = _hash_windows(codes, starts, size)
        first = np.searchsorted(indexed_hashes, hashes)
        is_hit = indexed_hashes.take(first, mode="clip") == hashes
        n_candidates = (
            np.searchsorted(indexed_hashes, hashes[is_hit], "right") - first[is_hit]
        )
        starts = starts[is_hit].repeat(n_candidates)
        ngram_ids = ranges(first[is_hit], n_candidates)
        verified = _windows_equal(
            codes, starts, self.codes, indexed_starts[offsets[ngram_ids]], size
        )
        return starts[verified], ngram_ids[verified]


def _hash_windows(codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    hashes = np.ones(len(starts), np.uint64)
    for step in range(size):
        hashes = chain_hashes(hashes, codes[starts + step].astype(np.uint64))
    return hashes


def _windows_equal(
    codes: np.ndarray,
    starts: np.ndarray,
    other_codes: np.ndarray,
    other_starts: np.ndarray,
    size: int,
) -> np.ndarray:
    equal = np.ones(len(starts), bool)
    for step in range(size):
        equal &= codes[starts + step] == other_codes[other_starts + step]
    return equal


def _find_hit_spans(
    texts: pa.Array,
    words: TokenizedTexts,
    word_text_ids: np.ndarray,
    is_hit: np.ndarray,
) -> pa.ListArray:
    """Return the spans of consecutive matched words in each text."""
    continues_span = np.zeros(len(is_hit) + 1, bool)
    continues_span[1:-1] = is_hit[1:] & is_hit[:-1]
    continues_span[words.bounds] = False
    first = np.flatnonzero(is_hit & ~continues_span[:-1])
    last = np.flatnonzero(is_hit & ~continues_span[1:])
    text_ids = word_text_ids[first]
    word_offsets = words.bounds[text_ids]
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[text_ids]
    fields = {
        "start_word": first - word_offsets,
        "end_word": last + 1 - word_offsets,
        "start_byte": words.starts[first] - byte_offsets,
        "end_byte": words.ends[last] - byte_offsets,
    }
    return _group_by_text(
        text_ids, pa.record_batch(fields).to_struct_array(), len(texts)
    )


def _group_by_text(
    text_ids: np.ndarray, values: pa.Array, n_texts: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(n_texts + 1)), values
    )
