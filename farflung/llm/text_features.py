"""Language-agnostic, document-level text features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from farflung.llm.texts import TokenizedTexts, concat_bytes

N_WORD_BUCKETS = 128

_SENTENCE_ENDS = b".!?"
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
)
_CLASS_OF_BYTE = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)


def text_features(texts: pa.LargeBinaryArray) -> np.ndarray:
    """Return one row per text: style statistics, then ``N_WORD_BUCKETS`` hashed term frequencies.

    A square-root transform stabilizes the variance across rare and common features.
    """
    data, offsets = concat_bytes(texts)
    byte_values, byte_classes = (
        np.frombuffer(b, np.uint8) for b in (data, data.translate(_CLASS_OF_BYTE))
    )
    words = TokenizedTexts.of(texts)
    text_indices = words.owners()
    n_texts = len(texts)
    n_words = np.maximum(words.counts, 1)

    def compute_frequencies(
        sizes: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(n_texts) * n_bins, sizes)
        flat_indices += bin_ids
        counts = np.bincount(flat_indices, minlength=n_texts * n_bins).reshape(
            n_texts, -1
        )
        return counts / np.maximum(sizes, 1)[:, None]

    def compute_word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.bounds)) / n_words

    unigram_ids = _dense_rank(text_indices << 32 | words.codes)
    previous_ids = np.roll(unigram_ids, 1)
    previous_ids[words.bounds[:-1][words.counts > 0]] = len(unigram_ids)
    lengths = words.ends - words.starts
    last_byte_offsets = words.ends - 1
    first_byte_classes = byte_classes[words.starts]
    word_masks = (
        unigram_ids == previous_ids,
        # Ids increase with the text index, so sorting keeps each word within its own text.
        _is_duplicate(np.sort(unigram_ids)),
        _is_duplicate(np.sort(unigram_ids << 32 | previous_ids)),
        lengths == 1,
        lengths > 20,
        first_byte_classes == 1,
        first_byte_classes > 1,
        byte_classes[last_byte_offsets] > 1,
        np.isin(byte_values[last_byte_offsets], list(_SENTENCE_ENDS)),
    )
    buckets = (words.hashes() % np.uint64(N_WORD_BUCKETS)).astype(np.int64)
    features = [
        np.log1p(words.counts) / 10,
        compute_frequencies(np.diff(offsets), byte_classes, len(_BYTE_CLASSES) + 1),
        *map(compute_word_fraction, word_masks),
        compute_frequencies(words.counts, buckets, N_WORD_BUCKETS),
    ]
    return np.sqrt(np.column_stack(features), dtype=np.float32)


def _dense_rank(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value, in ascending order."""
    return np.unique(values, return_inverse=True)[1]


def _is_duplicate(sorted_values: np.ndarray) -> np.ndarray:
    return np.diff(sorted_values, prepend=-1) == 0
