"""Test text features against a pure-Python reference implementation. All texts are synthetic."""

import math
import string
import tracemalloc
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import example, given, settings
from hypothesis import strategies as st

from farflung.llm.text_features import N_WORD_BUCKETS, text_features

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "7",
    ".",
    "!",
    ",",
    "(",
    "#",
    "\0",
    "x" * 21,
    " ",
    " ",
    "\n",
    "\v",
]
CHAR_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",;:",
    "!?",
    "'\"()-",
]


def classify_byte(byte: int) -> int:
    if byte >= 128 or chr(byte).islower():
        return 0
    return next((n for n, chars in enumerate(CHAR_CLASSES, 1) if chr(byte) in chars), 9)


def reference_features(text: bytes) -> list[float]:
    words = text.split()
    lowered = text.lower().split()
    bigrams = list(pairwise(lowered))
    classes = [classify_byte(byte) for byte in text]
    buckets = [xxhash.xxh3_64_intdigest(word) % N_WORD_BUCKETS for word in lowered]
    counts = [
        sum(first == second for first, second in bigrams),
        len(lowered) - len(set(lowered)),
        len(bigrams) - len(set(bigrams)),
        sum(len(word) == 1 for word in words),
        sum(len(word) > 20 for word in words),
        sum(classify_byte(word[0]) == 1 for word in words),
        sum(classify_byte(word[0]) > 1 for word in words),
        sum(classify_byte(word[-1]) > 1 for word in words),
        sum(word[-1] in b".!?" for word in words),
        *map(buckets.count, range(N_WORD_BUCKETS)),
    ]
    return [
        math.log1p(len(words)) / 10,
        *(classes.count(n) / max(len(text), 1) for n in range(10)),
        *(count / max(len(words), 1) for count in counts),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join), min_size=1
    )
)
@example([""])
@example([" ", "\n"])
@example(["", "a b A b a", "", "a b A b a", "a", "a a a", " ", "b a", ""])
def test_features_are_computed_independently_per_text(texts):
    encoded = [text.encode() for text in texts]
    expected = np.sqrt([reference_features(text) for text in encoded], dtype=np.float32)
    sliced_array = pa.array([b"left out", *encoded], pa.large_binary())[1:]
    np.testing.assert_array_equal(text_features(sliced_array), expected)


def test_long_text_allocates_only_one_index_per_byte():
    texts = pa.array([(b"x" * 199 + b" ") * 10_000], pa.large_binary())
    tracemalloc.start()
    try:
        text_features(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 16 * texts.nbytes
