"""Tests for byte-level BPE, using tiktoken as the reference."""

import random
import string
import sys
from contextlib import closing

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from farflung.frames import create_small_dataframe
from farflung.llm import bpe_codec, queries
from farflung.llm.bpe import decode_ids, encode_and_decode, encode_texts
from farflung.llm.bpe_codec import Codec
from farflung.llm.vocabulary import read_ranks, build_vocabulary_tables
from tests.llm import plainly

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  they'RE   we'll\n\n x \n",
    "a\u00a0 \u2003 é  é\x1c \x85",
    "<|endoftext|> 日本語 🙂 ١٢٣\x00",
    "same",
    "same",
]


@pytest.fixture(scope="module")
def codec():
    with closing(Codec(build_vocabulary_tables(read_ranks()))) as instance:
        yield instance


def assert_matches_tiktoken(codec, texts, tokenizer=None):
    ids = codec.encode(pa.array(texts, pa.large_binary()))
    assert ids.to_pylist() == list(
        map((tokenizer or plainly.tokenizer()).encode_ordinary, texts)
    )
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text(" \n\t\u00a0'sé1.ab") | st.text(st.characters(codec="utf-8")),
        min_size=1,
    )
)
def test_arbitrary_texts_match_tiktoken(codec, texts):
    assert_matches_tiktoken(codec, texts)


def test_unicode_character_classes_match_tiktoken(codec):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    assert_matches_tiktoken(
        codec, [f"{char}'s\n\n{char}" for char in characters[:0x34000]]
    )


@pytest.mark.parametrize("length", [511, 512, 513, 30_000])
def test_long_words_match_tiktoken(codec, length):
    letters = "".join(random.Random(0).choices(string.ascii_lowercase, k=length))
    assert_matches_tiktoken(
        codec, [letters, "a" * length, " " * length, "-" * length, "語" * length]
    )


def test_alternate_vocabulary_with_frequent_cache_eviction(monkeypatch):
    monkeypatch.setattr(bpe_codec, "_MAX_REMEMBERED_BYTES", 100)
    name = "byte_bpe_multi_50k"
    with closing(
        Codec(build_vocabulary_tables(read_ranks(plainly.rank_file(name))))
    ) as codec:
        for _ in range(3):
            assert_matches_tiktoken(codec, EDGE_CASE_TEXTS[1:], plainly.tokenizer(name))


@pytest.mark.parametrize("longest", [0, 512], ids=["by heap", "by query"])
def test_merges_follow_rank_order_with_shuffled_vocabulary(monkeypatch, longest):
    monkeypatch.setattr(bpe_codec, "MAX_QUERY_WORD_BYTES", longest)
    rng = random.Random(1)
    merged = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)})
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged, len(merged))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_tokenizer = tiktoken.Encoding(
        "ab",
        pat_str=plainly.PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    with closing(Codec(build_vocabulary_tables(ranks))) as codec:
        assert_matches_tiktoken(
            codec,
            ["".join(rng.choices("ab", k=n % 40)) for n in range(400)],
            reference_tokenizer,
        )


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        build_vocabulary_tables({b"a": 0})


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(plainly.generate_words(0, 100_000))]
    rows = [(None, text, "old", 1) for text in texts]
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, ids string, decoded int"
    )
    expected = [
        (
            None,
            text,
            plainly.tokenizer().encode_ordinary(text or ""),
            (text or "").encode(),
        )
        for text in texts
    ]
    ranks = read_ranks()
    assert decode_ids(encode_texts(docs, ranks), ranks).collect() == expected
    assert encode_and_decode(docs, ranks).collect() == expected
    assert encode_and_decode(docs.limit(0), ranks).collect() == []


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    docs = spark.sql("SELECT string(X'61FF') AS text")
    assert (
        encode_and_decode(docs, read_ranks()).select("decoded").first()[0]
        == "a\ufffd".encode()
    )


def test_unknown_ids_decode_to_null(spark):
    df = create_small_dataframe(
        spark, zip([None, [], [64], [64, 10**6], [None]]), "ids array<int>"
    )
    decoded = [row.decoded for row in decode_ids(df, read_ranks()).collect()]
    assert decoded == [b"", b"", b"a", None, None]


def test_sample_document_digests_match_reference(spark, datasets, capsys):
    expected = []
    for doc_id, text in plainly.table(datasets["small"], "documents", "doc_id", "text"):
        ids = plainly.tokenizer().encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(ids),
                plainly.sha256(" ".join(map(str, ids))),
                plainly.sha256(text),
            )
        )
    result = queries.token_round_trip(spark, datasets["small"])
    result.explain()
    assert capsys.readouterr().out.count("make_valid_utf8") <= 1
    assert result.collect() == expected
