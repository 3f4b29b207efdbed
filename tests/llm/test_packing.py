"""Test best-fit sequence packing and lossless recovery of the packed documents."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from farflung.frames import create_small_dataframe
from farflung.llm import queries
from farflung.llm.best_fit import best_fit_decreasing
from farflung.llm.packing import PackingConfig, as_matrix, pack_documents
from farflung.llm.vocabulary import read_ranks
from tests.llm import plainly

EOS_TOKEN_ID = 50256


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_assigns_each_item_to_best_fit_bin(case):
    capacity, sizes = case
    bins = best_fit_decreasing(np.array(sizes, int), capacity)
    remaining = {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_fit = min(
            (free for free in remaining.values() if free >= sizes[item]),
            default=capacity,
        )
        assert remaining.setdefault(bins[item], capacity) == best_fit
        remaining[bins[item]] -= sizes[item]
    assert sorted(remaining) == list(range(len(remaining)))


def assert_lossless(packs_df, docs, seq_len, eos_id=EOS_TOKEN_ID):
    packed = packs_df.toArrow()
    matrices = (
        as_matrix(packed[name], seq_len).tolist()
        for name in ("input_ids", "position_ids")
    )
    segments = Counter()
    for row, ids, positions in zip(packed.to_pylist(), *matrices, strict=True):
        bounds, padding = list(pairwise(row["cu_seqlens"])), seq_len - row["n_tokens"]
        assert (
            positions
            == [n for start, stop in bounds for n in range(stop - start)]
            + [0] * padding
        )
        assert ids[row["n_tokens"] :] == [eos_id] * padding
        segment_tokens = (tuple(ids[start:stop]) for start, stop in bounds)
        segments.update(
            zip(row["doc_ids"], row["doc_offsets"], segment_tokens, strict=True)
        )

    encoded = (
        (n, [*plainly.tokenizer().encode_ordinary(text or ""), eos_id])
        for n, text in docs
    )
    assert segments == Counter(
        (n, offset, tuple(ids[offset : offset + seq_len]))
        for n, ids in encoded
        for offset in range(0, len(ids), seq_len)
    )
    packs_by_shard = defaultdict(list)
    for row in packed.to_pylist():
        packs_by_shard[row["shard"]].append(row["pack"])
    assert all(
        sorted(pack_ids) == list(range(len(pack_ids)))
        for pack_ids in packs_by_shard.values()
    )


def test_sample_documents_are_written_with_little_padding(spark, datasets, tmp_path):
    packs_df = queries.packed_sequences(
        spark, datasets["small"], folder=str(tmp_path / "packs")
    )
    docs = plainly.table(datasets["small"], "documents", "doc_id", "text")
    assert_lossless(spark.read.parquet(str(tmp_path / "packs")), docs, 2048)
    token_counts = [row.n_tokens for row in packs_df.collect()]
    assert len(token_counts) <= 1.01 * sum(token_counts) / 2048 + 1


@pytest.mark.parametrize("end", [EOS_TOKEN_ID, 70_000], ids=["16 bits", "32 bits"])
def test_edge_case_rows_and_hot_key_across_many_shards(spark, end):
    texts = [
        None,
        "",
        "a " * 14 + "a",
        "a " * 15 + "a",
        " ".join(plainly.generate_words(0, 5000)),
    ]
    docs = [*enumerate(texts), (None, "no id"), *[(7, "a repeated row")] * 900]
    docs += [(n, " ".join(plainly.generate_words(n, n % 9))) for n in range(10, 200)]
    docs_df = create_small_dataframe(
        spark,
        [(*doc, 0, 0) for doc in docs],
        "doc_id int, text string, shard int, id int",
    )
    config = PackingConfig(16, end, shard_bytes=2000)
    packs_df = pack_documents(docs_df, read_ranks(), config)
    assert_lossless(packs_df, docs, 16, end)
    repacked_df = pack_documents(docs_df.repartition(5), read_ranks(), config)
    assert sorted(repacked_df.collect()) == sorted(packs_df.collect())


def test_empty_input(spark):
    docs_df = create_small_dataframe(spark, [], "doc_id bigint, text string")
    assert_lossless(pack_documents(docs_df, read_ranks()), [], 2048)
