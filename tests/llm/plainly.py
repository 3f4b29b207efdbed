"""Naive Python reference implementations of the corpus operators, independent of the library."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from functools import cache
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import tiktoken

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def table(folder: str, name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words that rarely overlap between seeds."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n_words)]


def rank_file(name: str = "byte_bpe_50k") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


@cache
def tokenizer(name: str = "byte_bpe_50k") -> tiktoken.Encoding:
    entries = map(bytes.split, rank_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def components(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups.update(dict.fromkeys(merged := groups[src] | groups[dst], merged))
    return {node: min(group) for node, group in groups.items()}


def near_duplicates(docs: list[tuple], shingle_size: int) -> list[tuple]:
    """Cluster by pairwise Jaccard similarity; return (doc_id, n_shingles, component_id, kept)."""
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in docs}
    edges = (
        (a, b)
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        and 9 * overlap >= 4 * (len(sets[a]) + len(sets[b]))
    )
    return sorted(
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in components(sets, edges).items()
    )


def compute_overlap(
    text: str | None, items: list[tuple], ngram_size: int = 13
) -> tuple:
    """Return word count, matched word count, sorted matching item IDs and contamination flag."""

    def split_words(value: str | None) -> tuple:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
            )
        )

    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        size = min(ngram_size, len(item))
        ngrams = {item[i : i + size] for i in range(len(item) - size + 1)} - {()}
        for start in (i for i in range(len(words)) if words[i : i + size] in ngrams):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )
