"""Byte-level BPE vocabularies in the rank-file format: a base64 token and its rank per line."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Letters and numerals added after Unicode 16. The regex package recognizes them but tiktoken does
# not, so they are excluded from both character classes to produce the same token ids.
_NEWER_UNICODE_RANGES = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D "
    "107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F "
    "12475-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-191D2 "
    "1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD "
    "323B0-3FFFF"
)
_EXCLUDED_CHARS = re.sub(
    r"(\w+) ?", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
)
_LETTER, _NUMERAL = (rf"[\p{{{category}}}--[{_EXCLUDED_CHARS}]]" for category in "LN")

# Pre-tokenization pattern: splits a text into words that are encoded independently.
SPLIT_PATTERN = (
    rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?[a-z{_LETTER}]+| ?{_NUMERAL}+| ?[^\s{_LETTER}{_NUMERAL}]+"
    r"|\s+(?!\S)|\s+"
)

# A token's rank is both its id and its merge priority; lower ranks are merged first.
Ranks = Mapping[bytes, int]


def read_ranks(path: str | os.PathLike | None = None) -> Ranks:
    """Read a local rank file, defaulting to the 50k vocabulary in ``$TOKENIZER_DIR``."""
    rank_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def build_vocabulary_tables(ranks: Ranks) -> dict[str, pa.Table]:
    """Build the ``tokens`` table and the ``merges`` table of all token pairs that form a token."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    merges = [
        {"head": ranks[token[:split]], "tail": ranks[token[split:]], "merged": rank}
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    merge_schema = pa.schema(dict.fromkeys(("head", "tail", "merged"), pa.int32()))
    return {
        "tokens": pa.table(
            {"bytes": list(ranks), "token": pa.array(ranks.values(), pa.int32())}
        ),
        "merges": pa.Table.from_pylist(merges, merge_schema),
    }
