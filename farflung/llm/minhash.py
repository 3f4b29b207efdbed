"""Word shingles, tensored MinHash keys and exact comparison, on one portion of texts in a task."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from farflung.llm.texts import (
    Arrays,
    TokenizedTexts,
    chain_hashes,
    lengths_to_offsets,
    ranges,
)

SKETCH_TYPE = "struct<n_shingles: bigint, halves: array<bigint>>"

_SHINGLES_PER_CHUNK = 2048

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class MinHash:
    """Which texts count as near copies, and how candidates are found.

    Texts are linked if the Jaccard similarity of their sets of ``width``-word shingles reaches
    ``threshold``. A text gets ``n_halves`` half-keys of ``half_size`` minhashes each, and every
    pair of half-keys is the key of one table (Andoni and Indyk, 2006). The defaults fill 378
    tables with keys of 8 minhashes from 112 minhashes instead of 3,024.
    """

    width: int = 5
    threshold: float = 0.8
    n_halves: int = 28
    half_size: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.width, self.half_size, self.n_halves - 1) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(f"Unusable settings: {self}")

    def miss_probability(self, similarity: float) -> float:
        """Return the chance that two texts share no table key: by default 8e-6 at 0.8."""
        agree = similarity**self.half_size
        n = self.n_halves
        return (1 - agree) ** n + n * agree * (1 - agree) ** (n - 1)

    def shingle(self, portions: Arrays) -> Arrays:
        """Give each text the hashes of its distinct shingles."""
        for sets in map(self._hashed_sets, portions):
            yield pa.array(
                [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
            )

    def sketch(self, portions: Arrays) -> Arrays:
        """Give each text its number of distinct shingles and its half-keys."""
        shape = (2, self.n_halves * self.half_size, 1)
        factors, shifts = np.random.default_rng(self.seed).integers(
            0, 1 << 32, shape, np.uint32
        )
        factors |= 1
        for sets in map(self._hashed_sets, portions):
            minima = np.array(
                [_compute_signature(shingles, factors, shifts) for shingles in sets]
            )
            halves = np.tile(np.arange(self.n_halves, dtype=np.uint64), len(sets))
            for column in minima.reshape(-1, self.half_size).T:
                halves = chain_hashes(halves, column)
            bounds = np.arange(len(sets) + 1) * self.n_halves
            yield pa.StructArray.from_arrays(
                [
                    pa.array(map(len, sets)),
                    pa.ListArray.from_arrays(bounds, halves.view(np.int64)),
                ],
                ["n_shingles", "halves"],
            )

    def link(self, tile: pa.Table) -> pa.Table:
        """Verify the candidate pairs among rows (``component``, ``halves``, ``text``).

        Returns a link (``id``, ``parent``) from each component to the smallest that it joins.
        Shingles are compared word for word, not by hash. A pair that is already connected is
        skipped, so a group of near copies costs about one comparison per text.
        """
        words = TokenizedTexts.of(tile["text"].cast(pa.large_binary()).combine_chunks())
        sets = self._shingle_sets(
            words, words.codes.astype(np.int64) + 1, _factorize_pairs
        )
        sizes = np.array([len(shingles) for shingles in sets])
        is_shared = np.bincount(np.concatenate(sets)) > 1
        sets = [shingles[is_shared[shingles]] for shingles in sets]
        n_shared = np.array([len(shingles) for shingles in sets])
        halves = (
            tile["halves"].combine_chunks().flatten().to_numpy().reshape(len(sets), -1)
        )
        names, labels = np.unique(tile["component"].to_numpy(), return_inverse=True)
        parents = np.arange(len(names))

        hopeful = np.flatnonzero(self.is_similar(n_shared, sizes + n_shared))
        for place, text in enumerate(hopeful):
            others = hopeful[place + 1 :]
            others = others[parents[labels[others]] != parents[labels[text]]]
            at_most = np.minimum(n_shared[others], n_shared[text])
            others = others[self.is_similar(at_most, sizes[others] + sizes[text])]
            others = others[(halves[others] == halves[text]).sum(axis=1) >= 2]
            if len(others):
                theirs = np.concatenate([sets[other] for other in others])
                found = np.isin(theirs, sets[text], kind="table")
                common = np.add.reduceat(
                    found, lengths_to_offsets(n_shared[others])[:-1], dtype=np.int64
                )
                linked = others[self.is_similar(common, sizes[others] + sizes[text])]
                joined = parents[labels[np.append(linked, text)]]
                parents[np.isin(parents, joined)] = joined.min()

        moved = parents != np.arange(len(names))
        id_type = tile["component"].type
        links = [
            pa.array(names[moved], id_type),
            pa.array(names[parents[moved]], id_type),
        ]
        return pa.table(links, ["id", "parent"])

    def is_similar(self, common: Counts, both_sizes: Counts) -> Counts:
        """Judge two sets by their overlap and summed sizes, exactly, as arrays or as columns."""
        ratio = Fraction(self.threshold).limit_denominator()
        return common * ratio.denominator >= (both_sizes - common) * ratio.numerator

    def _hashed_sets(self, texts: pa.LargeBinaryArray) -> list[np.ndarray]:
        words = TokenizedTexts.of(texts)
        return self._shingle_sets(words, words.hashes(), chain_hashes)

    def _shingle_sets(
        self, words: TokenizedTexts, values: np.ndarray, extend: Callable
    ) -> list[np.ndarray]:
        """Return each text's distinct shingles, folding the words' non-zero ``values`` together.

        Texts are padded with zeros, so that one of under ``width`` words is a single shingle.
        """
        counts = words.counts
        starts = lengths_to_offsets(np.maximum(counts, self.width))
        padded = np.zeros(starts[-1] + self.width, values.dtype)
        padded[ranges(starts[:-1], counts)] = values
        shingles = padded[: starts[-1]]
        for step in range(1, self.width):
            shingles = extend(shingles, padded[step : step + starts[-1]])
        return [
            _distinct(shingles[start : stop - self.width + (count > 0)])
            for (start, stop), count in zip(pairwise(starts.tolist()), counts.tolist())
        ]


def _distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values by sorting, which for short arrays beats ``np.unique``."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Number the distinct pairs of two arrays of codes."""
    return (
        pa.array(first << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _compute_signature(
    shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Return the least shingle hash under each affine permutation of the 32-bit numbers."""
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        permuted = factors * hashes[start : start + _SHINGLES_PER_CHUNK]
        permuted += shifts
        np.minimum(least, permuted.min(axis=1), out=least)
    return least
