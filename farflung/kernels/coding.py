"""Lossless dictionary encoding of low-cardinality double arrays, using two-byte codes.

Dates, codes, counts and prices have few distinct values among nearby points, but scaled values use
the full mantissa, so fast codecs compress them poorly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MAX_CODES = 1 << 16


class DictionaryEncoded(NamedTuple):
    """An array stored as ``codes`` into distinct ``values``, or as raw ``values`` if unencoded."""

    values: np.ndarray
    codes: np.ndarray | None = None

    @classmethod
    def of(cls, array: np.ndarray) -> DictionaryEncoded:
        """Encode ``array`` if that saves space. Its last dimension must be a multiple of 4."""
        encoded = pa.array(array.ravel().view(np.int64)).dictionary_encode()
        if len(encoded.dictionary) > min(_MAX_CODES, array.size // 4):
            return cls(array)
        codes = encoded.indices.to_numpy().astype(np.uint16).reshape(array.shape)
        return cls(encoded.dictionary.to_numpy().view(float), codes)

    def to_numbers(self) -> np.ndarray:
        """Serialize to a flat double array with four codes per double. The shape is not stored."""
        if self.codes is None:
            return np.append(0, self.values)
        return np.concatenate(
            [[len(self.values)], self.values, self.codes.view(float)], axis=None
        )

    @classmethod
    def from_numbers(
        cls, serialized: np.ndarray, shape: tuple[int, ...]
    ) -> DictionaryEncoded:
        """Deserialize the output of ``to_numbers`` without copying."""
        values, payload = np.split(serialized[1:], [int(serialized[0])])
        if not len(values):
            return cls(payload.reshape(shape))
        return cls(values, payload.view(np.uint16).reshape(shape))

    def whole(self) -> np.ndarray:
        """Decode the full array."""
        return (
            self.values
            if self.codes is None
            else self.values.take(self.codes, mode="wrap")
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode the rows at ``indices``."""
        if self.codes is None:
            return self.values.take(indices, 0)
        return self.values.take(self.codes.take(indices, 0), mode="wrap")
