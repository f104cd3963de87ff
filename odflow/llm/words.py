"""Words of a text as 64-bit hashes, and hashes of runs of words.

Texts are handled as UTF-8 bytes: lower-casing bytes changes A-Z only, and
splitting bytes without a separator splits at ASCII white space only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

CACHED_WORDS = 200_000
BYTES_AT_ONCE = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)

# Lower-cases A-Z and turns every other ASCII character that is not a letter or digit into a space.
ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


class WordHashes(dict):
    """Word (bytes) to 64-bit hash. Holds at most ``CACHED_WORDS`` words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def byte_texts(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null becomes empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def portions(texts: list[bytes], at_once: int = BYTES_AT_ONCE) -> Iterator[list[int]]:
    """Places of ``texts`` in portions of about ``at_once`` bytes (or one longer text), the longest texts first.

    A text's words take some twenty times its memory, so only a portion is ever split at once.
    """
    some, size = [], 0
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        if some and size + len(texts[i]) > at_once:
            yield some
            some, size = [], 0
        some.append(i)
        size += len(texts[i])
    if some:
        yield some


def runs_of(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive words."""
    runs = np.full(max(0, len(hashes) - width + 1), width, np.uint64)
    for i in range(width):
        runs = runs * _STEP + hashes[i : len(runs) + i]
    runs ^= runs >> np.uint64(32)
    runs *= _MIX
    runs ^= runs >> np.uint64(29)
    return runs


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of every ``size`` consecutive words; of all words, if fewer."""
    width = min(size, len(hashes))
    return np.unique(runs_of(hashes, width)) if width else hashes
