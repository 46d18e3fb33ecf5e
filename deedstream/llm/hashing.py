"""Vectorised word and shingle hashing over the UTF-8 bytes of Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD1342543DE82EF95)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


class Texts(NamedTuple):
    """Rows ``first`` onwards of a column: their bytes and where each row begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """A 64-bit hash per word, the row it stands in, and its first byte."""

    hashes: np.ndarray
    row: np.ndarray
    start: np.ndarray


def text_slices(column: pa.Array, limit: int = 1 << 20) -> Iterator[Texts]:
    """Cut a text column into runs of rows of about ``limit`` bytes, which bounds memory.

    A longer text comes whole, in a run of its own. Null texts are empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column), first + 20_000)
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return of(_BASE), of(_INVERSE)


def hash_words(texts: Texts, separator: np.ndarray = WHITE_SPACE, fold: np.ndarray = LOWER) -> Words:
    """Hash every maximal run of non-separator bytes, after mapping bytes by ``fold``.

    Differences of one running polynomial sum give all the words' hashes at once.
    """
    size = len(texts.data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none)
    data = fold[texts.data]
    word = ~separator[data]
    gap_before = np.zeros(size, dtype=bool)
    gap_before[texts.offsets[:-1][texts.offsets[:-1] < size]] = True
    gap_before[1:] |= ~word[:-1]
    gap_after = np.append(gap_before[1:] | ~word[1:], True)
    start, end = np.flatnonzero(word & gap_before), np.flatnonzero(word & gap_after) + 1
    power, inverse = _powers(1 << max(20, (size - 1).bit_length()))
    total = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:size], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start])
    return Words(hashes, np.searchsorted(texts.offsets, start, side="right") - 1, start)


def ngrams(words: Words, width: int, pad: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` neighbouring words within a row, and the rows.

    With ``pad``, a row of fewer words gives one hash, of all its words.
    """
    hashes, row = words.hashes, words.row
    n = len(hashes)
    if not n:
        return hashes, row
    last = np.searchsorted(row, row, side="right")
    begins = np.arange(n)
    keep = begins + width <= last
    if pad:
        keep |= np.concatenate(([True], row[1:] != row[:-1]))
    begins = begins[keep]
    out = np.full(len(begins), width, np.uint64)
    for k in range(width):
        inside = begins + k < last[begins]
        out = mix(out * _STEP + np.where(inside, hashes[np.minimum(begins + k, n - 1)], np.uint64(0)))
    return out, row[begins]
