"""Split whole Arrow columns of text into hashed words with array operations.

Texts are read as UTF-8 bytes straight from the Arrow buffers, so no Python
string is made per word.  A word is known by a 64-bit hash of its bytes after
A-Z became a-z; at a billion distinct words the chance that any two share a
hash is about 3%.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; bounds the temporary arrays to a few times eight bytes each.
STEP = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one (the splitmix64 finish)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """True for the bytes within the ranges, both ends included."""
    out = np.zeros(256, bool)
    for low, high in ranges:
        out[low : high + 1] = True
    return out


#: Runs of anything but ASCII white space.
SPACED = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B]
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP, _DOWN = _powers(np.uint64(_BASE), STEP + 1), _powers(_INVERSE, STEP + 1)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins, with the end as last entry; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def pieces(texts: pa.Array, most: int = 4 * STEP) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive texts of together about ``most`` bytes, one text at least, and where they start."""
    ends, at = buffers(texts)[1], 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield at, texts[at:stop]
        at = stop


@dataclass
class Words:
    """Words of many texts in order; ``rows[i]`` to ``rows[i + 1]`` are those of text i."""

    hashes: np.ndarray
    rows: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.rows) - 1), self.counts())


def bounds(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; a word never crosses from one text into the next."""
    is_in = inside[data]
    first, last = is_in.copy(), is_in.copy()
    first[1:] &= ~is_in[:-1]
    last[:-1] &= ~is_in[1:]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    first[cut] = is_in[cut]
    last[cut - 1] = is_in[cut - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hashed(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each ``begin`` to its ``end``, with A-Z as a-z; spans ascend and don't overlap."""
    hashes = np.empty(len(begin), np.uint64)
    at = 0
    while at < len(begin):
        stop = max(at + 1, int(np.searchsorted(end, begin[at] + STEP, "right")))
        low, high = begin[at], end[stop - 1]
        n = int(high - low)
        up, down = (_UP, _DOWN) if n <= STEP else (_powers(np.uint64(_BASE), n + 1), _powers(_INVERSE, n + 1))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_LETTER[data[low:high]] * up[:n], out=total[1:])
        b, e = begin[at:stop] - low, end[at:stop] - low
        hashes[at:stop] = (total[e] - total[b]) * down[b]
        at = stop
    return mix(hashes)


def split(texts: pa.Array, inside: np.ndarray = SPACED) -> Words:
    """The words of each text: longest runs of bytes in ``inside``."""
    data, offsets = buffers(texts)
    begin, end = bounds(data, offsets, inside)
    return Words(hashed(data, begin, end), np.searchsorted(begin, offsets))


def shingles(words: Words, width: int) -> Words:
    """Hashes of every run of ``width`` words of a text; of all its words where it has fewer, but not none."""
    n = words.counts()
    made = np.where(n == 0, 0, np.maximum(n - width + 1, 1))
    rows = np.concatenate([[0], np.cumsum(made)]).astype(np.int64)
    at = np.arange(rows[-1]) - np.repeat(rows[:-1] - words.rows[:-1], made)
    stop = np.repeat(words.rows[1:], made)
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        here = at + k < stop
        out = mix(out * np.uint64(3) + np.uint64(k + 1))
        out[here] += words.hashes[at[here] + k]
    return Words(mix(out), rows)
