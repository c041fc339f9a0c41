"""Count the tokens that a byte-level BPE vocabulary gives a text, without keeping the tokens.

A text is cut into pre-tokens by the vocabulary's pattern.  Distinct pre-tokens
of a batch are merged together: their symbols lie one after another in a single
array, and in each step every pre-token applies the pair of its symbols with the
lowest merge rank, all pre-tokens at once.  What is left of each is its count.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies cut a text: contractions, words, numbers and other signs, each
#: with one space before it, and white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pre-tokens whose counts a Python worker remembers; beyond it, it starts anew.
REMEMBERED = 500_000
#: Pre-tokens merged together.
BATCH = 50_000
_NONE = np.int64(1 << 40)


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself where it
    prints, else the next free one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merge ranks of a vocabulary file, ready for lookups by arrays."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], _byte_letters()
        ids = model["vocab"]
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([ids[a] for a, _ in pairs], np.int64)
        right = np.array([ids[b] for _, b in pairs], np.int64)
        merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        key = left << 32 | right
        self.order = np.argsort(key, kind="stable")
        self.keys, self.merged = key[self.order], merged
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.pattern = regex.compile(PATTERN)
        self.known: dict[str, int] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or a number above all ranks."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], _NONE)

    def merge(self, pieces: list[str]) -> np.ndarray:
        """Symbols left of each piece once no merge applies."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        sizes = np.array([len(r) for r in raw], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        owner = np.repeat(np.arange(len(raw)), sizes)
        out = sizes.copy()
        while len(symbols) > 1:
            rank = np.where(owner[:-1] == owner[1:], self.ranks(symbols[:-1], symbols[1:]), _NONE)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.minimum.reduceat(np.r_[rank, _NONE], starts)
            alive = best < _NONE
            if not alive.any():
                break
            best = np.repeat(best, np.diff(np.r_[starts, len(symbols)]))
            hit = np.flatnonzero((rank == best[:-1]) & (rank < _NONE))
            # Of overlapping hits, as in "aaa", every second from the left of its run merges.
            run = np.r_[True, np.diff(hit) > 1]
            first = np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - first) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            np.subtract.at(out, owner[hit], 1)
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            # Pieces that no merge fits any more are done.
            done = np.zeros(len(raw), bool)
            done[owner[starts[~alive]]] = True
            keep &= ~done[owner]
            symbols, owner = symbols[keep], owner[keep]
        return out

    def counts(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; null has none."""
        cut, special = [], []
        for text in texts:
            parts = self.special.split(text) if self.special and text else [text or ""]
            special.append(len(parts) - 1)
            cut.append([p for part in parts for p in self.pattern.findall(part)])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = list({p for pieces in cut for p in pieces if p not in known})
        for at in range(0, len(new), BATCH):
            some = new[at : at + BATCH]
            known.update(zip(some, self.merge(some).tolist()))
        return [n + sum(map(known.__getitem__, pieces)) for n, pieces in zip(special, cut)]


@functools.lru_cache(maxsize=4)
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(SparkFiles.get(name))


def _groups(texts: pa.Array, most: int = 1 << 22) -> Iterator[list[str | None]]:
    """Runs of texts of about ``most`` bytes together, so that their pieces fit in memory."""
    group, size = [], 0
    for text in texts:
        text = text.as_py()
        group.append(text)
        size += len(text or "")
        if size >= most:
            yield group
            group, size = [], 0
    yield group


def token_count(spark: SparkSession, text: str | Column, vocabulary: str) -> Column:
    """The tokens of a text column as the vocabulary file at ``vocabulary`` (a byte-level
    BPE in JSON) gives them, with special strings inside texts counted as one token each.

    Whole texts count, of any length; null and empty texts have 0 tokens.
    """
    spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rsplit("/", 1)[-1]

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        own = _vocabulary(name)
        return pa.array([n for group in _groups(texts) for n in own.counts(group)], pa.int64())

    return count(F.col(text) if isinstance(text, str) else text)
