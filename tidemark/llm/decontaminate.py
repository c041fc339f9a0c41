"""Find passages of test sets in a training corpus.

Each Arrow batch of documents is a shard with an index of its own.  The test
phrases are searched in it, their occurrences located, and overlapping ones
merged into spans that a caller can remove.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.fm_index import FmIndex
from tidemark.llm.words import ALPHANUMERIC, Words, bounds, buffers, pieces, split

#: Words in a test phrase.
WINDOW = 10
#: Test phrases go to every worker, so their texts must stay within this many bytes.
MAX_TEST_BYTES = 256 << 20
MARKS = "struct<n_words: bigint, spans: array<struct<first_word: bigint, n_words: bigint>>, items: array<string>>"
CLEANED = "struct<text: string, n_words: bigint, n_cut: bigint>"


class Phrases:
    """Distinct windows of the test items, in numbers of their own vocabulary, by length."""

    def __init__(self, ids: list[str | None], words: Words, window: int) -> None:
        self.ids = np.array(ids, object)
        self.vocabulary = np.unique(words.hashes)
        symbols = np.searchsorted(self.vocabulary, words.hashes) + 2
        n = words.counts()
        self.by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for length in np.unique(np.minimum(n[n > 0], window)):
            items = np.flatnonzero(np.minimum(n, window) == length)
            made = n[items] - length + 1
            at = np.arange(made.sum()) - np.repeat(np.cumsum(made) - made - words.rows[items], made)
            rows, which = np.unique(symbols[at[:, None] + np.arange(length)], axis=0, return_inverse=True)
            # Items of each distinct window, one after another.
            pairs = np.unique(np.stack([which.ravel(), np.repeat(items, made)]), axis=1)
            self.by_length.append((rows, np.searchsorted(pairs[0], np.arange(len(rows) + 1)), pairs[1]))

    def mark(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """True for each word inside an occurrence; and distinct (document, item) pairs."""
        hit, found = np.zeros(len(words.hashes), bool), [np.zeros((2, 0), np.int64)]
        if not self.by_length or not len(words.hashes):
            return hit, found[0]
        text, place = self._indexable(words)
        index, owner = FmIndex(text), words.owner()
        for rows, item_at, items in self.by_length:
            low, high = index.search(rows)
            n = high - low
            window = np.repeat(np.arange(len(rows)), n)
            at = place[index.locate(np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n))]
            edge = np.zeros(len(hit) + 1, np.int64)
            np.add.at(edge, at, 1)
            np.subtract.at(edge, at + rows.shape[1], 1)
            hit |= np.cumsum(edge[:-1]) > 0
            seen = np.unique(np.stack([owner[at], window]), axis=1)
            k = (item_at[1:] - item_at[:-1])[seen[1]]
            item = items[np.arange(k.sum()) - np.repeat(np.cumsum(k) - k - item_at[seen[1]], k)]
            found.append(np.stack([np.repeat(seen[0], k), item]))
        return hit, np.unique(np.concatenate(found, axis=1), axis=1)

    def _indexable(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The text to index and the word that each of its symbols stands for.

        No phrase holds a word from outside its vocabulary or crosses from one
        document into the next, so such places become a single divider (1), and
        with them runs shorter than the shortest phrase.
        """
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.hashes
        cut = np.ones(len(known), bool)
        cut[1:] = known[1:] != known[:-1]
        begins = words.rows[:-1]
        cut[begins[begins < len(cut)]] = True
        start = np.flatnonzero(cut)
        size = np.diff(np.append(start, len(known)))
        keep = known[start] & (size >= min(rows.shape[1] for rows, _, _ in self.by_length))
        start, size = start[keep], size[keep]
        place = np.arange((size + 1).sum()) - np.repeat(np.cumsum(size + 1) - (size + 1) - start, size + 1)
        text = np.ones(len(place), np.int64)
        inside = np.ones(len(place), bool)
        inside[np.cumsum(size + 1) - 1] = False
        text[inside] = at[place[inside]] + 2
        return text, place


def _spans(hit: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin within its document, length and document of each run of hit words."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    begin, end = edge[::2], edge[1::2]
    # A run over a document's end is two spans.
    inner = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(hit))]
    inner = np.unique(inner[hit[inner] & hit[inner - 1]]) if len(inner) else inner
    begin, end = np.sort(np.concatenate([begin, inner])), np.sort(np.concatenate([end, inner]))
    owner = np.searchsorted(rows, begin, "right") - 1
    return begin - rows[owner], end - begin, owner


def _held(tests: DataFrame, item: str, phrase: str, window: int) -> Broadcast[Phrases]:
    size = tests.agg(F.sum(F.octet_length(phrase))).first()[0] or 0
    if size > MAX_TEST_BYTES:
        raise ValueError(f"{size} bytes of test texts are too many for one search; search them in parts")
    rows = tests.select(F.col(item).cast("string").alias("i"), F.col(phrase).cast("string").alias("t")).toArrow()
    return tests.sparkSession.sparkContext.broadcast(Phrases(rows["i"].to_pylist(), split(rows["t"], ALPHANUMERIC), window))


def passages(text: str | Column, tests: DataFrame, *, item: str = "item_id", phrase: str = "text", window: int = WINDOW) -> Column:
    """Marks of a text column: its number of words, the spans of words that lie in some test
    phrase, and the test items they come from, as sorted text.

    A word is a run of ASCII letters, digits and characters beyond ASCII, compared
    with a-z for A-Z.  A test phrase is any ``window`` consecutive words of an item;
    a shorter item is one phrase; items without words have none, and an item without
    an id marks spans but is not listed.  Null and empty texts have no words.

    Raises ValueError where the test texts exceed ``MAX_TEST_BYTES``: search them in parts.
    """
    held = _held(tests, item, phrase, window)

    @F.arrow_udf(MARKS)
    def marks(texts: pa.Array) -> pa.Array:
        phrases = held.value
        words = split(texts, ALPHANUMERIC)
        hit, found = phrases.mark(words)
        first, length, owner = _spans(hit, words.rows)
        at = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        spans = pa.ListArray.from_arrays(pa.array(at), pa.StructArray.from_arrays([pa.array(first), pa.array(length)], ["first_word", "n_words"]))
        items: list[set[str]] = [set() for _ in range(len(texts))]
        for doc, i in found.T.tolist():
            if phrases.ids[i] is not None:
                items[doc].add(phrases.ids[i])
        listed = pa.array([sorted(x) for x in items], pa.list_(pa.string()))
        return pa.StructArray.from_arrays([pa.array(words.counts()), spans, listed], ["n_words", "spans", "items"])

    return marks(F.col(text) if isinstance(text, str) else text)


def _cut(texts: pa.Array, first: np.ndarray, length: np.ndarray) -> pa.Array:
    """The texts without the spans that begin with these words, counted over all texts."""
    data, offsets = buffers(texts)
    begin, end = bounds(data, offsets, ALPHANUMERIC)
    edge = np.zeros(len(data) + 1, np.int8)
    edge[begin[first]] += 1
    edge[end[first + length - 1]] -= 1
    kept = np.cumsum(edge[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[kept])]).cast(pa.string())


def _without(phrases: Phrases, texts: pa.Array) -> pa.Array:
    """What `cleaned` returns for these texts."""
    left, n_cut, some = split(texts, ALPHANUMERIC).counts(), np.zeros(len(texts), np.int64), np.arange(len(texts))
    now, changed, versions = texts, np.full(len(texts), -1), [texts]
    while len(some):
        words = split(now, ALPHANUMERIC)
        first, length, owner = _spans(phrases.mark(words)[0], words.rows)
        if not len(first):
            break
        hit = np.unique(owner)
        cut = np.bincount(owner, length, len(some)).astype(np.int64)
        now = _cut(now, words.rows[owner] + first, length).take(pa.array(hit))
        n_cut[some] += cut
        some = some[hit]
        changed[some] = sum(map(len, versions)) + np.arange(len(some))
        versions.append(now)
    at = np.where(changed < 0, np.arange(len(texts)), changed)
    result = pc.take(pa.chunked_array(versions, pa.string()), pa.array(at)).combine_chunks()
    result = result if isinstance(result, pa.Array) else pa.concat_arrays(result.chunks)
    return pa.StructArray.from_arrays([result, pa.array(left - n_cut), pa.array(n_cut)], ["text", "n_words", "n_cut"])


def cleaned(text: str | Column, tests: DataFrame, *, item: str = "item_id", phrase: str = "text", window: int = WINDOW) -> Column:
    """A text column without the spans that `passages` marks: the text left, its number of words,
    and the number of words cut.

    What stood around a span stays as it was.  Where that brings the parts of another
    test phrase together, they are cut too, so that `passages` finds nothing in the result.
    """
    held = _held(tests, item, phrase, window)

    @F.arrow_udf(CLEANED)
    def clean(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        return pa.concat_arrays([_without(held.value, some) for _, some in pieces(texts)] or [_without(held.value, texts)])

    # Spark evaluates a deterministic function anew for each filter on its result.
    return clean.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
