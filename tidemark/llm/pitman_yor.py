"""A hierarchical Pitman-Yor language model over a whole corpus.

A word's context is the whole word before it.  The restaurant of that word has as parent
the one of its last ``DEPTH`` letters; each further parent has a letter less, and all
share the root.  Words are dealt over shards that hold everything known of them; what a
restaurant needs from other shards are its totals of customers and tables.  The number
of restaurants of letters is bounded, so their totals go to every shard.  Those of whole
words grow with the corpus: they are dealt over parts, which add up what the shards
send and return to each shard the totals that it asked for.

In each Gibbs sweep the customers of every dish are seated anew, given the rest:
from the longest contexts down, each table opened sends a customer to the parent.
Each level's discount and strength are estimated anew from the seating before.
Probabilities are averaged over the sweeps after the first ones.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.groups import by_group
from tidemark.llm.kneser_ney import BITS, CLASSES
from tidemark.llm.storage import released, replaced, written_apart
from tidemark.llm.words import SPACED, bounds, buffers, mix, pieces, split

DEPTH = 3
#: The level of whole words, below those of letters.
WHOLE = DEPTH + 1
#: Bits of a context that tell words with the same last letters apart; its letters stand above them.
HASHED = 64 - DEPTH * BITS
#: Strengths that a level can have; the likeliest is taken.
STRENGTHS = 10 ** np.linspace(-1, 4, 26)
#: Sweeps before and with averaging.
FIRST, AVERAGED = 2, 3
#: Bytes of text for each shard of words, and tokens of a block of texts.
SHARD_BYTES, BLOCK = 1 << 24, 3 << 20
#: Steps to which a log10 probability is rounded on its way to the texts: 1 / 4000.
STEPS = 4000
END = mix(np.array([0], np.uint64) + np.uint64(7))[0]


def _give_back() -> None:
    """Arrow keeps what earlier rows took; a worker has several steps, each with large rows of its own."""
    pa.default_memory_pool().release_unused()


def pack(values: np.ndarray) -> bytes:
    """Compressed numbers; bytes of equal place lie together, so small numbers take little."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).reshape(-1), 1)


def unpack(raw: bytes, kind: type) -> np.ndarray:
    flat = np.frombuffer(zstandard.decompress(raw), np.uint8)
    return np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words and an end for each text; the context of each, the word before with its nearest letter in the highest bits; where texts begin."""
    words, contexts, lengths = [], [], []
    for _, some in pieces(texts):
        word, context, rows = _tokens(some)
        words.append(word)
        contexts.append(context)
        lengths.append(np.diff(rows))
    word = np.concatenate(words)
    words.clear()
    return word, np.concatenate(contexts), np.append(0, np.cumsum(np.concatenate(lengths)))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = split(texts)
    data, offsets = buffers(texts)
    begin, end = bounds(data, offsets, SPACED)
    folded = CLASSES.copy()
    folded[ord("A") : ord("Z") + 1] = folded[ord("a") : ord("z") + 1]
    after = np.zeros(len(begin), np.int32)
    for k in range(DEPTH):
        at = end - 1 - k
        after = after << BITS | np.where(at >= begin, folded[data[np.maximum(at, 0)]] if len(data) else 0, 0)
    rows = words.rows + np.arange(len(words.rows))
    is_end = np.zeros(rows[-1], bool)
    is_end[rows[1:] - 1] = True
    hashes = np.full(rows[-1], END, np.uint64)
    hashes[~is_end] = words.hashes
    context = np.zeros(rows[-1] + 1, np.uint64)
    context[1:][~is_end] = after.astype(np.uint64) << np.uint64(HASHED) | words.hashes >> np.uint64(64 - HASHED)
    return hashes, context[:-1], rows


TEXTS = "texts array<struct<block: long, doc_id: array<long>, held_out: array<boolean>, n_tokens: array<int>, at: binary>>"
#: What a block of texts sends to a shard.
MESSAGE = f"shard int, block long, words binary, times binary, contexts binary, steps binary, counts binary, {TEXTS}"
_TEXTS = pa.list_(pa.struct([("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("n_tokens", pa.list_(pa.int32())), ("at", pa.binary())]))
_MESSAGE = pa.schema([("shard", pa.int32()), ("block", pa.int64()), *((n, pa.binary()) for n in ("words", "times", "contexts", "steps", "counts")), ("texts", _TEXTS)])


def _packed(word: np.ndarray, contexts: np.ndarray, at: np.ndarray, count: np.ndarray) -> list[bytes]:
    """Dishes in order of word and context.  Each context stands there once, with the steps between
    their places from dish to dish: these are small, while contexts hardly compress."""
    words, times = np.unique(word, return_counts=True)
    return [pack(x) for x in (words, times.astype(np.int32), contexts, np.diff(at, prepend=0).astype(np.int32), count)]


def _dishes(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word, context and count of each dish that `_packed` packed."""
    word = np.repeat(unpack(row["words"], np.uint64), unpack(row["times"], np.int32))
    return word, unpack(row["contexts"], np.uint64)[np.cumsum(unpack(row["steps"], np.int32))], unpack(row["counts"], np.int64)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def encode(ids: list[int], held_out: np.ndarray, texts: pa.Array, block: int, shards: int) -> pa.RecordBatch:
    """The distinct (word, context) pairs of a block of texts with their training counts, a message for each
    shard of words.  One of them takes the texts along, as numbers of these pairs."""
    _give_back()
    word, context, rows = tokens(texts)
    learned = np.repeat(~held_out, np.diff(rows))
    shard = (word % np.uint64(shards)).astype(np.int32)
    order, ends = np.argsort(shard, kind="stable").astype(np.int32), np.cumsum(np.bincount(shard))
    place, known, messages = np.empty(len(word), np.int32), 0, []
    # A shard at a time, as sorting takes several times the memory of what is sorted.
    for s in np.unique(shard):
        some = order[ends[s - 1] if s else 0 : ends[s]]
        some = some[np.lexsort((context[some], word[some]))]
        own, before = word[some], context[some]
        new = _changes(own, before)
        at = np.cumsum(new) - 1
        place[some] = known + at
        count = np.bincount(at[learned[some]], minlength=at[-1] + 1).astype(np.int64)
        messages.append((int(s), block, *_packed(own[new], *np.unique(before[new], return_inverse=True), count)))
        known += len(count)
    own = {"block": block, "doc_id": ids, "held_out": held_out.tolist(), "n_tokens": np.diff(rows).tolist(), "at": pack(place)}
    columns = [*zip(*messages), [[own] if k == block % len(messages) else None for k in range(len(messages))]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _MESSAGE)], schema=_MESSAGE)


class Shard:
    """The dishes of some words in all restaurants.  Level 0 is the root; a dish of level n is
    a word in a context of n letters, and ``parent[n]`` is the same word with a letter less.
    At level ``WHOLE``, restaurants are numbered as in ``contexts``, those that the shard has."""

    def __init__(self, word: np.ndarray, context: np.ndarray, count: np.ndarray) -> None:
        self.word, self.count = word, count
        self.contexts, at = np.unique(context, return_inverse=True)
        self.where: list[np.ndarray] = [at.astype(np.int32)]
        self.parent: list[np.ndarray] = [np.zeros(0, np.int64)]
        for level in range(DEPTH, -1, -1):
            shorter = self.where[0] >> BITS if level < DEPTH else (context >> np.uint64(HASHED)).astype(np.int32)
            new = _changes(shorter, word)
            self.parent.insert(1, np.cumsum(new, dtype=np.int32) - np.int32(1))
            self.where.insert(0, shorter[new])
            word = word[new]

    @property
    def context(self) -> np.ndarray:
        return self.contexts[self.where[WHOLE]]

    def customers(self, tables: list[np.ndarray]) -> list[np.ndarray]:
        """Customers of each dish: words read, or tables of the restaurants below."""
        out = [self.count]
        for level in range(WHOLE, 0, -1):
            out.insert(0, np.bincount(self.parent[level], tables[level], len(self.where[level - 1])).astype(np.int64))
        return out

    def alone(self) -> list[np.ndarray]:
        """The first seating: one table for each dish that has customers."""
        tables = [np.minimum(self.count, 1)]
        for level in range(WHOLE, 0, -1):
            below = np.bincount(self.parent[level], tables[0], len(self.where[level - 1]))
            tables.insert(0, np.minimum(below, 1).astype(np.int64))
        return tables

    def probabilities(self, tables: list[np.ndarray], totals: Totals) -> list[np.ndarray]:
        """Of each dish in its restaurant, from the root up; first comes the even chance of all words and an unknown one."""
        own, out = self.customers(tables), [np.full(len(self.where[0]), 1 / (totals.words + 1))]
        for level in range(WHOLE + 1):
            above = out[-1][self.parent[level]] if level else out[-1]
            seated = own[level] - totals.discount[level] * tables[level] + totals.openness(level, self.where[level]) * above
            out.append(seated / (totals.strength[level] + totals.customers[level][self.where[level]]))
        return out

    def fit(self, tables: list[np.ndarray], totals: Totals | None = None) -> np.ndarray:
        """The shard's dishes with one customer on each level, those with two, and the likelihood of the
        strengths of whole words.  A restaurant counts by the share of its customers that the shard has."""
        own = self.customers(tables)
        dishes = [[(c == n).sum() for c in own] for n in (1, 2)]
        likely = np.zeros(len(STRENGTHS))
        if totals is not None:
            share = np.bincount(self.where[WHOLE], self.count, len(self.contexts)) / np.maximum(totals.customers[WHOLE], 1)
            likely = likelihood(totals.customers[WHOLE], totals.tables[WHOLE], totals.discount[WHOLE], share)
        return np.concatenate([*dishes, likely])

    def seat(self, tables: list[np.ndarray], totals: Totals, rng: np.random.Generator) -> list[np.ndarray]:
        """All customers seated anew, from the longest contexts to the root."""
        chance, own, out = self.probabilities(tables, totals), self.count, []
        for level in range(WHOLE, -1, -1):
            above = chance[level][self.parent[level]] if level else chance[level]
            out.insert(0, opened(own, totals.openness(level, self.where[level]) * above, totals.discount[level], rng))
            if level:
                own = np.bincount(self.parent[level], out[0], len(self.where[level - 1])).astype(np.int64)
        return out


def _log_gamma(x: np.ndarray) -> np.ndarray:
    out = np.zeros_like(x)
    for _ in range(6):
        out, x = out - np.log(x), x + 1
    return out + (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x)


def likelihood(customers: np.ndarray, tables: np.ndarray, discount: float, weight: np.ndarray | None = None) -> np.ndarray:
    """For each of ``STRENGTHS`` the log of the chance, up to a constant, that restaurants have these totals."""
    some = np.flatnonzero(customers > 1)
    kinds, at = np.unique(customers[some] + 1j * tables[some], return_inverse=True)
    times = np.bincount(at, None if weight is None else weight[some], len(kinds))
    size, opened, x = kinds.real[:, None], kinds.imag[:, None], STRENGTHS[None]
    chance = _log_gamma(x / discount + opened) - _log_gamma(x / discount + 1) - _log_gamma(x + size) + _log_gamma(x + 1)
    return times @ chance


class Totals:
    """Customers and tables of each restaurant of letters over all shards, and the numbers of known words and of tokens."""

    #: Of the root, then of contexts of one letter and more, then of whole words.
    discount, strength = (0.75,) * (WHOLE + 1), (1.0,) * (WHOLE + 1)

    def __init__(self, rows: pa.Table, fit: np.ndarray) -> None:
        """``fit`` has the sums over all shards of what `Shard.fit` returns."""
        self.customers = [np.zeros(1 << BITS * n, np.int64) for n in range(DEPTH + 1)]
        self.tables = [np.zeros(1 << BITS * n, np.int64) for n in range(DEPTH + 1)]
        level, where = rows["level"].to_numpy(), rows["where"].to_numpy()
        for n in range(DEPTH + 1):
            at = where[level == n]
            self.customers[n][at] = rows["customers"].to_numpy()[level == n]
            self.tables[n][at] = rows["tables"].to_numpy()[level == n]
        self.words = int(rows["known"].to_numpy()[level == 0].sum())
        self.tokens = int(rows["customers"].to_numpy()[level == WHOLE].sum())
        # Dishes with one customer and with two tell the discount, as in Kneser-Ney smoothing.
        one, two = fit[: 2 * WHOLE + 2].reshape(2, -1)
        self.discount = tuple(np.clip(one / np.maximum(one + 2 * two, 1), 0.01, 0.99).tolist())
        likely = [likelihood(c, t, d) for c, t, d in zip(self.customers, self.tables, self.discount)] + [fit[2 * WHOLE + 2 :]]
        self.strength = tuple(float(STRENGTHS[x.argmax()]) if x.any() else 1.0 for x in likely)

    def joined(self, customers: np.ndarray, tables: np.ndarray) -> Totals:
        """With the restaurants of whole words that a shard has."""
        out = copy.copy(self)
        out.customers, out.tables = [*self.customers, customers], [*self.tables, tables]
        return out

    def openness(self, level: int, where: np.ndarray) -> np.ndarray:
        """The weight of a new table."""
        return self.strength[level] + self.discount[level] * self.tables[level][where]


def opened(customers: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that each dish has once its customers sat down one by one.  Beyond the 16th, a
    sixteenth as many as sit already come at a time and choose by the same chances."""
    tables = np.minimum(customers, 1)
    some = np.flatnonzero(customers > 1)
    some = some[np.argsort(-customers[some], kind="stable")]
    size, own, left, seated = customers[some], weight[some], np.ones(len(some), np.int64), 1
    while len(some) and seated < size[0]:
        come = max(1, seated // 16)
        n = int(np.searchsorted(-size, -seated, "left"))
        new = own[:n] / (seated - discount * left[:n] + own[:n])
        left[:n] += rng.binomial(np.minimum(come, size[:n] - seated), np.clip(new, 0, 1))
        seated += come
    tables[some] = left
    return tables


STATE = "shard int, words binary, times binary, contexts binary, steps binary, counts binary, tables array<binary>, average binary, fit array<double>, level array<int>, where array<int>, customers array<long>, opened array<long>, known array<long>"
#: The steps from dish to dish that each block of texts asks a shard for.
ASKED = "asked array<struct<block: long, at: binary>>"
_ASKED = pa.list_(pa.struct([("block", pa.int64()), ("at", pa.binary())]))
_STATE = pa.schema([
    ("shard", pa.int32()), *((n, pa.binary()) for n in ("words", "times", "contexts", "steps", "counts")), ("tables", pa.list_(pa.binary())), ("average", pa.binary()),
    ("fit", pa.list_(pa.float64())),
    ("level", pa.list_(pa.int32())), ("where", pa.list_(pa.int32())), *((n, pa.list_(pa.int64())) for n in ("customers", "opened", "known")),
])


#: What a shard's next sweep starts from.
KEPT = ["shard", "words", "times", "contexts", "steps", "counts", "tables", "average"]


def _state(shard: int, dishes: Shard, tables: list[np.ndarray], average: np.ndarray, fit: np.ndarray) -> pa.RecordBatch:
    sums: list[list] = [[] for _ in range(5)]
    for level, own in enumerate(dishes.customers(tables)):
        at = dishes.where[level] if level < WHOLE else np.zeros(len(own), np.int32)
        where = np.flatnonzero(np.bincount(at))
        known = np.bincount(at, own > 0)[where] if level == 0 else np.zeros(len(where))
        for out, x in zip(sums, (np.full(len(where), level), where, np.bincount(at, own)[where], np.bincount(at, tables[level])[where], known)):
            out.append(x.astype(np.int64))
    packed = [*_packed(dishes.word, dishes.contexts, dishes.where[WHOLE], dishes.count), [pack(t) for t in tables], pack(average), fit]
    values = [shard, *packed, *(np.concatenate(x) for x in sums)]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _STATE)], schema=_STATE)


def _read(row: dict) -> tuple[Shard, list[np.ndarray], np.ndarray]:
    return Shard(*_dishes(row)), [unpack(t, np.int64) for t in row["tables"]], unpack(row["average"], np.float32)


def _numbered(packed: pa.ChunkedArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """All different values of some packed columns, in order, and for each column the places of its own among them."""
    columns = [unpack(c.as_py(), np.uint64) for c in packed]
    values = np.unique(np.concatenate(columns))
    return values, [np.searchsorted(values, c) for c in columns]


def _gather(group: pa.Table) -> pa.RecordBatch:
    """A shard from the messages of all blocks; and, in a row of its own, what they ask it for and the texts that came along."""
    _give_back()
    shard, blocks, came = group["shard"][0].as_py(), group["block"].to_pylist(), group["texts"].combine_chunks().flatten()
    words, contexts = (_numbered(group[name]) for name in ("words", "contexts"))
    # Small numbers stand for words and contexts, as these are the most that a task holds.
    pairs, counts = [], []
    for k in range(len(blocks)):
        word = np.repeat(words[1][k], unpack(group["times"][k].as_py(), np.int32))
        steps = np.cumsum(unpack(group["steps"][k].as_py(), np.int32))
        pairs.append(word << 32 | contexts[1][k][steps])
        counts.append(unpack(group["counts"][k].as_py(), np.int64))
    ends = np.cumsum([len(p) for p in pairs])[:-1]
    pair = np.concatenate(pairs)
    pairs.clear()
    order = np.argsort(pair, kind="stable")
    pair = pair[order]
    new = _changes(pair)
    place = np.empty(len(order), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    asked = [{"block": b, "at": pack(np.diff(p, prepend=np.int32(0)))} for b, p in zip(blocks, np.split(place, ends))]
    count = np.add.reduceat(np.concatenate(counts)[order], np.flatnonzero(new))
    pair = pair[new]
    del counts, order, place, new
    dishes = Shard(words[0][pair >> 32], contexts[0][pair & 0xFFFFFFFF], count)
    del pair, words, contexts
    state = _state(shard, dishes, dishes.alone(), np.zeros(len(count), np.float32), dishes.fit(dishes.alone()))
    more = {"shard": pa.array([shard], pa.int32()), "asked": pa.array([asked], _ASKED), "texts": pa.ListArray.from_arrays(pa.array([0, len(came)], pa.int32()), came)}
    both = pa.concat_tables([pa.Table.from_batches([state]), pa.table(more)], promote_options="default").combine_chunks()
    return both.append_column("kind", pa.array(["state", "texts"])).to_batches()[0]


REPORT = "part int, shard int, contexts binary, customers binary, opened binary"
REPLY = "part int, shard int, customers binary, opened binary"


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), *(pa.binary() for _ in names[2:]))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _add_up(group: pa.Table) -> pa.RecordBatch:
    """The totals of a part's restaurants, for each shard in the order in which it reported them."""
    rows = group.to_pylist()
    contexts = [unpack(r["contexts"], np.uint64) for r in rows]
    at = np.unique(np.concatenate(contexts), return_inverse=True)[1]
    ends, sums = np.cumsum([len(c) for c in contexts])[:-1], []
    for name in ("customers", "opened"):
        total = np.bincount(at, np.concatenate([unpack(r[name], np.int64) for r in rows])).astype(np.int64)
        sums.append(np.split(total[at], ends))
    return _batch([(r["part"], r["shard"], pack(c), pack(t)) for r, c, t in zip(rows, *sums)], ["part", "shard", "customers", "opened"])


def _with_totals(states: DataFrame, shards: int, *more: DataFrame) -> DataFrame:
    """The states, each among the totals of its restaurants of whole words and its rows of the tables in ``more``."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                contexts, at = unpack(row["contexts"], np.uint64), np.cumsum(unpack(row["steps"], np.int32))
                sums = [np.bincount(at, unpack(row[c], np.int64)).astype(np.int64) for c in ("counts", "opened")]
                part = contexts % np.uint64(shards)
                order = np.argsort(part, kind="stable")
                parts, begin = np.unique(part[order], return_index=True)
                split_up = zip(*(np.split(x[order], begin[1:]) for x in (contexts, *sums)))
                out = [(int(p), row["shard"], *map(pack, own)) for p, own in zip(parts, split_up)]
                yield _batch(out, ["part", "shard", "contexts", "customers", "opened"])

    own = states.select("shard", "contexts", "steps", "counts", F.col("tables")[WHOLE].alias("opened"))
    reports = own.mapInArrow(report, REPORT).repartition(shards, "part").sortWithinPartitions("part")
    replies = reports.mapInArrow(lambda batches: by_group(batches, ["part"], _add_up), REPLY)
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [states.select(*KEPT), replies, *more])
    return rows.repartition(shards, "shard").sortWithinPartitions("shard")


def _joined(group: pa.Table, totals: Totals, shards: int) -> tuple[int, Shard, list[np.ndarray], np.ndarray, Totals]:
    """A shard's number, what it holds, and the totals of all its restaurants."""
    _give_back()
    rows = group.to_pylist()
    state = next(r for r in rows if r["tables"] is not None)
    dishes, tables, average = _read(state)
    replies = sorted((r for r in rows if r["customers"] is not None), key=lambda r: r["part"])
    sums = np.empty((2, len(dishes.contexts)), np.int64)
    order = np.argsort(dishes.contexts % np.uint64(shards), kind="stable")
    sums[:, order] = [np.concatenate([unpack(r[name], np.int64) for r in replies]) for name in ("customers", "opened")]
    return state["shard"], dishes, tables, average, totals.joined(*sums)


def _totals(states: DataFrame) -> Totals:
    """At most 64**DEPTH restaurants of each level."""
    rows = states.select(F.explode(F.arrays_zip("level", "where", "customers", "opened", "known")).alias("x")).select("x.*")
    sums = rows.groupBy("level", "where").agg(F.sum("customers").alias("customers"), F.sum("opened").alias("tables"), F.sum("known").alias("known"))
    fit = np.zeros(2 * WHOLE + 2 + len(STRENGTHS))
    for at, total in states.select(F.posexplode("fit")).groupBy("pos").agg(F.sum("col")).collect():
        fit[at] = total
    return Totals(sums.toArrow(), fit)


def score(documents: DataFrame, held_out: str = "held_out", seed: int = 0) -> DataFrame:
    """Score every text under a model that learns from those not held out.

    ``documents`` needs doc_id (whole numbers), text and a true or false column named
    ``held_out``, where null means false.  Words are runs of anything but white space,
    with a-z for A-Z; each text ends with one more token.  Null texts are empty.

    Returns a row per document with doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (the sum of log10 shares in training, with half
    a count added for each known word and an unknown one) and score (the sum of log10
    probabilities under this model).
    """
    text = F.col("text").cast("string").alias("text")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_BYTES))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for k, batch in enumerate(batches):
            ids, held, texts = batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False).astype(bool), batch.column(2)
            ends = buffers(texts)[1][1:]
            # Blocks of even size, so that none takes more memory than it must.
            ends = ends // (ends[-1:] // max(1, math.ceil(int(ends[-1:].sum()) / (6 * BLOCK))) + 1)
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(ids)]
            for low, high in zip(cuts, cuts[1:]):
                if high > low:
                    # A number that no other block has.  A task that runs again gives it only to the same texts in the same order.
                    name = blake2b(repr((task, k, low, ids[low:high])).encode(), digest_size=8)
                    name.update(buffers(texts[low:high])[0])
                    yield encode(ids[low:high], held[low:high], texts[low:high], int.from_bytes(name.digest(), "little", signed=True), shards)

    # Messages are most of what there is to store before the first sweep: they go straight to their shards.
    dealt = documents.mapInArrow(scan, MESSAGE).repartition(shards, "shard").sortWithinPartitions("shard", "block")
    gathered = dealt.mapInArrow(lambda batches: by_group(batches, ["shard"], _gather), f"{STATE}, {ASKED}, {TEXTS}, kind string")
    # What the texts ask for stays the same: sweeps neither move nor write it.
    states, texts = written_apart(gathered, "seating", "kind", "state", "texts")
    del dealt, gathered
    released(documents.sparkSession)
    states, asked, blocks = states.drop("asked", "texts"), texts.select("shard", "asked"), texts.select(F.inline("texts"))
    totals = _totals(states)
    train_tokens = totals.tokens
    for sweep in range(FIRST + AVERAGED):
        held = documents.sparkSession.sparkContext.broadcast(totals)

        def reseat(group: pa.Table, held=held, sweep=sweep) -> pa.RecordBatch:
            shard, dishes, tables, average, totals = _joined(group, held.value, shards)
            if sweep > FIRST:
                average = average + dishes.probabilities(tables, totals)[-1].astype(np.float32)
            seated = dishes.seat(tables, totals, np.random.default_rng((seed, sweep, shard)))
            return _state(shard, dishes, seated, average, dishes.fit(seated, totals))

        states = replaced(_with_totals(states, shards).mapInArrow(lambda batches, reseat=reseat: by_group(batches, ["shard"], reseat), STATE), "seating", states)
        released(documents.sparkSession)
        totals = _totals(states)
    held = documents.sparkSession.sparkContext.broadcast(totals)

    def answer(group: pa.Table) -> pa.RecordBatch:
        """For each block, the log10 probability of its pairs and the training count of their words."""
        shard, dishes, tables, average, totals = _joined(group.drop_columns("asked"), held.value, shards)
        chance = np.log10((average + dishes.probabilities(tables, totals)[-1]) / AVERAGED)
        chance = np.minimum(np.rint(-STEPS * chance), 65535).astype(np.uint16)
        word = np.cumsum(np.r_[False, dishes.word[1:] != dishes.word[:-1]])
        seen = np.bincount(word, dishes.count).astype(np.int64)[word]
        out = []
        for row in group["asked"].drop_null()[0].as_py():
            at = np.cumsum(unpack(row["at"], np.int32))
            out.append((row["block"], shard, pack(chance[at]), pack(seen[at])))
        kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["block", "shard", "chance", "seen"])

    answers = _with_totals(states, shards, asked).mapInArrow(lambda batches: by_group(batches, ["shard"], answer), "block long, shard int, chance binary, seen binary")
    answers = replaced(answers, "answers", states)
    released(documents.sparkSession)
    answers = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "chance", "seen"))).alias("answers"))
    known_words = totals.words

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _give_back()
            for row in range(batch.num_rows):
                ids, held_out, sizes, at, found = (batch.column(c)[row] for c in ("doc_id", "held_out", "n_tokens", "at", "answers"))
                at, found, n = unpack(at.as_py(), np.int32), found.as_py(), np.array(sizes.as_py())
                seen = np.concatenate([unpack(a["seen"], np.int64) for a in found])
                base = np.log10((seen + 0.5) / (train_tokens + 0.5 * (known_words + 1)))
                chance = np.concatenate([unpack(a["chance"], np.uint16) for a in found]) / -STEPS
                begin = np.cumsum(n) - n
                # Only one number of each token is held at a time.
                sums = [np.add.reduceat(x[at], begin) for x in ((seen > 0).astype(np.int64), base, chance)]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, held_out.values, pa.array(n, pa.int64()), pa.array(sums[0]), pa.array(np.full(len(n), train_tokens)), pa.array(sums[1]), pa.array(sums[2])],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    scored = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.join(answers, "block").mapInArrow(finish, scored)
