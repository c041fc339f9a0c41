"""Count all frequent phrases of a corpus, and find the words that go together.

The counts are those of a suffix tree of the corpus's words, cut off after ``MOST`` words.  It is
never built whole.  First the occurrences of each word, pair and triple are counted by code: these are the
tree's upper branches.  Only the frequent ones are then named by their words.  Each text has a
level, few texts a high one, and a phrase is named where it stands in a text of the highest level
that it has: that is about one text, however frequent the phrase is and however many tasks read the corpus.
Below, only suffixes go on whose triples are all frequent, which few are.  They are dealt by their first triple
into groups of about ``BUDGET`` occurrences, or by all their words where a triple exceeds the budget.  Each group
sorts its own suffixes into subtrees, where a phrase's count is the sum of the leaves below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.groups import by_group
from tidemark.llm.sketches import holds, seen
from tidemark.llm.storage import written
from tidemark.llm.words import bounds, buffers, byte_set, hashed, mix, pieces

#: Words of the longest phrase.
MOST = 5
#: Words of the longest phrase that is counted by code.
UPPER = 3
#: Occurrences of a group's prefixes; a task sorts one group at a time.
BUDGET = 1 << 21
#: Words that a task sums up before it sends them on.
HELD = 1 << 21
#: Suffixes that it does, which have many columns, and the bytes of text that it splits at once.
HELD_SUFFIXES, CUT = 1 << 18, 1 << 20
_BREAKS = byte_set((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
_INSIDE = ~(_BREAKS | byte_set((0x20, 0x20), (0x09, 0x09)))
NODE = "lang string, words array<long>, n long"


@dataclass
class Spoken:
    """The words of some texts, in order: the hash of each, its text, and how many words its sentence part still has."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    left: np.ndarray


def _spoken(texts: pa.Array) -> Spoken:
    data, offsets = buffers(texts)
    begin, end = bounds(data, offsets, _INSIDE)
    text = np.searchsorted(offsets, begin, "right") - 1
    part = np.cumsum(_BREAKS[data])[begin] + text if len(begin) else text
    last = np.flatnonzero(np.append(part[1:] != part[:-1], True)) if len(begin) else text
    at = np.arange(len(begin))
    return Spoken(data, begin, end, hashed(data, begin, end), text, last[np.searchsorted(last, at)] - at + 1)


def _longer(codes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Codes of phrases that go on with one more word."""
    return mix(codes * np.uint64(3) + words)


def _seeds(langs: pa.Array) -> np.ndarray:
    """A code of each text's language.  It is hashed in another way than words are, as "de" and "en" are both
    languages and words, and with its capitals, as "EN" and "en" are two languages."""
    kinds = langs.dictionary_encode()
    codes = [int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in kinds.dictionary.to_pylist()]
    return np.array(codes, np.uint64)[kinds.indices.to_numpy()]


def _levels(spoken: Spoken, texts: int) -> np.ndarray:
    """A level for each text, from its words: half of all texts have 1, a quarter 2, and so on."""
    sums = np.zeros(texts, np.uint64)
    np.add.at(sums, spoken.text, spoken.hashes)
    sums = mix(sums)
    return np.log2((sums & (~sums + np.uint64(1))).astype(np.float64) + (sums == 0)).astype(np.int16) + np.int16(1)


def _named(codes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Codes of phrases together with a level."""
    return mix(codes + levels.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _codes(spoken: Spoken, seeds: np.ndarray) -> list[np.ndarray]:
    """Codes of each word and of the pair and triple it begins (without meaning where its part ends before) in its language."""
    codes, after = [mix(seeds[spoken.text] ^ spoken.hashes)], spoken.hashes
    for _ in range(UPPER - 1):
        after = np.append(after[1:], np.uint64(0))
        codes.append(_longer(codes[-1], after))
    return codes


def _sums(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different code stands, and the sum of its ``n``."""
    order = np.argsort(codes, kind="stable")
    new = np.flatnonzero(np.append(True, codes[order][1:] != codes[order][:-1])) if len(codes) else order
    return order[new], np.add.reduceat(n[order], new) if len(codes) else n


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word, pair and triple, by code, and the highest level of their texts.  The
    code of a language has its words, and code 0 all words."""
    held, total = [], 0

    def out():
        codes, levels = (np.concatenate(x) for x in zip((np.zeros(0, np.uint64), np.zeros(0, np.int16)), *held))
        order = np.argsort(codes)
        codes, levels = codes[order], levels[order]
        first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else order
        n = np.diff(np.append(first, len(codes)))
        levels = np.maximum.reduceat(levels, first) if len(codes) else levels
        return pa.record_batch([np.append(codes[first], np.uint64(0)).view(np.int64), np.append(n, total), np.append(levels, np.int16(0))], ["code", "n", "level"])

    for batch in batches:
        for start, texts in pieces(batch.column(1), CUT):
            spoken, seeds = _spoken(texts), _seeds(batch.column(0)[start : start + len(texts)])
            levels = _levels(spoken, len(texts))[spoken.text]
            held.append((seeds[spoken.text], levels))
            held += [(own[spoken.left > k], levels[spoken.left > k]) for k, own in enumerate(_codes(spoken, seeds))]
            total += len(spoken.hashes)
            if sum(len(codes) for codes, _ in held) >= HELD:
                yield out()
                held, total = [], 0
    yield out()


def _suffixes(frequent, heavy, groups: int):
    """The words of frequent phrases, and the suffixes that go on below them.

    ``frequent`` has the codes of frequent words, pairs and triples, and these codes with the level
    of the texts that name them.  A row that names a phrase has its code and 0 as ``n``.  Any other is a suffix of more
    than ``UPPER`` words, as far as all its triples are frequent, with the group that it is dealt to;
    ``cut`` is the length of the prefix that decides the group.
    """
    names = ["code", "group", "lang", *(f"w{k}" for k in range(MOST)), "cut", "n"]

    def make(batches):
        held: list[tuple[np.ndarray, ...]] = []
        size = most = 0

        def summed():
            *columns, n = (np.concatenate(x) for x in zip(*held))
            at, n = _sums(columns[0], n)
            return *(c[at] for c in columns), n

        def out(codes, langs, words, cut, group, n):
            return pa.record_batch([pa.array(c) for c in (codes.view(np.int64), group, pa.array(langs, pa.string()), *words.T.view(np.int64), cut, n)], names)

        for batch in batches:
            for start, texts in pieces(batch.column(1), CUT):
                own = batch.column(0)[start : start + len(texts)]
                spoken = _spoken(texts)
                if not len(spoken.hashes):
                    continue
                seeds, names_of = _seeds(own), np.array(own.to_pylist(), dtype=object)
                levels = _levels(spoken, len(texts))[spoken.text]

                def add(codes, at, length, cut, group, n):
                    """Phrases of ``length`` words from ``at`` on, each once."""
                    first, n = _sums(codes, np.full(len(codes), n))
                    at, length = at[first], np.broadcast_to(length, len(codes))[first]
                    words = np.zeros((len(at), MOST), np.uint64)
                    for k in range(MOST):
                        some = np.flatnonzero(length > k)
                        words[some, k] = spoken.hashes[at[some] + k]
                    pick = lambda x: np.broadcast_to(x, len(codes))[first].astype(np.int32)
                    held.append((codes[first], names_of[spoken.text[at]], words, pick(cut), pick(group), n))
                    return len(at)

                by_length = [seeds[spoken.text], *_codes(spoken, seeds)]
                on = np.arange(len(spoken.hashes))
                for length, codes in enumerate(by_length):
                    on = on[spoken.left[on] >= length]
                    on = on[holds(frequent.value, codes[on])]
                    at = on[holds(frequent.value, _named(codes[on], levels[on]))]
                    size += add(codes[at], at, length, 0, 0, 0)
                triple = np.zeros(len(levels) + MOST, bool)
                triple[on] = True
                three, at = by_length[UPPER], on[triple[on + 1]]
                codes, length = three[at], np.full(len(at), UPPER)
                goes_on = np.ones(len(at), bool)
                for k in range(UPPER, MOST):
                    goes_on &= triple[at + k - UPPER + 1]
                    some = np.flatnonzero(goes_on)
                    codes[some] = _longer(codes[some], spoken.hashes[at[some] + k])
                    length[some] += 1
                by_all = np.isin(three[at], heavy.value)
                group = np.where(by_all, codes, three[at]) % np.uint64(groups)
                size += add(codes, at, length, np.where(by_all, MOST, UPPER), group, 1)
                if size >= most + HELD_SUFFIXES:
                    # What repeats is summed up on and on; only what hardly does leaves before the end.
                    held = [summed()]
                    size = most = len(held[0][0])
                    if size >= 2 * HELD_SUFFIXES:
                        yield out(*held[0])
                        held, size, most = [], 0, 0
        if held:
            yield out(*summed())

    return make


def _subtrees(least: int):
    """Sort a group's suffixes; each run of equal prefixes of more than ``UPPER`` words is a node.  A node whose suffixes were dealt
    over several groups comes out with its share, any other if it has ``least`` occurrences."""

    def nodes(table: pa.Table) -> pa.RecordBatch:
        langs = table["lang"].combine_chunks().dictionary_encode()
        words = np.stack([table[f"w{k}"].to_numpy() for k in range(MOST)])
        order = np.lexsort([*words[::-1], langs.indices.to_numpy()])
        lang, words = langs.indices.to_numpy()[order], words[:, order]
        n, cut = table["n"].to_numpy()[order], table["cut"].to_numpy()[order]
        new = np.append(True, lang[1:] != lang[:-1])
        out = []
        for depth in range(1, MOST + 1):
            new[1:] |= words[depth - 1, 1:] != words[depth - 1, :-1]
            if depth <= UPPER:
                continue
            first = np.flatnonzero(new)
            total, split = np.add.reduceat(n, first), np.maximum.reduceat(cut, first) > depth
            keep = (words[depth - 1, first] != 0) & ((total >= least) | split)
            out.append((lang[first[keep]], words[:depth, first[keep]].T, total[keep]))
        lengths = np.concatenate([np.full(len(total), depth) for depth, (_, _, total) in enumerate(out, UPPER + 1)])
        flat = pa.array(np.concatenate([w.ravel() for _, w, _ in out]))
        phrases = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), flat)
        lang = langs.dictionary.take(pa.array(np.concatenate([x for x, _, _ in out])))
        return pa.record_batch([lang, phrases, pa.array(np.concatenate([t for _, _, t in out]))], ["lang", "words", "n"])

    return lambda batches: by_group(batches, ["group"], nodes)


def spellings(rows: DataFrame, words: DataFrame) -> DataFrame:
    """The texts, with A-Z as a-z, of the hashed words in the only column of ``words``: word and spelling."""
    wanted = seen(words, lambda batch: iter([batch.column(0).to_numpy().view(np.uint64)]))
    wanted = rows.sparkSession.sparkContext.broadcast(wanted)

    def spell(batches):
        for batch in batches:
            for _, texts in pieces(batch.column(1)):
                spoken = _spoken(texts)
                some = np.flatnonzero(holds(wanted.value, spoken.hashes))
                hashes, first = np.unique(spoken.hashes[some], return_index=True)
                some = some[first]
                found = [spoken.data[b:e].tobytes().lower().decode() for b, e in zip(spoken.begin[some], spoken.end[some])]
                yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(found, pa.string())], ["word", "spelling"])

    return rows.mapInArrow(spell, "word long, spelling string").groupBy("word").agg(F.min("spelling").alias("spelling"))


def phrase_counts(rows: DataFrame, least: int) -> DataFrame:
    """Phrases of up to ``MOST`` words that occur ``least`` times or more in a language.

    ``rows`` has lang and text, neither null.  Returns (lang, words, n), where words are hashes and
    the phrase without words counts all words of a language that has ``least`` or more.
    """
    spark = rows.sparkSession
    # Tasks have summed up what they can: their rows move as they are, not by way of another table in memory.
    prefixes = rows.mapInArrow(_count_prefixes, "code long, n long, level short").repartition("code")
    prefixes = prefixes.groupBy("code").agg(F.sum("n").alias("n"), F.max("level").alias("level"))
    prefixes = written(prefixes.where((F.col("n") >= least) | (F.col("code") == 0)), "phrase-prefixes")
    total = prefixes.where("code = 0").agg(F.sum("n")).first()[0] or 0
    # No more than a few in BUDGET words can be the first of such a prefix.
    heavy = [r.code for r in prefixes.where((F.col("n") > BUDGET) & (F.col("code") != 0)).select("code").collect()]
    heavy = spark.sparkContext.broadcast(np.array(heavy, np.int64).view(np.uint64))

    def keys(batch):
        codes = batch.column(0).to_numpy().view(np.uint64)
        yield codes
        yield _named(codes, batch.column(1).to_numpy())

    frequent = spark.sparkContext.broadcast(seen(prefixes.select("code", "level"), keys))
    columns = ", ".join(f"w{k} long" for k in range(MOST))
    suffixes = rows.mapInArrow(_suffixes(frequent, heavy, total // BUDGET + 1), f"code long, group int, lang string, {columns}, cut int, n long")
    suffixes = written(suffixes, "phrase-suffixes")
    words = F.filter(F.array(*(f"w{k}" for k in range(MOST))), lambda w: w != 0).alias("words")
    upper = suffixes.where("n = 0").select("code", "lang", words).dropDuplicates(["code"])
    upper = upper.join(prefixes.select("code", "n").hint("merge"), "code").select("lang", "words", "n")
    nodes = suffixes.where("n > 0").drop("code").repartition("group").sortWithinPartitions("group").mapInArrow(_subtrees(least), NODE)
    lower = nodes.groupBy("lang", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return written(upper.unionByName(lower), "phrase-counts")


def _best_first(phrases: DataFrame, top: int, *ties: Column) -> DataFrame:
    """The first ``top`` phrases of each language; a language is first thinned out in parts."""
    order = [F.desc("score"), F.desc("a"), *ties]
    part = F.pmod(F.xxhash64("words"), F.lit(256))
    thinned = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    return thinned.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)


def _contenders(phrases: DataFrame, top: int) -> DataFrame:
    """The phrases that are no worse than the last of their language's first ``top``, however they are spelled."""
    last = _best_first(phrases, top).groupBy("lang").agg(F.min(F.struct("score", "a")).alias("last"))
    return phrases.join(last, "lang").where(F.struct("score", "a") >= F.col("last")).drop("last")


def _exact(number: Column) -> Column:
    return number.cast("decimal(38,0)")


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, top: int = 2000) -> DataFrame:
    """Phrases of 2 to ``MOST`` words that occur far more often than their parts would by chance.

    Words are runs without spaces and tabs in parts of a text between ``.,;:!?`` and line ends, with
    A-Z as a-z.  A phrase that occurs a >= ``least`` times is cut in two after each of its words; l
    and r count the halves, n all words of the language, and the cut with the lowest
    floor(1000 a n / (l r)) gives the score; the first of equal ones.  Phrases that only occur within
    one longer phrase are left out.  Returns for each language the ``top`` phrases of highest score,
    then count, then text: lang, rank, phrase, a, l, r, n and score.

    A null text has no words; a null language is ``und``.
    """
    rows = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Phrases grow with the corpus, and take far more memory than on disk: no table of them is sent whole to every task.
    counts = phrase_counts(rows, least)
    phrases = counts.where(F.size("words") > 1)
    # A phrase occurs at least as often as any that holds it; one as frequent as its longest neighbour has no life of its own.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda k: F.transform(F.sequence(F.lit(1), F.size("words") - k + 1), lambda at: F.slice("words", at, k))))
    within = phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("words"), "n").groupBy("lang", "words").agg(F.max("n").alias("longer"))
    alone = phrases.join(within.hint("merge"), ["lang", "words"], "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("n"))).drop("longer")
    cuts = alone.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.expr("slice(words, k + 1, size(words) - k)")})
    cuts = cuts.join(counts.select("lang", F.col("words").alias("left"), F.col("n").alias("l")).hint("merge"), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("words").alias("right"), F.col("n").alias("r")).hint("merge"), ["lang", "right"])
    cuts = cuts.join(counts.where(F.size("words") == 0).select("lang", "n"), "lang")
    cuts = cuts.withColumn("over", _exact(F.lit(1000)) * _exact(F.col("a")) * _exact(F.col("n"))).withColumn("under", _exact(F.col("l")) * _exact(F.col("r")))
    cuts = cuts.withColumn("cut", F.struct(F.expr("over div under").alias("score"), "k", "l", "r"))
    scored = written(cuts.groupBy("lang", "words", "a", "n").agg(F.min("cut").alias("cut")).select("lang", "words", "a", "n", "cut.*"), "phrase-scores")
    best = written(_contenders(scored, top), "best-phrases")
    spelled = best.select("lang", "words", F.posexplode("words").alias("at", "word"))
    spelled = spelled.join(spellings(rows, best.select(F.explode("words"))).hint("merge"), "word").groupBy("lang", "words")
    spelled = spelled.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "spelling"))), lambda w: w["spelling"]), " ").alias("phrase"))
    named = best.join(spelled.hint("merge"), ["lang", "words"])
    return _best_first(named, top, F.asc("phrase")).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
