"""Operators on documents against plain versions of the same rules, on made-up texts."""

import math
import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import decontaminate, jaccard, mixing, pitman_yor, quality, storage, tokens
from tidemark.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, key string, part int, size string"
ALPHANUMERIC = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def frame(spark, texts, langs=("en", None), sources=("b", None, "a")):
    """Documents with columns named like some that the operators use inside."""
    rows = [(k, t, langs[k % len(langs)], sources[k % len(sources)], "x", 1, "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def odd(prose):
    return [None, "", " \n\t", "one", "one", "a b c d", "A b C d", prose(30_000), "<|endoftext|> x", "\x00   é"]


def test_token_counts_equal_the_library(spark, prose):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = odd(prose) + ["aaa" * 400, "it's 12,5 %  \n\n x", prose(300)]
    got = frame(spark, texts).select("doc_id", tokens.token_count(spark, "text", path).alias("n")).collect()
    library = Tokenizer.from_file(path)
    assert [r.n for r in sorted(got)] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert frame(spark, texts).limit(0).select(tokens.token_count(spark, "text", path)).count() == 0


def words(text):
    return ALPHANUMERIC.findall((text or "").encode().lower())


def test_test_passages_equal_a_scan(spark, prose):
    items = [(0, prose(25)), (1, "short Item here"), (2, None), (3, "..."), (None, prose(12)), (0, prose(11))]
    passage = items[0][1]
    texts = odd(prose) + [f"{prose(20)} {passage} {prose(5)}", " ".join(passage.split()[:9]), "a short item, here! short item here", passage + " " + passage]
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = frame(spark, texts).select("doc_id", decontaminate.passages("text", tests).alias("m")).select("doc_id", "m.*").collect()
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for k in range(max(len(own) - 9, 1) if own else 0):
            windows[tuple(own[k : k + 10])].add(item)
    for row, text in zip(sorted(got), texts):
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if (some := windows.get(tuple(own[k : k + size]))) is not None:
                    found |= some
                    hit |= set(range(k, k + size))
        assert row.n_words == len(own) and row.items == sorted(str(i) for i in found if i is not None)
        assert {k for s in row.spans for k in range(s.first_word, s.first_word + s.n_words)} == hit


def test_test_passages_are_cut_and_the_rest_stays(spark, tmp_path):
    # Made-up test items of ten words each.
    one, two = ([f"{c}{k}" for k in range(10)] for c in "xy")
    spark.createDataFrame([("1", " ".join(one)), ("2", " ".join(two))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [f"Before, é {' '.join(one).upper()}. After", " ".join(one), None, "", "no hit", " ".join(["a", *one[:5], *two, *one[5:], "b"])]
    rows = [(k, t, len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_test_passages(spark, docs, str(tmp_path)).collect()}
    assert {k: t if t is None else t.split() for k, (t, _) in got.items()} == {0: ["Before,", "é", ".", "After"], 2: None, 3: [], 4: ["no", "hit"], 5: ["a", "b"]}
    assert all(n == len(t or "") for t, n in got.values())


def test_near_duplicates_equal_all_pairs(spark, prose, rng):
    texts = odd(prose)
    for n in (8, 40, 300):
        for _ in range(6):
            base = prose(n).split()
            texts.append(" ".join(base))
            for changes in (0, 1, 3):
                copy = list(base)
                for _ in range(changes):
                    copy[rng.randrange(n)] = "new"
                texts.append(" ".join(copy))
    common = prose(60)
    texts += [f"{common} {prose(60)}" for _ in range(30)]
    # A large group of near copies, so that buckets are divided into parts.
    long = prose(400)
    texts += [f"{long} {k}" for k in range(700)]
    got = {r.doc_id: r for r in jaccard.similar(frame(spark, texts)).collect()}
    sets = []
    for text in texts:
        own = (text or "").encode().lower().split()
        sets.append({tuple(own[k : k + 5]) for k in range(max(len(own) - 4, 1))} if own else set())
    links, label = Counter(), list(range(len(texts)))
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    while any(label[a] != label[b] for a, b in pairs):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    assert len(got) == len(texts)
    assert {k: (r.class_id, r.n_links) for k, r in got.items()} == {k: (label[k], links[k]) for k in range(len(texts))}
    assert jaccard.similar(frame(spark, texts).limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(300, 301), (5, 5)], "a long, b long")
    got = dict(map(tuple, components(links).collect()))
    assert got == {k: 0 for k in range(1, 201)} | {301: 300}


def test_mix_reaches_its_targets(spark, rng):
    sources = ["a"] * 900 + ["b"] * 60 + [None] * 40
    rows = [(k, s, rng.randint(0, 50) if k % 9 else None, rng.random() + 0.1, "x") for k, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double, target string")
    got = mixing.mix(docs).collect()
    assert sorted(r.doc_id for r in got) == list(range(1000)) and sorted(got) == sorted(mixing.mix(docs).collect())
    size = {s: sum(r[2] or 0 for r in rows if r[1] == s) for s in ("a", "b", None)}
    # Shares of weight 3, 1 and 2; what exceeds twice a source's size goes to the others.
    target, free = {}, {"a": 3.0, "b": 1.0, None: 2.0}
    while True:
        rest = 1.5 * sum(size.values()) - sum(target.values())
        level = rest / sum(free.values())
        full = [s for s in free if level * free[s] > 2 * size[s]]
        if not full:
            break
        target |= {s: 2 * size[s] for s in full}
        free = {s: w for s, w in free.items() if s not in full}
    target |= {s: level * w for s, w in free.items()}
    for source in size:
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {size[source]} and own[0].target == pytest.approx(target[source])
        assert abs(sum(r.size * r.times for r in own) - target[source]) <= 25
        assert max(r.times for r in own if r.size) <= 2 and max(r.times for r in own) - min(r.times for r in own) <= 1
    assert mixing.mix(docs.limit(0)).count() == 0


def test_quality_keeps_prose_and_rejects_junk(spark, prose):
    good = [prose(120) for _ in range(600)]
    junk = [" ".join(f"{w.upper()}!!$$" for w in prose(80).split()) for _ in range(20)]
    docs = frame(spark, good + junk + [None, ""])
    trusted = docs.where("doc_id < 500").select("doc_id").union(spark.createDataFrame([(None,)], "doc_id long"))
    kept = {r.doc_id: r.keep for r in quality.judge(docs, trusted).collect()}
    assert len(kept) == len(good + junk) + 2 and kept[620] and kept[621]
    assert sum(kept[k] for k in range(600)) >= 585 and not any(kept[k] for k in range(600, 620))
    assert all(r.keep for r in quality.judge(docs, trusted.limit(0)).collect())
    assert quality.judge(docs.limit(0), trusted).count() == 0


def test_pitman_yor_beats_shares_on_held_out_text(spark, prose):
    texts = odd(prose)[:7] + [prose(60) for _ in range(300)]
    docs = frame(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 1).withColumn("score", F.lit("x"))
    got = sorted(pitman_yor.score(docs).collect())
    own = [(t or "").encode().lower().split() + [None] for t in texts]
    count = Counter(w for k, ws in enumerate(own) if k % 5 != 1 for w in ws)
    total = sum(count.values())
    for row, ws in zip(got, own):
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in ws)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(ws), sum(w in count for w in ws), total)
        assert row.base_score == pytest.approx(base)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > 1.05 * sum(r.base_score for r in held)
    assert pitman_yor.score(docs.limit(0)).count() == 0


def test_pitman_yor_reads_the_whole_word_before(spark, rng, monkeypatch):
    # Made-up words that differ in their first letter alone, each followed by a word of its own.
    pairs = [(f"{a}ation", f"{a}") for a in "bcdfghklmnprstvw"]
    texts = [" ".join(w for _ in range(40) for w in rng.choice(pairs)) for _ in range(60)]
    docs = frame(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 1)
    rows = pitman_yor.score(docs).where("held_out").collect()
    # Half of the words are certain given the word before, the others one of 16.
    assert sum(r.score for r in rows) / sum(r.n_tokens for r in rows) > -0.75
    monkeypatch.setattr(pitman_yor, "SHARD_BYTES", 1 << 12)
    several = pitman_yor.score(docs).where("held_out").collect()
    assert sum(r.score for r in several) == pytest.approx(sum(r.score for r in rows), rel=0.01)


def test_pitman_yor_keeps_each_context_of_a_shard_once():
    """Contexts are most of what sweeps move and write, and many words share them."""
    word, context = (x.ravel() for x in np.meshgrid(np.arange(50, dtype=np.uint64), np.arange(7, dtype=np.uint64) << np.uint64(40), indexing="ij"))
    dishes = pitman_yor.Shard(word, context, np.ones(len(word), np.int64))
    row = pitman_yor._state(0, dishes, dishes.alone(), np.zeros(len(word), np.float32), dishes.fit(dishes.alone())).to_pylist()[0]
    assert len(pitman_yor.unpack(row["contexts"], np.uint64)) == 7 and "asked" not in row
    again = pitman_yor._read(row)[0]
    assert (again.word == word).all() and (again.context == context).all()


def test_pitman_yor_sends_each_context_of_a_message_once():
    """A block's message to a shard names a context once, however many words follow it, and one message has the texts."""
    texts = pa.array([" ".join(f"{a} {b}" for a in "pqr" for b in range(50)), None])
    rows = pitman_yor.encode([1, 2], np.array([False, True]), texts, -3, 4).to_pylist()
    known = 0
    for row in rows:
        word, context, count = pitman_yor._dishes(row)
        assert len(pitman_yor.unpack(row["contexts"], np.uint64)) == len(np.unique(context)) <= len(word)
        known += count.sum()
    assert known == 301 and [len(r["texts"]) for r in rows if r["texts"]] == [1]


def test_pitman_yor_gathers_a_shard_in_little_memory():
    """A task holds few numbers for each pair of words while it puts a shard together."""
    draw = np.random.default_rng(1)
    texts = [pa.array([" ".join(map(str, draw.integers(0, 3000, 100_000)))]) for _ in range(4)]
    group = pa.Table.from_batches([pitman_yor.encode([k], np.array([False]), t, k, 1) for k, t in enumerate(texts)])
    tracemalloc.start()
    row = pitman_yor._gather(group).to_pylist()[0]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pitman_yor._dishes(row)[2].sum() == 400_004
    assert most < 110 * 400_004


def test_tables_written_apart(spark):
    """One can be deleted without the other; a value without rows has an empty table."""
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "kind string, n int")
    a, b, c = storage.written_apart(rows, "apart", "kind", "a", "b", "c")
    assert c.columns == ["n"] and c.count() == 0
    assert [r.n for r in sorted(storage.replaced(a, "apart", a).collect())] == [1, 3]
    assert [r.n for r in b.collect()] == [2]


def test_pitman_yor_probabilities_sum_to_one(rng):
    # Two of the words before share all their letters that count.
    letters = (0, 1, 65, 66, 66, 4095)
    n_words, contexts = 30, [c << pitman_yor.HASHED | k for k, c in enumerate(letters)]
    word = np.repeat(np.arange(1, n_words + 1, dtype=np.uint64), len(contexts))
    context = np.tile(np.array(contexts, np.uint64), n_words)
    count = np.array([rng.choice((0, 0, 1, 2, 40)) for _ in word])
    count[:: len(contexts)] += 1
    dishes = pitman_yor.Shard(word, context, count)
    tables = dishes.alone()
    for sweep in range(3):
        totals = object.__new__(pitman_yor.Totals)
        own = dishes.customers(tables)
        totals.customers = [np.bincount(w, c, 1 << 6 * n).astype(int) for n, (w, c) in enumerate(zip(dishes.where, own))]
        totals.tables = [np.bincount(w, c, 1 << 6 * n).astype(int) for n, (w, c) in enumerate(zip(dishes.where, tables))]
        totals.words = n_words
        assert len(totals.customers) == pitman_yor.WHOLE + 1
        chance = dishes.probabilities(tables, totals)[-1]
        for k, c in enumerate(letters):
            # What is left belongs to the unknown word, which all restaurants pass on.
            left = 1 / (n_words + 1)
            for n in range(pitman_yor.WHOLE + 1):
                at = c >> 6 * (pitman_yor.DEPTH - n) if n < pitman_yor.WHOLE else k
                left *= totals.openness(n, at) / (totals.strength[n] + totals.customers[n][at])
            assert chance[context == contexts[k]].sum() + left == pytest.approx(1)
        tables = dishes.seat(tables, totals, np.random.default_rng(sweep))
        assert all((t <= c).all() and ((t > 0) == (c > 0)).all() for t, c in zip(tables, dishes.customers(tables)))
