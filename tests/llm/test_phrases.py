"""Phrases that go together against plain counting, on made-up texts."""

import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import phrases, sketches

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for part in re.split(r"[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            words = tuple(re.findall(r"[^ \t]+", part))
            counts[lang or "und"].update(words[i : i + k] for i in range(len(words)) for k in range(1, min(5, len(words) - i) + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inner = {p[i:j] for p, c in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] <= c}
        best = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, n, -score


@pytest.mark.parametrize("budget", [40, phrases.BUDGET])
def test_collocations(spark, rng, monkeypatch, budget):
    """With the smaller budget most words and many pairs are dealt over several groups."""
    monkeypatch.setattr(phrases, "BUDGET", budget)
    words = ["New", "york", "CITY", "é", "a", "b", "of", "the", "x-y", "\x00", "Ü"]
    weights = [9, 9, 5, 2, 8, 8, 6, 6, 1, 1, 1]
    made = lambda: "".join(w + rng.choice([" "] * 9 + ["\t", ", ", ".\n", " ?", "  "]) for w in rng.choices(words, weights, k=rng.randint(0, 60)))
    rows = [(rng.choice(["en", "de", None]), made()) for _ in range(300)]
    rows += [("en", None), ("xx", ""), ("en", "new york city hall " * 3000), ("und", "a b"), ("de", "q " * 500)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(5)
    got = phrases.collocations(table, least=12, top=40)
    assert sorted(map(tuple, got.collect())) == sorted(plain(rows, 12, 40))


def test_languages_that_are_words(spark):
    """Codes of languages are words as well, and differ by capitals; each language counts its own words."""
    rows = [("de", "en de es"), ("en", "de en es"), ("es", "en de en"), ("EN", "de en es"), (None, "und en de"), ("und", "und en de")] * 20
    got = phrases.collocations(spark.createDataFrame(rows, "lang string, text string").coalesce(1), least=5, top=40)
    assert sorted(map(tuple, got.collect())) == sorted(plain(rows, 5, 40))


def test_equal_scores_at_the_end(spark):
    """Of phrases that are as good as each other, the first by text come out, though only the best are spelled."""
    rows = [("en", f"{a}x {b}y") for a, b in zip("hgfedcba", "stuvwxyz")] * 6 + [("en", "good one")] * 9
    got = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=5, top=4)
    assert sorted(map(tuple, got.collect())) == sorted(plain(rows, 5, 4))


def test_phrase_tables_are_not_broadcast(spark):
    """Joins of phrases are merged however small their files are; what is broadcast has one row for each language."""
    rows = [("en", "good one and all"), ("de", "gut und gern")] * 9
    plan = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=5)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_suffixes_end_where_triples_are_rare(rng):
    """Every pair of these words is frequent and hardly any triple is: no suffix goes beyond its pair."""
    words = [f"w{k}" for k in range(12)]
    texts = pa.array([" ".join(rng.choices(words, k=3)) for _ in range(4000)])
    batch = pa.record_batch([pa.array(["en"] * len(texts)), texts], ["lang", "text"])
    codes, n = (np.concatenate([b.column(k).to_numpy() for b in phrases._count_prefixes(iter([batch]))]) for k in range(2))
    frequent = np.zeros(sketches.SIZE, np.uint8)
    sketches._mark(frequent, codes[n >= 20].view(np.uint64))
    made = phrases._suffixes(SimpleNamespace(value=frequent), SimpleNamespace(value=np.zeros(0, np.uint64)), 1)(iter([batch]))
    assert sum(b.num_rows for b in made) <= 12 + 12 * 12


def test_phrases_are_named_about_once(rng):
    """However many tasks read texts with the same frequent words and pairs, few rows tell their words."""
    words = [f"w{k}" for k in range(12)]
    tasks = []
    for _ in range(40):
        texts = pa.array([". ".join(" ".join(rng.choices(words, k=2)) for _ in range(20)) for _ in range(200)])
        tasks.append(pa.record_batch([pa.array(["en"] * len(texts)), texts], ["lang", "text"]))
    counted = pa.Table.from_batches([b for t in tasks for b in phrases._count_prefixes(iter([t]))])
    counted = counted.group_by("code").aggregate([("n", "sum"), *((c, "max") for c in counted.column_names[2:])])
    codes, _, *levels = (counted[c].to_numpy() for c in counted.column_names)
    frequent = np.zeros(sketches.SIZE, np.uint8)
    sketches._mark(frequent, codes.view(np.uint64))
    for level in levels:
        sketches._mark(frequent, phrases._named(codes.view(np.uint64), level))
    make = phrases._suffixes(SimpleNamespace(value=frequent), SimpleNamespace(value=np.zeros(0, np.uint64)), 1)
    made = pa.Table.from_batches([b for t in tasks for b in make(iter([t]))])
    named = {tuple(r[f"w{k}"] for k in range(2)) for r in made.to_pylist()}
    assert len(named) == 1 + 12 + 12 * 12 and made.num_rows < 5 * len(named)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
