"""Repeated lines against a plain version of the same rules, on made-up texts."""

from collections import Counter

import numpy as np
import pytest

from tidemark.llm import lines, sketches

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_chars=20, min_documents=3):
    same = lambda line: line.strip(" \t\n\v\f\r").translate(CAPITALS)
    documents, last = Counter(), {}
    for key, text in rows:
        for line in {same(x) for x in (text or "").split("\n")}:
            if len(line) >= min_chars:
                documents[line] += 1
                last[line] = max(last.get(line, (False, 0)), (key is not None, key or 0))
    for key, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if documents[same(x)] < min_documents or last[same(x)] == (key is not None, key or 0)]
        yield key, "\n".join(kept), len(own), len(own) - len(kept)


@pytest.mark.parametrize("size", [1 << 16, sketches.SIZE])
def test_repeated_lines(spark, rng, size):
    """The smaller table is so full that it suspects lines that occur once."""
    made = [" ".join(rng.choices(["Alpha", "béta", "gamma", "дельта", "e\x0b"], k=rng.randint(2, 6))) for _ in range(300)]
    rows = []
    for key in rng.sample(range(-200, 2000), 400):
        text = [rng.choice(["", " ", "\t", "\r"]) + rng.choice([str, str.upper])(rng.choice(made)) + rng.choice(["", " \r", "\x0c"]) for _ in range(rng.randint(0, 8))]
        rows.append((key, "\n".join([*text, "A line that every document has"][rng.randint(0, 1) :])))
    rows += [(None, None), (None, made[0] * 3), (3000, ""), (3001, "\n\n"), (3001, "\n\n"), (3002, "x" * 400_000 + "\n" + made[1]), (5, made[0] * 3), (5, made[0] * 3)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, line string, document int").repartition(6)
    assert sorted(map(tuple, lines.drop_repeated_lines(table, filter_bytes=size).collect()), key=repr) == sorted(plain(rows), key=repr)
    assert lines.drop_repeated_lines(table.limit(0)).count() == 0


def test_filter_holds_all_keys_seen_twice(spark):
    """Odd numbers below 1000 come in several tasks, even ones once."""
    numbers = spark.range(0, 40_000, 1, 8).selectExpr("if(id % 2 = 0, id, id % 1000) AS id")
    table = sketches.seen_twice(numbers, lambda batch: iter([batch.column(0).to_numpy().astype(np.uint64)]))
    assert sketches.holds(table, np.arange(1, 1000, 2, dtype=np.uint64)).all()
    assert sketches.holds(table, np.arange(0, 40_000, 2, dtype=np.uint64)).mean() < 0.01
