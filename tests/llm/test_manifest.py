"""The manifest's digests against a plain tree built in one process, on made-up records."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import manifest
from tidemark.llm.queries import checked_documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf the digests before and after it in its run, level by level."""
    paths, below, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append((nodes[run.start : k], nodes[k + 1 : run.stop]))
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [digest(*nodes[run.start : run.stop]) for run in runs]
    return nodes[0], paths


def expected(rows):
    """Result rows of ``checked_documents`` for rows (doc_id, source, lang, n_chars, text)."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(field, row)), row[0]))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for _, _, leaf, _ in sorted(groups[name], key=lambda g: g[:3])]) for name in names]
    root, upper = plain_tree([subroot for subroot, _ in trees])
    out = []
    for name, (subroot, lower), above in zip(names, trees, upper):
        for (_, _, leaf, doc), path in zip(sorted(groups[name], key=lambda g: g[:3]), lower):
            proof = digest(*(d for before, after in path + above for d in before + after))
            out.append((doc, leaf, subroot, root, proof, root, True))
    return sorted(out, key=repr)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, at int"


def test_digests_equal_a_plain_tree(spark, monkeypatch, rng):
    monkeypatch.setattr(manifest, "STRETCH", 32)
    ids = rng.sample(range(-500, 5000), 700)
    rows = [(i, "big" if k % 2 else f"s{k % 40}", "en", k, f"Text {k}") for k, i in enumerate(ids)]
    rows += [(1, None, None, None, None), (1, None, "é", 3, "x" * 300_000), (None, "", "de", 0, ""), (None, "", "de", 0, ""), (7, "Z", "fr", 1, "a:b")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    assert sorted((tuple(r) for r in checked_documents(table).collect()), key=repr) == expected(rows)


@pytest.mark.parametrize("n", [0, 1, 17])
def test_small_tables(spark, n):
    rows = [(k, "a", None, None, "t") for k in range(n)]
    got = checked_documents(spark.createDataFrame([(*r, None, 0) for r in rows], SCHEMA)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == (expected(rows) if n else [])


def test_altered_records_lead_elsewhere(spark):
    rows = [(k, f"s{k % 3}", "en", 1, "Ab") for k in range(60)]
    table = spark.createDataFrame([(*r, None, 0) for r in rows], SCHEMA)
    now = table.withColumn("now", F.when(F.col("doc_id") % 7 == 0, F.lower("text")).otherwise(F.col("text")))
    assert {r.doc_id for r in checked_documents(now, "now").where("not verified").collect()} == set(range(0, 60, 7))
