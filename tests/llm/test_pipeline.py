"""The corpus pipeline stage by stage, on made-up documents with missing and repeated ids."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Columns after n_chars are named like some that the stages use inside.
DOCS = "doc_id long, text string, lang string, source string, n_chars int, clean string, row int, size int, Epoch int"


@pytest.fixture
def folder(spark, prose, tmp_path):
    """600 texts of prose, with copies, junk, a test passage, and texts without words among them."""
    good = [prose(120) for _ in range(600)]
    passage = " ".join(f"item{k}" for k in range(10))
    junk = " ".join(f"{w.upper()}!!$$" for w in prose(80).split())
    texts = [(k, t) for k, t in enumerate(good)]
    texts += [(600, good[1]), (1, good[1]), (2, good[3] + " end"), (None, good[4]), (None, prose(90)), (5, prose(90))]
    texts += [(601, junk), (None, junk), (6, junk), (602, f"{prose(60)} {passage} {prose(60)}"), (603, None), (603, ""), (604, passage)]
    rows = [(k, t, "en" if n % 3 else None, "ab"[n % 2], len(t or ""), "c", n, 1, 9) for n, (k, t) in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(7, 500)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), good, junk, passage


def texts(docs):
    return Counter(r.text for r in docs.select("text").collect())


def test_stages_treat_each_row_as_a_document(spark, folder):
    path, good, junk, passage = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    clean = docs.where(F.col("text") != junk)

    kept = corpus_pipeline.drop_junk(spark, docs, path)
    assert kept.columns == docs.columns and not texts(kept)[junk]
    assert kept.count() >= 0.97 * clean.count() and texts(kept)[None] == texts(kept)[""] == 1

    unlike = corpus_pipeline.drop_near_duplicates(spark, docs, path)
    found = texts(unlike)
    assert unlike.columns == docs.columns and set(found.values()) == {1}
    assert found[good[3]] + found[good[3] + " end"] == 1 and len(found) == len(texts(docs)) - 1

    cut = corpus_pipeline.drop_test_passages(spark, docs, path)
    assert cut.columns == docs.columns and cut.count() == docs.count() - 1
    assert not any(passage in (t or "") for t in texts(cut)) and cut.where("clean = 'c'").count() == cut.count()

    mixed = corpus_pipeline.mix_sources(spark, docs, path)
    assert mixed.columns == [*docs.columns[:-1], "epoch"]
    times = Counter((r.row, r.epoch) for r in mixed.collect())
    assert set(times.values()) == {1} and {epoch for _, epoch in times} <= {1, 2}


def test_ids_that_tell_rows_apart_keep_the_smallest(spark, folder):
    path, good, *_ = folder
    rows = [(9, good[0]), (3, good[0]), (5, good[0] + " end"), (7, good[1])]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, path).collect()) == [3, 7]


def test_all_stages(spark, folder, tmp_path_factory):
    path, _, junk, passage = folder
    mixed = corpus_pipeline.run(spark, path)
    assert mixed.count() > 600 and not any(t and (t == junk or passage in t) for t in texts(mixed))
    empty = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{path}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    none = corpus_pipeline.run(spark, empty)
    assert none.count() == 0 and none.columns == mixed.columns
