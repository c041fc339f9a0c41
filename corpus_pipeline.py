"""Turn raw documents into a training mix: drop junk, near-duplicates and test passages, then mix sources.

``run(spark, data_dir)`` applies the stages to ``documents`` in the folder.  Each
stage takes (spark, docs, data_dir), and its result is written before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, jaccard, mixing, quality
from tidemark.llm.queries import trusted
from tidemark.llm.storage import written


def unused(docs: DataFrame, name: str) -> str:
    """The name, with underscores behind it where the documents have a column of that name."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def told_apart(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, and the column that tells their rows apart: doc_id, or where ids are missing
    or repeat, a number that is written with the rows."""
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("doc_id is null or n > 1").isEmpty():
        return docs, "doc_id"
    key = unused(docs, "row")
    return written(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-documents"), key


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of trusted text predicts well enough.

    Texts that are null or empty stay.  Rows that repeat a doc_id, or have none, are judged one by one.
    """
    rows, key = told_apart(docs)
    kept = quality.judge(rows, trusted(spark, data_dir), key=key).where("keep").select(key)
    return rows.join(kept, key, "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest doc_id.

    Texts without words stay.  Rows that repeat a doc_id count as documents of their own; where ids
    repeat or are missing, any one row of a group stays.
    """
    rows, key = told_apart(docs)
    classes = jaccard.similar(rows.select(F.col(key).alias("doc_id"), "text"))
    first = classes.where("doc_id = class_id").select(F.col("doc_id").alias(key))
    return rows.join(first, key, "left_semi").select(docs.columns)


def drop_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of benchmark items that they held; those that held nothing else go.

    Documents without such passages stay as they are, those without words or doc_id included.
    """
    clean = unused(docs, "clean")
    passages = decontaminate.cleaned("text", spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    docs = docs.withColumn(clean, passages).where(f"{clean}.n_cut = 0 or {clean}.n_words > 0")
    n_chars = F.when(F.col(f"{clean}.n_cut") > 0, F.length(f"{clean}.text")).otherwise(F.col("n_chars"))
    return docs.withColumns({"text": F.col(f"{clean}.text"), "n_chars": n_chars.cast(docs.schema["n_chars"].dataType)}).drop(clean)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix itself: a row for each time that it takes a document, numbered in ``epoch``.

    An earlier column of that name goes.  Rows that repeat a doc_id, or have none, are drawn one by one.
    """
    rows, key = told_apart(docs)
    sized = rows.select(F.col(key).alias("doc_id"), "source", mixing.word_count("text").alias("size"), mixing.prose("text").alias("quality"))
    epochs = F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("epoch")
    times = mixing.mix(sized).where("times > 0").select(F.col("doc_id").alias(key), epochs)
    columns = docs.drop("epoch").columns
    return rows.drop("epoch").join(times, key).select(*columns, "epoch")


STAGES = [
    ("quality classifier", drop_junk),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_test_passages),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
