"""Corpus jobs: each applies an operator to a whole table and returns what a data team keeps of it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import chat, decontaminate, jaccard, lines, manifest, mixing, pages, phrases, pitman_yor, quality, tokens, vectors, warc
from tidemark.session import run_dir

#: Tokens that fit into a model's context.
CONTEXT = 1024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, parse them again, and return digests of what was read."""
    return chat.read_back(chat.format_conversations(conversations))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents under a hierarchical Pitman-Yor model; a fifth, by a checksum of the id, is held out from it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return pitman_yor.score(_table(spark, data_dir, "documents").withColumn("held_out", held_out))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of each document and its number of links: Jaccard similarity
    of five-word shingles of 0.8 or more."""
    return jaccard.similar(_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page, and its length in characters."""
    return pages.extract(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def frameless_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The own text of pages whose markup doesn't set it apart: what is left without the lines that neighbouring
    pages of the site share."""
    return pages.extract(_table(spark, data_dir, "page_frames")).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix takes of each document: sources weigh 3, 1, 2 in turn, and the
    mix has one and a half times the corpus's words."""
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count("text").alias("size"), mixing.prose("text").alias("quality")
    )
    taken = (F.col("size") * F.col("times")).alias("taken")
    return mixing.mix(documents).select("doc_id", "size", "source_size", "target", taken)


def test_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the words that lie in passages of benchmark items, and a digest of those items."""
    marks = decontaminate.passages("text", _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("m.spans", F.lit(0).cast("long"), lambda n, span: n + span["n_words"])
    return _table(spark, data_dir, "documents").select("doc_id", marks.alias("m")).select(
        "doc_id",
        "m.n_words",
        hit.alias("n_hit"),
        F.size("m.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("m.items", ","), 256).alias("items_sha256"),
        (F.size("m.spans") > 0).alias("contaminated"),
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.95 or more; the first of each component is kept."""
    found = vectors.near(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``CONTEXT`` tokens.

    ``vocabulary`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    n_bytes = F.coalesce(F.octet_length("text").cast("long"), F.lit(0).cast("long"))
    counted = _table(spark, data_dir, "documents").select(
        "doc_id", n_bytes.alias("n_bytes"), tokens.token_count(spark, "text", vocabulary).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder, and list the records as read back from there."""
    path = run_dir(spark, "page-archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).drop("url")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of each document under a model of trusted ones, and whether it is kept."""
    return quality.judge(_table(spark, data_dir, "documents"), trusted(spark, data_dir))


def checked_documents(documents: DataFrame, text_now: str = "text") -> DataFrame:
    """The manifest of documents, by source, and whether each still is what it was: its record, with
    the text that ``text_now`` holds today, must lead to the same root."""
    record = lambda text: manifest.record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))
    leaves = documents.select("doc_id", "source", record("text").alias("leaf"), record(text_now).alias("leaf_now"))
    return manifest.manifest(leaves, "source", "doc_id").select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.path_digest(F.col("path")).alias("proof_sha256"),
        manifest.folded(F.col("leaf_now"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses because others repeat them, and a digest of what stays."""
    kept = lines.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return _table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
