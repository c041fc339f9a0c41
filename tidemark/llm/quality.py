"""Tell prose from junk: how well does a model of trusted text predict a document?"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import kneser_ney

#: Trusted documents that the model learns from.
MAX_TRAINING_DOCUMENTS = 20_000
#: Share of a language's trusted documents that the threshold lets through, and what it allows beyond them.
KEPT, MARGIN = 0.999, 1.02
#: One in so many trusted documents is kept from the model, for the thresholds.
UNSEEN = 5
#: Bytes of typical text that a document is smoothed with.
PRIOR = 100


def judge(
    documents: DataFrame,
    trusted: DataFrame,
    *,
    max_training_documents: int = MAX_TRAINING_DOCUMENTS,
    kept: float = KEPT,
    key: str = "doc_id",
) -> DataFrame:
    """Perplexity of every document and whether its language's threshold keeps it.

    ``documents`` needs doc_id, text and lang; ``trusted`` holds the doc_id of
    documents known to be good.  The model learns from at most
    ``max_training_documents`` of them, chosen by a hash of their id, and never from one
    fifth.  The threshold of a language is the ``kept`` quantile over all its trusted
    documents that the model has not seen, times ``MARGIN``; a language without any, or
    null, takes the quantile over those of all languages.

    Returns doc_id, lang, perplexity, threshold and keep, a row for each document.  Where
    doc_id doesn't tell the rows apart, ``key`` names a column that does, to return in its place.
    Texts that are null or empty have no perplexity and are kept, as is everything
    where no document is trusted.
    """
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text"), "lang", F.col(key).alias("key"))
    trusted = trusted.select("doc_id").where("doc_id is not null").distinct()
    seen = F.pmod(F.xxhash64(F.lit("unseen"), "doc_id"), F.lit(UNSEEN)) > 0
    sample = trusted.where(seen).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_documents)
    sample = F.broadcast(sample.checkpoint())
    held = documents.sparkSession.sparkContext.broadcast(kneser_ney.train(documents.join(sample, "doc_id", "left_semi")))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Made for each task, so that idle workers don't keep its 64 MB.
        table = held.value.table()
        for texts in batches:
            yield kneser_ney.perplexity(texts, table, held.value.typical, PRIOR)

    scores = documents.select("doc_id", "key", "lang", score("text").alias("perplexity")).checkpoint()
    good = scores.join(trusted.join(sample, "doc_id", "left_anti"), "doc_id", "left_semi")
    highest = F.percentile_approx("perplexity", F.lit(kept), F.lit(100_000)) * MARGIN
    by_language = good.where("lang is not null").groupBy("lang").agg(highest.alias("own"))
    overall = good.agg(highest.alias("overall"))
    threshold = F.coalesce("own", "overall")
    return (
        scores.join(by_language, "lang", "left")
        .crossJoin(F.broadcast(overall))
        .select(F.col("key").alias(key), "lang", "perplexity", threshold.alias("threshold"))
        .withColumn("keep", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))
    )
