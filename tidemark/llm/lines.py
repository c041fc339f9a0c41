"""Drop lines that many documents share, everywhere but in the last document that has them.

Two Bloom filters, of lines seen once and of lines seen again, tell which lines may repeat.
Only those are shuffled, as digests, to count their documents exactly and to find the last one;
a line that goes is then known by its number in its document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.sketches import SIZE, holds, seen_twice
from tidemark.llm.storage import written
from tidemark.llm.words import SPACED, buffers, hashed, pieces

#: A line found in more than this share of all suspected places goes to every task, which 1000 lines at most can.
COMMON = 1000
NEWLINE = 0x0A


def _spans(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts, and for each line of at least ``min_chars`` characters without the white
    space around it: its text, its number there, and where it begins and ends."""
    data, offsets = buffers(texts)
    cut = np.flatnonzero(data == NEWLINE)
    begin, end = np.sort(np.concatenate([offsets[:-1], cut + 1])), np.sort(np.concatenate([cut, offsets[1:]]))
    first = np.searchsorted(cut, offsets[:-1]) + np.arange(len(texts))
    owner = np.repeat(np.arange(len(texts)), np.diff(np.append(first, len(begin))))
    inside = np.flatnonzero(SPACED[data])
    low, high = np.searchsorted(inside, begin), np.searchsorted(inside, end)
    some = high > low
    number, owner, low, high = (np.arange(len(begin)) - first[owner])[some], owner[some], low[some], high[some]
    begin, end = inside[low], inside[high - 1] + 1
    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    long = chars[end] - chars[begin] >= min_chars
    return data, owner[long], number[long], begin[long], end[long]


def _keys(min_chars: int):
    """The hashes of the lines in a batch of texts; a text that repeats a line has it once."""

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, texts in pieces(batch.column(0)):
            data, owner, _, begin, end = _spans(texts, min_chars)
            keys = hashed(data, begin, end)
            order = np.lexsort((keys, owner))
            keys, owner = keys[order], owner[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
            yield keys[new]

    return keys_of


def _suspects(repeated, min_chars: int):
    """For batches of (document, id, text): a row for each line of a document that the filter holds."""

    def find(batches):
        for batch in batches:
            for start, texts in pieces(batch.column(2)):
                data, owner, number, begin, end = _spans(texts, min_chars)
                held = np.flatnonzero(holds(repeated.value, hashed(data, begin, end)))
                lines: dict[tuple[int, bytes], list[int]] = {}
                for text, k, b, e in zip(*(x[held].tolist() for x in (owner, number, begin, end))):
                    digest = hashlib.blake2b(data[b:e].tobytes().lower(), digest_size=16).digest()
                    lines.setdefault((text, digest), []).append(k)
                rows = pa.array([start + text for text, _ in lines], pa.int64())
                columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array([d for _, d in lines], pa.binary())]
                yield pa.record_batch([*columns, pa.array(list(lines.values()), pa.list_(pa.int32()))], ["document", "id", "line", "numbers"])

    return find


def _without(texts: pd.Series, numbers: pd.Series) -> pd.Series:
    def kept(text, drop):
        drop = set(drop)
        return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in drop)

    return pd.Series([None if t is None else kept(t, n) for t, n in zip(texts, numbers)], dtype=object)


def drop_repeated_lines(
    documents: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 20, min_documents: int = 3, filter_bytes: int = SIZE
) -> DataFrame:
    """Documents without the lines that others repeat.

    Lines end at ``\\n`` and compare without the white space around them and with A-Z as a-z.
    Those of at least ``min_chars`` characters that ``min_documents`` documents or more (two at
    least) hold go from all of these but the one with the largest ``key``, which keeps each place.
    ``filter_bytes`` go to every task; with fewer, more lines that don't repeat are shuffled.

    Returns ``key``, ``text``, ``n_lines`` before dropping and ``n_dropped``, a row per document.  A null
    text is one empty line.  Null is smaller than any other key; where rows share the largest
    key of a line, all keep it.  Rows that repeat another count as documents of their own.
    """
    spark = documents.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    # Equal rows have equal lines to drop, so they need not be told apart.
    rows = documents.select(F.xxhash64(F.col(key), body).alias("document"), F.col(key).alias("id"), body.alias("text"))
    repeated = spark.sparkContext.broadcast(seen_twice(rows.select("text"), _keys(min_chars), filter_bytes))
    kind = T.StructType([T.StructField("document", T.LongType()), T.StructField("id", documents.schema[key].dataType),
                         T.StructField("line", T.BinaryType()), T.StructField("numbers", T.ArrayType(T.IntegerType()))])
    suspects = written(rows.mapInArrow(_suspects(repeated, min_chars), kind), "repeated-lines")
    lines = suspects.groupBy("line").agg(F.count("*").alias("n"), F.max("id").alias("last")).where(F.col("n") >= min_documents)
    lines = written(lines, "repeated-line-counts")
    limit = suspects.count() / COMMON
    common, others = F.broadcast(lines.where(F.col("n") > limit)), lines.where(F.col("n") <= limit)
    found = suspects.join(common, "line").unionByName(suspects.join(common, "line", "left_anti").join(others, "line"))
    drops = found.where(~F.col("id").eqNullSafe(F.col("last"))).groupBy("document").agg(F.flatten(F.collect_set("numbers")).alias("numbers"))
    without = F.pandas_udf(_without, "string")
    n_lines = (F.length("text") - F.length(F.translate("text", "\n", "")) + 1).cast("long")
    kept = F.when(F.col("numbers").isNull(), F.col("text")).otherwise(without(F.when(F.col("numbers").isNotNull(), F.col("text")), "numbers"))
    n_dropped = F.when(F.col("numbers").isNull(), 0).otherwise(F.size("numbers")).cast("long")
    # Dealt by document at every size; the texts need no sorting, as the numbers fit into memory.
    return rows.join(written(drops, "lines-to-drop").hint("shuffle_hash"), "document", "left").select(
        F.col("id").alias(key), kept.alias(text), n_lines.alias("n_lines"), n_dropped.alias("n_dropped")
    )
