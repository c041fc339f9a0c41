"""An interpolated modified Kneser-Ney model over 4-grams of character classes.

UTF-8 bytes map to 64 classes: each small letter, common signs, capitals as one,
and the bytes of other scripts.  An n-gram is then a number below 64**n, so the
counts of any corpus fit in tables of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import buffers

ORDER, BITS = 4, 6
SIGNS = " \n.,;:!?'\"-()0$%&*#|/"
#: Bytes whose n-grams are looked up at once.
STEP = 1 << 21


def _classes() -> np.ndarray:
    """0: control and rare signs; 1-26: small letters; 27: capitals; then the signs, where 0
    stands for all digits; above: lead bytes, and following bytes dealt over what is left."""
    out = np.zeros(256, np.int32)
    out[ord("a") : ord("z") + 1] = np.arange(1, 27)
    out[ord("A") : ord("Z") + 1] = 27
    for k, sign in enumerate(SIGNS):
        out[ord(sign)] = 28 + k
    out[ord("0") : ord("9") + 1] = out[ord("0")]
    first = 28 + len(SIGNS)
    out[0xC0:] = first
    out[0x80:0xC0] = first + 1 + np.arange(64) % (63 - first)
    return out


CLASSES = _classes()
START = CLASSES[ord("\n")]


def ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The 4-gram that ends at each byte, and the text it is from, a bounded piece at a time.
    A text begins as if after line ends."""
    data, offsets = buffers(texts)
    for low in range(0, len(data), STEP):
        high, back = min(low + STEP, len(data)), min(low, ORDER - 1)
        owner = np.searchsorted(offsets, np.arange(low, high), "right") - 1
        into = np.arange(low, high) - offsets[owner]
        symbols = np.concatenate([np.full(ORDER - 1 - back, START, np.int32), CLASSES[data[low - back : high]]])
        gram = np.zeros(high - low, np.int32)
        for k in range(ORDER - 1, -1, -1):
            part = symbols[ORDER - 1 - k : len(symbols) - k]
            gram = gram << BITS | (np.where(into >= k, part, START) if k else part)
        yield gram, owner


@dataclass
class Model:
    """For each order: n-grams with their discounted probabilities, and contexts with the weight they leave to the next lower order."""

    orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    #: Mean log10 probability of a byte of the training text.
    typical: float = 0.0

    def table(self) -> np.ndarray:
        """log10 of the probability of each 4-gram's last symbol after its others."""
        p = np.full(1, 2.0**-BITS, np.float32)
        for n, (gram, own, context, left) in enumerate(self.orders):
            weight = np.ones(1 << BITS * n, np.float32)
            weight[context] = left
            lower = p if n else np.repeat(p, 1 << BITS)
            p = (weight.reshape(-1, 1, 1) if n == 0 else weight.reshape(1 << BITS, -1, 1)) * lower.reshape(1, -1, 1 << BITS)
            p = p.reshape(-1)
            p[gram] += own
        return np.log10(p)


def train(texts: DataFrame, text: str = "text") -> Model:
    """Count the n-grams of all texts and smooth them.

    Counts are summed in shards by n-gram and joined with the totals of their
    contexts.  Below the highest order an n-gram counts the different symbols
    seen before it.  Only the merged tables, of at most 64**4 rows, leave Spark.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, _ in ngrams(batch.column(0)):
                gram, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n)], ["gram", "n"])

    counts = texts.select(F.col(text).cast("string")).mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    occurred = counts = counts.checkpoint()
    orders = []
    for order in range(ORDER, 0, -1):
        orders.append(_discounted(counts))
        counts = counts.groupBy((F.col("gram") % (1 << BITS * (order - 1))).cast("int").alias("gram")).agg(F.count("*").alias("n"))
    model = Model(orders[::-1])
    seen = occurred.toArrow()
    if len(seen):
        model.typical = float(np.average(model.table()[seen["gram"].to_numpy()], weights=seen["n"].to_numpy()))
    return model


def _discounted(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One order's discounted probabilities by n-gram, and left weights by context."""
    seen = dict(counts.filter("n <= 4").groupBy("n").count().collect())
    n1, n2, n3, n4 = (max(seen.get(k, 0), 1) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    cut = [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    taken = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
    rows = counts.withColumn("context", F.shiftright("gram", BITS)).withColumn("cut", taken)
    totals = rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("all_cut"))
    own = rows.join(totals, "context").select("gram", ((F.col("n") - F.col("cut")) / F.col("total")).cast("float").alias("p")).toArrow()
    left = totals.select("context", (F.col("all_cut") / F.col("total")).cast("float").alias("p")).toArrow()
    return tuple(x.to_numpy() for x in (own["gram"], own["p"], left["context"], left["p"]))


def perplexity(texts: pa.Array, table: np.ndarray, typical: float, prior: int = 0) -> pa.Array:
    """Perplexity per byte of each text under a model's ``table``; null where a text has no bytes.

    Each text counts as if ``prior`` bytes of ``typical`` training text came with it,
    so that a few words cannot score as far out as a long text.
    """
    total = np.full(len(texts), prior * typical)
    for grams, owner in ngrams(texts):
        total += np.bincount(owner, table[grams], len(texts))
    n = np.diff(buffers(texts)[1])
    return pa.array(10 ** (-total / np.maximum(n + prior, 1)), mask=n == 0)
