"""Find the main text of web pages by what a page shares with its neighbour.

Pages of a site repeat their frame: menus, notices, footers.  Of pages that are copies
of each other one is kept for comparison.  Each is paired with the one whose URL path is
nearest on the same host, their blocks are aligned by a longest common subsequence, and
shared blocks are deleted.
"""

from __future__ import annotations

import collections
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.html import AROUND_IT, ELSEWHERE, IN_ARTICLE, Block, blocks
from tidemark.llm.storage import written

#: Bits that one alignment holds at once; longer pages are aligned in halves.
BITS = 1 << 27


_PREFIX = re.compile(r"^(?:www|m)\.(?=[^.]+\.)")
_NUMBER = re.compile(r"\d+")


def _rows(a: list[int], b: list[int]) -> Iterator[int]:
    """After each block of ``a``, a number whose zero bits are where the common subsequence grows along ``b``."""
    places: dict[int, int] = {}
    for k, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << k
    row = full = (1 << len(b)) - 1
    for x in a:
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & full
        yield row


def _last(a: list[int], b: list[int]) -> int:
    return collections.deque(_rows(a, b), maxlen=1)[0]


def _lengths(row: int, n: int) -> np.ndarray:
    """Lengths of the common subsequence with the first 0 to n blocks."""
    bits = np.unpackbits(np.frombuffer(row.to_bytes(n // 8 + 1, "little"), np.uint8), bitorder="little")[:n]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def common(a: list[int], b: list[int]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    if not a or not b:
        return []
    if len(a) > 1 and len(a) * len(b) > BITS:
        half = len(a) // 2
        left = _lengths(_last(a[:half], b), len(b))
        right = _lengths(_last(a[half:][::-1], b[::-1]), len(b))[::-1]
        cut = int(np.argmax(left + right))
        return common(a[:half], b[:cut]) + [half + k for k in common(a[half:], b[cut:])]
    rows, out, j = [(1 << len(b)) - 1, *_rows(a, b)], [], len(b)
    for i in range(len(a), 0, -1):
        # Block i is matched where it raised the length over the first j blocks.
        now, before = (j - (r & (1 << j) - 1).bit_count() for r in (rows[i], rows[i - 1]))
        if now > before:
            out.append(i - 1)
            while j and (j - 1 - (rows[i] & (1 << j - 1) - 1).bit_count()) == now:
                j -= 1
            j -= 1
    return out[::-1]


def _site(url: str | None) -> tuple[str, str]:
    """Host and path of a URL, query included; both empty where there are none.

    A site's pages with and without www. or m. have the same host.
    """
    try:
        parts = urlsplit(url or "")
        return _PREFIX.sub("", parts.hostname or ""), f"{parts.path}?{parts.query}"
    except ValueError:
        return "", ""


def _key(block: Block) -> int:
    """What makes blocks of two pages the same: their place in the frame, or else their text.

    Footers count visitors or years, so numbers between words may differ; a line of numbers alone is taken as it is.
    """
    text = f"<{block.place}>" if block.part == AROUND_IT else block.text
    if any(map(str.isalpha, text)):
        text = _NUMBER.sub("0", text)
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def frame_blocks(own: list[int], neighbours: list[tuple[str, list[int]]], path: str) -> list[int]:
    """Positions of the blocks shared with the neighbour of nearest path: the one with the longest common beginning."""

    def alike(other: str) -> int:
        return next((k for k, (x, y) in enumerate(zip(path, other)) if x != y), min(len(path), len(other)))

    return common(own, max(neighbours, key=lambda n: alike(n[0]))[1]) if neighbours else []


def main_text(page: list[Block], shared: list[int]) -> str:
    """The article's blocks, joined by line ends.

    Blocks shared with the neighbour go, unless they lie in the page's article element,
    as articles may quote or copy each other.  Two checks follow: what the markup sets
    around the article goes even where no neighbour has it, and so does what is outside
    an article element that holds text.  Where nothing of a page without such an element
    would be left, the neighbour holds all of it, and the page keeps its text.
    """
    shared_blocks = set(shared)
    inside = [b.text for b in page if b.part == IN_ARTICLE]
    if inside:
        return "\n".join(inside)
    rest = [(k, b.text) for k, b in enumerate(page) if b.part == ELSEWHERE]
    own = [text for k, text in rest if k not in shared_blocks]
    return "\n".join(own or [text for _, text in rest])


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` needs page_id (each once), url and html.  Returns page_id, url and text, a
    row per page; text is empty where html is null, empty or has none.  Pages without a
    host, or alone on theirs but for copies, have no neighbour and rely on their markup.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    kind = pages.schema["page_id"].dataType.simpleString()

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sites = [_site(u) for u in batch.column(1).to_pylist()]
            keys = [[_key(b) for b in blocks(h.as_py())] for h in batch.column(2)]
            host, path = ([s[k] for s in sites] for k in (0, 1))
            content = [hashlib.blake2b(np.array(k, np.int64).tobytes(), digest_size=16).digest() for k in keys]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(host, pa.string()), pa.array(path, pa.string()), pa.array(content, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["page_id", "host", "path", "content", "keys"],
            )

    order = ["host", "path", "content"]
    outlined = pages.mapInArrow(outline, f"page_id {kind}, host string, path string, content binary, keys array<long>").where("host <> ''")
    outlined = written(outlined, "pages-by-content")
    # A copy would share all blocks with its neighbour and hide which of them are the frame.
    outlines = outlined.groupBy("host", "content").agg(F.min(F.struct("path", "keys")).alias("page")).select("host", "content", "page.*")
    # Sorted over all tasks, so that no host needs one to itself: a page's neighbours are in
    # its own range of rows, or at the near end of the next.
    outlines = written(outlines.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "page-outlines")
    page = F.struct(*order, "keys")
    ends = outlines.groupBy("range").agg(F.min_by(page, F.struct(*order)).alias("low"), F.max_by(page, F.struct(*order)).alias("high"))
    ranges = Window.orderBy("range")
    ends = ends.select("range", F.lag("high").over(ranges).alias("below"), F.lead("low").over(ranges).alias("above"))
    along = Window.partitionBy("range").orderBy(*order)
    paired = outlines.withColumns({"before": F.lag(page).over(along), "after": F.lead(page).over(along)}).join(ends, "range")
    near = [F.coalesce("before", "below"), F.coalesce("after", "above")]
    near = F.filter(F.array(*near), lambda n: n.isNotNull() & (n["host"] == F.col("host")))
    paired = paired.select("host", "content", "path", "keys", F.transform(near, lambda n: F.struct(n["path"].alias("path"), n["keys"].alias("keys"))).alias("near"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("path", "keys", "near")))
            found = [frame_blocks(keys, [(n["path"], n["keys"]) for n in near], path) for path, keys, near in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))], ["host", "content", "shared"])

    shared = paired.mapInArrow(align, "host string, content binary, shared array<int>")
    shared = outlined.select("page_id", "host", "content").join(shared, ["host", "content"]).select("page_id", "shared").dropDuplicates(["page_id"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(blocks(h.as_py()), s.as_py() or []) for h, s in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = pages.join(shared, "page_id", "left").select("page_id", "url", "html", "shared")
    return joined.mapInArrow(finish, f"page_id {kind}, url string, text string")
