"""Archive pages as WARC files whose records share a compression dictionary.

Each file begins with a skippable Zstandard frame that holds the dictionary; every
record is a frame of its own, so one can be read without those before it.  Spark's
text writer and reader carry the frames to and from any store: between two frames
stands, as "line end", an empty skippable frame, which decoders pass over.
"""

from __future__ import annotations

import datetime
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: An empty skippable frame: its magic number and a length of 0.
BETWEEN = "P*M\x18\0\0\0\0"
DICTIONARY = b"\x5d\x2a\x4d\x18"
#: The dictionary's size, and the records that it is built from.
DICTIONARY_BYTES, SAMPLES, SAMPLE_BYTES = 112_640, 500, 65_536
#: Payloads below this many bytes are always written in full.
LEAST_REVISIT = 100
LEVEL = 3
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(*fields: tuple[str, object]) -> bytes:
    """Header lines; control characters and spaces around a value are percent-encoded or cut."""
    clean = lambda v: "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in str(v)).strip()
    return "".join(f"{name}: {clean(value)}\r\n" for name, value in fields if value is not None).encode()


def record(page: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A response record; or, where ``first`` names the page that has the payload, a revisit record."""
    http = b"HTTP/1.1 200 OK\r\n" + _header(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))) + b"\r\n"
    block = http + payload if first is None else http
    head = _header(
        ("WARC-Type", "response" if first is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{page}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Profile", None if first is None else PROFILE),
        ("WARC-Refers-To", None if first is None else f"<urn:page:{first}>"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)),
    )
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse(raw: bytes) -> tuple[int, str | None, int, str, str, int | None, bytes]:
    """Page, url, payload length, payload digest, type, page referred to, and the payload that is there."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda urn: int(urn[len("<urn:page:") : -1])
    url = fields.get("WARC-Target-URI")
    if fields["WARC-Type"] == "response":
        return page(fields["WARC-Record-ID"]), url, len(payload), hashlib.sha256(payload).hexdigest(), "response", None, payload
    length, digest = int(_fields(http)["Content-Length"]), fields["WARC-Payload-Digest"].partition(":")[2]
    return page(fields["WARC-Record-ID"]), url, length, digest, "revisit", page(fields["WARC-Refers-To"]), payload


def _dictionary(pages: DataFrame, date: str) -> bytes:
    """A dictionary from the records of at most ``SAMPLES`` pages, chosen by hash, each with at most the
    first ``SAMPLE_BYTES`` of its payload; none where they are too few to learn from."""
    some = pages.where(F.octet_length("payload") > 0).select("page_id", "url", F.substring("payload", 1, SAMPLE_BYTES).alias("payload"))
    some = some.where(~F.contains("payload", F.lit(BETWEEN.encode())))
    rows = some.orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLES).toArrow().to_pylist()
    records = [record(r["page_id"], r["url"], r["payload"], hashlib.sha256(r["payload"]).hexdigest(), None, date) for r in rows]
    try:
        words = zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes() if len(records) > 7 else b""
    except zstandard.ZstdError:
        return b""
    return b"" if BETWEEN.encode() in words else words


def frame_of(raw: bytes, press: zstandard.ZstdCompressor) -> bytes:
    """The record as one frame that does not hold what stands between frames.

    A frame may hold parts of a record as they are.  Where the record has those bytes, a new block begins
    in the middle of them, so that the block's header parts them.
    """
    between = BETWEEN.encode()
    frame = press.compress(raw)
    if between not in frame:
        return frame
    half = len(between) // 2
    stream, out, at = press.compressobj(size=len(raw)), [], 0
    while (found := raw.find(between, at)) >= 0:
        out += [stream.compress(raw[at : found + half]), stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)]
        at = found + half
    frame = b"".join([*out, stream.compress(raw[at:]), stream.flush()])
    if between in frame:
        raise ValueError("a compressed record holds the bytes that separate records")
    return frame


def write_archives(pages: DataFrame, path: str, *, date: str | None = None) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to new files in ``path``.

    Null html is an empty payload, and a null url leaves its header out.  Of equal
    payloads of at least ``LEAST_REVISIT`` bytes the one with the smallest page_id is
    written in full, the others refer to it.  ``date`` is the capture's, in ISO format;
    by default, now.  page_id must be whole numbers, each once.
    """
    date = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    long = pages.where(F.octet_length("payload") >= LEAST_REVISIT).select("page_id", F.sha2("payload", 256).alias("digest"))
    first = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = long.join(first, "digest").where("page_id <> first").select("page_id", "first").distinct()
    words = _dictionary(pages, date)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(words) if words else None
        press = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=True)
        ready = [DICTIONARY + struct.pack("<I", len(words)) + words] if words else []
        for batch in batches:
            size = 0
            for page, url, html, refers in zip(*(c for c in batch.columns)):
                html = html.as_py()
                raw = record(page.as_py(), url.as_py(), html, hashlib.sha256(html).hexdigest(), refers.as_py(), date)
                ready.append(frame_of(raw, press))
                size += len(ready[-1])
                if size > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(ready, pa.binary())], ["frame"])
                    ready, size = [], 0
            if ready and batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(ready, pa.binary())], ["frame"])
                ready = []

    rows = pages.join(again, "page_id", "left").select("page_id", "url", "payload", "first").mapInArrow(frames, "frame binary")
    rows.select(F.col("frame").cast("string")).write.option("lineSep", BETWEEN).text(path)


RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_archives(spark: SparkSession, path: str, *, payloads: bool = False) -> DataFrame:
    """The records of all archives in ``path``; with ``payloads``, also what each holds of its payload.

    Large files are read by several tasks.  The dictionaries, one for each run that
    wrote to the folder, go to all of them.
    """
    frame: Column = F.col("value").cast("binary")
    rows = spark.read.schema("value string").option("lineSep", BETWEEN).text(path).select(frame.alias("frame"))
    leading = F.substring("frame", 1, 4) == F.lit(DICTIONARY)
    words = [bytes(r[0])[8:] for r in rows.where(leading).distinct().collect()]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = [zstandard.ZstdCompressionDict(w) for w in words]
        open_by = {d.dict_id(): zstandard.ZstdDecompressor(dict_data=d) for d in shared} | {0: zstandard.ZstdDecompressor()}
        for batch in batches:
            out, size = [], 0
            for raw in batch.column(0):
                raw = raw.as_py()
                out.append(parse(open_by[zstandard.get_frame_parameters(raw).dict_id].decompress(raw)))
                size += len(out[-1][-1])
                if size > 1 << 24:
                    yield made(out)
                    out, size = [], 0
            if out:
                yield made(out)

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()][: 7 if payloads else 6]
    names = [c.split()[0] for c in RECORD.split(", ")] + ["payload"]
    made = lambda out: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names[: len(kinds)])
    return rows.where(~leading & (F.octet_length("frame") > 0)).mapInArrow(work, RECORD + ", payload binary" * payloads)
