"""Web archives in WARC format: writing, and reading back with segments put together.

Pages are written as HTTP responses in chunked transfer coding.  Of pages with
the same content one is stored and the others are revisit records that refer to
it.  Every record has an identifier of its own; the page_id is a separate field,
as pages may repeat it or have none.  A long record is cut into segments: a first record and continuation
records that name its identifier as their origin.  They may lie in other files,
so reading groups the continuations by origin, orders them by segment number,
verifies the total length and only then decodes the content.

Files are written and read by Spark's own sources, so they can be in any store
that Spark reaches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from skyloom.llm.storage import Scratch, join_by_size

#: Shortest content that a revisit may refer to.
LEAST_REVISIT_BYTES = 100
SEGMENT_BYTES, CHUNK_BYTES = 1 << 17, 1 << 14
#: Records of a file; with the segment size this bounds a file, which is read as one row.
FILE_RECORDS = 400
_END = b"\r\n\r\n"
SEGMENT_COLUMNS = "record_id string, page_id string, record_type string, uri string, refers_to string, digest string, origin_id string, segment int, total_length long, block binary"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in HTTP chunked transfer coding."""
    parts = [payload[at : at + size] for at in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def dechunked(body: bytes) -> bytes:
    """The content of a chunked body; extensions and trailers are skipped.  Cut-off framing is an error."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk is not as long as it says")
        parts.append(body[line + 2 : at])
        at += 2


def http_content(block: bytes) -> bytes:
    """The content of an HTTP response message."""
    head, _, body = block.partition(_END)
    fields = dict(_fields(head))
    return dechunked(body) if fields.get("transfer-encoding", "").lower() == "chunked" else body


def _fields(head: bytes) -> Iterator[tuple[str, str]]:
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        yield name.strip().lower(), value.strip()


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    """A record without the blank lines that end it, which the file's line separator writes."""
    named = [*fields, ("Content-Length", len(block))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in named) + "\r\n").encode() + block


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            page_id, uri, is_original, is_revisit, digest, payload = (batch.column(k)[row].as_py() for k in range(6))
            original = f"urn:sha256:{digest}"
            record_id = original if is_original else uuid.uuid4().urn
            uri = "".join((uri or "").split())
            common = [("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", uri), ("Content-Type", "application/http;msgtype=response"),
                      ("WARC-Payload-Digest", f"sha256:{digest}"), *([("Page-ID", page_id)] if page_id is not None else [])]
            if is_revisit:
                records = [_record([("WARC-Type", "revisit"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Refers-To", f"<{original}>"),
                                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), *common], b"HTTP/1.1 200 OK\r\n\r\n")]
            else:
                block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload or b"")
                first, *rest = [block[at : at + SEGMENT_BYTES] for at in range(0, len(block), SEGMENT_BYTES)]
                number = [("WARC-Segment-Number", 1)] if rest else []
                records = [_record([("WARC-Type", "response"), ("WARC-Record-ID", f"<{record_id}>"), *common, *number], first)]
                for k, part in enumerate(rest, 2):
                    last = [("WARC-Segment-Total-Length", len(block))] if k == len(rest) + 1 else []
                    records.append(_record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{record_id}:{k}>"), ("WARC-Date", "1970-01-01T00:00:00Z"),
                                            ("WARC-Segment-Origin-ID", f"<{record_id}>"), ("WARC-Segment-Number", k), *last], part))
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["value"])


def with_revisits(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``payload``, its ``digest``, and whether the page ``is_original`` of a repeated content or ``is_revisit`` of one.

    Each content has at most one original, also if rows repeat its page_id.  A
    null page_id counts as larger than any other; contents of which no row has
    one are neither.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.withColumns({"payload": payload, "digest": F.sha2(payload, 256)})
    shared = scratch.keep(
        pages.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest", "page_id").agg(F.count("*").alias("rows"))
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.min_by("rows", "page_id").alias("firsts"), F.sum("rows").alias("n"))
        .where("n > 1 AND first IS NOT NULL").drop("n"), "shared-contents")
    marked = join_by_size(pages, shared, "digest", "left").withColumns({
        "is_original": F.coalesce(F.col("first") == F.col("page_id"), F.lit(False)),
        "is_revisit": F.col("first").isNotNull() & F.coalesce(F.col("first") < F.col("page_id"), F.lit(True))})
    if shared.where("firsts > 1").isEmpty():
        return marked.drop("first", "firsts")
    repeated = F.col("is_original") & (F.col("firsts") > 1)
    number = F.row_number().over(Window.partitionBy("digest").orderBy("url"))
    return marked.where(~F.coalesce(repeated, F.lit(False))).unionByName(
        marked.where(repeated).withColumn("is_original", number == 1)).drop("first", "firsts")


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files to the new ``folder``.

    A null html is an empty page.  Of pages with equal content of at least
    LEAST_REVISIT_BYTES the one with the smallest page_id is stored, and so are
    rows that repeat this page_id.  Rows without a page_id refer to it too; if
    no row of a content has one, each is stored.
    """
    rows = with_revisits(pages.select("page_id", "url", "html"), Scratch(pages.sparkSession, "warc")).select(
        F.col("page_id").cast("string"), "url", "is_original", "is_revisit", "digest", F.when(~F.col("is_revisit"), F.col("payload")).alias("payload"))
    rows.mapInArrow(_written, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\r\n\r\n").option(
        "maxRecordsPerFile", FILE_RECORDS).text(folder)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in SEGMENT_COLUMNS.split(", ")]
    types = [pa.string()] * 7 + [pa.int32(), pa.int64(), pa.binary()]
    bare = lambda value: value.strip("<>") if value else None
    for batch in batches:
        for value in batch.column("content"):
            data, at, rows = value.as_buffer().to_pybytes(), 0, []
            while at < len(data):
                body = data.index(_END, at) + 4
                fields = dict(_fields(data[at : body - 4]))
                at = body + int(fields["content-length"])
                if data[at : at + 4] != _END:
                    raise ValueError(f"record {fields.get('warc-record-id')} is not as long as it says")
                rows.append((
                    bare(fields.get("warc-record-id")), fields.get("page-id"), fields.get("warc-type"), fields.get("warc-target-uri"), bare(fields.get("warc-refers-to")),
                    fields.get("warc-payload-digest"), bare(fields.get("warc-segment-origin-id")), int(fields.get("warc-segment-number", 0)),
                    int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None, data[body:at]))
                at += 4
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The response and revisit records of a folder of WARC files, one row each.

    Returns ``record_id``, ``page_id`` (as text), ``record_type``, ``uri``, ``refers_to``, ``digest``
    (as the archive states it) and ``payload``, the decoded content, which is
    null for a revisit.  A record whose segments are missing or do not add up
    to the stated length is an error.
    """
    segments = spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_segments, SEGMENT_COLUMNS)
    whole = segments.where("segment = 0 AND record_type IN ('response', 'revisit')").withColumn("blocks", F.array("block"))
    parts = segments.where("segment > 0").groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        *[F.max(c).alias(c) for c in ("page_id", "uri", "refers_to", "digest", "total_length")],
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("found"))
    complete = F.expr("aggregate(found, 0L, (n, x) -> n + octet_length(x.block)) = total_length AND found[size(found) - 1].segment = size(found)")
    joined = parts.select("record_id", "page_id", F.lit("response").alias("record_type"), "uri", "refers_to", "digest", F.when(
        F.coalesce(complete, F.lit(False)), F.col("found.block")).otherwise(F.raise_error(F.concat(F.lit("segments are missing of "), "record_id"))).alias("blocks"))

    @F.pandas_udf("binary")
    def content(blocks):
        return blocks.map(lambda parts: http_content(b"".join(parts)))

    columns = ["record_id", "page_id", "record_type", "uri", "refers_to", "digest"]
    return whole.select(*columns, "blocks").unionByName(joined).select(
        *columns, F.when(F.col("record_type") == "response", content("blocks")).alias("payload"))
