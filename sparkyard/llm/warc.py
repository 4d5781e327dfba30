"""Web archives written and read as a table of record chunks.

A page becomes a WARC ``response`` record, or a ``revisit`` record where an
earlier page had the same payload.  No record is ever put together in memory:
the writer turns each into rows (record, chunk number, text), and Spark's text
writer ends every row with CRLF.  That is also how a chunk ends in HTTP's
chunked transfer coding, so the rows of a record, written one after another,
are a valid archive on any file system Spark can write.  The reader streams the
rows back and returns one row per chunk with the length and SHA-1 digest of the
payload so far; the row marked ``last`` has those of the whole payload.

Archives are gzip files, which Spark reads from start to end in one task.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.llm.tables import table
from sparkyard.session import scratch_path

CHUNK_CHARS = 16_384
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_CHUNKED = _HTTP + "Transfer-Encoding: chunked\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = ("page_id long, record_type string, refers_to long, uri string, declared_digest string, "
          "chunk_no int, data binary, payload_bytes long, payload_digest string, last boolean")


def _base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1: every five hex digits are four base32 digits."""
    digest, out = F.sha1(text), []
    for i in range(8):
        bits = F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int")
        out += [F.substr(F.lit(_BASE32), F.shiftright(bits, s).bitwiseAND(F.lit(31)) + 1, F.lit(1))
                for s in (15, 10, 5, 0)]
    return F.concat(*out)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks in the value are escaped."""
    plain = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), plain, F.lit("\r\n")), F.lit(""))


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 0, chunk_chars: int = CHUNK_CHARS,
               date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages (page_id, url, html)`` to archives in the new folder ``path``.

    A null ``html`` is an empty payload.  Of rows with equal payloads of at
    least ``min_revisit_bytes`` bytes, the one with the smallest ``page_id``
    (nulls last, then by ``url``) is the response and the others revisit it,
    repeated rows too; shorter payloads are always responses.
    """
    spark = pages.sparkSession
    # Row numbers tell repeated rows apart.  They are stored, as a second reading of
    # ``pages`` might number the rows in another way.
    staged = scratch_path(spark, "warc-rows")
    (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
     .withColumns({"row": F.monotonically_increasing_id(), "bytes": F.octet_length("html").cast("bigint"),
                   "digest": _base32_sha1(F.col("html"))}).write.parquet(staged))
    rows = spark.read.parquet(staged)
    order = F.struct(F.col("page_id").isNull(), "page_id", "url", "row")
    repeated = (rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
                .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
                .select("digest", F.col("first.page_id").alias("first_page"), F.col("first.row").alias("first_row")))
    record = rows.join(repeated, "digest", "left").withColumn("revisit", F.coalesce(
        F.col("row") != F.col("first_row"), F.lit(False)))

    name = lambda row: F.concat(F.lit("<urn:row:"), F.col(row), F.lit(">"))
    record = record.withColumn("chunks", F.when(F.col("revisit"), 0).otherwise(F.ceil(F.char_length("html") / chunk_chars)).cast("int"))
    chunks = F.col("chunks")
    http = F.when(F.col("revisit"), F.concat(F.lit(_HTTP), _header("Content-Length", F.col("bytes")), F.lit("\r\n"))
                  ).otherwise(F.lit(_CHUNKED))
    # Chunk sizes are written with eight digits, so the block's length is known in advance.
    length = F.octet_length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("bytes") + 12 * chunks + 5)
    head = F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _header("WARC-Record-ID", name("row")), _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Profile", F.when(F.col("revisit"), _SAME_PAYLOAD)),
        _header("WARC-Refers-To", F.when(F.col("revisit"), name("first_row"))),
        _header("Page-ID", F.col("page_id")), _header("Refers-To-Page-ID", F.when(F.col("revisit"), F.col("first_page"))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"), _header("Content-Length", length),
        F.lit("\r\n"), http)
    # All chunks of a page are cut in one pass over its text.
    cut = (F.when(chunks > 1, F.regexp_extract_all("html", F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0)))
           .otherwise(F.array(F.when(chunks == 1, F.col("html")).otherwise(""))))
    chunk = F.col("chunk")
    size = F.lpad(F.hex(F.octet_length(chunk).cast("bigint")), 8, "0")
    # The head joins the first row after it, and the end of the body the last, as each row ends a line.
    text = F.concat(
        F.when(F.col("chunk_no") == F.when(chunks > 0, 1).otherwise(0), head).otherwise(""),
        F.when(F.col("chunk_no") > 0, F.concat(size, F.lit("\r\n"), chunk)).otherwise(""),
        F.when(F.col("revisit"), "\r\n").when(chunks == 0, "0\r\n\r\n\r\n")
        .when(F.col("chunk_no") == chunks, "\r\n0\r\n\r\n\r\n").otherwise(""))
    (record.select("*", F.posexplode(cut).alias("place", "chunk"))
     .withColumn("chunk_no", F.when(chunks > 0, F.col("place") + 1).otherwise(0))
     .select(text.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path))
    folder = spark._jvm.org.apache.hadoop.fs.Path(staged)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the empty line that ends them."""
    fields = {}
    while line := next(lines):
        name, _, value = line.partition(b": ")
        fields[name.decode().lower()] = value.decode("utf-8", "replace")
    return fields


def _body(lines: Iterator[bytes]) -> Iterator[bytes]:
    """The chunks of an HTTP body; a chunk that holds line breaks comes as several lines."""
    while left := int(next(lines), 16):
        parts = []
        while len(line := next(lines)) < left:
            parts += [line, b"\r\n"]
            left -= len(line) + 2
        yield b"".join([*parts, line])
    next(lines)


def _records(lines: Iterator[bytes], with_data: bool) -> Iterator[tuple]:
    for line in lines:
        if not line:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        about = _headers(lines)
        next(lines)
        http = _headers(lines)
        number = lambda name: int(about[name]) if name in about else None
        declared = about["warc-payload-digest"].removeprefix("sha1:")
        record = (number("page-id"), about["warc-type"], number("refers-to-page-id"), about.get("warc-target-uri"), declared)
        if about["warc-type"] == "revisit":
            yield (*record, 0, None, int(http["content-length"]), declared, True)
            continue
        digest, size, held = hashlib.sha1(), 0, b""
        so_far = lambda: base64.b32encode(digest.digest()).decode()
        for no, data in enumerate(_body(lines)):
            if no:
                yield (*record, no - 1, held if with_data else None, size, so_far(), False)
            digest.update(data)
            size += len(data)
            held, last = data, no
        yield (*record, last if size else 0, held if with_data else None, size, so_far(), True)


def read_warc(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    """One row per chunk of every record in the archives under ``path`` (columns ``CHUNKS``).

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and with the
    chunk; a revisit has one row with those of the payload it stands for.
    ``with_data=False`` leaves the chunks' bytes out.
    """
    names = [c.split()[0] for c in CHUNKS.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in CHUNKS.split(", ")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch.column(0).to_pylist())
        rows, held = [], 0
        for row in _records(lines, with_data):
            rows.append(row)
            held += len(row[6] or b"") + 200
            if held > 8_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], names)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], names)

    lines = spark.read.option("lineSep", "\r\n").text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parse, CHUNKS)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each record's payload and what it refers to."""
    path = scratch_path(spark, "warc")
    write_warc(table(spark, data_dir, "pages"), path)
    return (read_warc(spark, path, with_data=False).where("last")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                    (F.col("payload_digest") == F.col("declared_digest")).alias("intact")))
