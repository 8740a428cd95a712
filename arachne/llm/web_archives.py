"""Converts legacy ARC web archives to WARC, and reads WARC archives."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from arachne.llm.tables import stored

#: Payloads shorter than this are never stored as revisits.
LEAST_REVISITED = 100

#: Payload bytes that a reading task hands on at once.
_BATCH_BYTES = 4 << 20

_CRLF = "\r\n"

ARC_SCHEMA = pa.schema([
    ("archive", pa.string()), ("position", pa.int64()), ("url", pa.string()), ("ip", pa.string()),
    ("date", pa.string()), ("mime", pa.string()), ("http_header", pa.binary()), ("payload", pa.binary())])

WARC_SCHEMA = pa.schema([
    ("archive", pa.string()), ("position", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("url", pa.string()), ("date", pa.string()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
    ("http_header", pa.binary()), ("payload", pa.binary())])


def _http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header of a record's block, if it has one, and the payload.
    Lines may end with a bare line feed, as many servers sent them; a header
    that no empty line ends is all there is."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    gap = re.search(rb"\n\r?\n", block)
    end = gap.end() if gap else len(block)
    return block[:end], block[end:]


def arc_records(data: bytes) -> Iterator[tuple]:
    """(position, url, ip, date, mime, http_header, payload) of each record
    of an ARC archive.

    The first record, ``filedesc:``, names the version, which sets how many
    fields a header line has: version 1 ends with date, type and length;
    version 2 puts the result code, checksum, location, offset and file name
    before the length. Fields are taken from the right, since a URL may hold
    spaces. Declared lengths, not line breaks, end a record."""
    at, after_url = 0, 9 if re.match(rb"filedesc:\S*( \S+){9}\n", data) else 4
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)].decode("utf-8", "replace")
        if not line.strip():
            at += len(line.encode()) + 1
            continue
        fields = line.rsplit(" ", after_url)
        if end < 0 or len(fields) < 5 or not fields[-1].isdigit():
            raise ValueError(f"damaged ARC header line at byte {at}: {line[:200]!r}")
        block = data[end + 1:end + 1 + int(fields[-1])]
        if len(block) < int(fields[-1]):
            raise ValueError(f"ARC record at byte {at} ends before its declared length")
        if line.startswith("filedesc:"):
            after_url = 9 if block.startswith(b"2 ") else 4
        else:
            yield (at, *fields[:4], *_http(block))
        at = end + 1 + len(block)


def warc_records(data: bytes) -> Iterator[tuple]:
    """The fields of WARC_SCHEMA after ``archive`` for each record of a WARC
    archive."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start) + 4
        lines = data[start:end].decode("utf-8", "replace").split(_CRLF)[1:]
        named = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}
        at = end + int(named["content-length"])
        header, payload = _http(data[end:at])
        yield (start, named["warc-type"], named["warc-record-id"], named.get("warc-target-uri"), named.get("warc-date"),
               named.get("warc-payload-digest", "").removeprefix("sha256:") or None, named.get("warc-refers-to"),
               header, payload)


def unpacked(data: bytes) -> bytes:
    """An archive's bytes, gzipped or not. Members are read from a stream, since
    ``gzip.decompress`` copies all that follows a member, once for each."""
    if not data.startswith(b"\x1f\x8b"):
        return data
    with gzip.open(io.BytesIO(data)) as members:
        return members.read()


def _read(spark: SparkSession, path: str, schema: pa.Schema, parse: Callable[[bytes], Iterator[tuple]]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*(c.to_pylist() for c in batch.columns)):
                rows, held = [], 0
                for record in parse(unpacked(content)):
                    rows.append((name, *record))
                    held += len(record[-1])
                    if held > _BATCH_BYTES:
                        yield _batch(rows, schema)
                        rows, held = [], 0
                yield _batch(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(path)
    name = F.element_at(F.split("path", "/"), -1)
    return files.select(name.alias("name"), "content").mapInArrow(run, from_arrow_schema(schema))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC archives in a folder, plain or gzipped, with
    the columns of ARC_SCHEMA. A task holds one archive at a time, so archives
    should stay within some hundred megabytes, as crawlers write them. A
    damaged header line stops the job and names its place."""
    return _read(spark, path, ARC_SCHEMA, arc_records)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC archives in a folder, plain or gzipped, with
    the columns of WARC_SCHEMA."""
    return _read(spark, path, WARC_SCHEMA, warc_records)


def _record_id(archive: Column, position: Column) -> Column:
    """A URN that the place of a record in its archive always gives again."""
    name = F.md5(F.concat_ws(":", archive, position.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def _warc_date(date: Column) -> Column:
    """An ARC date of up to 14 digits as WARC writes it, as exact as the date is
    valid: 19970000000000 gives 1997. WARC needs a date, so one without a valid
    year gives 1970."""
    digits = F.rpad(date, 14, "0")
    groups = r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)"
    forms = [("yyyyMMddHHmmss", "$1-$2-$3T$4:$5:$6Z"), ("yyyyMMdd", "$1-$2-$3"), ("yyyyMM", "$1-$2"), ("yyyy", "$1")]
    return F.coalesce(*[F.when(F.try_to_timestamp(F.left(digits, F.lit(len(form))), F.lit(form)).isNotNull(),
                               F.regexp_replace(digits, groups, shape)) for form, shape in forms], F.lit("1970"))


def converted(records: DataFrame, order: Column) -> DataFrame:
    """ARC ``records`` with what WARC adds: record_id, warc_date,
    payload_digest (SHA-256), record_type and refers_to.

    Of records with equal payloads of at least LEAST_REVISITED bytes, the
    first in ``order`` (a long, distinct within equal payloads) is a response
    and the others revisit it. Records without an HTTP header, such as those
    fetched by other protocols, are of type resource and never revisits. The digests of copied payloads
    are stored first: where they are few, payloads then move nowhere."""
    rows = records.withColumns({
        "record_id": _record_id(F.col("archive"), F.col("position")),
        "warc_date": _warc_date(F.col("date")),
        "payload_digest": F.sha2("payload", 256),
        "__order": order,
        "__long": (F.octet_length("payload") >= LEAST_REVISITED) & (F.octet_length("http_header") > 0)})
    copies = stored(rows.where("__long").groupBy("payload_digest").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__order").alias("__first"),
        F.min_by("record_id", "__order").alias("__original")).where("__n > 1").drop("__n"), "copied-payloads")
    revisits = F.col("__long") & (F.col("__first") != F.col("__order"))
    return rows.join(copies, "payload_digest", "left").withColumns({
        "record_type": F.when(revisits, "revisit").when(F.octet_length("http_header") > 0, "response").otherwise("resource"),
        "refers_to": F.when(revisits, F.col("__original"))}).drop("__order", "__long", "__first", "__original")


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte, where that is zero.

    A member ends with its record's length in four bytes, lowest first. Below
    16 MiB the last one is zero, which the writer puts back as it ends a line.
    After a longer record it adds a zero, which readers of gzip pass over."""
    for batch in batches:
        for record in batch.column(0):
            member = gzip.compress(record.as_py(), 6, mtime=0)
            yield pa.record_batch([pa.array([member.removesuffix(b"\0")], pa.binary())], ["member"])


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``converted`` records as gzipped WARC 1.1 archives, one per task,
    into the new folder ``path``. Each record is a gzip member of its own, so
    that it can be read from its offset alone. A revisit keeps its HTTP header
    and leaves out the payload. Spark's text writer puts the members one after
    the other, and its commit makes repeated tasks harmless."""
    revisit = F.col("record_type") == "revisit"
    block = F.concat("http_header", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(name + ": "), value))
    http = F.octet_length("http_header") > 0
    header = F.concat_ws(
        _CRLF, F.lit("WARC/1.1"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("warc_date")), line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")), line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(_CRLF))
    whole = records.select(F.concat(header.cast("binary"), block, F.lit((_CRLF * 2).encode())).alias("record"))
    whole.mapInArrow(_members, "member binary").select(F.col("member").cast("string").alias("value")).write \
        .option("lineSep", "\0").option("compression", "none").text(path)
