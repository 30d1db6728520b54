"""Converting legacy ARC web archives to WARC.

An ARC file starts with a version block that says which header fields its
records have (five in version 1, ten in version 2); every record is a header
line and as many bytes as the line declares. From these the converter makes
WARC 1.1 records: an identifier derived from the record's place, an ISO
timestamp, the record type, and SHA-1 digests. Records whose payload repeats
become ``revisit`` records that refer to the one that keeps it.

Archives are read as binary files and written by Spark's text writer, whose
line separator is the blank line that ends a WARC record; so both work on every
store that Spark knows, and a lost task writes its file again. Both sides may be
gzip-compressed, as a whole or record by record.

Defined cases: an empty payload is a payload like any other; repeated records
stay, all but one as revisits, and ties in ``keep`` go to the greater identifier;
content is copied byte for byte in any encoding; a folder without records gives
an empty archive; a header line that does not fit the version is an error that
names the place.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.llm.storage import stored

#: Header lines by version: URL, address, date, type, (status, checksum, location, offset, file name,) length.
HEADER_LINES = {
    1: re.compile(rb"(.*?) (\S+) (\d{8,17}) (.*) (\d+)"),
    2: re.compile(rb"(.*?) (\S+) (\d{8,17}) (.*?) (?:\S+ ){5}(\d+)"),
}
#: A WARC file is read by one task, so a new one is begun after this many records.
RECORDS_PER_FILE = 10_000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n\r\n"

ARC_SCHEMA = """record_id string, url string, address string, date string, media_type string, payload_bytes long,
    payload_digest string"""
WARC_SCHEMA = """record_id string, record_type string, url string, date string, payload_bytes long,
    payload_digest string, refers_to_url string"""


def inflate(data: bytes) -> bytes:
    """The content of a gzip file of any number of members; other data as it is."""
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out) if out else data


def payload_of(content: bytes) -> bytes:
    """What follows the HTTP headers, where there are any."""
    return content.partition(b"\r\n\r\n")[2] if content.startswith(b"HTTP/") else content


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(data: bytes) -> Iterator[tuple[int, tuple[str, ...], bytes]]:
    """Offset, header fields (URL, address, date, type) and content of each record after the version block."""
    at, line = 0, None
    while at < len(data):
        end = data.find(b"\n", at)
        header = data[at: end if end >= 0 else len(data)].rstrip(b"\r")
        if not header:
            at += 1 if end == at else 2
            continue
        # The version block has a header line of version 1 in all versions.
        found = (line or HEADER_LINES[1]).fullmatch(header)
        if found is None or end < 0:
            raise ValueError(f"no ARC header line at byte {at}")
        stop = end + 1 + int(found[5])
        if stop > len(data):
            raise ValueError(f"the ARC record at byte {at} is cut off")
        content = data[end + 1: stop]
        if header.startswith(b"filedesc:"):
            line = HEADER_LINES[int(content.split(None, 1)[0])]
        else:
            yield at, tuple(x.decode("utf-8", "replace") for x in found.groups()[:4]), content
        at = stop


def read_arc(spark: SparkSession, path: str, with_content: bool = True) -> DataFrame:
    """One row per ARC record; ``content`` holds its bytes, HTTP headers included."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"], strict=True):
                place = name.as_py()
                try:
                    yield from _arc_batches(place, inflate(data.as_py()), with_content)
                except ValueError as err:
                    raise ValueError(f"{place}: {err}") from err

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(rows, ARC_SCHEMA + ", content binary" * with_content)


def _arc_batches(place: str, data: bytes, with_content: bool) -> Iterator[pa.RecordBatch]:
    found: list[dict] = []
    size = 0
    for at, (url, address, date, media_type), content in arc_records(data):
        payload = payload_of(content)
        key = hashlib.md5(f"{place}:{at}".encode()).hexdigest()
        found.append({
            "record_id": f"urn:uuid:{key[:8]}-{key[8:12]}-{key[12:16]}-{key[16:20]}-{key[20:]}", "url": url,
            "address": address, "date": date, "media_type": media_type, "payload_bytes": len(payload),
            "payload_digest": digest(payload)} | ({"content": content} if with_content else {}))
        size += len(content) * with_content
        if len(found) == 5000 or size > 8_000_000:
            yield pa.RecordBatch.from_pylist(found, schema=_ARROW_ARC if with_content else _ARROW_ARC.remove(7))
            found, size = [], 0
    if found:
        yield pa.RecordBatch.from_pylist(found, schema=_ARROW_ARC if with_content else _ARROW_ARC.remove(7))


_ARROW_ARC = pa.schema([(c, pa.string()) for c in ("record_id", "url", "address", "date", "media_type")]
                       + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("content", pa.binary())])


def arc_to_warc(spark: SparkSession, arc_path: str, warc_path: str, keep: Column | None = None,
                least_bytes: int = 0) -> None:
    """Converts the ARC files in ``arc_path`` to gzip-compressed WARC files in ``warc_path``.

    Of records with the same payload of at least ``least_bytes`` bytes, the one
    with the greatest ``keep`` (a column over the fields of ``ARC_SCHEMA``; the
    date if not given) keeps it.
    """
    order = F.col("date") if keep is None else keep
    kept = stored(
        read_arc(spark, arc_path, with_content=False).where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest", "payload_bytes")
        .agg(F.max(F.struct(order.alias("order"), "record_id", "url", "date")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("payload_digest", "payload_bytes", F.col("first.record_id").alias("first_id"),
                F.col("first.url").alias("first_url"), F.col("first.date").alias("first_date")),
        "repeated-payloads",
    )
    records = read_arc(spark, arc_path).join(kept, ["payload_digest", "payload_bytes"], "left")
    revisit = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("record_id"))
    http = F.startswith("content", F.lit(b"HTTP/"))

    def field(name: str, *value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), *[F.lit(v) if isinstance(v, str) else v for v in value], F.lit("\r\n"))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").when(F.startswith("url", F.lit("dns:")), "resource")
              .otherwise("response")),
        field("WARC-Record-ID", "<", F.col("record_id"), ">"),
        field("WARC-Date", _iso("date")),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-IP-Address", F.col("address")),
        field("WARC-Payload-Digest", "sha1:", F.col("payload_digest")),
        field("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(revisit, F.concat(
            field("WARC-Profile", _REVISIT_PROFILE), field("WARC-Refers-To", "<", F.col("first_id"), ">"),
            field("WARC-Refers-To-Target-URI", F.col("first_url")), field("WARC-Refers-To-Date", _iso("first_date")),
        )).otherwise(""),
        field("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("media_type"))),
        field("Content-Length", F.when(revisit, "0").otherwise(F.octet_length("content").cast("string"))),
        F.lit("\r\n"),
    )
    record = F.concat(header.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("content")))
    (records.select(record.cast("string").alias("value")).write
     .option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(warc_path))


def _iso(date: str) -> Column:
    """The digits of an ARC date, ``yyyyMMddHHmmss`` or fewer, as an ISO timestamp."""
    digits = F.rpad(F.substring(date, 1, 14), 14, "0")
    return F.regexp_replace(digits, r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z")


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content of each record."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        stop = end + 4 + int(headers["content-length"])
        yield headers, data[end + 4: stop]
        at = stop + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per WARC record, see ``WARC_SCHEMA``; a stored payload that does not match its digest is an error."""

    def row(headers: dict[str, str], content: bytes) -> dict:
        payload = payload_of(content)
        found = headers["warc-payload-digest"].removeprefix("sha1:")
        if headers["warc-type"] != "revisit" and digest(payload) != found:
            raise ValueError(f"the payload of {headers['warc-record-id']} does not match its digest")
        return {"record_id": headers["warc-record-id"].strip("<>"), "record_type": headers["warc-type"],
                "url": headers["warc-target-uri"], "date": headers["warc-date"],
                "payload_bytes": int(headers["warc-payload-length"]), "payload_digest": found,
                "refers_to_url": headers.get("warc-refers-to-target-uri")}

    schema = pa.schema([(name, pa.int64() if name == "payload_bytes" else pa.string()) for name in
                        ("record_id", "record_type", "url", "date", "payload_bytes", "payload_digest", "refers_to_url")])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                found = [row(*record) for record in warc_records(inflate(data.as_py()))]
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(rows, WARC_SCHEMA)
