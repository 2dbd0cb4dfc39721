"""Converts archives of the legacy ARC format to WARC.

An ARC file is a sequence of records: a header line, whose fields depend on the
version that the file's first record declares, and a block of the declared
length. The converter gives each document record what WARC asks for beyond
that: a record id derived from its place, so a repeated run gives the same one,
a timestamp in ISO form, a type and a payload digest. A payload that another
record already holds becomes a revisit of that record.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutbook.sources.storage import new_run_dir, publish

# fields of a document record's header line, by the version of the file
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "type", "length"],
    b"2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"],
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_REVISIT = 100  # bytes; smaller payloads are stored again
BATCH_BYTES = 32_000_000
FILE_RECORDS = 10_000
RECORD_END = "\r\n\r\n"
RECORD_SCHEMA = "record_id string, url string, date string, block binary, payload_at int, payload_bytes long, payload_digest string"
WARC_SCHEMA = "record_id string, record_type string, refers_to string, url string, date string, block binary, payload_digest string"


class ArcRecord(NamedTuple):
    fields: dict[str, str]
    offset: int
    block: bytes


def read_arc(content: bytes) -> Iterator[ArcRecord]:
    """Document records of an ARC file, compressed or not.

    The first record names the version in the line after its header. A file
    that breaks off ends with its last whole record.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, names = 0, None
    while at < len(content):
        line_end = content.find(b"\n", at)
        if line_end < 0:
            return
        values = content[at:line_end].strip().split(b" ")
        if values == [b""]:  # records are parted by an empty line
            at = line_end + 1
            continue
        length = int(values[-1])
        block = content[line_end + 1 : line_end + 1 + length]
        if len(block) < length:
            return
        if names is None:
            version = block.split(b" ", 1)[0]
            if version not in ARC_FIELDS:
                raise ValueError(f"not a known ARC version: {version[:20]!r}")
            names = ARC_FIELDS[version]
        else:
            # blanks within the media type belong to it; all other fields have none
            spare = len(values) - len(names)
            values[3 : 4 + spare] = [b" ".join(values[3 : 4 + spare])]
            yield ArcRecord(dict(zip(names, (v.decode("utf-8", "replace") for v in values))), at, block)
        at = line_end + 1 + length


def payload_start(block: bytes) -> int:
    """Where the payload of an HTTP response begins; 0 if the block has no HTTP headers."""
    if not block.startswith(b"HTTP/"):
        return 0
    end = block.find(b"\r\n\r\n")
    return end + 4 if end >= 0 else len(block)


def iso_date(arc_date: str) -> str:
    """A 14-digit ARC date as WARC writes it; the start of 1970 if unreadable."""
    try:
        moment = datetime.strptime(arc_date[:14].ljust(14, "0"), "%Y%m%d%H%M%S")
    except ValueError:
        moment = datetime(1970, 1, 1)
    return moment.replace(tzinfo=timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def _batch(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _records_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split(" ")[0] for field in RECORD_SCHEMA.split(", ")]
    kinds = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int32(), pa.int64(), pa.string()]
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows, held = [], 0
            for record in read_arc(content.as_py() or b""):
                start = payload_start(record.block)
                payload = memoryview(record.block)[start:]
                name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{record.offset}")
                digest = hashlib.sha256(payload).hexdigest()
                date = iso_date(record.fields["date"])
                rows.append((f"<urn:uuid:{name}>", record.fields["url"], date, record.block, start, len(payload), digest))
                held += len(record.block)
                if held >= BATCH_BYTES:
                    yield _batch(rows, kinds, names)
                    rows, held = [], 0
            yield _batch(rows, kinds, names)


def arc_records(files: DataFrame) -> DataFrame:
    """Document records of ARC files (path, content), as Spark's ``binaryFile`` source reads them."""
    return files.select("path", "content").mapInArrow(_records_of_files, RECORD_SCHEMA)


def warc_record(row: dict) -> bytes:
    """One WARC record, without the blank lines that end it."""
    headers = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["url"],
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
    }
    if row["refers_to"]:
        headers |= {"WARC-Refers-To": row["refers_to"], "WARC-Profile": SAME_PAYLOAD}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(row["block"]))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + row["block"]


def _written_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([warc_record(r) for r in batch.to_pylist()], pa.binary())], names=["record"])


def convert_arc(files: DataFrame, order: str = "record_id", folder: str | None = None) -> str:
    """Writes the records of ARC files as WARC files and returns their folder.

    Of records with equal payloads of at least 100 bytes, the one with the
    smallest ``order`` is the response and the others revisit it, keeping only
    their HTTP headers. ``order`` is an expression over the columns of
    ``arc_records``; ties go to the smaller record id. Without ``folder`` the
    files go to the shared folder. The archives are read once: record ids
    follow from the place of a record, and a second reading may find it elsewhere
    if ``files`` is computed anew. Empty archives give no records.
    """
    folder = folder or new_run_dir(files.sparkSession, "warc")
    stored = new_run_dir(files.sparkSession, "arc-records")
    arc_records(files).write.option("compression", "zstd").parquet(f"{stored}/all")
    records = files.sparkSession.read.schema(RECORD_SCHEMA).parquet(f"{stored}/all")
    place = F.struct(F.expr(order).alias("first"), "record_id").alias("place")
    payloads = records.where(F.col("payload_bytes") >= LEAST_REVISIT).select("record_id", "payload_digest", place)
    first = payloads.groupBy("payload_digest").agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    first = first.where("copies > 1").select("payload_digest", F.col("first.record_id").alias("first_id"))
    revisits = payloads.join(publish(first, f"{stored}/first"), "payload_digest").where("record_id <> first_id")
    revisits = revisits.select("record_id", F.col("first_id").alias("refers_to"))
    typed = records.join(revisits, "record_id", "left").select(
        "record_id",
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        "refers_to",
        "url",
        "date",
        F.when(F.col("refers_to").isNull(), F.col("block")).otherwise(F.expr("substring(block, 1, payload_at)")).alias("block"),
        "payload_digest",
    )
    written = typed.mapInArrow(_written_records, "record binary").select(F.col("record").cast("string"))
    # readers unpack a file at once, so its records are bounded
    limited = written.write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS)
    limited.text(folder)
    return folder


def read_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a WARC file, compressed or not, by the declared lengths."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        length = int(headers["Content-Length"])
        yield headers, content[end + 4 : end + 4 + length]
        at = end + 4 + length + len(RECORD_END)


def _warc_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split(" ")[0] for field in WARC_SCHEMA.split(", ")]
    kinds = [pa.string()] * 5 + [pa.binary(), pa.string()]
    for batch in batches:
        for content in batch.column("content"):
            rows, held = [], 0
            for headers, block in read_warc(content.as_py()):
                names_of_row = ["Record-ID", "Type", "Refers-To", "Target-URI", "Date"]
                digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                rows.append((*(headers.get(f"WARC-{n}") for n in names_of_row), block, digest))
                held += len(block)
                if held >= BATCH_BYTES:
                    yield _batch(rows, kinds, names)
                    rows, held = [], 0
            yield _batch(rows, kinds, names)


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all WARC files in ``folder``, one row each."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(_warc_rows, WARC_SCHEMA)
