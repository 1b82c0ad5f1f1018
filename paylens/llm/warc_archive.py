"""Writing pages as WARC records and reading such archives record by record.

Every record is one gzip member, so an archive can be read from any record on. Members end with the
high byte of their length, which is zero for records under 16 MB; larger ones are followed by an
empty member. That byte is what Spark's text writer puts after each value, so archives are written
by Spark to any storage it reaches, without temporary copies on the executors.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.staging import stage

GZIP = 31
CHUNK = 1 << 16
ID = "<urn:page:{}>"
RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes bigint, payload_digest string, valid boolean"
)


def gzip_member(data: bytes) -> bytes:
    """``data`` as gzip that ends with a zero byte."""
    packer = zlib.compressobj(wbits=GZIP)
    member = packer.compress(data) + packer.flush()
    return member if member[-1] == 0 else member + gzip_member(b"")


def record(key, url: str | None, payload: bytes, digest: str, first, revisit: bool, date: str) -> bytes:
    """One response or revisit record; a revisit has the HTTP header only."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": ID.format("" if key is None else key),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        fields["WARC-Refers-To"] = ID.format(first)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    date: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_revisit_bytes: int = 100,
    records_per_file: int = 20_000,
) -> None:
    """Write a record per row of ``pages`` to archives in the new folder ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` the one with the smallest key is a
    response, the others revisit it; shorter payloads are always responses. A NULL payload is empty
    and a NULL URL is left out. A row with a NULL key is a response. ``date`` is the capture time,
    such as ``2024-05-01T00:00:00Z``. Other columns are not stored.
    """
    rows = pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    large = F.octet_length("payload") >= min_revisit_bytes
    copies = rows.filter(large).groupBy(F.col("digest").alias("_digest"))
    copies = copies.agg(F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1 AND first IS NOT NULL")
    copies = stage(copies.drop("n"), "equal-payloads")
    joined = rows.join(copies, F.col("digest") == F.col("_digest"), "left").drop("_digest")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                members = []
                for row in batch.slice(start, 256).to_pylist():
                    revisit = row["first"] is not None and row["key"] is not None and row["key"] != row["first"]
                    data = record(row["key"], row["url"], row["payload"], row["digest"], row["first"], revisit, date)
                    members.append(gzip_member(data)[:-1])
                yield pa.RecordBatch.from_pydict({"member": pa.array(members, pa.binary())})

    packed = joined.mapInArrow(pack, "member binary").select(F.col("member").cast("string"))
    packed.write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path)


def members(data: bytes) -> Iterator[Iterator[bytes]]:
    """The gzip members of an archive, each as its decompressed chunks."""
    view, position = memoryview(data), 0

    def chunks() -> Iterator[bytes]:
        nonlocal position
        unpacker = zlib.decompressobj(GZIP)
        while not unpacker.eof:
            piece = view[position : position + CHUNK]
            if not piece:
                raise ValueError("the archive ends within a record")
            out = unpacker.decompress(piece)
            position += len(piece) - len(unpacker.unused_data)
            yield out

    while position < len(data):
        yield chunks()


def _header(buffer: bytearray, chunks: Iterator[bytes]) -> dict[str, str]:
    """Take a header block off the front of ``buffer``, reading on as far as needed."""
    while (end := buffer.find(b"\r\n\r\n")) < 0:
        buffer += next(chunks)
    lines = bytes(buffer[:end]).decode("utf-8", "replace").split("\r\n")[1:]
    del buffer[: end + 4]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_record(chunks: Iterator[bytes]) -> tuple | None:
    """The fields of one record, its payload hashed as it is read; None for an empty member."""
    buffer = bytearray()
    for first in chunks:
        buffer += first
        if buffer:
            break
    else:
        return None
    fields = _header(buffer, chunks)
    left = int(fields["content-length"])
    before = len(buffer)
    while b"\r\n\r\n" not in buffer[:left] and len(buffer) < left:
        buffer += next(chunks)
    before = len(buffer)
    http = _header(buffer, chunks)
    left -= before - len(buffer)
    size, digest = left, hashlib.sha256()
    while True:
        part = buffer[:left]
        digest.update(part)
        left -= len(part)
        del buffer[: len(part)]
        if not left:
            break
        buffer += next(chunks)
    for rest in chunks:
        buffer += rest
    stated, revisit = fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"] == "revisit"
    whole = int(http["content-length"])
    valid = bytes(buffer) == b"\r\n\r\n" and (size == 0 if revisit else (size == whole and digest.hexdigest() == stated))
    return fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-refers-to"), whole, stated, valid


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``, in the columns of ``RECORDS``.

    Archives are read one after another within a task, each from front to back. ``payload_bytes``
    and ``payload_digest`` are those of the full payload, also for a revisit, which does not store
    it. ``valid`` is false where length, digest or framing do not agree. A cut-off archive raises.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.bool_()]
        for batch in batches:
            for archive in batch.column(0):
                rows = [found for chunks in members(archive.as_py()) if (found := read_record(chunks))]
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(unpack, RECORDS)
