"""Converts legacy ARC archives to WARC and reads WARC back.

Archives are streamed from and to the shared file system, one record in memory at a time; Spark only shuffles
a small index of payload digests to find repeated payloads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcheck.llm import files

#: Fields of a record's header line, by the version in the archive's first record.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"],
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_INDEX = "archive string, number long, key long, record_id string, digest string"
_RECORDS = "record_id string, record_type string, refers_to_id string, url string, date string, key long, payload_bytes long, payload_digest string"


def read_arc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record after the version block.

    Contents are taken by their declared length, whatever bytes they hold. A cut-off last record is an error.
    """
    fields = ARC_FIELDS["1"]
    while line := stream.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        if line.startswith(b"filedesc:"):
            content = stream.read(int(values[-1]))
            fields = ARC_FIELDS[content.split(b" ", 1)[0].decode()]
            continue
        record = dict(zip(fields, values, strict=True))
        content = stream.read(int(record["length"]))
        if len(content) < int(record["length"]):
            raise ValueError(f"record of {record['url']} ends early")
        yield record, content


def split_http(content: bytes) -> tuple[bytes, bytes, dict[str, str]]:
    """HTTP head (with its closing blank line), payload and header fields in lower case."""
    head, gap, payload = content.partition(b"\r\n\r\n")
    if not head.startswith(b"HTTP/"):
        return b"", content, {}
    lines = [x.partition(":") for x in head.decode("latin-1").split("\r\n")[1:]]
    return head + gap, payload, {k.strip().lower(): v.strip() for k, _, v in lines}


def digest_of(data: bytes) -> str:
    """Upper-case base32 of the SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(archive: str, number: int) -> str:
    """The same identifier for the same record of the same archive file, however often it is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive.rpartition('/')[2]}#{number}')}>"


def warc_record(arc: dict[str, str], content: bytes, own_id: str, refers_to: str | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP head and names the record that has the payload."""
    head, payload, _ = split_http(content)
    block = content if refers_to is None else head
    d = arc["date"].ljust(14, "0")
    lines = [
        "WARC/1.0",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {own_id}",
        f"WARC-Date: {d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
        f"WARC-Target-URI: {arc['url']}",
        f"WARC-IP-Address: {arc['ip']}",
        f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
        f"WARC-Block-Digest: sha1:{digest_of(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[2:2] = [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {refers_to}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields in lower case and block of each record."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            head[name.lower()] = value.strip()
        yield head, stream.read(int(head["content-length"]))


def _rows(schema: str, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.int64() if x.endswith(" long") else pa.string() for x in schema.split(", ")]
    block: list[tuple] = []
    for row in rows:
        block.append(row)
        if len(block) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*block, strict=True), kinds, strict=True)], names)
            block = []
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*block, strict=True), kinds, strict=True)], names)


def _open(uri: str) -> BinaryIO:
    system, path = files.open_uri(uri)
    return gzip.open(system.open_input_stream(path, compression=None, buffer_size=1 << 20))


def arc_index(archives: DataFrame, key_header: str) -> DataFrame:
    """A row per record of the archives in column ``archive``: its place, identifier, key and payload digest."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for uri in batch.column(0).to_pylist():
                    with _open(uri) as stream:
                        for number, (_, content) in enumerate(read_arc(stream)):
                            _, payload, fields = split_http(content)
                            key = fields.get(key_header.lower())
                            yield uri, number, None if key is None else int(key), record_id(uri, number), digest_of(payload)

        return _rows(_INDEX, rows())

    return archives.select("archive").mapInArrow(index, _INDEX)


def convert_archives(archives: DataFrame, folder: str, key_header: str = "X-Page-Id") -> DataFrame:
    """Writes one WARC file below ``folder`` for each gzipped ARC file; returns their URIs (``archive``).

    Of records with equal payloads, empty ones included, the one with the smallest key becomes the response and the
    others revisit it. The key is an integer in the HTTP header ``key_header``; records without one come last, and
    the place in the archives decides ties. A repeated task writes a new file, and only the files of tasks that
    ended are returned.
    """
    spark = archives.sparkSession
    arc_index(archives, key_header).write.parquet(f"{folder}/index")  # stored, so that its size decides how it is joined
    index = spark.read.parquet(f"{folder}/index").withColumn("place", F.struct(F.isnull("key"), "key", "archive", "number"))
    firsts = index.groupBy("digest").agg(F.min_by("record_id", "place").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    repeats = index.join(firsts, "digest").filter("record_id != refers_to")
    lists = repeats.groupBy("archive").agg(F.collect_list(F.struct("number", "refers_to")).alias("repeats"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                refers = {x["number"]: x["refers_to"] for x in row["repeats"] or []}
                out = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                system, path = files.open_uri(out)
                system.create_dir(path.rpartition("/")[0])
                with _open(row["archive"]) as stream, system.open_output_stream(path, compression=None) as target:
                    for number, (arc, content) in enumerate(read_arc(stream)):
                        record = warc_record(arc, content, record_id(row["archive"], number), refers.get(number))
                        target.write(gzip.compress(record, 1))
                yield pa.RecordBatch.from_arrays([pa.array([out])], ["archive"])

    written = archives.select("archive").join(lists, "archive", "left").mapInArrow(convert, "archive string")
    written.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_archives(archives: DataFrame, key_header: str = "X-Page-Id") -> DataFrame:
    """A row per WARC record, with the key of the response that a revisit refers to (``refers_to``).

    Archives are read once, into a table of their records' headers. A revisit whose response is in none of them has a
    NULL ``refers_to``, as have responses.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for uri in batch.column(0).to_pylist():
                    with _open(uri) as stream:
                        for head, block in read_warc(stream):
                            _, payload, fields = split_http(block)
                            key, whole = fields.get(key_header.lower()), head["warc-type"] == "response"
                            size = len(payload) if whole else int(fields["content-length"])
                            digest = digest_of(payload) if whole else head["warc-payload-digest"].removeprefix("sha1:")
                            yield head["warc-record-id"], head["warc-type"], head.get("warc-refers-to"), head["warc-target-uri"], head["warc-date"], None if key is None else int(key), size, digest

        return _rows(_RECORDS, rows())

    folder = files.run_folder(archives.sparkSession, "records")
    archives.select("archive").mapInArrow(read, _RECORDS).write.parquet(folder)
    records = archives.sparkSession.read.parquet(folder)
    whole = records.filter("record_type = 'response'").select(F.col("record_id").alias("refers_to_id"), F.col("key").alias("refers_to"))
    repeats = records.filter("record_type = 'revisit'").join(whole, "refers_to_id", "left")
    return records.filter("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long")).unionByName(repeats)
