"""Web archives: a deterministic sharded WARC writer and its reader.

Records are sorted by page and dealt out by range.  A task compresses each
record on its own and starts a new file when the last is large enough.  Files
appear under their final names only when complete, and only files listed in
the manifest belong to the archive, so a task that is lost or runs twice does
no harm: it writes the same bytes again.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Compressed bytes after which a file is complete; payloads of fewer bytes are never replaced by a reference.
FILE_BYTES, LEAST_REVISIT = 256_000_000, 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes passed to Spark at a time.
BATCH_BYTES = 16_000_000


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    local = re.fullmatch(r"(?:file:/*)?(/?[^:]*)", folder)
    return (fs.LocalFileSystem(), "/" + local[1].lstrip("/")) if local else fs.FileSystem.from_uri(folder)


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit where ``first`` names the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {address}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"]
    if first is not None:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{first}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Files:
    """Writes records to numbered files of one task."""

    def __init__(self, folder: str, task: int, most: int):
        self.system, self.folder = _open(folder)
        self.task, self.most, self.number, self.out = task, most, 0, None

    def add(self, record: bytes) -> dict | None:
        """Append a record; returns the manifest's entry if this completes a file."""
        if self.out is None:
            self.temporary = f"{self.folder}/.{uuid.uuid4().hex}.tmp"
            self.out, self.records, self.bytes, self.digest = self.system.open_output_stream(self.temporary), 0, 0, hashlib.sha256()
        member = gzip.compress(record, 6, mtime=0)
        self.out.write(member)
        self.digest.update(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)
        return self.close() if self.bytes >= self.most else None

    def close(self) -> dict | None:
        if self.out is None:
            return None
        self.out.close()
        name = f"part-{self.task:05d}-{self.number:05d}.warc.gz"
        self.system.move(self.temporary, f"{self.folder}/{name}")
        self.out, self.number = None, self.number + 1
        return {"file": name, "records": self.records, "bytes": self.bytes, "sha256": self.digest.hexdigest()}


def _revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload a smaller page_id has too."""
    small = pages.where((F.col("size") >= LEAST_REVISIT) & F.col("page_id").isNotNull()).select("page_id", "digest")
    firsts = small.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    return small.join(firsts.drop("last"), "digest").where("page_id > refers_to").distinct()


def write_warc(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) to new files in ``folder``.

    The payload is the html in UTF-8, empty where it is null.  Of equal
    payloads of at least ``LEAST_REVISIT`` bytes the smallest page_id gets a
    response record and others a revisit record that refers to it; rows that
    repeat that page_id are responses too, as are rows without page_id.
    Control characters in a url are percent-encoded.  ``folder`` is a path or
    URI that all executors reach.  Returns the manifest (file, records, bytes,
    sha256), which is also kept in the folder.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumns(
        {"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)})
    system, path = _open(folder)
    system.create_dir(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, note = _Files(folder, TaskContext.get().partitionId(), file_bytes), None
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                page_id, url, payload, digest, refers_to = (x.as_py() for x in row)
                if payload is None:
                    note = page_id, digest, refers_to
                    continue
                first = note[2] if note and note[:2] == (page_id, digest) else None
                if done := files.add(_record(page_id, url, payload, first, date)):
                    yield pa.RecordBatch.from_pylist([done])
        if done := files.close():
            yield pa.RecordBatch.from_pylist([done])

    # A revisit is noted in a row without payload, sorted before its page: payloads move only once.
    notes = _revisits(rows).select("page_id", F.lit(None).alias("url"), F.lit(None).alias("payload"), "digest", "refers_to")
    (rows.select("page_id", "url", "payload", "digest", F.lit(None).cast("long").alias("refers_to")).union(notes)
     .repartitionByRange("page_id").sortWithinPartitions("page_id", "digest", F.col("payload").isNotNull(), "url")
     .mapInArrow(run, "file string, records long, bytes long, sha256 string").write.parquet(f"{folder}/manifest"))
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _parse(stream) -> Iterator[dict]:
    """The records of one archive; raises ValueError if a payload or block differs from its digest."""
    def headers() -> dict[str, str]:
        found = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            found[name.lower()] = value.strip()
        return found

    while stream.readline():
        head = headers()
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = head["warc-type"] == "revisit"
        digest = head["warc-payload-digest"].removeprefix("sha256:")
        if (hashlib.sha256(block).hexdigest() != head["warc-block-digest"].removeprefix("sha256:")
                or not revisit and hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"damaged record {head['warc-record-id']}")
        number = lambda name: int(n) if (n := head.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
        size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
        yield {"page_id": number("warc-record-id"), "url": head["warc-target-uri"], "record_type": head["warc-type"],
               "refers_to": number("warc-refers-to"), "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload}


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the files in the manifest of ``folder``, one task for each file.

    Returns page_id, url, record_type, refers_to, payload_bytes and
    payload_digest (of the full payload also for revisits) and, unless
    ``payloads`` is false, payload (null for revisits).  All digests are checked.
    """
    columns = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
               "payload_bytes": pa.int64(), "payload_digest": pa.string()} | ({"payload": pa.binary()} if payloads else {})
    schema = pa.schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        for name in (x for batch in batches for x in batch["file"].to_pylist()):
            rows, size = [], 0
            with system.open_input_file(f"{path}/{name}") as raw, gzip.open(raw) as stream:
                for record in _parse(stream):
                    rows.append({c: record[c] for c in columns})
                    size += len(record["payload"] or b"") if payloads else 100
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
             + ", payload binary" * payloads)
