"""WARC archives as a Spark data source that reads large files in parts.

``spark.dataSource.register(WarcFiles)`` makes the format ``warc`` known. A folder holds files of
gzip members with one record each. A reading task gets a range of bytes: it looks for the mark that
gzip members begin with, checks a find by decoding its first bytes, which must begin a record, and
reads every record that starts inside its range, to its end. So one large file feeds many tasks.

A record has the columns of `RECORD`. Payloads are what follows the HTTP header. A ``revisit``
repeats the payload of the record that it refers to and doesn't hold it, but its length and digest.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from vitrina.plans.base import table, work_dir

RECORD = (
    "record_type string, record_id string, target_uri string, captured_at timestamp, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary, file string, file_offset bigint"
)
#: Shorter payloads are stored each time, as a reference to them would be as long.
LEAST_BYTES = 100
#: Bytes of a file that one task reads, and what it reads at once.
SPLIT_BYTES = 64 << 20
BLOCK_BYTES = 1 << 20

#: Begins a gzip member; decoding this many bytes of it shows how its content begins.
MAGIC = b"\x1f\x8b\x08"
HEAD_BYTES = 4096
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", re.sub("^s3[an]:", "s3:", path)))


def member(record: bytes) -> bytes:
    """``record`` as a gzip member in whose bytes no member of an archive inside the payload shows.

    Content that doesn't compress is stored as it is, so an archived archive would
    look like records of this one. Compression therefore starts a new block inside each mark.
    """
    squeeze, out, at = zlib.compressobj(6, zlib.DEFLATED, 31), [], 0
    while (found := record.find(MAGIC, at)) >= 0:
        out += [squeeze.compress(record[at : found + 1]), squeeze.flush(zlib.Z_SYNC_FLUSH)]
        at = found + 1
    return b"".join([*out, squeeze.compress(record[at:]), squeeze.flush()])


def record_bytes(row: dict) -> bytes:
    """A row of `RECORD` (its place in a file apart) in the archive's form; control characters in texts become %XX."""

    def clean(text: str) -> str:
        return re.sub(r"[\x00-\x1f\x7f]", lambda x: f"%{ord(x[0]):02X}", text)

    payload, revisit = row["payload"] or b"", row["record_type"] == "revisit"
    length = row["payload_bytes"] if revisit and row["payload_bytes"] is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if revisit else http + payload
    taken = row["captured_at"] or dt.datetime(1970, 1, 1)
    fields = {
        "WARC-Type": row["record_type"] or "response",
        "WARC-Record-ID": f"<{clean(row['record_id'] or uuid.uuid4().urn)}>",
        "WARC-Date": taken.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "WARC-Target-URI": None if row["target_uri"] is None else clean(row["target_uri"]),
        "WARC-Payload-Digest": row["payload_digest"] and f"sha256:{row['payload_digest']}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": row["refers_to"] and f"<{clean(row['refers_to'])}>",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def named_fields(head: bytes) -> dict[str, str]:
    """The fields of a WARC or HTTP header, by lower-case name; the first of a name counts."""
    out: dict[str, str] = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            out.setdefault(name.strip().lower(), value.strip())
    return out


def parsed(content: bytes) -> dict:
    """A record's row. A record without an HTTP header has its whole block as payload."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = named_fields(head)
    block = rest[: int(fields.get("content-length", len(rest)))]
    length = None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
        length = named_fields(http).get("content-length")
    kind = fields.get("warc-type")
    taken = fields.get("warc-date")
    digest = fields.get("warc-payload-digest")
    return {
        "record_type": kind,
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "target_uri": fields.get("warc-target-uri"),
        "captured_at": taken and dt.datetime.fromisoformat(taken),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": digest and digest.removeprefix("sha256:"),
        "payload_bytes": int(length) if kind == "revisit" and length else len(block),
        "payload": None if kind == "revisit" else block,
    }


class Blocks:
    """A file read in blocks, of which the latest stays at hand."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.at, self.held = file, file.size(), 0, b""

    def read(self, at: int, most: int) -> bytes:
        """Bytes from ``at`` on: at least one before the file's end, ``most`` at most."""
        if not self.at <= at < self.at + len(self.held):
            self.at, self.held = at, self.file.read_at(min(BLOCK_BYTES, max(0, self.size - at)), at)
        return self.held[at - self.at : at - self.at + most]

    def begins_record(self, at: int) -> bool:
        """Whether a gzip member with a WARC record begins at ``at``."""
        head = self.read(at, HEAD_BYTES)
        head += self.read(at + len(head), HEAD_BYTES - len(head)) if len(head) < HEAD_BYTES else b""
        try:
            return head.startswith(MAGIC) and zlib.decompressobj(31).decompress(head, 5) == b"WARC/"
        except zlib.error:
            return False

    def next_record(self, at: int, end: int) -> int | None:
        """Where the first record that begins in [at, end) does."""
        while at < min(end, self.size):
            if self.begins_record(at):  # as after a record
                return at
            piece = self.read(at, BLOCK_BYTES)
            found = piece.find(MAGIC[:1])
            while 0 <= found < end - at:
                if self.begins_record(at + found):
                    return at + found
                found = piece.find(MAGIC[:1], found + 1)
            at += len(piece)
        return None

    def content(self, at: int) -> tuple[bytes | None, int]:
        """The content of the member at ``at`` and where it ends; None if it is damaged or cut off."""
        inflate, parts = zlib.decompressobj(31), []
        try:
            while not inflate.eof:
                piece = self.read(at, 1 << 16)
                if not piece:
                    return None, at
                parts.append(inflate.decompress(piece))
                at += len(piece) - len(inflate.unused_data)
        except zlib.error:
            return None, at
        return b"".join(parts), at


def records(file: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """The rows of all records that begin in [start, end). A damaged one has the type ``damaged`` and nothing else."""
    blocks, at = Blocks(file), start
    while (at := blocks.next_record(at, end)) is not None:
        content, after = blocks.content(at)
        try:
            row = parsed(content) if content is not None else None
        except ValueError:
            row = None
        yield {"record_type": "damaged"} | (row or {}) | {"file_offset": at}
        at = after if content is not None else at + 1


@dataclass
class ByteRange(InputPartition):
    path: str
    start: int
    end: int


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str | None


class WarcReader(DataSourceReader):
    def __init__(self, path: str, split_bytes: int):
        self.path, self.split_bytes = path, split_bytes

    def partitions(self) -> list[ByteRange]:
        store, path = file_system(self.path)
        found = [store.get_file_info(path)]
        if found[0].type == fs.FileType.Directory:
            found = store.get_file_info(fs.FileSelector(path))
        files = sorted((x.path, x.size) for x in found if x.type == fs.FileType.File and not x.base_name.startswith(("_", ".")))
        # Spark takes no empty list; a range without bytes has no records.
        return [ByteRange(x, at, at + self.split_bytes) for x, size in files for at in range(0, size, self.split_bytes)] or [ByteRange("", 0, 0)]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        if not partition.end:
            return
        rows, size = [], 0
        with file_system(self.path)[0].open_input_file(partition.path) as file:
            for row in records(file, partition.start, partition.end):
                rows.append(row | {"file": partition.path})
                size += len(row.get("payload") or b"")
                if size > BLOCK_BYTES or len(rows) == 4096:
                    yield pa.RecordBatch.from_pylist(rows, ARROW_RECORD)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW_RECORD)


ARROW_RECORD = pa.schema(
    {
        **dict.fromkeys(["record_type", "record_id", "target_uri"], pa.string()),
        "captured_at": pa.timestamp("us", "UTC"),
        **dict.fromkeys(["refers_to", "payload_digest"], pa.string()),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "file": pa.string(),
        "file_offset": pa.int64(),
    }
)


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one file under a name of its own; only those of successful tasks are moved into the folder."""

    def __init__(self, path: str):
        self.path, self.run = path, uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, path = file_system(self.path)
        name, out = uuid.uuid4().hex, None
        for batch in iterator:
            for row in (x for i in range(0, batch.num_rows, 64) for x in batch.slice(i, 64).to_pylist()):
                if out is None:
                    store.create_dir(f"{path}/_{self.run}", recursive=True)
                    out = store.open_output_stream(f"{path}/_{self.run}/{name}", compression=None)
                out.write(member(record_bytes(row)))
        if out is None:
            return WrittenFile(None)
        out.close()
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, path = file_system(self.path)
        store.create_dir(path, recursive=True)
        written = [x.name for x in messages if x is not None and x.name]
        for i, name in enumerate(written):
            store.move(f"{path}/_{self.run}/{name}", f"{path}/{self.run}-{i:05d}.warc.gz")
        self.abort(messages)

    def abort(self, messages: list[WrittenFile | None]) -> None:
        """Removes what this write's unsuccessful tasks left."""
        store, path = file_system(self.path)
        if store.get_file_info(f"{path}/_{self.run}").type == fs.FileType.Directory:
            store.delete_dir(f"{path}/_{self.run}")


class WarcFiles(DataSource):
    """The format ``warc``: a file or folder to read (option ``split_bytes``), a folder to append to."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], int(self.options.get("split_bytes", SPLIT_BYTES)))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: write with mode append, to a new folder to start anew")
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records (`RECORD`) of a WARC file or of all in a folder."""
    spark.dataSource.register(WarcFiles)
    return spark.read.format("warc").option("split_bytes", split_bytes).load(path)


def page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), page_id.cast("string"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = LEAST_BYTES) -> None:
    """Adds a record per row of ``pages`` (page_id, url, html) to the folder ``path``.

    Of equal payloads of at least ``least_bytes`` bytes only that of the smallest page_id is stored;
    the others' records refer to it. A null html is an empty payload; rows with the same page_id
    are records of their own. Any other columns don't count.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", payload.alias("payload")).withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("bigint")})
    # Payloads stay where they are unless the copies are too many to send: both tables hold ids and digests only.
    long = sized.where(F.col("payload_bytes") >= least_bytes).select("page_id", "payload_digest")
    first = long.groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    copies = work_dir(pages.sparkSession, "archive_copies")
    long.join(first, "payload_digest").where("page_id > first_id").select("page_id", "first_id").distinct().write.parquet(copies)
    repeats = pages.sparkSession.read.parquet(copies)
    again = F.col("first_id").isNotNull()
    rows = sized.join(repeats, "page_id", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        page_urn(F.col("page_id")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.lit(None).cast("timestamp").alias("captured_at"),
        page_urn(F.col("first_id")).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~again, F.col("payload")).alias("payload"),
    )
    pages.sparkSession.dataSource.register(WarcFiles)
    rows.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages and reads the archives back: each page's payload length and digest, and the page it repeats.

    What a stored payload's length and digest are is computed from what was read.
    """
    path = work_dir(spark, "archives")
    write_archives(table(spark, tables_dir, "pages").select("page_id", "url", "html"), path)
    stored = F.col("payload").isNotNull()

    def page_id(urn: str) -> Column:
        return F.substring_index(urn, ":", -1).cast("bigint")

    return read_archives(spark, path).select(
        page_id("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("bigint")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page_id("refers_to").alias("refers_to"),
        F.col("target_uri").alias("url"),
    )
