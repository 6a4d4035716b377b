"""WARC archives as a Spark data source.

Reading plans one partition per group of files, so a writer that rolls its
files keeps tasks even. In a file, each record's headers are parsed first and
held against the pushed-down predicates; the payload of a record that isn't
wanted is skipped by its length, and never read from an uncompressed file.

Writing stores one record per row. Each task writes its own staged files, and
only those of successful tasks are moved into the archive, so a lost executor
or a second attempt leaves no record twice.

Paths may name any store that pyarrow reaches.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)

from tallyworks.llm.exact import sha256_hex
from tallyworks.llm.handover import Handover, sent_if_small

# Column, and the header that holds it.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "X-Payload-Length",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"
FILE_BYTES = 256 << 20
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 16 << 20
# Payloads under this many bytes are always stored, as a revisit record would save nothing.
REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


@dataclass
class Files(InputPartition):
    paths: list[str]


def plan_files(files: list[tuple[str, int]], limit: int = PARTITION_BYTES) -> list[Files]:
    """Group (path, bytes) into partitions of about ``limit`` bytes; a larger file stands alone."""
    plans, held = [], 0
    for path, size in sorted(files):
        if not plans or held + size > limit:
            plans.append(Files([]))
            held = 0
        plans[-1].paths.append(path)
        held += size
    return plans


def _read_headers(f, path: str) -> dict[str, str] | None:
    """The next record's headers by lower-case name; None at the end."""
    line = f.readline()
    while line in (b"\r\n", b"\n"):
        line = f.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"{path}: a record begins with {line[:40]!r}")
    headers = {}
    while (line := f.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise ValueError(f"{path}: a record's headers are cut off")
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() == "true"
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters):
        """Take predicates on single headers; Spark applies the others."""
        for f in filters:
            kind = {EqualTo: "in", In: "in", IsNotNull: "set", StringStartsWith: "starts"}.get(type(f))
            name = f.attribute[0] if kind and len(f.attribute) == 1 else None
            if name not in HEADERS:
                yield f
            elif kind == "in":
                self.tests.append((name, kind, {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                self.tests.append((name, kind, getattr(f, "value", None)))

    def wanted(self, row: dict[str, str | None]) -> bool:
        for name, kind, value in self.tests:
            own = row[name]
            if own is None or kind == "in" and own not in value or kind == "starts" and not own.startswith(value):
                return False
        return True

    def partitions(self) -> list[Files]:
        store, root = _open_store(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        inner = [(f.path, f.path[len(root) :].split("/")) for f in found if f.is_file]
        visible = {p for p, parts in inner if not any(x.startswith(("_", ".")) for x in parts)}
        files = [(f.path, f.size) for f in found if f.path in visible and re.search(r"\.warc(\.gz)?$", f.path)]
        return plan_files(files) or [Files([])]  # Spark reads one partition at least

    def records(self, path: str) -> Iterator[dict]:
        """The wanted records of one file, as rows."""
        store, _ = _open_store(self.path)
        with store.open_input_file(path) as raw:
            f = io.BufferedReader(raw, 1 << 20)
            if path.endswith(".gz"):
                f = io.BufferedReader(gzip.GzipFile(fileobj=f), 1 << 20)
            while (headers := _read_headers(f, path)) is not None:
                length = int(headers["content-length"])
                row = {c: headers.get(h.lower()) for c, h in HEADERS.items()}
                for c in ("record_id", "refers_to"):
                    row[c] = row[c] and row[c].strip("<>")
                wanted = self.wanted(row)
                if not wanted or not self.payload:
                    f.seek(length, io.SEEK_CUR)
                    row["payload"] = None
                else:
                    block = f.read(length)
                    if len(block) < length:
                        raise ValueError(f"{path}: a record's content is cut off")
                    if headers.get("content-type", "").startswith("application/http"):
                        block = block.partition(b"\r\n\r\n")[2]
                    row["payload"] = None if row["record_type"] == "revisit" else block
                if wanted:
                    yield row

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({**dict.fromkeys(HEADERS, pa.string()), "payload": pa.binary()})
        held, size = [], 0
        for path in partition.paths:
            for row in self.records(path):
                held.append(row)
                size += 500 + len(row["payload"] or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)


@dataclass
class Written(WriterCommitMessage):
    files: list[str] = field(default_factory=list)


def encode_record(row: dict) -> bytes:
    """One record; control characters in header values are percent-encoded."""
    block = HTTP_HEAD + (row["payload"] or b"")
    lines = ["WARC/1.1"]
    for column, header in HEADERS.items():
        if (value := row[column]) is not None:
            value = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)
            lines.append(f"{header}: <{value}>" if column in ("record_id", "refers_to") else f"{header}: {value}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"].rstrip("/")
        self.compress = options.get("compression", "none") == "gzip"
        self.staging = f"_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = _open_store(self.path)
        store.create_dir(f"{root}/{self.staging}", recursive=True)
        out, size, written = None, 0, Written()
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or size > FILE_BYTES:
                    if out is not None:
                        out.close()
                    written.files.append(f"part-{uuid.uuid4().hex}.warc{'.gz' * self.compress}")
                    out, size = store.open_output_stream(f"{root}/{self.staging}/{written.files[-1]}", compression=None), 0
                record = encode_record(row)
                # Each record is a gzip member of its own, as archive tools expect.
                size += out.write(gzip.compress(record, 6) if self.compress else record) or len(record)
        if out is not None:
            out.close()
        return written

    def commit(self, messages: list[Written | None]) -> None:
        store, root = _open_store(self.path)
        for name in (name for m in messages if m for name in m.files):
            store.move(f"{root}/{self.staging}/{name}", f"{root}/{name}")
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        store, root = _open_store(self.path)
        if store.get_file_info(f"{root}/{self.staging}").type == fs.FileType.Directory:
            store.delete_dir(f"{root}/{self.staging}")


class WarcDataSource(DataSource):
    """``warc``: options path, payload (false skips all payloads), compression (gzip or none)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records under ``path``; none if the folder holds no archives. Turns on filter push-down to Python data sources in the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_archives(pages: DataFrame, path: str, compression: str = "none") -> None:
    """Add a record to the archives at ``path`` for every row of ``pages`` (record_id, url, html).

    ``record_id`` is a number; a null html is an empty payload. Of rows with
    equal payloads of 100 bytes or more, that with the smallest record_id is
    stored as a response and the others as revisits that refer to it. Rows that
    repeat that record_id are all stored. Rows without a record_id are stored
    when no row with the same payload has one. Other columns are ignored.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcDataSource)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("record_id", "url", payload.alias("payload")).withColumn("digest", sha256_hex(F.col("payload")))
    first = (
        rows.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("record_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 and first is not null")
        .select(F.col("digest").alias("repeated"), "first")
    )
    first = sent_if_small(Handover(spark).write(first, "repeated-payloads"))
    revisit = F.col("first").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("first"))

    def name(number: Column) -> Column:
        return F.concat(F.lit("urn:record:"), F.coalesce(number.cast("string"), F.lit("")))

    rows.join(first, F.col("digest") == F.col("repeated"), "left").select(
        name(F.col("record_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.octet_length("payload").cast("string").alias("payload_length"),
        F.when(revisit, name(F.col("first"))).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").option("compression", compression).mode("append").save(path)


def record_number(name: Column) -> Column:
    """The number that ``write_archives`` put into a record's name; null without one."""
    return F.regexp_extract(name, r"^urn:record:(-?[0-9]+)$", 1).try_cast("bigint")
