"""WARC web archives as a Spark data source, and pages written to and read from them.

Reading plans one task for some files. A record's header is parsed first. Conditions on
record type and header fields are checked there, so the block of an unwanted record is
skipped, and the payload is only taken where the ``payload`` column is asked for. Writing
gives each task a file of records compressed one by one, as archive tools expect. Files move into
the archive folder once all tasks are done, so lost or repeated tasks leave no records behind.

Folders are opened through pyarrow: local or mounted paths, ``hdfs://``, ``s3://``, ``gs://``.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from ..session import checkpoint, ship_code

#: Columns that hold a field of the record header.
HEADER_FIELDS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "date": "WARC-Date",
                 "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To",
                 "payload_digest": "WARC-Payload-Digest", "content_type": "Content-Type"}
SCHEMA = StructType([*(StructField(name, StringType()) for name in HEADER_FIELDS),
                     StructField("payload_bytes", LongType()), StructField("payload", BinaryType())])
TASK_BYTES = 16 << 20  # compressed bytes of archives that one task reads, unless one file is larger
_HELD = 8 << 20  # payload bytes passed on at a time
_UNFINISHED = "_unfinished"
_HTTP = "application/http"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    name: str | None


def _read_header(file: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Fields up to an empty line, by lower-case name, and the bytes they took."""
    fields, name, size = {}, "", 0
    while line := file.readline():
        size += len(line)
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t":  # a field may go on in the next line
            fields[name] = f"{fields.get(name, '')} {text.strip()}"
            continue
        name, _, value = text.partition(":")
        name = name.strip().lower()
        fields[name] = value.strip()
    return fields, size


def read_records(file: io.BufferedIOBase, columns: Sequence[str], wanted: Callable[[dict], bool]) -> Iterator[dict]:
    """Records of an open archive whose header fields are ``wanted``, with the asked columns filled."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        fields, _ = _read_header(file)
        left = int(fields["content-length"])
        row = {column: fields.get(name.lower()) for column, name in HEADER_FIELDS.items()}
        if not wanted(row):
            file.seek(left, io.SEEK_CUR)
            continue
        if "payload" in columns or "payload_bytes" in columns:
            stated = None
            if (row["content_type"] or "").startswith(_HTTP):
                http, size = _read_header(file)
                left -= size
                stated = http.get("content-length")
            is_revisit = row["record_type"] == "revisit"  # leaves out the payload, and only states its length
            row["payload_bytes"] = int(stated) if is_revisit and stated else left
            if "payload" in columns and not is_revisit:
                row["payload"] = file.read(left)
                left -= len(row["payload"])
                if left:
                    raise ValueError(f"record {row['record_id']} is cut off")
        file.seek(left, io.SEEK_CUR)
        yield row


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, task_bytes: int):
        self.path, self.schema, self.task_bytes = path, schema, task_bytes
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over conditions on header fields; Spark checks the others."""
        for test in filters:
            column = test.attribute[0] if hasattr(test, "attribute") else None
            if column in HEADER_FIELDS and isinstance(test, (EqualTo, In, IsNotNull, StringStartsWith)):
                self.tests.append((type(test).__name__, column, getattr(test, "value", None)))
            else:
                yield test

    def wanted(self, row: dict) -> bool:
        for kind, column, value in self.tests:
            own = row[column]
            if own is None or not {"EqualTo": lambda: own == value, "In": lambda: own in value, "IsNotNull": lambda: True,
                                   "StringStartsWith": lambda: own.startswith(value)}[kind]():
                return False
        return True

    def partitions(self) -> list[Files]:
        system, root = fs.FileSystem.from_uri(self.path)
        info = system.get_file_info(root)
        found = [info] if info.is_file else sorted(system.get_file_info(fs.FileSelector(root)), key=lambda f: f.path)
        plan, held = [Files([])], 0
        for file in found:
            if not file.is_file or file.base_name[0] in "._":
                continue
            if held and held + file.size > self.task_bytes:
                plan.append(Files([]))
                held = 0
            plan[-1].paths.append(file.path)
            held += file.size
        return plan

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        schema, columns = to_arrow_schema(self.schema), self.schema.names
        rows, held = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as raw:
                packed = raw.read(2) == b"\x1f\x8b"
                raw.seek(0)
                with gzip.GzipFile(fileobj=raw) if packed else io.BufferedReader(raw) as file:
                    for row in read_records(file, columns, self.wanted):
                        rows.append(row)
                        held += len(row.get("payload") or b"") + 1000
                        if held > _HELD:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _line(name: str, value: str | None) -> str:
    """A header line; line ends within a value would start another field."""
    return "" if value is None else f"{name}: {' '.join(value.splitlines())}\r\n"


def record_bytes(row: dict) -> bytes:
    """One archive record. A revisit keeps the HTTP header, which states the length, without the payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {row['content_type'] or 'text/html'}\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if row["record_type"] == "revisit" else payload)
    fields = {name: row[column] for column, name in HEADER_FIELDS.items()} | {
        "Content-Type": f"{_HTTP}; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(_line(name, value) for name, value in fields.items()) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = fs.FileSystem.from_uri(self.path)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(posixpath.join(root, _UNFINISHED, name), compression=None) as file:
            for batch in iterator:
                for i in range(batch.num_rows):
                    file.write(gzip.compress(record_bytes(batch.slice(i, 1).to_pylist()[0]), 5, mtime=0))
            empty = file.tell() == 0
        return Written(None if empty else name)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message and message.name:
                system.move(posixpath.join(root, _UNFINISHED, message.name), posixpath.join(root, message.name))


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; a schema naming fewer columns reads less."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, int(self.options.get("taskBytes", TASK_BYTES)))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; write to a new one instead")
        fs.FileSystem.from_uri(self.options["path"])[0].create_dir(
            posixpath.join(fs.FileSystem.from_uri(self.options["path"])[1], _UNFINISHED))
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session, with conditions passed on to it."""
    ship_code(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_archives(spark: SparkSession, folder: str, columns: Sequence[str] = tuple(SCHEMA.names)) -> DataFrame:
    """The records of all archives in a folder. Without ``payload`` among the columns, no payload is read."""
    register(spark)
    return spark.read.format("warc").schema(StructType([SCHEMA[name] for name in columns])).load(folder)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, the usual form in archives."""
    digest = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def page_records(pages: DataFrame, min_bytes: int = 0, few: int = 100_000) -> DataFrame:
    """Rows to archive for the pages in ``page_id``, ``url`` and ``html``; other columns aren't read.

    Of the pages with one and the same payload of at least ``min_bytes`` bytes, that with the
    smallest id is a response and the others revisit it. Rows that share that smallest id are
    all responses. A null html is an empty payload. The repeated payloads are joined by
    digest. Up to ``few`` of them are broadcast, so that no html is shuffled.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), payload_digest(payload).alias("digest"))
    firsts = (rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    firsts = checkpoint(firsts)
    if firsts.count() <= few:
        firsts = F.broadcast(firsts)
    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return rows.join(firsts, "digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"), record_name(F.col("page_id")).alias("record_id"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), F.col("url").alias("target_uri"),
        F.when(again, record_name(F.col("first_id"))).alias("refers_to"), F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.lit("text/html; charset=utf-8").alias("content_type"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload")


def record_name(page_id: Column) -> Column:
    """The record id of a page, from which ``page_of`` gives the page id back."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def page_of(record_id: Column) -> Column:
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def write_archives(records: DataFrame, folder: str) -> None:
    """Add one archive per task to a folder. ``records`` has the columns of ``SCHEMA``."""
    register(records.sparkSession)
    records.select(*SCHEMA.names).write.format("warc").mode("append").save(folder)
