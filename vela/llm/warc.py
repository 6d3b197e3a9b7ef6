"""WARC archives as a Spark data source, written and read in parallel.

Writing: every task writes its own gzip archives, one gzip member per record, and the
driver publishes their names in one index file when all tasks are done. A lost or
repeated task leaves an archive that no index names, so readers never see it.

Reading: partitions are planned from the indexed files and their sizes. Predicates on
the header columns reach the reader, which parses a record's header first and steps
over the payload of every record that they exclude.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
ARROW = pa.schema([(c, pa.int64() if t == "long" else pa.binary() if t == "binary" else pa.string()) for c, t in (x.split() for x in SCHEMA.split(", "))])
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_ROWS, BATCH_BYTES, CHUNK = 1000, 16 << 20, 1 << 20


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let predicates reach Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class WarcSource(DataSource):
    """``path``: the archives' folder. Options: ``partitionBytes``, ``payload`` (false: headers only), ``archiveBytes``, ``date``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only ever added: write to a new folder instead of replacing one")
        return WarcWriter(dict(self.options))


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


# ---------------------------------------------------------------------- writing
def record_bytes(row: dict, date: str) -> bytes:
    """One record. A revisit carries the HTTP header of its payload but not the payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    body = http if row["record_type"] == "revisit" else http + payload
    head = [f"{HEADERS[c]}: {_header_value(c, row[c])}" for c in HEADERS if row[c] is not None]
    if row["record_type"] == "revisit":
        head.append(f"WARC-Profile: {REVISIT_PROFILE}")
    head += [f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + body + b"\r\n\r\n"


def _header_value(column: str, value: str) -> str:
    value = value.replace("\r", "%0D").replace("\n", "%0A")
    return f"<{value}>" if column in ("record_id", "refers_to") else f"sha1:{value}" if column == "payload_digest" else value


@dataclass
class Written(WriterCommitMessage):
    files: list[tuple[str, int]]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path, self.date = options["path"], options.get("date", "2000-01-01T00:00:00Z")
        self.archive_bytes = int(options.get("archivebytes", 256 << 20))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = _folder(self.path)
        system.create_dir(folder, recursive=True)
        files, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    name = f"part-{uuid.uuid4().hex}.warc.gz"
                    out, size = system.open_output_stream(f"{folder}/{name}", compression=None), 0
                size += out.write(data := gzip.compress(record_bytes(row, self.date), 1)) or len(data)
                if size >= self.archive_bytes:
                    out.close()
                    files.append((name, size))
                    out = None
        if out is not None:
            out.close()
            files.append((name, size))
        return Written(files)

    def commit(self, messages) -> None:
        system, folder = _folder(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/index-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([f for m in messages if m for f in m.files]).encode())

    def abort(self, messages) -> None:
        """Nothing to undo: readers see indexed archives only."""


# ---------------------------------------------------------------------- reading
@dataclass
class Archives(InputPartition):
    files: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path, self.payload = options["path"], options.get("payload", "true").lower() == "true"
        self.partition_bytes = int(options.get("partitionbytes", 128 << 20))
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        """Equality and IN on header columns are decided while parsing; Spark evaluates the rest."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[Archives]:
        system, folder = _folder(self.path)
        plan, size = [Archives([])], 0
        for info in sorted(system.get_file_info(fs.FileSelector(folder)), key=lambda i: i.path):
            if info.base_name.startswith("index-"):
                with system.open_input_stream(info.path) as f:
                    for name, n in json.loads(f.read()):
                        if size and size + n > self.partition_bytes:
                            plan.append(Archives([]))
                            size = 0
                        plan[-1].files.append(name)
                        size += n
        return plan

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        system, folder = _folder(self.path)
        rows, size = [], 0
        for name in partition.files:
            with system.open_input_stream(f"{folder}/{name}", compression=None) as raw, gzip.open(raw) as f:
                for row in read_records(f, self.wanted, self.payload):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=ARROW)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=ARROW)


def _fields(f) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    found = {}
    while line := f.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _skip(f, n: int) -> None:
    while n > 0 and (got := len(f.read(min(n, CHUNK)))):
        n -= got


def read_records(f, wanted: dict[str, set] | None = None, payload: bool = True) -> Iterator[dict]:
    """Records of one open archive whose header columns have the wanted values.

    A payload that doesn't match its digest raises: the archive is damaged.
    """
    while line := f.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _fields(f)
        row = {c: head.get(h.lower()) for c, h in HEADERS.items()}
        row |= {c: row[c].strip("<>") for c in ("record_id", "refers_to") if row[c]}
        row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
        left = int(head["content-length"])
        if any(row[c] not in values for c, values in (wanted or {}).items()):
            _skip(f, left)
            continue
        start = f.tell()
        f.readline()
        row["payload_bytes"] = int(_fields(f).get("content-length", 0))
        left -= f.tell() - start
        row["payload"] = None
        if payload and row["record_type"] == "response":
            row["payload"] = f.read(left)
            if digest_of(row["payload"]) != row["payload_digest"]:
                raise ValueError(f"record {row['record_id']}: the payload does not match its digest")
        else:
            _skip(f, left)
        yield row


# ---------------------------------------------------------------------- pages as records
def page_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", revisit_bytes: int = 0) -> DataFrame:
    """One record per page in the source's schema; a repeated payload is stored once.

    Of pages with equal payloads of at least ``revisit_bytes``, that with the smallest id
    is the response and the others revisit it. Null html counts as empty. A page without
    an id revisits one that has an id; where none has one, each is a response. Repeated
    rows with the smallest id are responses alike.
    """
    rows = pages.select(
        F.col(page_id).alias("id"), F.col(url).alias("target_uri"), F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload")
    ).withColumns({"sha1": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    firsts = rows.groupBy("sha1").agg(F.min("id").alias("first"))
    repeats = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")) & (F.col("payload_bytes") >= revisit_bytes)

    def name(column: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))

    return rows.join(firsts, "sha1", "left").select(
        name("id").alias("record_id"),
        F.when(repeats, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(repeats, name("first")).alias("refers_to"),
        base32("sha1").alias("payload_digest"),
        "payload_bytes",
        F.when(~repeats, F.col("payload")).alias("payload"),
    )


def base32(hex_column: str) -> Column:
    """Upper-case base32 of a column of hex digits whose bits are a multiple of 40."""
    digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    bits = F.concat(*[F.lpad(F.conv(F.substring(hex_column, 1 + 10 * k, 10), 16, 2), 40, "0") for k in range(4)])
    return F.concat(*[F.substring(F.lit(digits), F.conv(F.substring(bits, 1 + 5 * k, 5), 2, 10).cast("int") + 1, F.lit(1)) for k in range(32)])


def write_archives(records: DataFrame, path: str) -> None:
    register(records.sparkSession)
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    register(spark)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)
