"""WARC web archives as a Spark data source, for reading and writing.

    spark.dataSource.register(WarcSource)
    df.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Every record is a gzip member of its own whose header tells its length.  A
reader first decodes a record's headers, tests them against the filters that
Spark pushes down, and skips the bytes of payloads that nobody wants.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F

from sensorflow.llm.staging import staged
from sensorflow.session import run_dir

SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
          "payload_bytes bigint, refers_to string, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A writer begins a new file, and a reader plans a new partition, after so many bytes.
FILE_BYTES = 256 << 20
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
HEAD = 4096


def member(head: bytes, body: bytes) -> bytes:
    """A gzip member whose extra field holds the lengths of its two deflated parts, head and body."""
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    first = packer.compress(head) + packer.flush(zlib.Z_FULL_FLUSH)
    second = packer.compress(body) + packer.flush()
    extra = b"sl" + struct.pack("<HII", 8, len(first), len(second))
    crc = zlib.crc32(body, zlib.crc32(head))
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra
            + first + second + struct.pack("<II", crc, len(head) + len(body) & 0xFFFFFFFF))


def record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves out the payload."""
    payload = row.get("payload") or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if row["record_type"] == "revisit" else http + payload
    fields = {"WARC-Type": row["record_type"] or "response", "WARC-Record-ID": row.get("record_id"),
              "WARC-Target-URI": row.get("target_uri"), "WARC-Date": row.get("date") or date,
              "WARC-Payload-Digest": "sha1:" + hashlib.sha1(payload).hexdigest(),
              "WARC-Refers-To": row.get("refers_to"),
              "WARC-Profile": IDENTICAL if row["record_type"] == "revisit" else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    lines = [f"{k}: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', v) if k == 'WARC-Target-URI' else v}"
             for k, v in fields.items() if v is not None]
    return member(("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode(), body + b"\r\n\r\n")


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and folder of a path as Spark spells it: S3 folders are called s3a there."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


class Inflated:
    """One gzip member, inflated as far as it is asked for."""

    def __init__(self, file, at: int) -> None:
        self.file, self.end, self.held = file, at, b""
        self.unpacker = zlib.decompressobj(31)
        file.seek(at)

    def more(self) -> bool:
        """Inflate another stretch; false at the end of the member, or of a file that was cut off."""
        if self.unpacker.eof:
            return False
        data = self.unpacker.unconsumed_tail
        if not data:
            data = self.file.read(1 << 16)
            self.end += len(data)
        if not data:
            return False
        self.held += self.unpacker.decompress(data, 1 << 20)
        return True

    def head(self) -> bytes:
        """Everything before the next empty line; blank lines in front are passed over."""
        self.held = self.held.lstrip(b"\r\n")
        while b"\r\n\r\n" not in self.held and self.more():
            self.held = self.held.lstrip(b"\r\n")
        head, _, self.held = self.held.partition(b"\r\n\r\n")
        return head

    def take(self, n: int, keep: bool = True) -> bytes:
        """The next ``n`` bytes; without ``keep`` they are passed over."""
        parts = []
        while n > 0 and (self.held or self.more()):
            part, self.held = self.held[:n], self.held[n:]
            n -= len(part)
            if keep:
                parts.append(part)
        return b"".join(parts)


class Members:
    """The records of one archive: headers first, the rest on request."""

    def __init__(self, file) -> None:
        self.file = file

    def __iter__(self) -> Iterator[tuple[dict[str, str], object]]:
        """(headers, read the block up to a number of bytes)."""
        at, size = 0, self.file.size()
        while at < size:
            self.file.seek(at)
            start = self.file.read(24)
            if start[:4] == b"\x1f\x8b\x08\x04" and start[12:14] == b"sl":
                first, second = struct.unpack("<II", start[16:24])
                head = zlib.decompressobj(-15).decompress(self.file.read(first))
                at += 24 + first
                yield _fields(head), lambda most=None, at=at, n=second: self._part(at, n, most)
                at += second + 8
            elif start[:2] == b"\x1f\x8b":  # any other writer's member, of one or more records
                packed = Inflated(self.file, at)
                while head := packed.head():
                    fields, taken = _fields(head), []

                    def block(most=None, packed=packed, n=int(fields.get("content-length", 0)), taken=taken):
                        taken.append(packed.take(n if most is None else min(n, most)))
                        return taken[-1]

                    yield fields, block
                    packed.take(int(fields.get("content-length", 0)) - sum(map(len, taken)), keep=False)
                while packed.more():
                    packed.held = b""
                at = packed.end - len(packed.unpacker.unused_data)
            else:  # not compressed
                self.file.seek(at)
                data = b""
                while b"\r\n\r\n" not in data and (more := self.file.read(HEAD)):
                    data += more
                head = data.partition(b"\r\n\r\n")[0]
                fields, begin = _fields(head), at + len(head) + 4
                n = int(fields.get("content-length", 0))
                yield fields, lambda most=None, at=begin, n=n: self._plain(at, n if most is None else min(n, most))
                at = begin + n + 4

    def _part(self, at: int, n: int, most: int | None) -> bytes:
        self.file.seek(at)
        if most is None:
            return zlib.decompressobj(-15).decompress(self.file.read(n))
        return zlib.decompressobj(-15).decompress(self.file.read(min(n, most + 64)), most)

    def _plain(self, at: int, n: int) -> bytes:
        self.file.seek(at)
        return self.file.read(n)


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; lines that begin with a blank go on from the one before."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines()
    return {k.strip().lower(): v.strip() for k, sep, v in (x.partition(":") for x in lines) if sep}


@dataclass
class Files(ds.InputPartition):
    """Archives that one task reads."""

    paths: list[str]


@dataclass
class Written(ds.WriterCommitMessage):
    """Archives that one task wrote under hidden names."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    """Plans archives into tasks and tests headers before payloads are decoded."""

    def __init__(self, options: dict) -> None:
        self.path = options["path"]
        self.payloads = options.get("payload", "true").lower() == "true"
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters):
        kinds = {ds.EqualTo: "equal", ds.In: "in", ds.StringStartsWith: "prefix", ds.IsNotNull: "present"}
        for f in filters:
            if type(f) in kinds and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.tests.append((f.attribute[0], kinds[type(f)], getattr(f, "value", None)))
            else:
                yield f

    def partitions(self):
        store, folder = _store(self.path)
        found = [folder] if store.get_file_info(folder).is_file else store.get_file_info(fs.FileSelector(folder))
        groups, held = [[]], 0
        for info in [store.get_file_info(x) if isinstance(x, str) else x for x in found]:
            if info.is_file and re.search(r"^[^._].*\.warc(\.gz)?$", info.base_name):
                if held and held + info.size > PARTITION_BYTES:
                    groups.append([])
                    held = 0
                groups[-1].append(info.path)
                held += info.size
        return [Files(g) for g in groups]

    def _wanted(self, row: dict) -> bool:
        for name, kind, value in self.tests:
            has = row[name]
            if has is None or kind == "equal" and has != value or kind == "in" and has not in value \
                    or kind == "prefix" and not has.startswith(value):
                return False
        return True

    def read(self, partition):
        store = _store(self.path)[0]
        schema = pa.schema([(n, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[t])
                            for n, t in (x.split() for x in SCHEMA.split(", "))])
        rows, held = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for fields, block in Members(file):
                    row = {k: fields.get(h.lower()) for k, h in HEADERS.items()}
                    row["payload_digest"] = (row["payload_digest"] or "").rpartition(":")[2] or None
                    if not self._wanted(row):
                        continue
                    row |= self._content(fields, block, row["record_type"])
                    rows.append(row)
                    held += 500 + len(row["payload"] or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _content(self, fields: dict, block, kind: str | None) -> dict:
        """payload and payload_bytes; for HTTP records the payload follows the HTTP headers."""
        n = int(fields.get("content-length", 0))
        whole = self.payloads and kind != "revisit"
        if "application/http" not in fields.get("content-type", ""):
            return {"payload": block()[:n] if whole else None, "payload_bytes": n}
        data = block()[:n] if whole else block(min(n, HEAD))
        head, _, payload = data.partition(b"\r\n\r\n")
        said = _fields(head).get("content-length")
        return {"payload": payload if whole else None,
                "payload_bytes": len(payload) if whole else int(said) if said else n - len(head) - 4}


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes archives under hidden names and shows them when all tasks are through."""

    def __init__(self, options: dict) -> None:
        self.path = options["path"]

    def write(self, iterator):
        store, folder = _store(self.path)
        store.create_dir(folder, recursive=True)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        paths, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    paths.append(f"{folder}/.{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(paths[-1], compression=None), 0
                data = record(row, date)
                out.write(data)
                size += len(data)
                if size > FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(paths)

    def commit(self, messages):
        store = _store(self.path)[0]
        for m in messages:
            for path in m.paths if m else ():
                folder, _, name = path.rpartition("/")
                store.move(path, f"{folder}/{name.lstrip('.')}")

    def abort(self, messages):
        store = _store(self.path)[0]
        for m in messages:
            for path in m.paths if m else ():
                store.delete_file(path)


class WarcSource(ds.DataSource):
    """Format name ``warc``.  Option ``payload`` = false leaves all payloads out."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("archives are only added to: use mode('append')")
        return WarcWriter(dict(self.options))


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of the archives in a folder, or of one file."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload)).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Add ``records`` (record_id, record_type, target_uri, refers_to, payload) to a folder of archives."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def archive_pages(pages: DataFrame, least_bytes: int = 1000) -> str:
    """Write each page as a record, in a new folder, and return the folder.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest page_id is stored; the others are revisits that refer to it.

    - A null page is an empty payload; a null URL leaves the header out.
    - Rows that repeat page_id and html are all stored in full.
    - Without pages the folder holds no archive.
    """
    folder = run_dir(pages.sparkSession, "warc")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    # written first, so that Spark can split the join where one payload is very frequent
    stored = staged(records.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                    .agg(F.max("page_id").alias("stored"), F.min("page_id").alias("least")).where("stored != least").drop("least"),
                    "stored-pages")
    revisit = F.col("page_id") < F.col("stored")

    def urn(page_id):
        return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))

    write_warc(records.join(stored, "digest", "left").select(
        urn(F.col("page_id")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(revisit, urn(F.col("stored"))).alias("refers_to"), "payload"), folder)
    return folder


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of archives made by archive_pages.

    A stored payload is read in full and its digest made anew.
    """
    def page(urn):
        return F.regexp_extract(urn, r"(-?\d+)>$", 1).try_cast("bigint")

    return read_warc(spark, folder).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type",
        page(F.col("refers_to")).alias("refers_to"))
