"""Web archives (WARC files) as a Spark data source.

Reading plans one partition per bundle of files, tests pushed-down filters on the
record headers, and steps over the payloads of records that fail them.  Writing
stores one record per row; a payload already archived is written as a revisit that
only names the record holding it.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage)

from settlekit.llm.files import Upload, open_store
from settlekit.llm.tables import read_table, stored
from settlekit.sources.store import new_work_dir

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_length bigint, payload binary")
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_length": "X-Payload-Length",
}
BUNDLE_BYTES = 128 << 20
MIN_REVISIT_BYTES = 100
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: deflate\r\n\r\n"


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payload=false`` leaves all payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    def __init__(self, uri: str, with_payload: bool):
        self.uri, self.with_payload = uri, with_payload
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes equality and IN filters on header columns; Spark evaluates the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in HEADERS and len(f.attribute) == 1:
                values = {str(v) for v in (f.value if isinstance(f, In) else [f.value]) if v is not None}
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, path = open_store(self.uri)
        bundles, room = [Files([])], BUNDLE_BYTES
        for info in sorted(store.get_file_info(fs.FileSelector(path)), key=lambda i: i.path):
            if info.is_file and info.path.endswith((".warc", ".warc.gz")):
                if info.size > room and bundles[-1].paths:
                    bundles.append(Files([]))
                    room = BUNDLE_BYTES
                bundles[-1].paths.append(info.path)
                room -= info.size
        return bundles

    def read(self, partition: Files) -> Iterator[tuple]:
        store, _ = open_store(self.uri)
        for path in partition.paths:
            if path.endswith(".gz"):
                with store.open_input_stream(path, compression="gzip") as raw:
                    yield from self._records(raw, lambda n, raw=raw: _read_over(raw, n))
            else:
                with store.open_input_file(path) as raw:
                    yield from self._records(raw, lambda n, raw=raw: raw.seek(raw.tell() + n))

    def _records(self, f, step_over: Callable[[int], object]) -> Iterator[tuple]:
        """Parse each header, and read a block only where the record is wanted."""
        held = b""
        while True:
            while b"\r\n\r\n" not in held:
                more = f.read(1 << 16)
                if not more:
                    if held.strip():
                        raise ValueError("archive ends inside a record header")
                    return
                held += more
            head, _, held = held.partition(b"\r\n\r\n")
            named = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
            fields = {name.strip().lower(): value.strip() for name, _, value in named}
            length = int(fields["content-length"])
            chosen = all(fields.get(HEADERS[c].lower()) in values for c, values in self.wanted.items())
            block = None
            if chosen and self.with_payload:
                if len(held) < length:
                    held += f.read(length - len(held))
                block = held[:length]
            if len(held) >= length + 4:
                held = held[length + 4:]
            else:
                step_over(length + 4 - len(held))
                held = b""
            if chosen:
                known = {c: fields.get(h.lower()) for c, h in HEADERS.items()}
                known["payload_length"] = None if known["payload_length"] is None else int(known["payload_length"])
                yield (*known.values(), _body(block) if block else None)


def _read_over(f, n: int) -> None:
    while n > 0 and (piece := f.read(min(n, 1 << 20))):
        n -= len(piece)


def _body(block: bytes) -> bytes:
    """The decoded body of an HTTP message; any other block as it is."""
    if not block.startswith(b"HTTP/"):
        return block
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {name.strip(): value.strip() for name, _, value in (line.partition(b":") for line in head.lower().split(b"\r\n")[1:])}
    if fields.get(b"transfer-encoding") == b"chunked":
        body = b"".join(_chunks(body))
    # 47: zlib or gzip, whichever the body starts with.
    return zlib.decompress(body, 47) if fields.get(b"content-encoding") in (b"deflate", b"gzip", b"x-gzip") else body


def _chunks(body: bytes) -> Iterator[bytes]:
    at = 0
    while (end := body.find(b"\r\n", at)) >= 0 and (size := int(body[at:end].partition(b";")[0], 16)):
        yield body[end + 2:end + 2 + size]
        at = end + 4 + size


class WarcWriter(DataSourceArrowWriter):
    """One file per task.  Files get their names only when all tasks are done."""

    def __init__(self, uri: str):
        self.uri = uri
        self.date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, batches) -> Written:
        name = uuid.uuid4().hex
        out = Upload(f"{self.uri}/{name}.unfinished", "task")
        for batch in batches:
            for row in batch.to_pylist():
                payload = row.pop("payload")
                block = b"" if payload is None else HTTP + zlib.compress(payload, 1)
                # A line break inside a value would end the header.
                lines = [f"{HEADERS[c]}: {re.sub('[\r\n]+', ' ', str(v))}" for c, v in row.items() if v is not None]
                head = "\r\n".join(["WARC/1.1", *lines, f"WARC-Date: {self.date}", f"Content-Length: {len(block)}", "", ""])
                out.write(head.encode() + block + b"\r\n\r\n")
        out.finish()
        return Written(name)

    def commit(self, messages: list) -> None:
        store, path = open_store(self.uri)
        for m in messages:
            if m is not None:
                store.move(f"{path}/{m.path}.unfinished", f"{path}/{m.path}.warc")


def archive_records(pages: DataFrame) -> DataFrame:
    """One archive record per page row (``page_id``, ``url``, ``html``).

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` the smallest
    page_id is the response and the others revisit it.  A NULL html is an empty
    payload; repeated rows of the smallest page_id all stay responses.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "length": F.octet_length("payload").cast("bigint")})
    large = sized.where(F.col("length") >= MIN_REVISIT_BYTES)
    firsts = stored(large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                    .where("n > 1 and first is not null").select(F.col("digest").alias("of"), "first"), "repeated-payloads")
    both = sized.join(firsts.hint("shuffle_hash"), sized["digest"] == firsts["of"], "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return both.select(
        _record_id(F.col("page_id")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(revisit, _record_id(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), F.col("length").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"))


def _record_id(page_id):
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _page_id(record_id: str):
    return F.nullif(F.regexp_extract(record_id, r"<urn:page:(-?\d*)>", 1), F.lit("")).cast("bigint")


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in ``folder``; switches on filter pushdown for Python sources."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(with_payload).lower()).load(folder)


def write_archives(records: DataFrame, folder: str) -> None:
    records.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page and report each record as read back.

    Length and digest of a response are taken from its payload; a revisit states
    those of the payload it refers to.
    """
    archives = new_work_dir(spark, "archives")
    write_archives(archive_records(read_table(spark, folder, "pages")), archives)
    return read_archives(spark, archives).select(
        _page_id("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("bigint"), F.col("payload_length")).alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", _page_id("refers_to").alias("refers_to"), F.col("target_uri").alias("url"))
