"""Write pages as WARC archives in shards, and read such archives back.

Pages are sorted by id and cut into ranges of similar size; each range is written by one task,
which starts a new file whenever the compressed size passes a limit. File names and contents depend
on the pages only, so a task that runs again writes the same files. A file is written under a
temporary name and renamed when complete, and readers go by the manifest, which is written last.
Of several pages with one payload, that with the largest id holds it and the others revisit it.
"""

from __future__ import annotations

import gzip
import posixpath
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrecon.llm.frames import new_folder, stored

MANIFEST = "manifest"
_RANGES = 4096
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LEAST_SHARED = 1000


def _record(kind: str, id: str, date: str, block: bytes, **headers: str | None) -> bytes:
    """One record, compressed by itself so that readers can start at any record."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{id}>", "WARC-Date": date}
    lines |= {name.replace("_", "-"): value for name, value in headers.items() if value is not None}
    lines |= {"WARC-Block-Digest": _digest(block), "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def page_record(id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A page as a response, or as a revisit of page ``refers_to``, which leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC_Target_URI": quote(url or f"urn:page:{id}", safe="!#$%&'()*+,/:;=?@[]~"),
        "Content_Type": "application/http; msgtype=response", "WARC_Payload_Digest": _digest(payload),
    }
    if refers_to is None:
        return _record("response", f"urn:page:{id}", date, http + payload, **headers)
    headers |= {"WARC_Profile": _SAME, "WARC_Refers_To": f"<urn:page:{refers_to}>"}
    return _record("revisit", f"urn:page:{id}", date, http, **headers)


class _Files:
    """Writes the files of one range, a new one whenever ``limit`` compressed bytes are passed."""

    def __init__(self, folder: str, shard: int, limit: int, date: str):
        self.system, self.folder = FileSystem.from_uri(folder)
        self.shard, self.limit, self.date = shard, limit, date
        self.number, self.out = 0, None

    def add(self, record: bytes) -> Iterator[tuple[str, int, int]]:
        if self.out is None:
            self.name = f"pages-{self.shard:05d}-{self.number:04d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out = self.system.open_output_stream(self.temporary, compression=None)
            info = _record("warcinfo", f"urn:file:{self.name}", self.date, b"format: WARC File Format 1.1\r\n",
                           Content_Type="application/warc-fields", WARC_Filename=self.name)
            self.out.write(info)
            self.size, self.records = len(info), 0
        self.out.write(record)
        self.size += len(record)
        self.records += 1
        if self.size >= self.limit:
            yield from self.close()

    def close(self) -> Iterator[tuple[str, int, int]]:
        """Give the open file its final name; yields its line of the manifest."""
        if self.out is None:
            return
        self.out.close()
        self.out = None
        final = f"{self.folder}/{self.name}"
        if self.system.get_file_info(final).type == FileType.NotFound:
            self.system.move(self.temporary, final)
        else:  # an earlier attempt of this task got as far and wrote the same bytes
            self.system.delete_file(self.temporary)
        self.number += 1
        yield self.name, self.records, self.size


def _write(folder: str, limit: int, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, lines = None, []
        marked, refers = None, {}
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "id", "url", "payload", "digest", "refers_to"))):
                shard, id, url, payload, digest, refers_to = row
                if marked != id:
                    marked, refers = id, {}
                if payload is None:  # marks sort right before the pages of their id
                    refers[digest] = refers_to
                    continue
                if files is None or files.shard != shard:
                    lines += files.close() if files else []
                    files = _Files(folder, shard, limit, date)
                lines += files.add(page_record(id, url, payload, refers.get(sha1(payload).hexdigest()), date))
        lines += files.close() if files else []
        name, records, size = zip(*lines) if lines else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(name, pa.string()), pa.array(records, pa.int64()), pa.array(size, pa.int64())],
            names=["file", "records", "bytes"],
        )

    return run


def write_archives(
    df: DataFrame, id: str, url: str, html: str, path: str | None = None, file_bytes: int = 16 << 20,
    range_bytes: int = 64 << 20, date: str = "2000-01-01T00:00:00Z",
) -> str:
    """Write a record per row of ``df`` under ``path`` (a new shared folder if none is given); returns it.

    Files end soon after ``file_bytes`` compressed bytes, and a task gets about ``range_bytes`` of
    html. ``path`` must be a folder that Python can write to from every executor. Null html is an
    empty payload; payloads under 1000 bytes are never shared. Ids are whole numbers; rows that
    repeat an id are written each, and a null id is never part of sharing. An empty table gives an
    empty manifest.
    """
    path = path or new_folder(df.sparkSession, "archives")
    system, folder = FileSystem.from_uri(path)
    system.create_dir(folder)
    pages = df.select(
        F.col(id).cast("long").alias("id"), F.col(url).alias("url"),
        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"),
    )
    facts = stored(pages.select("id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes")), "payloads")
    shared = facts.where((F.col("bytes") >= _LEAST_SHARED) & F.col("id").isNotNull())
    holders = shared.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    marks = shared.join(holders, "digest").where("id <> refers_to").select(
        "id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest",
        "refers_to",
    ).distinct()

    low, high = facts.agg(F.min("id"), F.max("id")).first()
    width = ((high or 0) - (low or 0)) // _RANGES + 1
    cell = F.coalesce(F.floor((F.col("id") - (low or 0)) / width), F.lit(0)).cast("int")
    sizes = np.zeros(_RANGES + 1)
    for at, size in facts.groupBy(cell).agg(F.sum("bytes")).collect():
        sizes[at] = size
    shard_of = ((sizes.cumsum() - sizes) // range_bytes).astype(int).tolist()
    shard = F.element_at(F.lit(shard_of), cell + 1).cast("int")
    rows = pages.withColumns({"digest": F.lit(None).cast("string"), "refers_to": F.lit(None).cast("long")})
    rows = rows.unionByName(marks).withColumn("shard", shard)
    rows = rows.repartitionByRange(shard_of[-1] + 1, "shard")
    rows = rows.sortWithinPartitions("shard", "id", F.col("payload").isNotNull(), "url", F.sha1("payload"))
    rows.mapInArrow(_write(path, file_bytes, date), "file string, records long, bytes long").write.parquet(
        posixpath.join(path, MANIFEST)
    )
    return path


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number.lstrip("-").isdigit() else None


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an opened archive; fails where a block is damaged."""
    with gzip.GzipFile(fileobj=stream) as data:
        while data.readline():
            headers = {}
            while line := data.readline().strip():
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = data.read(int(headers["Content-Length"]))
            data.read(4)
            if headers["WARC-Block-Digest"] != _digest(block):
                raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
            yield headers, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages of the archives that the manifest under ``path`` lists.

    Revisits have no ``payload`` but the size and SHA-1 digest of the one they refer to.
    """
    fields = [
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ]

    def page(headers: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        whole = headers["WARC-Type"] == "response"
        size = len(payload) if whole else int(http.rpartition(b": ")[2])
        digest = sha1(payload).hexdigest() if whole else b32decode(headers["WARC-Payload-Digest"][5:]).hex()
        return (
            _page_of(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"],
            _page_of(headers.get("WARC-Refers-To")), size, digest, payload if whole else None,
        )

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), fields)], names=[n for n, _ in fields]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = FileSystem.from_uri(path)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with system.open_input_stream(f"{folder}/{name}", compression=None) as stream:
                    for headers, block in read_records(stream):
                        if headers["WARC-Type"] == "warcinfo":
                            continue
                        rows.append(page(headers, block))
                        size += len(block)
                        if size > 8 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.schema("file string").parquet(posixpath.join(path, MANIFEST))
    return files.repartition(max(1, files.count()), "file").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    )
