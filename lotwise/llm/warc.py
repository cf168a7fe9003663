"""Deterministic sharded WARC archives.

Records are dealt to shards by ranges of their id and sorted within them, so equal
input gives equal files.  Each record is a gzip member of its own, with headers and
digests made anew.  A shard's file rolls over when its compressed size is reached.
Files are written under temporary names and renamed when whole; a task that runs again
writes the same bytes to the same names.  A manifest of all files is written last: an
archive without one is not complete.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payload bytes of one shard, compressed bytes of one file, and ids drawn to find the ranges.
SHARD_BYTES = 16_000_000
FILE_BYTES = 64_000_000
RANGE_SAMPLE = 20_000
DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    uri = folder if ":" in folder.split("/")[0] else "file://" + os.path.abspath(folder)
    return pafs.FileSystem.from_uri(uri)


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP headers, with the payload's full length."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "") or f"urn:page:{page_id}"
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id),
               "WARC-Date": date, "WARC-Target-URI": target, "X-Page-ID": str(page_id),
               "WARC-Payload-Digest": digest(payload), "WARC-Block-Digest": digest(block)}
    if refers_to is not None:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(refers_to), "X-Refers-To-Page": str(refers_to)}
    headers |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _write(folder: str, file_bytes: int, date: str):
    schema = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])

    def run(key: tuple, pages: pa.Table, revisits: pa.Table) -> pa.Table:
        if not len(pages):
            return schema.empty_table()
        system, root = _open(folder)
        owner = dict(zip(revisits.column("page").to_pylist(), revisits.column("owner").to_pylist()))
        ids = pages.column("page_id").to_numpy()
        urls, texts = (pages.column(c).combine_chunks() for c in ("url", "html"))
        done, out, count = [], None, 0

        def close() -> None:
            name = f"{root}/shard-{key[0].as_py():06d}-{len(done):04d}.warc.gz"
            out.close()
            system.move(temporary, name)
            done.append((name.rsplit("/", 1)[1], count, size, sha.hexdigest()))

        for i in np.argsort(ids, kind="stable").tolist():
            if out is None:
                temporary, size, count, sha = f"{root}/.{uuid.uuid4().hex}.tmp", 0, 0, hashlib.sha256()
                out = system.open_output_stream(temporary, compression=None)
            page = int(ids[i])
            payload = (texts[i].as_py() or "").encode("utf-8", "surrogatepass")
            member = gzip.compress(record(page, urls[i].as_py(), payload, owner.get(page), date), 6, mtime=0)
            out.write(member)
            sha.update(member)
            size, count = size + len(member), count + 1
            if size >= file_bytes:
                close()
                out = None
        if out is not None:
            close()
        return pa.Table.from_arrays([pa.array([r[i] for r in done], schema.field(i).type) for i in range(4)],
                                    schema=schema)
    return run


def _ranges(pages: DataFrame, size: int) -> list[int]:
    """Ids at which shards begin.  They depend on the ids alone, so reruns agree."""
    rows, total = pages.agg(F.count("*"), F.sum(F.length("html"))).first()
    shards = max(1, -(-(total or 0) // size))
    draw = max(1, rows // RANGE_SAMPLE)
    ids = sorted(r[0] for r in pages.where(F.pmod(F.xxhash64("page_id"), F.lit(draw)) == 0).select("page_id").collect())
    return sorted({ids[len(ids) * i // shards] for i in range(1, shards)}) if ids else []


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", revisit_bytes: int = 0, shard_bytes: int = SHARD_BYTES,
                  file_bytes: int = FILE_BYTES, date: str = DATE) -> DataFrame:
    """Write one record per row of ``pages`` into ``folder`` (shared, new) and return the manifest.

    The payload is the html in UTF-8; a null html is empty.  Of equal payloads of at least
    ``revisit_bytes`` bytes, the one with the largest id is a response and the others revisit
    it.  Ids must be unique; rows without one are not written.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(html_col, F.lit("")).alias("html")).where("page_id is not null")
    starts = _ranges(pages, shard_bytes)
    system, root = _open(folder)
    system.create_dir(root, recursive=True)

    def shard_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield pa.array(np.searchsorted(starts, ids.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    shard = F.arrow_udf(shard_of, "int")
    digests = pages.select("page_id", F.octet_length("html").alias("size"),
                           F.unhex(F.sha1("html")).alias("digest")).where(F.col("size") >= revisit_bytes)
    owners = (digests.groupBy("digest").agg(F.max("page_id").alias("owner"), F.count("*").alias("held"))
              .where("held > 1").select("digest", "owner"))
    revisits = digests.join(owners, "digest").where("page_id <> owner").select(
        F.col("page_id").alias("page"), "owner")
    files = (pages.withColumn("shard", shard("page_id")).groupBy("shard")
             .cogroup(revisits.withColumn("shard", shard("page")).groupBy("shard"))
             .applyInArrow(_write(folder, file_bytes, date), "file string, records long, bytes long, sha256 string"))
    files.write.json(f"{folder.rstrip('/')}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("file string, records long, bytes long, sha256 string").json(
        f"{folder.rstrip('/')}/manifest")


def _headers(lines: list[bytes]) -> dict[str, str]:
    return {k.decode().lower(): v.strip().decode("utf-8", "replace")
            for k, _, v in (line.partition(b":") for line in lines)}


def _parse(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with system.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as data:
                    out: list[dict] = []
                    while version := data.readline():
                        if not version.startswith(b"WARC/"):
                            raise ValueError(f"{name}: no record where one should begin")
                        head = _headers(list(iter(data.readline, b"\r\n")))
                        block = data.read(int(head["content-length"]))
                        data.read(4)
                        if "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode() != head["warc-block-digest"]:
                            raise ValueError(f"{name}: damaged record {head['warc-record-id']}")
                        http, _, payload = block.partition(b"\r\n\r\n")
                        revisit = head["warc-type"] == "revisit"
                        out.append({
                            "page_id": int(head["x-page-id"]), "url": head["warc-target-uri"],
                            "record_type": head["warc-type"],
                            "payload_bytes": int(_headers(http.split(b"\r\n")[1:])["content-length"]),
                            "payload_digest": head["warc-payload-digest"].removeprefix("sha1:"),
                            "refers_to": int(head["x-refers-to-page"]) if revisit else None,
                            "payload": None if revisit else payload})
                        if len(out) == 500:
                            yield pa.RecordBatch.from_pylist(out, schema=_RECORDS)
                            out = []
                    yield pa.RecordBatch.from_pylist(out, schema=_RECORDS)
    return run


_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: (page_id, url, record_type, payload_bytes, payload_digest,
    refers_to, payload).  A revisit's payload is null; its size and digest are the full payload's.
    """
    files = read_manifest(spark, folder).select("file")
    tasks = max(1, min(files.count(), 10_000))
    return files.repartition(tasks).mapInArrow(
        _parse(folder), "page_id long, url string, record_type string, payload_bytes long, "
                        "payload_digest string, refers_to long, payload binary")
