"""Web archives (WARC 1.1): deterministic shards, written and read in parallel.

Pages are dealt into shards by ranges of their id and sorted.  Each shard
rolls over to a new file once its compressed size reaches a limit.  A payload
that several pages share is stored once; the others are revisit records.
Files are written under temporary names, renamed when complete, and listed in
a manifest that Spark commits; readers open only what the manifest lists, so
a lost executor or a second attempt leaves nothing half-written in view.
Every attempt writes the same bytes under the same final name.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import stored

#: Compressed size at which a file is closed and the next one begun.
FILE_BYTES = 64 << 20
#: The number of shards is the root of the payload's size in these units, so that the shards' number and size
#: grow alike: 250 of 4 MB for 1 GB, 80,000 of 1.3 GB for 100 TB.
SHARD_UNIT = 16 << 10
#: Ids looked at to find the ranges of a shard, per shard and at most.
SAMPLE, SAMPLE_MAX = 50, 100_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: str, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record with its headers; ``refers_to`` makes it a revisit, which has HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{page}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else url.replace("\r", "%0D").replace("\n", "%0A")),
        ("WARC-Payload-Digest", "sha1:" + digest(payload)),
        ("WARC-Block-Digest", "sha1:" + digest(block)),
        ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
        ("WARC-Profile", None if refers_to is None else PROFILE),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def records(stream):
    """Header fields and block of every record in an uncompressed stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block


class Shard:
    """Writes the files of one shard, each record as a gzip member of its own."""

    def __init__(self, folder: str, shard: int, file_bytes: int) -> None:
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.files = shard, file_bytes, []
        self.out = None

    def add(self, data: bytes) -> None:
        if self.out is None:
            self.name = f"part-{self.shard:06d}-{len(self.files):05d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.size, self.count = self.store.open_output_stream(self.temporary, compression=None), 0, 0
        member = gzip.compress(data, 6, mtime=0)
        self.out.write(member)
        self.size += len(member)
        self.count += 1
        if self.size >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is None:
            return
        self.out.close()
        self.out = None
        final = f"{self.folder}/{self.name}"
        try:
            self.store.move(self.temporary, final)
        except OSError:
            # Some stores refuse to replace a file: another attempt has put the same bytes there.
            if self.store.get_file_info(final).size != self.size:
                raise
            self.store.delete_file(self.temporary)
        self.files.append((self.name, self.count, self.size))


def write(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
          revisit_bytes: int = 0, file_bytes: int = FILE_BYTES, shard_unit: int = SHARD_UNIT,
          date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write every page to archives in the new folder ``folder`` and return their manifest (``file``, ``records``, ``bytes``).

    Of the pages with equal payloads of at least ``revisit_bytes`` bytes, the
    one with the largest id is a response and the others revisit it.  A null
    html is an empty payload, a null URL leaves its header out.  Rows that
    repeat an id are records of their own; a row with a null id is a response.
    The tables carry no time of the visit, so ``date`` stands in every record.
    An empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.encode(F.coalesce(F.col(html_col), F.lit("")), "utf-8").alias("payload"))
    facts = stored(rows.select("page_id", F.sha1("payload").alias("sha1"), F.length("payload").alias("size")), "payloads")
    total, known = facts.agg(F.sum("size"), F.count("page_id")).first()
    shards = int(((total or 0) / shard_unit) ** 0.5) + 1
    # The ids with the smallest hashes are the same sample in every run.
    sample = (facts.where("page_id is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id")
              .limit(min(SAMPLE * shards, SAMPLE_MAX)).toPandas()["page_id"].sort_values().to_numpy())
    bounds = np.unique(sample[np.arange(1, shards) * len(sample) // shards]) if len(sample) else sample

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.fillna(-2**63).to_numpy("int64"), side="right").astype("int32"))

    shared = stored(facts.where(f"size >= {revisit_bytes}").groupBy("sha1").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null").drop("n"), "shared")
    revisits = facts.join(shared, "sha1").where("page_id < refers_to").select("page_id", "refers_to", F.col("sha1")).distinct()
    # A revisit's mark comes just before its page in the sorted shard, so no second copy of the pages moves.
    marked = rows.select(shard_of("page_id").alias("shard"), "page_id", F.lit(None).cast("long").alias("refers_to"),
                         F.lit(None).cast("string").alias("sha1"), "url", "payload").union(
        revisits.select(shard_of("page_id"), "page_id", "refers_to", "sha1", F.lit(None).cast("string"), F.lit(None).cast("binary")))
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)

    def written(batches):
        shard, marks, last, repeats = None, {}, None, 0
        for batch in batches:
            for at, page, refers_to, sha1, url, payload in zip(*(c.to_pylist() for c in batch.columns)):
                if shard is None or shard.shard != at:
                    if shard is not None:
                        shard.close()
                        yield from manifest(shard)
                    shard, marks, last = Shard(folder, at, file_bytes), {}, None
                if last != (page,):
                    marks, last, repeats = {}, (page,), 0
                if payload is None:
                    marks[sha1] = refers_to
                    continue
                name = f"{page}" if not repeats else f"{page}:{repeats}"
                repeats += 1
                shard.add(record(name, url, payload, marks.get(hashlib.sha1(payload).hexdigest()) if marks else None, date))
        if shard is not None:
            shard.close()
            yield from manifest(shard)

    def manifest(shard):
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("file", "records", "bytes"), f)) for f in shard.files],
            pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    return stored(
        marked.repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", F.col("payload").isNotNull(), "url", F.xxhash64("payload"))
        .mapInArrow(written, "file string, records long, bytes long"), "manifest")


def read(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the archives that a manifest lists: one row per record, with the facts its headers and payload state.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to``, ``url`` and ``payload`` (null for a
    revisit).  A response whose payload does not match its digest is an error.
    """
    def page(field: str | None) -> int | None:
        number = (field or "<urn:page:None>")[len("<urn:page:"):-1].partition(":")[0]
        return None if number == "None" else int(number)

    def rows(batches):
        for batch in batches:
            for name in batch.column("file").to_pylist():
                store, path = fs.FileSystem.from_uri(folder)
                out, held = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw:
                    for fields, block in records(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        response = fields["WARC-Type"] == "response"
                        if response and digest(payload) != stated:
                            raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} does not match its digest")
                        out.append((page(fields["WARC-Record-ID"]), int(http.rpartition(b"Content-Length: ")[2]), stated,
                                    fields["WARC-Type"], page(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI"),
                                    payload if response else None))
                        held += len(block)
                        if held > 8 << 20:
                            yield table(out)
                            out, held = [], 0
                yield table(out)

    fields = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
              ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]

    def table(out):
        columns = zip(*out) if out else [[] for _ in fields]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])

    # One task for each file; the list itself is so short that Spark would put it into one.
    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(
        rows, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary")
