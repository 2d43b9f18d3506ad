"""Sharded WARC archives of web pages: written so that every run gives the same files.

Writing sorts the records by id into shards of about equal size.  The borders
come from the ids with the smallest hashes, so they depend on the table alone and
not on how Spark happens to read it.  One task writes one shard, starts a new
file when the compressed size reaches the limit, and computes all headers and
digests anew from what it writes.  Each record is a gzip member of its own.

Files get temporary names first.  The list of files that finished tasks report
is landed as the manifest, and only then are these files moved to their final
names; what a lost or repeated task left behind is in no manifest.

Of records with equal payloads of at least ``REVISIT_BYTES`` bytes the one with
the largest id is written in full and the others refer to it.  A null payload is
empty.  Repeated rows are written each; a row whose id is null is written in
full and read back with a null id; an empty table gives no files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.frames import landed
from marketlake.sinks.paths import open_folder

REVISIT_BYTES = 1000
# Payload bytes of a shard, and compressed bytes at which a file ends.
SHARD_BYTES = 128 << 20
FILE_BYTES = 64 << 20
# Sampled ids for each shard border.
SAMPLE_PER_SHARD = 64
# Repeated payloads whose records are found by a broadcast; more are joined by a shuffle.
BROADCAST_PAYLOADS = 500_000
# Payload bytes that a reading task hands on at a time.
BATCH_BYTES = 16 << 20

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "shard int, name string, temporary string, records long, compressed_bytes long"
RECORD = (
    "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(
    key: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str
) -> bytes:
    """One WARC record; without a payload it is a revisit of record ``refers_to``."""
    name = "" if key is None else str(key)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:uuid:{uuid5(NAMESPACE_URL, f'page:{name}')}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or f"urn:page:{name}", safe="!#$%&'()*+,/:;=?@[]~")),
        ("WARC-Source-ID", name),
        ("WARC-Payload-Digest", digest),
        ("WARC-Block-Digest", _sha1(block)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        headers += [
            ("WARC-Profile", PROFILE),
            ("WARC-Refers-To", f"<urn:uuid:{uuid5(NAMESPACE_URL, f'page:{refers_to}')}>"),
            ("WARC-Refers-To-Source-ID", str(refers_to)),
        ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _compressed(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # gzip without a time stamp
    return packer.compress(record) + packer.flush()


class _ShardFiles:
    """Writes one shard's records to files that roll at a compressed size."""

    def __init__(self, root: str, shard: int, limit: int):
        self.filesystem, self.base = open_folder(root)
        self.shard, self.limit, self.written, self.out = shard, limit, [], None

    def add(self, record: bytes) -> None:
        if self.out is None:
            name = f"shard-{self.shard:06d}-{len(self.written):04d}.warc.gz"
            self.written.append([self.shard, name, f"{name}.{uuid4().hex}", 0, 0])
            self.out = self.filesystem.open_output_stream(f"{self.base}/temporary/{self.written[-1][2]}")
        packed = _compressed(record)
        self.out.write(packed)
        self.written[-1][3] += 1
        self.written[-1][4] += len(packed)
        if self.written[-1][4] >= self.limit:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.out = None


def _revisits(records: DataFrame) -> DataFrame:
    """Records with ``refers_to``, and without the payload where that is set."""
    long = F.col("size") >= REVISIT_BYTES
    shared = landed(
        records.where(long & F.col("id").isNotNull()).groupBy("sha1")
        .agg(F.max("id").alias("last_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "shared-payloads",
    )
    if shared.count() <= BROADCAST_PAYLOADS:
        shared = F.broadcast(shared)
    refers = F.when(long & (F.col("id") < F.col("last_id")), F.col("last_id"))
    return (
        records.join(shared, "sha1", "left").withColumn("refers_to", refers)
        .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    )


def write_archives(
    pages: DataFrame, root: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES, date: str = "2000-01-01T00:00:00Z",
) -> DataFrame:
    """Write all pages as ``.warc.gz`` files into the new folder ``root`` and return the manifest.

    The table has no fetch time, so the caller names the date of the records.
    """
    records = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
        F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("size", F.octet_length("payload").cast("long")).withColumn("sha1", F.sha1("payload"))
    total = records.agg(F.sum("size")).first()[0] or 0
    shards = max(1, -(-total // shard_bytes))
    sample = (
        records.where("id is not null").select("id").orderBy(F.xxhash64("id"), "id")
        .limit(SAMPLE_PER_SHARD * shards).toArrow().column(0).to_numpy()
    )
    borders = np.sort(sample)[len(sample) * np.arange(1, shards) // shards] if len(sample) else sample

    @F.arrow_udf("int")
    def shard_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, ids.fill_null(0).to_numpy(), "right").astype(np.int32))

    def write(batches):
        files = None
        for batch in batches:
            columns = [batch.column(c) for c in ("shard", "id", "url", "payload", "size", "sha1", "refers_to")]
            for shard, key, url, payload, size, sha1, refers_to in zip(*columns):
                if files is None:
                    files = _ShardFiles(root, shard.as_py(), file_bytes)
                data = payload.as_py()
                digest = "sha1:" + base64.b32encode(bytes.fromhex(sha1.as_py())).decode() if data is None else _sha1(data)
                files.add(record_bytes(key.as_py(), url.as_py(), data, size.as_py(), digest, refers_to.as_py(), date))
        if files is not None:
            files.close()
            kinds = pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*files.written), kinds)],
                ["shard", "name", "temporary", "records", "compressed_bytes"])

    filesystem, base = open_folder(root)
    filesystem.create_dir(f"{base}/temporary", recursive=True)
    sorted_records = (
        _revisits(records).withColumn("shard", shard_of("id"))
        .repartitionById(shards, "shard").sortWithinPartitions("id", "sha1", "url")
    )
    manifest = landed(sorted_records.mapInArrow(write, MANIFEST), "archive-files")

    def commit(batches):
        filesystem, base = open_folder(root)
        for batch in batches:
            for name, temporary in zip(batch.column("name").to_pylist(), batch.column("temporary").to_pylist()):
                source, target = f"{base}/temporary/{temporary}", f"{base}/{name}"
                # A repeated task finds the file at its final name already.
                if filesystem.get_file_info(source).is_file:
                    filesystem.move(source, target)
            yield batch

    moved = landed(manifest.mapInArrow(commit, MANIFEST), "archive-files")
    filesystem.delete_dir(f"{base}/temporary")
    return moved.drop("temporary")


def _parsed(stream):
    """Records of an open, decompressed archive: headers by lower-case name, and the block."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_archives(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """All records of a manifest's files; digests and sizes are those of the full payloads.

    Raises an error where a payload doesn't match its digest.
    """

    def read(batches):
        filesystem, base = open_folder(root)
        kinds = pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()
        names = ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, held = [], 0
                with filesystem.open_input_file(f"{base}/{name}") as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for headers, block in _parsed(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.lower().rpartition(b"content-length:")[2].split(b"\r\n")[0])
                        revisit = headers["warc-type"] == "revisit"
                        digest = headers["warc-payload-digest"]
                        if not revisit and (digest != _sha1(payload) or size != len(payload)):
                            raise ValueError(f"damaged record {headers['warc-record-id']} in {name}")
                        source, target = headers.get("warc-source-id"), headers.get("warc-refers-to-source-id")
                        rows.append((int(source) if source else None, headers["warc-target-uri"], headers["warc-type"],
                                     int(target) if target else None, size,
                                     base64.b32decode(digest.removeprefix("sha1:")).hex(), None if revisit else payload))
                        held += len(payload)
                        if held > BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = manifest.select("name").repartition(max(1, manifest.count()), "name")
    return files.mapInArrow(read, RECORD)
