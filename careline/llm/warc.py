"""WARC archives: a deterministic, sharded writer and a reader that checks digests.

Records are dealt into shards by ranges of their key and written in key order, so equal
input gives equal archives, byte for byte.  The ranges hold about the same amount of
payload; their cuts come from a sample chosen by a hash of the key.  A shard's archive
rolls over to a new file once its compressed size passes a limit.  All headers and digests
are computed afresh.

Of records with equal payloads, the one with the largest key holds the payload and the
others become ``revisit`` records that refer to it.

Tasks write under temporary names that no other attempt uses and report their files; only
reported files get their final names, and the manifest comes last.  Files are renamed by
tasks, too.  A lost executor or a task that ran twice leaves nothing behind that a reader
would see.

Folders are named as for Spark: without a scheme they lie in the cluster's default file
system.  Tasks reach them through pyarrow, so its file systems can be used (local, HDFS, S3,
Google Cloud Storage, Azure); any other scheme is refused before work begins.

Defined results: a null payload is empty; records with a null key come first and are always
stored in full; repeated rows of the largest key are all stored in full; a null url leaves
its header out; other columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careline.llm.columns import checkpointed

#: Payload bytes of a shard, and compressed bytes after which a file is full: a usual shard fills several.
#: 100 TB of pages give about 100,000 shards.
SHARD_BYTES = 1 << 30
FILE_BYTES = 64 << 20
SAMPLE_KEYS = 50_000
DATE = "1970-01-01T00:00:00Z"
MANIFEST = "manifest.json"

_RECORDS = "urn:uuid:"
_FILES = "temporary string, name string, records bigint, bytes bigint, sha256 string"
_READ = "key bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


#: Schemes that Spark and pyarrow name differently.
SAME_STORE = {"s3a": "s3", "s3n": "s3"}


def store_path(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme that tasks need to reach the place Spark means by it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.toUri().getScheme():
        path = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)
    scheme, _, rest = path.toString().partition(":")
    found = f"{SAME_STORE.get(scheme, scheme)}:{'//' if scheme == 'file' and not rest.startswith('//') else ''}{rest}"
    try:
        fs.FileSystem.from_uri(found)
    except pa.ArrowInvalid as error:
        raise ValueError(f"archives cannot be kept in {folder}: tasks cannot reach {scheme} storage") from error
    return found


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(key: int | None) -> str:
    return f"<{_RECORDS}{uuid.uuid5(uuid.NAMESPACE_URL, f'record:{key}')}>"


def _member(kind: str, fields: dict, block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    named = {"WARC-Type": kind, "WARC-Date": DATE, **fields, "WARC-Block-Digest": f"sha1:{digest(block)}",
             "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in named.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _record(key: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response, or a revisit whose block keeps the HTTP header with the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Record-ID": record_id(key), "WARC-Record-Key": key,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]|"),
        "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest(payload)}",
    }
    if refers_to is None:
        return _member("response", fields, http + payload)
    return _member("revisit", fields | {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": record_id(refers_to), "WARC-Refers-To-Key": refers_to}, http)


class _Shard:
    """The files of one shard, the last of them open."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.attempt = shard, file_bytes, uuid.uuid4().hex
        self.files: list[dict] = []
        self.stream = None

    def add(self, member: bytes) -> None:
        if self.stream is None:
            name = f"part-{self.shard:06d}-{len(self.files):04d}.warc.gz"
            self.files.append({"temporary": f"{self.attempt}-{name}", "name": name, "records": 0, "bytes": 0})
            self.stream = self.store.open_output_stream(f"{self.folder}/{self.files[-1]['temporary']}", compression=None)
            self.sha = hashlib.sha256()
            about = {"WARC-Record-ID": record_id(f"file:{name}"), "WARC-Filename": name, "Content-Type": "application/warc-fields"}
            self._write(_member("warcinfo", about, b"format: WARC File Format 1.1\r\n"))
        self._write(member)
        self.files[-1]["records"] += 1
        if self.files[-1]["bytes"] >= self.file_bytes:
            self.close()

    def _write(self, data: bytes) -> None:
        self.stream.write(data)
        self.sha.update(data)
        self.files[-1]["bytes"] += len(data)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.files[-1]["sha256"] = self.sha.hexdigest()
            self.stream = None


def _cuts(keys: DataFrame, shard_bytes: int) -> np.ndarray:
    """Keys at which a new shard begins."""
    count, total = keys.agg(F.count("key"), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = -(-total // shard_bytes)
    if shards < 2 or not count:
        return np.zeros(0, np.int64)
    # Repeated rows count as one key, so there are no more keys in the sample than it should have.
    each = keys.where("key IS NOT NULL").groupBy("key").agg(F.sum("size").alias("size"))
    one_in = -(-each.count() // SAMPLE_KEYS)
    chosen = F.pmod(F.xxhash64("key"), F.lit(one_in)) == 0
    sample = sorted(each.where(chosen).collect()) or sorted(each.orderBy("key").limit(SAMPLE_KEYS).collect())
    sizes = np.cumsum([r.size for r in sample])
    at = np.searchsorted(sizes, sizes[-1] * np.arange(1, shards) / shards)
    return np.unique(np.array([r.key for r in sample], np.int64)[at])


def write_archives(records: DataFrame, folder: str, key: str = "key", url: str = "url", payload: str = "payload",
                   min_revisit_bytes: int = 0, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> str:
    """Write text payloads as WARC files into a new ``folder``; returns the path of the manifest.

    Payloads shorter than ``min_revisit_bytes`` are stored in full each time.
    """
    manifest, folder = f"{folder}/{MANIFEST}", store_path(records.sparkSession, folder)
    store, path = fs.FileSystem.from_uri(folder)
    if store.get_file_info(f"{path}/{MANIFEST}").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} already holds archives")
    temporary = f"{folder}/_temporary-{uuid.uuid4().hex}"
    store.create_dir(fs.FileSystem.from_uri(temporary)[1], recursive=True)

    whole = F.coalesce(F.col(payload), F.lit(""))
    rows = records.select(F.col(key).cast("bigint").alias("key"), F.col(url).alias("url"), whole.alias("payload"))
    keys = checkpointed(rows.select("key", F.octet_length("payload").cast("bigint").alias("size"), F.sha1("payload").alias("sha")))
    cuts = _cuts(keys, shard_bytes)
    long_enough = keys.where((F.col("size") >= min_revisit_bytes) & F.col("key").isNotNull())
    stored = long_enough.groupBy("sha").agg(F.max("key").alias("refers_to"), F.min("key").alias("least")) \
        .where("least < refers_to").select("sha", "refers_to")
    revisits = long_enough.join(stored, "sha").where("key < refers_to").select("key", "sha", "refers_to").distinct()

    def place(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, keys.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False),
                                        "right").astype(np.int32))

    # What a record refers to travels as a row of its own, sorted just before the record:
    # payloads are shuffled once and never joined.
    both = rows.withColumn("sha", F.sha1("payload")).unionByName(revisits, allowMissingColumns=True)
    dealt = both.withColumn("shard", F.arrow_udf(place, "int")("key")).repartitionById(len(cuts) + 1, F.col("shard")) \
        .sortWithinPartitions("key", "sha", F.col("payload").isNotNull(), "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, link = None, (None, None, None)
        for batch in batches:
            for row in batch.to_pylist():
                if row["payload"] is None:
                    link = (row["key"], row["sha"], row["refers_to"])
                    continue
                shard = shard or _Shard(temporary, row["shard"], file_bytes)
                refers_to = link[2] if link[:2] == (row["key"], row["sha"]) else None
                shard.add(_record(row["key"], row["url"], row["payload"].encode(), refers_to))
        if shard:
            shard.close()
            yield pa.RecordBatch.from_pylist(shard.files)

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (here, source), (_, target) = (fs.FileSystem.from_uri(f) for f in (temporary, folder))
        for batch in batches:
            for row in batch.to_pylist():
                # An earlier attempt may have renamed it already.
                if here.get_file_info(f"{source}/{row['temporary']}").type != fs.FileType.NotFound:
                    here.move(f"{source}/{row['temporary']}", f"{target}/{row['name']}")
            yield batch

    # One row for each file.
    written = checkpointed(dealt.mapInArrow(write, _FILES))
    files = sorted(written.mapInArrow(rename, _FILES).collect(), key=lambda f: f.name)
    lines = "".join(json.dumps({k: v for k, v in f.asDict().items() if k != "temporary"}) + "\n" for f in files)
    unfinished = f"{fs.FileSystem.from_uri(temporary)[1]}/{MANIFEST}"
    with store.open_output_stream(unfinished) as out:
        out.write(lines.encode())
    store.move(unfinished, f"{path}/{MANIFEST}")
    store.delete_dir(fs.FileSystem.from_uri(temporary)[1])
    return manifest


def parse_records(stream) -> Iterator[tuple[dict, bytes]]:
    """Header fields and block of each record of an archive; raises if a digest is wrong."""
    with gzip.GzipFile(fileobj=stream) as data:
        while version := data.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            fields = {}
            while (line := data.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = data.read(int(fields["Content-Length"]))
            data.read(4)
            if fields.get("WARC-Block-Digest", f"sha1:{digest(block)}") != f"sha1:{digest(block)}":
                raise ValueError(f"damaged record {fields.get('WARC-Record-ID')}")
            yield fields, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in a manifest, payload lengths and digests checked."""
    place = store_path(spark, folder)
    number = lambda text: int(text) if text not in (None, "None") else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(place)
        for name in (n for batch in batches for n in batch["name"].to_pylist()):
            rows = []
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for fields, block in parse_records(stream):
                    if fields["WARC-Type"] == "warcinfo":
                        continue
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(head.rpartition(b"Content-Length: ")[2])
                    known = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response" and (size, known) != (len(payload), digest(payload)):
                        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
                    rows.append((number(fields.get("WARC-Record-Key")), fields.get("WARC-Target-URI"), size, known,
                                 fields["WARC-Type"], number(fields.get("WARC-Refers-To-Key"))))
                    if len(rows) == 10_000:
                        yield _batch(rows)
                        rows = []
            yield _batch(rows)

    # An empty manifest lists no files.
    files = spark.read.schema("name string, bytes bigint").json(f"{folder}/{MANIFEST}")
    return files.repartition(max(1, min(files.count(), 10_000)), "name").mapInArrow(read, _READ)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("key", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
             ("record_type", pa.string()), ("refers_to", pa.int64())]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, kinds)], [n for n, _ in kinds])
