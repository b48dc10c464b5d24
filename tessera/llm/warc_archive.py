"""Web pages written as WARC archives, and archives read back.

Records are dealt by the SHA-1 digest of their payload into shards of equal digest ranges
and sorted within them, so equal payloads lie side by side: the first of them, with the
largest page id, becomes the response and the others refer to it.  The ranges follow from
the number of bytes alone, not from samples, so equal pages give equal files.  A payload
that very many pages share is written once, and its other pages are dealt out without it.

Each task writes under temporary names and lists its files.  Only when all lists are
complete do the files of the listed attempts get their final names, and the manifest
comes last: an archive without one is unfinished.

Defined results: null html is an empty payload; null ids and URLs leave their headers out;
rows that are equal in all columns are records of their own, one of which is the response;
an empty table gives an archive without files; further columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages that may share a payload, or a thousandth of all pages if that is more, before they are dealt out without it.
CROWD = 10_000
#: Records that one row may stand for when a page is repeated.
COPIES = 1_000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_FIELDS = "shard int, part int, name string, temporary string, records long, bytes long"
RECORD_FIELDS = "file string, record_type string, record_id string, url string, page_id string, refers_to string, payload_digest string, payload_bytes long"


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder on any storage that pyarrow reaches."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def record_id(*parts: object) -> str:
    name = "\0".join("" if part is None else f"={part}" for part in parts)
    return f"<urn:uuid:{uuid.UUID(bytes=sha1(name.encode()).digest()[:16], version=5)}>"


def base32(hex_digest: str) -> str:
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def uri(url: str | None) -> str | None:
    """``url`` with everything escaped that a URI or a header line can't hold."""
    return None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=")


def headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def member(fields: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    fields |= {"WARC-Block-Digest": "sha1:" + base32(sha1(block).hexdigest()), "Content-Length": len(block)}
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(headers("WARC/1.1", fields) + block + b"\r\n\r\n") + packer.flush()


def page_record(row: dict, number: int, original: tuple | None, date: str) -> bytes:
    """The record of a page: a response with its payload or, given the (page_id, url) of an equal one, a revisit."""
    http = {"Content-Type": "text/html; charset=UTF-8", "Content-Length": row["size"]}
    block = headers("HTTP/1.1 200 OK", http)
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": record_id(row["digest"], row["page_id"], row["url"], number),
        "WARC-Date": date,
        "WARC-Target-URI": uri(row["url"]),
        "WARC-Payload-Digest": "sha1:" + base32(row["digest"]),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": row["page_id"],
    }
    if original is None:
        return member(fields, block + row["payload"])
    refers = {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(row["digest"], *original, 0)}
    refers |= {"WARC-Refers-To-Target-URI": uri(original[1]), "WARC-Refers-To-Date": date, "Refers-To-Page-ID": original[0]}
    return member(fields | refers, block)


class Roller:
    """Files of one shard, a new one as soon as the last reached ``limit`` compressed bytes."""

    def __init__(self, folder: str, temporary: str, date: str, limit: int):
        self.store, self.root = storage(folder)
        self.temporary, self.date, self.limit = f"{temporary}/{uuid.uuid4().hex}", date, limit
        self.store.create_dir(f"{self.root}/{self.temporary}")
        self.out, self.shard, self.part, self.done = None, None, 0, []

    def write(self, shard: int, record: bytes) -> None:
        if self.out and (shard != self.shard or self.size >= self.limit):
            self.close()
        if not self.out:
            self.part = self.part + 1 if shard == self.shard else 0
            self.shard, self.records, self.size = shard, 0, 0
            self.name = f"pages-{shard:07d}-{self.part:05d}.warc.gz"
            self.out = self.store.open_output_stream(f"{self.root}/{self.temporary}/{self.name}", compression=None)
            info = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_id("file", self.name), "WARC-Date": self.date, "WARC-Filename": self.name}
            self.add(member(info | {"Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        self.add(record)
        self.records += 1

    def add(self, record: bytes) -> None:
        self.out.write(record)
        self.size += len(record)

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.out = None
            self.done.append((self.shard, self.part, self.name, f"{self.temporary}/{self.name}", self.records, self.size))


def table_of(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in ddl.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(values, kinds[kind]) for values, kind in zip(zip(*rows), types)], names=names)


def records_of(pages: DataFrame, revisit_from: int, least: int) -> DataFrame:
    """A row per record to write, or per some records of a page that is repeated very often.

    ``place`` is where it lies between the first and the last digest.  Rows whose ``role`` is null get
    theirs from their neighbours; the others are responses or revisits of ``first``.  They are those
    whose payload over ``least`` pages share; the caller sees to it that such payloads are few.
    """
    keys = ["digest", "size", "page_id", "url"]
    own = F.struct("page_id", "url").alias("first")
    shared = pages.groupBy("digest").agg(F.count("*").alias("pages"), F.max(own).alias("first"))
    found = shared.where(F.col("pages") > least).select("digest", "first").collect()
    crowds = pages.sparkSession.createDataFrame(found, pages.select("digest", own).schema)
    plain = pages.join(F.broadcast(crowds.select("digest")), "digest", "left_anti") if found else pages
    plain = plain.select(F.col("digest").alias("place"), *keys, "payload", F.lit(1).alias("copies"), F.lit(None).cast("string").alias("role"), own)
    if not found:
        return plain

    crowded = pages.join(F.broadcast(crowds.select("digest", "first")), "digest")
    payloads = crowded.groupBy("digest").agg(F.any_value("payload").alias("payload"))
    small = F.col("size") < revisit_from
    is_first = ~small & F.struct("page_id", "url").eqNullSafe(F.col("first"))
    named = crowded.groupBy(*keys, "first").agg(F.count("*").alias("n"))
    firsts = named.where(is_first).join(F.broadcast(payloads), "digest").withColumns({"copies": F.lit(1), "role": F.lit("response"), "start": F.lit(0)})
    rest = named.withColumn("n", F.when(is_first, F.col("n") - 1).otherwise(F.col("n"))).where("n > 0")
    rest = rest.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(COPIES).cast("long"))))
    rest = rest.withColumns({"copies": F.least(F.col("n") - F.col("start"), F.lit(COPIES)), "role": F.when(small, "response").otherwise("revisit")})
    rest = rest.join(F.broadcast(payloads), "digest").withColumn("payload", F.when(small, F.col("payload")))
    spread = F.sha1(F.concat_ws("|", F.col("digest"), F.col("page_id").cast("string"), "url", F.col("start").cast("string"), "role"))
    crowded = firsts.unionByName(rest).withColumn("place", spread)
    return plain.unionByName(crowded.select(plain.columns))


def write_warc(spark: SparkSession, pages: DataFrame, folder: str, date: str, revisit_from: int = 0, shard_bytes: int = 1 << 26, file_bytes: int = 1 << 30, crowd: int = CROWD) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) into the new ``folder`` and return its manifest.

    Payloads of ``revisit_from`` bytes and more are written once.  A shard holds about ``shard_bytes``
    of payloads, and a file ends once it has ``file_bytes`` compressed ones.  All records bear ``date``.
    """
    store, root = storage(folder)
    if store.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(folder)
    temporary = f"_temporary-{uuid.uuid4().hex}"
    store.create_dir(f"{root}/{temporary}")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    total, n_pages = pages.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    shards = max(1, -(-total // shard_bytes))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, last, number, shard = Roller(folder, temporary, date, file_bytes), None, 0, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}
                first = (row["first"]["page_id"], row["first"]["url"])
                role = row["role"]
                number, shard = number if row["shard"] == shard else 0, row["shard"]
                if role is None:
                    repeated = last is not None and last[0] == row["digest"] and row["size"] >= revisit_from
                    role, first = ("revisit", last[1]) if repeated else ("response", first)
                    last = last if repeated else (row["digest"], first)
                for _ in range(row["copies"]):
                    # A response that others refer to has number 0; all other numbers count up within the shard.
                    number += 1
                    named = f"{shard}.{number}" if role == "revisit" or row["size"] < revisit_from else 0
                    files.write(shard, page_record(row, named, first if role == "revisit" else None, date))
        files.close()
        if files.done:
            yield table_of(files.done, FILE_FIELDS)

    def name_finally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        for batch in batches:
            for file in batch.to_pylist():
                if store.get_file_info(f"{root}/{file['temporary']}").type == fs.FileType.File:  # else an earlier attempt did it
                    store.move(f"{root}/{file['temporary']}", f"{root}/{file['name']}")
            yield batch

    records = records_of(pages, revisit_from, max(crowd, n_pages // 1000))
    shard = F.shiftright(F.conv(F.substring("place", 1, 8), 16, 10).cast("long") * shards, 32).cast("int")
    dealt = records.withColumn("shard", shard).repartitionById(shards, F.col("shard"))
    dealt = dealt.sortWithinPartitions("shard", "place", "digest", F.desc_nulls_last("page_id"), F.desc_nulls_last("url"))
    dealt.mapInArrow(write, FILE_FIELDS).write.parquet(f"{folder}/{temporary}/files")
    listed = spark.read.schema(FILE_FIELDS).parquet(f"{folder}/{temporary}/files")
    listed.mapInArrow(name_finally, FILE_FIELDS).drop("temporary").write.parquet(f"{folder}/_manifest")
    store.delete_dir(f"{root}/{temporary}")
    return manifest(spark, folder)


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a finished archive: shard, part, name, records, bytes."""
    return spark.read.schema(FILE_FIELDS.replace("temporary string, ", "")).parquet(f"{folder}/_manifest")


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError("a WARC record is cut short")
        yield fields, block


def read_warc(spark: SparkSession, folder: str, payloads: bool = True, batch_bytes: int = 1 << 24) -> DataFrame:
    """The pages of an archive: file, record_type, record_id, url, page_id, refers_to, payload_digest, payload_bytes and, if wanted, payload.

    Digests are computed anew and must match the headers.  Revisits have no payload of their own; their
    size is that of the payload that they refer to.
    """
    ddl = RECORD_FIELDS + (", payload binary" if payloads else "")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        rows, held = [], 0
        for name in (name for batch in batches for name in batch.column("name").to_pylist()):
            with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for fields, block in warc_records(io.BufferedReader(stream)):
                    if fields["warc-type"] not in ("response", "revisit"):
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    if fields["warc-type"] == "revisit":
                        size = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
                        payload = None
                    elif base32(sha1(payload).hexdigest()) != digest:
                        raise ValueError(f"{name}: {fields['warc-record-id']} does not match its digest")
                    else:
                        size = len(payload)
                    found = (fields.get(key) for key in ("warc-type", "warc-record-id", "warc-target-uri", "page-id", "refers-to-page-id"))
                    rows.append((name, *found, digest, size, *([payload] if payloads else [])))
                    held += 500 + (len(payload or b"") if payloads else 0)
                    if held >= batch_bytes:
                        yield table_of(rows, ddl)
                        rows, held = [], 0
        if rows:
            yield table_of(rows, ddl)

    files = manifest(spark, folder)
    shards = (files.agg(F.max("shard")).first()[0] or 0) + 1
    return files.select("name", "shard").repartitionById(shards, F.col("shard")).select("name").mapInArrow(read, ddl)
