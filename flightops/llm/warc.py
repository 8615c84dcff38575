"""Web archives: writing pages as WARC records, and making archives seekable.

Archives that are one long gzip stream can only be read from the start.  The
normaliser inflates such a file once, rewrites every record as a gzip member of
its own, and lists each record's offset, so that readers can fetch any record.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.session import scratch_path

INDEX = "file string, record_id string, offset long, length long"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
CHUNK = 1 << 20
GZIP = 31


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI, also of the form file:/path."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per page (page_id, url, html), each file one gzip stream.

    Of pages with equal payloads of `least_bytes` or more, the one with the
    largest page_id is stored as a response; the others refer to it.  Null html
    is an empty payload.  `date` is the capture time that all records state.
    """
    page = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"size": F.octet_length("html"), "digest": F.sha1("html")})
    repeated = (page.where(F.col("size") >= least_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"))
    linked = page.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("stored") != F.col("page_id"), F.lit(False))
    end = "\r\n"
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{end}Content-Type: text/html; charset=utf-8{end}Content-Length: "),
                    F.col("size"), F.lit(end + end))
    head = F.concat(
        F.lit(f"WARC/1.1{end}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{end}WARC-Record-ID: <urn:page:"), F.col("page_id"),
        F.lit(f">{end}WARC-Date: {date}{end}WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", ""),
        F.lit(f"{end}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"{end}WARC-Refers-To: <urn:page:"), F.col("stored"), F.lit(">")))
        .otherwise(""),
        F.lit(f"{end}Content-Type: application/http;msgtype=response{end}Content-Length: "),
        F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("size")), F.lit(end + end))
    record = linked.withColumn("http", http).select(
        F.concat(head, "http", F.when(revisit, "").otherwise(F.col("html")), F.lit(end)).alias("value"))
    record.write.option("compression", "gzip").option("lineSep", end).text(path)


def _inflated(source) -> Iterator[bytes]:
    """Bytes of a gzip file of one or more members, a chunk at a time."""
    stream = zlib.decompressobj(GZIP)
    while data := source.read(CHUNK):
        while data:
            yield stream.decompress(data)
            data = stream.unused_data if stream.eof else b""
            if stream.eof:
                stream = zlib.decompressobj(GZIP)


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:] if line)}


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and whole bytes of each WARC record of an inflated stream."""
    pending, parts, size = bytearray(), [], None
    headers: dict[str, str] = {}
    for chunk in chunks:
        pending += chunk
        while True:
            if size is None:
                end = pending.find(b"\r\n\r\n")
                if end < 0:
                    break
                headers = _headers(bytes(pending[:end]))
                size = end + 4 + int(headers["content-length"]) + 4
            if len(pending) < size:
                break
            yield headers, bytes(pending[:size])
            del pending[:size]
            size = None
    if pending:
        raise ValueError(f"archive ends within a record: {len(pending)} bytes left")


def normalise_archives(spark: SparkSession, source: str, target: str, level: int = 6) -> DataFrame:
    """Rewrite all .gz archives of a folder with a gzip member per record.

    Each archive is read once, as a stream, by one task.  Writes the files and
    the offset index (a Parquet table in `target`/index) and returns the index:
    file, record_id, offset, length.  Files appear under their final name only
    when complete, so a repeated task does no harm.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                out = f"{target}/{uri.rsplit('/', 1)[1].split('.')[0]}.warc.gz"
                (source_fs, source_path), (target_fs, path) = _located(uri), _located(out)
                target_fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                draft, rows, offset = f"{path}.{uuid.uuid4().hex}", [], 0
                with source_fs.open_input_file(source_path) as stream, \
                        target_fs.open_output_stream(draft, compression=None) as written:
                    for headers, record in split_records(_inflated(stream)):
                        packer = zlib.compressobj(level, zlib.DEFLATED, GZIP)
                        member = packer.compress(record) + packer.flush()
                        written.write(member)
                        rows.append((out, headers["warc-record-id"], offset, len(member)))
                        offset += len(member)
                target_fs.move(draft, path)
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 2 + [pa.int64()] * 2)],
                    names=["file", "record_id", "offset", "length"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    index = f"{target}/index"
    files.repartition(max(1, files.count()), "path").mapInArrow(rewrite, INDEX).write.parquet(index)
    return spark.read.schema(INDEX).parquet(index)


def read_records(index: DataFrame) -> DataFrame:
    """Pages of the archived records that an index lists, each fetched by its offset.

    Size and digest are taken from the payload itself; a revisit has none and
    states those of the record it refers to.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, stream = None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["file"] != opened:
                    file_system, path = _located(row["file"])
                    opened, stream = row["file"], file_system.open_input_file(path)
                record = zlib.decompress(stream.read_at(row["length"], row["offset"]), GZIP)
                head, http, payload = record[:-4].split(b"\r\n\r\n", 2)
                headers = _headers(head)
                page, refers = (int(headers[h].strip("<>").rsplit(":", 1)[1]) if h in headers else None
                                for h in ("warc-record-id", "warc-refers-to"))
                if headers["warc-type"] == "revisit":
                    size = int(_headers(http)["content-length"])
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                else:
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                rows.append((page, size, digest, headers["warc-type"], refers))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=[part.split()[0] for part in RECORDS.split(", ")])
    return index.mapInArrow(fetch, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, make them seekable, and read every record back."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), f"{path}/whole")
    return read_records(normalise_archives(spark, f"{path}/whole", f"{path}/records"))
