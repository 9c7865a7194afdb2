"""Web archives in which every record can be read on its own.

Crawlers often compress a whole WARC file as one gzip stream, so that reading one record means
inflating all before it. ``normalise`` inflates such a file once and writes every record as a
gzip member of its own, with a sidecar index of offsets. On the way it can turn records whose
payload is already archived into revisit records that refer to the first one.

Each attempt of a task writes files of its own, and only files named by a committed index count.
"""

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 256 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = "file string, record long, page_id long, payload_bytes long, payload_digest string"
INDEX = "file string, record long, offset long, length long, page_id long, record_type string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in (headers | {"Content-Length": str(len(block))}).items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def response(page_id: int | None, url: str | None, payload: bytes, date: str) -> tuple[dict[str, str], bytes]:
    """Headers and block of a response record; line breaks in the URL are removed."""
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _page_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]", "", url or ""),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return headers, http.encode() + payload


def revisit(headers: dict[str, str], block: bytes, refers_to: int | None) -> tuple[dict[str, str], bytes]:
    """The response as a revisit of another page: its HTTP header stays, its payload goes."""
    headers = headers | {"WARC-Type": "revisit", "WARC-Refers-To": _page_uri(refers_to), "WARC-Profile": REVISIT_PROFILE}
    return headers, block[: block.index(b"\r\n\r\n") + 4]


def parse(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an inflated archive, read one at a time."""
    while version := stream.readline():
        if not version.strip():
            continue
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")) != b"":
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        yield headers, stream.read(int(headers["Content-Length"]))


def _create(folder: str, prefix: str, number: int):
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    name = f"{prefix}-{TaskContext.get().partitionId():05d}-{number:05d}-{uuid.uuid4().hex[:12]}.warc.gz"
    return f"{folder}/{name}", system.open_output_stream(f"{root}/{name}", compression=None)


def _open(path: str):
    system, local = fs.FileSystem.from_uri(path)
    return system.open_input_stream(local, compression=None, buffer_size=1 << 20)


def _uri(folder: str) -> str:
    return folder if "://" in folder else f"file://{folder}"


def _batch(rows: list[tuple], columns: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in columns.split(","))])
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (``page_id, url, html``) as response records, one gzip stream per file.

    A null page is an empty payload. Returns the captures that were written, one row per record.
    """
    folder, date = _uri(folder), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        number, file = 0, None
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if file is None:
                    path, file = _create(folder, "crawl", number)
                    out, record, number = gzip.GzipFile(fileobj=file, mode="wb", compresslevel=1), 0, number + 1
                payload = (page["html"] or "").encode()
                headers, block = response(page["page_id"], page["url"], payload, date)
                out.write(_record(headers, block))
                rows.append((path, record, page["page_id"], len(payload), headers["WARC-Payload-Digest"].removeprefix("sha256:")))
                record += 1
                if file.tell() >= FILE_BYTES:
                    out.close()
                    file.close()
                    file = None
            yield _batch(rows, CAPTURES)
        if file is not None:
            out.close()
            file.close()

    columns = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    columns.mapInArrow(write, CAPTURES).write.parquet(f"{folder}/captures")
    return pages.sparkSession.read.schema(CAPTURES).parquet(f"{folder}/captures")


def repeated_captures(captures: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``file, record, refers_to`` of every capture whose payload an earlier page already has.

    Of equal payloads, the one with the smallest page id stays a response; null ids come last, and
    of rows that repeat an id the first stays. Payloads under ``least_bytes`` are left alone.
    """
    large = captures.where(F.col("payload_bytes") >= least_bytes)
    place = F.struct(F.col("page_id").isNull(), "page_id", "file", "record")
    first = large.groupBy("payload_digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        large.select("payload_digest", "file", "record")
        .join(first, "payload_digest")
        .where("file != first.file OR record != first.record")
        .select("file", "record", F.col("first.page_id").alias("refers_to"))
    )


def normalise(files: DataFrame, folder: str, revisits: DataFrame | None = None) -> DataFrame:
    """Rewrite the archives named by ``files.file`` with one gzip member per record.

    ``revisits`` (``file, record, refers_to``) names records to store as revisits. Returns the
    sidecar index, one row per record with the offset and length of its member. An archive is
    streamed: a task holds one record at a time and the revisits of one file.
    """
    spark, folder = files.sparkSession, _uri(folder)
    changes = "array<struct<record: long, refers_to: long>>"
    if revisits is None:
        files = files.select("file").distinct().withColumn("revisits", F.lit(None).cast(changes))
    else:
        by_file = revisits.groupBy("file").agg(F.collect_list(F.struct("record", "refers_to")).alias("revisits"))
        files = files.select("file").distinct().join(by_file, "file", "left")

    def rewrite(batches):
        number = 0
        for batch in batches:
            for row in batch.to_pylist():
                changed = {r["record"]: r["refers_to"] for r in row["revisits"] or []}
                path, out = _create(folder, "pages", number)
                rows, offset, number = [], 0, number + 1
                with out, _open(row["file"]) as stream, io.BufferedReader(gzip.GzipFile(fileobj=stream)) as inflated:
                    for record, (headers, block) in enumerate(parse(inflated)):
                        if record in changed:
                            headers, block = revisit(headers, block, changed[record])
                        member = gzip.compress(_record(headers, block), mtime=0)
                        out.write(member)
                        rows.append((path, record, offset, len(member), _page_id(headers["WARC-Record-ID"]), headers["WARC-Type"]))
                        offset += len(member)
                yield _batch(rows, INDEX)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files.repartition(tasks).mapInArrow(rewrite, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def describe(headers: dict[str, str], block: bytes) -> tuple:
    """A record as a row of ``RECORDS``. Size and digest are those of the full payload: measured
    for a response, and as its headers state them for a revisit, which holds no payload."""
    http, _, payload = block.partition(b"\r\n\r\n")
    page_id, kind = _page_id(headers["WARC-Record-ID"]), headers["WARC-Type"]
    if kind == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return page_id, size, headers["WARC-Payload-Digest"].removeprefix("sha256:"), kind, _page_id(headers["WARC-Refers-To"]), None
    return page_id, len(payload), hashlib.sha256(payload).hexdigest(), kind, None, payload


def read_record(file: str, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Fetch a single record by its index entry."""
    system, local = fs.FileSystem.from_uri(file)
    with system.open_input_file(local) as stream:
        return next(parse(io.BytesIO(gzip.decompress(stream.read_at(length, offset)))))


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of normalised archives, in the columns of ``RECORDS``."""
    folder = _uri(folder)
    entries = spark.read.schema(INDEX).parquet(f"{folder}/index")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(batches):
        for batch in batches:
            for path in batch.column("file").to_pylist():
                with _open(path) as stream, io.BufferedReader(gzip.GzipFile(fileobj=stream)) as inflated:
                    rows, held = [], 0
                    for headers, block in parse(inflated):
                        row = describe(headers, block)
                        rows.append(row if with_payload else (*row[:-1], None))
                        held += len(row[-1] or b"") if with_payload else 100
                        if held > 8 << 20:
                            yield _batch(rows, RECORDS)
                            rows, held = [], 0
                    yield _batch(rows, RECORDS)

    return entries.select("file").distinct().repartition(tasks).mapInArrow(read, RECORDS)
