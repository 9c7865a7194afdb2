"""Token ids in length-delimited record files with a separate offset index.

The files follow the TFRecord format: each record is a serialized ``tf.train.Example`` framed by
its length, the masked CRC-32C of the length, and the masked CRC-32C of the data. The index is a
Parquet table with one row per record, so that a shuffled reader can fetch single records.

Every attempt of a task writes files of its own, and only files that the committed index names
belong to the result. What a lost or repeated task leaves behind is never read.
"""

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.checksums import masked_crc32c
from tripflow.llm.tokenizer import TokenizerFile

INDEX_SCHEMA = "file string, shard long, record long, doc_id long, offset long, length long, n_tokens long"
RECORD_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
FILE_BYTES = 256 << 20
GROUP_BYTES = 4 << 20


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def _pack(values: np.ndarray) -> bytes:
    """Unsigned values below 2^35 as consecutive varints."""
    values = values.astype(np.uint64)
    size = 1 + sum((values >= (1 << 7 * k)).astype(np.int64) for k in range(1, 5))
    ends = np.cumsum(size)
    out = np.empty(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    for k in range(5):
        some = size > k
        more = (size[some] > k + 1).astype(np.uint8) << 7
        out[(ends - size)[some] + k] = (values[some] >> np.uint64(7 * k) & np.uint64(127)).astype(np.uint8) | more
    return out.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    octets = np.frombuffer(data, dtype=np.uint8)
    ends = np.flatnonzero(octets < 128)
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64) if len(ends) else ends
    values = np.zeros(len(ends), dtype=np.uint64)
    for k in range(int((ends - starts).max()) + 1 if len(ends) else 0):
        some = starts + k <= ends
        values[some] |= (octets[starts[some] + k] & np.uint8(127)).astype(np.uint64) << np.uint64(7 * k)
    return values


def _field(number: int, data: bytes) -> bytes:
    return bytes([number << 3 | 2]) + _varint(len(data)) + data


def _fields(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Length-delimited fields of a protocol buffer message: the only kind these records use."""
    at = 0
    while at < len(data):
        number, at, size, shift = data[at] >> 3, at + 1, 0, 0
        while True:
            octet, at = data[at], at + 1
            size |= (octet & 127) << shift
            shift += 7
            if octet < 128:
                break
        yield number, data[at : at + size]
        at += size


def serialize(doc_id: int | None, ids: np.ndarray) -> bytes:
    """A ``tf.train.Example`` with the features ``doc_id`` (absent if null) and ``input_ids``."""
    features = [] if doc_id is None else [(b"doc_id", _varint(doc_id & (1 << 64) - 1))]
    features.append((b"input_ids", _pack(ids)))
    return _field(1, b"".join(_field(1, _field(1, name) + _field(2, _field(3, _field(1, values)))) for name, values in features))


def deserialize(data: bytes) -> tuple[int | None, np.ndarray]:
    found = {}
    for _, features in _fields(data):
        for _, feature in _fields(features):
            entry = dict(_fields(feature))
            found[entry[1]] = dict(_fields(dict(_fields(entry[2]))[3])).get(1, b"")
    doc_id = int(_unpack(found[b"doc_id"]).astype(np.int64)[0]) if b"doc_id" in found else None
    return doc_id, _unpack(found[b"input_ids"]).astype("<u4")


class _RecordFile:
    """An open record file that frames records in groups, so that checksums are made together."""

    def __init__(self, folder: str, name: str):
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        self.path, self.offset = f"{folder}/{name}", 0
        self.stream = system.open_output_stream(f"{root}/{name}")

    def append(self, records: list[bytes]) -> list[int]:
        lengths = [struct.pack("<Q", len(r)) for r in records]
        sums = masked_crc32c(lengths + records).astype("<u4")
        offsets = []
        for i, (length, record) in enumerate(zip(lengths, records)):
            offsets.append(self.offset)
            frame = length + sums[i].tobytes() + record + sums[len(records) + i].tobytes()
            self.stream.write(frame)
            self.offset += len(frame)
        return offsets


def write_token_records(docs: DataFrame, folder: str, tokenizer: TokenizerFile, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id``, and write the ids in ascending order of id.

    ``folder`` is a URI that all executors can write, such as ``hdfs://...`` or ``s3://...``.
    Returns the stored index. Null texts count as empty and hold the end id alone; rows with a
    null id come first; rows that repeat an id are all kept. An empty table gives no files.
    """
    spark = docs.sparkSession
    folder = folder if "://" in folder else f"file://{folder}"
    shared = spark.sparkContext.broadcast(tokenizer)

    def write(batches):
        encoder, part, attempt = shared.value.encoder(), TaskContext.get().partitionId(), uuid.uuid4().hex[:12]
        file, count, shards = None, 0, 0
        waiting, size = [], 0

        def flush():
            nonlocal file, count, shards, waiting, size
            if file is None:
                file, count, shards = _RecordFile(folder, f"tokens-{part:05d}-{shards:05d}-{attempt}.tfrecord"), 0, shards + 1
            offsets = file.append([data for _, data, _ in waiting])
            rows = [
                {"file": file.path, "shard": part << 32 | shards, "record": count + i, "doc_id": d, "offset": o, "length": len(data) + 16, "n_tokens": n}
                for i, ((d, data, n), o) in enumerate(zip(waiting, offsets))
            ]
            count, waiting, size = count + len(rows), [], 0
            if file.offset >= FILE_BYTES:
                file.stream.close()
                file = None
            return pa.RecordBatch.from_pylist(rows, INDEX_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column("id"), batch.column("text")):
                ids = np.append(encoder(text.as_py() or ""), np.uint32(end_id))
                waiting.append((doc_id.as_py(), serialize(doc_id.as_py(), ids), len(ids)))
                size += len(waiting[-1][1])
                if size >= GROUP_BYTES:
                    yield flush()
        if waiting:
            yield flush()
        if file is not None:
            file.stream.close()

    ordered = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


INDEX_ARROW = pa.schema([("file", pa.string()), *((name, pa.int64()) for name in ("shard", "record", "doc_id", "offset", "length", "n_tokens"))])
RECORD_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def _frames(path: str) -> Iterator[list[bytes]]:
    """The records of a file in groups, with every checksum compared."""
    system, local = fs.FileSystem.from_uri(path)
    with system.open_input_stream(local, buffer_size=1 << 20) as stream:
        while head := stream.read(12):
            heads, records, tails, size = [], [], [], 0
            while head:
                heads.append(head)
                records.append(stream.read(struct.unpack("<Q", head[:8])[0]))
                tails.append(stream.read(4))
                size += len(records[-1])
                head = stream.read(12) if size < GROUP_BYTES else b""
            sums = masked_crc32c([h[:8] for h in heads] + records).astype("<u4").tobytes()
            if sums != b"".join([h[8:] for h in heads] + tails):
                raise ValueError(f"{path} holds a damaged record")
            yield records


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files back: ``doc_id, start, n_tokens, ids`` with ids as little-endian uint32.

    ``start`` counts the ids of all earlier records. Each task reads whole files in groups of a few
    megabytes. Raises an error if a checksum differs.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    files = index.groupBy("shard", "file").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                for records in _frames(path):
                    rows = []
                    for doc_id, ids in map(deserialize, records):
                        rows.append({"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids": ids.tobytes()})
                        start += len(ids)
                    yield pa.RecordBatch.from_pylist(rows, RECORD_ARROW)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks).mapInArrow(read, RECORD_SCHEMA)
