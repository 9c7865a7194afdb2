"""Strings of 100 bytes or more that occur twice anywhere in a corpus, and their removal.

Every string of the given length contains a smallest gram, by hash, at some offset, and equal
strings contain the same one. So each task names the strings of its texts by that gram, with a
digest of the bytes they cover. Where digests are equal, all strings but the first have occurred
before; that settles whole copies without moving a text. Only grams with different surroundings
bring one sample of each to a common task. There a suffix array and its Burrows-Wheeler transform
are built over a few megabytes of surroundings, and intervals of equal prefixes are refined by
backward extension, one more byte each round, until they stand for strings of the full length. In
each interval the first string stays.

A gram that thousands of texts share would fill one task. Its strings are hashed one by one
instead, and the first of each is found by an ordinary aggregation.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.shingles import BASE, BYTE_CODES, mix
from tripflow.session import stage

LENGTH = 100
GRAM = 32
REACH = LENGTH - GRAM  # how far into a string its smallest gram can start
LONG_GRAM = GRAM + REACH // 2
PIECE = 1 << 17  # its arrays of eight bytes a place stay in the processor's cache
BLOCK_BYTES = 1 << 17
LARGE_GROUP = 4096
BUCKETS = 1 << 20
LAST = (1 << 63) - 1

PLACES = "key long, digest long, id long, version long, start int, size int"


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(BASE), n, 1 << 64))


def gram_hashes(octets: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position."""
    parts, size, total, done = BYTE_CODES[octets], 1, None, 0
    while True:
        if length & size:
            total = parts if total is None else total[: len(octets) - done - size + 1] * _power(size) + parts[done:]
            done += size
        if done == length:
            return mix(total)
        parts = parts[: len(parts) - size] * _power(size) + parts[size:]
        size *= 2


def span_sums(octets: np.ndarray) -> np.ndarray:
    """Sums over the bytes before each position, from which ``span_hashes`` follows for any span."""
    return np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[octets] * _weights(len(octets))[0])])


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span."""
    return mix((sums[end] - sums[start]) * _weights(len(sums) - 1)[1][start] + (end - start).astype(np.uint64))


@functools.lru_cache(maxsize=1)
def _all_weights(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return np.cumprod(np.full(size, BASE)), np.cumprod(np.full(size, inverse))


def _weights(size: int) -> tuple[np.ndarray, np.ndarray]:
    weights, inverse = _all_weights(PIECE + LENGTH)
    return weights[:size], inverse[:size]


def smallest_grams(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string start, where its smallest gram starts, and whether in the string's second half."""
    value = (sums[GRAM:] - sums[:-GRAM]) * _weights(len(sums) - GRAM)[1]
    value = value >> np.uint64(32) << np.uint64(32)
    value |= np.arange(len(value), dtype=np.uint64)  # of equal grams, the first is the smallest
    width = 1
    while width <= REACH:
        step = min(width, REACH + 1 - width)
        value = np.minimum(value[step:], value[:-step])
        width += step
    place = (value & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return place, place - np.arange(len(place)) > REACH // 2


def string_runs(sums: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts with the same smallest gram: ``key, start, size`` of each run.

    ``sums`` are those of texts one after another, which end at ``ends``; no run crosses an end. The
    key is a hash of a longer gram around the smallest one. All strings of the run hold it: the one to
    its right if the smallest gram starts in the string's first half, else to its left.
    """
    place, late = smallest_grams(sums)
    begins = np.concatenate([[0], ends[:-1]])
    fresh = np.diff(place * 2 + late, prepend=-1) != 0
    fresh[begins[begins < len(fresh)]] = True
    start = np.flatnonzero(fresh)
    last = ends[np.searchsorted(ends, start, side="right")] - LENGTH  # the last string that fits its text
    size = np.minimum(np.append(start[1:], len(place)), last + 1) - start
    start, size = start[size > 0], size[size > 0]
    late = late[start]
    gram = place[start] - late * (REACH // 2)
    return mix(span_hashes(sums, gram, gram + LONG_GRAM) + late.astype(np.uint64)), start, size


def _version(text: bytes) -> int:
    """Tells apart texts that share an id."""
    return xxhash.xxh32_intdigest(text)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int, int]]:
    """Texts with their id, version and the place they start at; long ones in overlapping pieces."""
    for batch in batches:
        for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            data = text.as_py().encode()
            version = _version(data)
            for at in range(0, len(data) - LENGTH + 1, PIECE):
                yield data[at : at + PIECE + LENGTH - 1], doc_id, version, at


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], np.ndarray, np.ndarray]]:
    """Pieces taken together up to the size of one: the pieces, their ends and the sums over their bytes."""

    def block():
        octets = np.frombuffer(b"".join(data for data, *_ in held), dtype=np.uint8)
        return held, np.cumsum([len(data) for data, *_ in held]), span_sums(octets)

    held, total = [], 0
    for piece in _pieces(batches):
        if held and total + len(piece[0]) > PIECE:
            yield block()
            held, total = [], 0
        held.append(piece)
        total += len(piece[0])
    if held:
        yield block()


def _string_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Only the keys of all runs of strings."""
    for _, ends, sums in _blocks(batches):
        yield pa.RecordBatch.from_arrays([pa.array(string_runs(sums, ends)[0].view(np.int64))], ["key"])


def _name_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All runs of strings with their keys, places and a digest of all bytes that a run's strings cover."""
    for held, ends, sums in _blocks(batches):
        key, start, size = string_runs(sums, ends)
        digest = span_hashes(sums, start, start + size + LENGTH - 1)
        owner = np.searchsorted(ends, start, side="right")
        doc_id, version, at = (np.array(c, dtype=np.int64)[owner] for c in list(zip(*held))[1:])
        start = start - (ends - np.diff(ends, prepend=0))[owner] + at
        columns = key.view(np.int64), digest.view(np.int64), doc_id, version, start.astype(np.int32), size.astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "digest", "id", "version", "start", "size"])


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    order = F.coalesce(F.col(id_column).cast("long"), F.lit(LAST))  # documents without an id come last
    return docs.select(order.alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def _bucket(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(BUCKETS))


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the bytes that the strings of each place cover."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            data = row["text"].encode()
            if _version(data) == row["version"]:  # else another text under the same id
                rows += [(p["key"], p["count"], row["id"], row["version"], p["start"], data[p["start"] : p["start"] + p["size"] + LENGTH - 1]) for p in row["places"]]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "count", "id", "version", "start", "bytes"])


def transform(octets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and Burrows-Wheeler transform of the text read in a circle.

    Suffixes are ordered by at least their first ``LENGTH`` bytes; the order of longer ties has no
    effect on shorter prefixes.
    """
    count, known = len(octets), 8
    around = np.resize(octets, count + known)
    value = np.zeros(count, dtype=np.uint64)
    for k in range(known):
        value = value << np.uint64(8) | around[k : k + count]
    while True:
        order = np.argsort(value)
        if known >= LENGTH:
            return order, octets[order - 1]
        rank = np.empty(count, dtype=np.int64)
        rank[order] = np.cumsum(np.diff(value[order], prepend=value[order[0]]) != 0)
        value = rank * count + np.roll(rank, -known)
        known *= 2


def equal_prefixes(octets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array, and the number of the interval of equal ``LENGTH``-byte prefixes of each row.

    A row's prefix of n + 1 bytes is its first byte and the n-byte prefix of the suffix after it.
    In round n, rows are parted whose common prefix is n bytes long, so common prefixes come out
    by increasing length, and rounds stop at ``LENGTH``. Rows once parted are not looked at again.
    """
    order, before = transform(octets)
    after = np.argsort(before, kind="stable")  # the row of the suffix that follows each row's first byte
    parted = np.diff(octets[order], prepend=octets[order[0]]) != 0
    parted[0] = True
    joined = np.flatnonzero(~parted)
    for _ in range(LENGTH - 1):
        interval = np.cumsum(parted, dtype=np.int32)
        split = interval[after[joined]] != interval[after[joined - 1]]
        parted[joined[split]] = True
        joined = joined[~split]
    return order, np.cumsum(parted) - 1


def _later_copies(surroundings: list[tuple]) -> Iterator[tuple[int, int, int, int]]:
    """Spans ``id, version, start, end`` covered by strings that occur earlier in the same group."""
    first, distinct, last = {}, [], None
    for doc_id, version, start, data in sorted(surroundings):
        if (doc_id, version, start) == last:  # a repeated row
            continue
        last = doc_id, version, start
        if data in first:
            yield doc_id, version, start, start + len(data)
        else:
            first[data] = None
            distinct.append((doc_id, version, start, data))
    if len(distinct) < 2:
        return
    octets = np.frombuffer(b"".join(d[-1] for d in distinct), dtype=np.uint8)
    lengths = np.array([len(d[-1]) for d in distinct])
    owner, begin = np.repeat(np.arange(len(distinct)), lengths), np.cumsum(lengths) - lengths
    whole = np.arange(len(octets)) - begin[owner] <= lengths[owner] - LENGTH
    order, interval = equal_prefixes(octets)
    place = np.where(whole[order], order, len(octets))
    least = np.minimum.reduceat(place, np.flatnonzero(np.diff(interval, prepend=-1)))
    for at in np.sort(place[(place < len(octets)) & (least[interval] < place)]):
        doc_id, version, start, _ = distinct[owner[at]]
        offset = int(start + at - begin[owner[at]])
        yield doc_id, version, offset, offset + LENGTH


def merged(spans: Iterator[tuple]) -> list[tuple]:
    """Overlapping and adjacent spans of a document joined."""
    out = []
    for *document, start, end in sorted(spans):
        if out and out[-1][:-2] == tuple(document) and start <= out[-1][-1]:
            out[-1] = (*out[-1][:-1], max(end, out[-1][-1]))
        else:
            out.append((*document, start, end))
    return out


def _spans(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4, ["id", "version", "start", "end"])


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by key. Whole groups are taken together until they fill a block."""
    held, size, key = [], 0, None
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("key", "id", "version", "start", "bytes")]
        for row_key, *row in zip(*columns):
            if row_key != key and size >= BLOCK_BYTES:
                yield _spans(merged(_later_copies(held)))
                held, size = [], 0
            key = row_key
            held.append(tuple(row))
            size += len(row[-1])
    yield _spans(merged(_later_copies(held)))


def _hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, version, start, data in zip(*(batch.column(c).to_pylist() for c in ("id", "version", "start", "bytes"))):
            found = gram_hashes(np.frombuffer(data, dtype=np.uint8), LENGTH).view(np.int64)
            same = np.full(len(found), doc_id), np.full(len(found), version)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (found, *same, np.arange(start, start + len(found)))], ["string", "id", "version", "start"])


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, version, start, end`` of bytes covered by a string that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same document. Spans of a
    document may overlap.
    """
    spark = docs.sparkSession
    texts = _texts(docs, id_column, text_column)
    long_enough = texts.where(F.octet_length("text") >= LENGTH)
    places = long_enough.mapInArrow(_name_strings, PLACES)
    shared = long_enough.mapInArrow(_string_keys, "key long").groupBy("key").count().where("count > 1").select("key")
    places = places.join(shared, "key", "left_semi")
    # A place as one number, so that the first of equal runs is found by a plain minimum.
    places = places.withColumn("place", F.col("id").cast("decimal(19,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("start"))
    places, _ = stage(spark, places, "string-places")
    first = places.groupBy("key", "digest").agg(F.min("place").alias("first"))
    settled, _ = stage(spark, places.join(first, ["key", "digest"]).select("key", "id", "version", "start", "size", (F.col("place") > F.col("first")).alias("again")), "string-copies")
    copies = settled.where("again").select("id", "version", F.col("start").cast("long").alias("start"), (F.col("start") + F.col("size") + LENGTH - 1).cast("long").alias("end"))

    samples = settled.where("NOT again")
    samples = samples.join(samples.groupBy("key").agg(F.count(F.lit(1)).alias("count")).where("count > 1"), "key")
    by_text = samples.groupBy("id", "version").agg(F.collect_list(F.struct("key", "count", "start", "size")).alias("places"))
    by_text, _ = stage(spark, by_text, "string-samples")
    wanted = by_text.select(_bucket("id").alias("bucket")).distinct()  # at most BUCKETS rows
    needed = texts.withColumn("bucket", _bucket("id")).join(F.broadcast(wanted), "bucket", "left_semi").select("id", "text")
    found = needed.join(by_text, "id").mapInArrow(_surroundings, "key long, count long, id long, version long, start long, bytes binary")
    found, _ = stage(spark, found, "string-surroundings")

    groups = found.where(F.col("count") <= LARGE_GROUP).repartition("key").sortWithinPartitions("key")
    spans = groups.mapInArrow(_compare_groups, "id long, version long, start long, end long")
    strings = found.where(F.col("count") > LARGE_GROUP).mapInArrow(_hash_strings, "string long, id long, version long, start long")
    first = strings.groupBy("string").agg(F.min(F.struct("id", "version", "start")).alias("first"))
    later = strings.join(first, "string").where(F.struct("id", "version", "start") != F.col("first"))
    return copies.union(spans).union(later.select("id", "version", "start", (F.col("start") + LENGTH).alias("end")))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id, n_bytes, n_removed, n_spans, kept``, with what stays as binary.

    A cut can fall inside a character, so the rest is given as bytes. Null counts as empty. Null
    ids come after all others. Rows that repeat both id and text count as one document and each
    give the same result; other texts under the same id are documents of their own, but equal
    strings at the same place in two of them both stay.
    """
    spark = docs.sparkSession
    texts = _texts(docs, id_column, text_column)
    spans, _ = stage(spark, repeated_spans(docs, id_column, text_column), "repeated-spans")
    by_text = spans.groupBy("id").agg(F.collect_set(F.struct("version", "start", "end")).alias("spans"))

    def cut(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                data = row["text"].encode()
                version = _version(data) if row["spans"] else None
                spans = merged((s["start"], s["end"]) for s in row["spans"] or [] if s["version"] == version)
                ends = [0, *(end for _, end in spans)]
                kept = b"".join(data[a:b] for a, b in zip(ends, [*(start for start, _ in spans), len(data)]))
                rows.append((None if row["id"] == LAST else row["id"], len(data), len(data) - len(kept), len(spans), kept))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    # Texts without repeats are finished where they are read; only the others move to their spans.
    wanted = F.broadcast(by_text.select(_bucket("id").alias("bucket")).distinct())
    bucketed = texts.withColumn("bucket", _bucket("id"))
    moved = bucketed.join(wanted, "bucket", "left_semi").join(by_text, "id", "left").select("id", "text", "spans")
    still = bucketed.join(wanted, "bucket", "left_anti").select("id", "text", F.lit(None).cast(by_text.schema["spans"].dataType).alias("spans"))
    return moved.union(still).mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
