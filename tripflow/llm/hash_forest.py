"""Approximate nearest neighbours by cosine, through a forest of hash prefixes.

Each tree gives every vector a long string of hash symbols and keeps the strings in a sorted array. A
symbol is the axis of a randomly turned space of up to 64 dimensions that a vector lies closest to. A query looks up the
longest prefix of its own string in all trees, then ascends in all of them at once to shorter prefixes,
which more vectors share. It stops when a vector as near as the last of its best ones is unlikely to
be among those not seen. A query without near neighbours ends at the empty prefix, where it has seen
all vectors.

Vectors are dealt into blocks, each with a forest of its own in one task; queries stream through all.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 40
SYMBOLS = 4
AXES = 64
MISSED = 0.05  # accepted chance to miss a neighbour as near as the last one returned
BLOCK_ROWS = 1 << 18
LEAST_BLOCKS = 24
FIT_ROWS = 1 << 13  # vectors that give each query a first bound on how near its neighbours are

FOUND = "query_id long, vec_id long, score double"
FOUND_ARROW = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not NULL, not zero, and made of finite numbers only."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


@lru_cache(maxsize=2)
def rotations(width: int) -> np.ndarray:
    """Random axes for each tree and symbol, the same in every task."""
    rng = np.random.default_rng(20)
    return np.stack([np.linalg.qr(rng.normal(size=(width, min(width, AXES))))[0] for _ in range(TREES * SYMBOLS)]).astype("f4")


def hash_strings(vectors: np.ndarray) -> np.ndarray:
    """The string of each vector in each tree, as an integer with the first symbol in front."""
    turned = rotations(vectors.shape[1])
    strings = np.zeros((TREES, len(vectors)), "i8")
    for k in range(TREES * SYMBOLS):
        sides = vectors @ turned[k]
        axis = np.abs(sides).argmax(axis=1)
        symbol = 2 * axis + (sides[np.arange(len(vectors)), axis] > 0)
        strings[k // SYMBOLS] = strings[k // SYMBOLS] * (2 * AXES) + symbol
    return strings


@lru_cache(maxsize=2)
def _agreement(axes: int) -> tuple[np.ndarray, np.ndarray]:
    """How likely two vectors share a symbol, by their cosine, measured on random pairs."""
    rng, cosines = np.random.default_rng(21), np.linspace(-1, 1, 81)
    a, b = rng.normal(size=(2, 8192, axes))
    own = np.abs(a).argmax(axis=1)
    rows, shares = np.arange(len(a)), []
    for c in cosines:
        other = c * a + np.sqrt(1 - c * c) * b
        shares.append(np.mean((np.abs(other).argmax(axis=1) == own) & (other[rows, own] * a[rows, own] > 0)))
    return cosines, np.maximum.accumulate(shares)


def missed(cosine: float, symbols: int, width: int) -> float:
    """The chance that no tree shares a prefix of so many symbols with a vector at this cosine."""
    return (1 - np.interp(cosine, *_agreement(min(width, AXES))) ** symbols) ** TREES


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype("f8")
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


@dataclass
class Forest:
    """Vectors with the sorted strings of each tree."""

    ids: np.ndarray
    vectors: np.ndarray
    order: list[np.ndarray] = field(default_factory=list)
    strings: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self):
        for tree in hash_strings(self.vectors.astype("f4")):
            order = np.argsort(tree, kind="stable").astype("i4")
            self.order.append(order)
            self.strings.append(tree[order])

    def search(self, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> Iterator[tuple]:
        """For each query its ``k`` nearest vectors found, as (query id, vector id, cosine)."""
        width = queries.shape[1]
        strings = hash_strings(queries.astype("f4"))
        spans = []
        for symbols in range(SYMBOLS, 0, -1):
            unit = (2 * AXES) ** (SYMBOLS - symbols)
            first = strings // unit * unit
            spans.append([(np.searchsorted(s, f), np.searchsorted(s, f + unit)) for s, f in zip(self.strings, first, strict=True)])
        for at, own in enumerate(ids):
            for symbols in range(SYMBOLS, -1, -1):
                seen = self._seen(spans[SYMBOLS - symbols], at) if symbols else np.arange(len(self.ids))
                seen = seen[self.ids[seen] != own]
                scores = np.einsum("ij,j->i", self.vectors[seen], queries[at])
                best = np.lexsort((self.ids[seen], -scores))[:k]
                near = max(floors[at], scores[best[-1]] if len(best) == k else -1)
                if symbols == 0 or missed(near, symbols, width) <= MISSED:
                    break
            yield from zip([own] * len(best), self.ids[seen[best]], scores[best], strict=True)

    def _seen(self, spans: list[tuple], at: int) -> np.ndarray:
        mark = np.zeros(len(self.ids), bool)
        for order, (first, end) in zip(self.order, spans, strict=True):
            mark[order[first[at] : end[at]]] = True
        return np.flatnonzero(mark)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _add_floors(sample: np.ndarray, k: int) -> Callable:
    """Each query with the cosine of its k-th nearest vector in the sample, less itself."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            floors = np.full(len(batch), -1.0)
            for at in range(0, len(batch) if len(sample) > k else 0, 512):
                near = _unit(_matrix(batch["embedding"].slice(at, 512))) @ sample.T
                floors[at : at + 512] = -np.partition(-near, k, axis=1)[:, k]
            yield pa.record_batch([batch["vec_id"], batch["embedding"], pa.array(floors)], ["vec_id", "embedding", "floor"])

    return add


def _search(k: int) -> Callable:
    """Builds the forest of a block from its vectors, which come first, and sends the queries through."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, forest = [], [], None
        for batch in batches:
            is_query = batch["floor"].is_valid().to_numpy(zero_copy_only=False)
            split = int(np.argmax(is_query)) if is_query.any() else len(batch)
            if split:
                rows = batch.slice(0, split)
                ids.append(rows["vec_id"].to_numpy())
                vectors.append(_unit(_matrix(rows["embedding"])))
            if split < len(batch) and ids:
                forest = forest or Forest(np.concatenate(ids), np.concatenate(vectors))
                rows = batch.slice(split)
                found = list(forest.search(rows["vec_id"].to_numpy(), _unit(_matrix(rows["embedding"])), rows["floor"].to_numpy(), k))
                if found:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), FOUND_ARROW, strict=True)], schema=FOUND_ARROW)

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors nearest to each query that the forest finds, itself left out, nearest first.

    Both tables have vec_id and embedding. Nearness is the cosine in double precision; ties go to the
    smaller vec_id. Vectors without an id or a direction take no part, nor do those of another length
    than most. Of equal vectors the first k + 1 can be results, and no other could. Columns: query_id,
    rank (from 1), vec_id, score. Without candidates there is no row.
    """
    spark = vectors.sparkSession
    fit = vectors.where(F.col("vec_id").isNotNull() & usable("embedding")).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    widths = fit.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, n = widths
    fit = fit.where(F.size("embedding") == width)
    queries = queries.where(F.col("vec_id").isNotNull() & usable("embedding") & (F.size("embedding") == width))

    sample = fit.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("embedding").toArrow()["embedding"].combine_chunks()
    floors = queries.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(
        _add_floors(_unit(_matrix(sample)), k), fit.select("*", F.lit(0.0).alias("floor")).schema
    )
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = fit.withColumn("_copy", F.row_number().over(copies)).where(f"_copy <= {k + 1}").drop("_copy")

    blocks = max(LEAST_BLOCKS, -(-n // BLOCK_ROWS))
    rows = rows.select("*", F.lit(None).cast("double").alias("floor"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    everywhere = floors.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    dealt = rows.unionByName(everywhere).repartitionById(blocks, "block").sortWithinPartitions(F.col("floor").asc_nulls_first())
    found = dealt.select("vec_id", "embedding", "floor").mapInArrow(_search(k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")
