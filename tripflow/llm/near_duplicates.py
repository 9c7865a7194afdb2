"""Near duplicates: all pairs of texts whose sets of five-word runs have a Jaccard similarity of
0.8 or more, found by a chosen-path join.

1. Texts with equal sets are one node. A node's MinHash values are shared tokens drawn at random
   from its set.
2. Each run splits the nodes by a few of these tokens, and splits buckets again by further tokens
   of the path that led to them, until they are small. Small buckets are compared pair by pair.
   Buckets that fit into one task are split to the end there; only larger ones are shuffled again.
   Similar sets share a path in most runs, but less often the more splits it takes. Sets that
   needed many splits therefore go through further runs, until a pair at the threshold is missed
   less than once in a hundred times at the depth that was reached.
3. Sets in a large bucket that resemble its first member leave it tied to that member. A set that
   is only similar to one of those can't be far from the member either, so it is tied as well.
   Thousands of near copies therefore cost one comparison each, not one per pair.
4. These loose ties form small classes. Within each, full sets are compared in blocks for the
   links that really hold, so every reported link is exact.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import components
from tripflow.llm.shingles import SHINGLE_WORDS, mix, shingles, word_hashes
from tripflow.session import new_workspace, stage

SIMILARITY = 0.8
TOKENS = 128
#: Every node takes part in this many runs, and in more where ``MISSED`` asks for them.
RUNS = 10
MISSED = 0.01
SMALL_BUCKET = 48
#: Buckets of up to this many nodes (half a kilobyte each) are split further inside one task.
TASK_BUCKET = 4096
#: Estimates from 128 tokens are off by 0.04 on average; these bounds leave room for that.
CANDIDATE, NEAR_FIRST, TIED_TO_FIRST = 0.62, 0.6, 0.3
#: Classes are compared in blocks of about this many nodes, and of about this many word runs.
CLASS_BLOCK, CLASS_BLOCK_SHINGLES = 1000, 1_000_000
BUCKETS = 1 << 20

_FACTORS = np.random.default_rng(23).integers(0, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct runs of five words; a text of one to four words is one run of its own."""
    words = word_hashes(text)
    return np.unique(shingles(words, min(SHINGLE_WORDS, max(1, len(words)))))


def _node(found: np.ndarray) -> int | None:
    """One number for equal sets; none for the empty set."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None


def node_column(text: Column) -> Column:
    """The ``node`` of each text, as ``near_duplicates`` reports it."""

    @F.pandas_udf("long")
    def nodes(texts: pd.Series) -> pd.Series:
        return pd.Series([_node(shingle_set(t)) for t in texts], dtype="Int64")

    return nodes(text)


def tokens(found: np.ndarray) -> np.ndarray:
    """MinHash values of a set."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(found), 4096):
        least = np.minimum(least, (found[start : start + 4096, None] * _FACTORS).min(axis=0))
    return (least >> np.uint64(32)).astype("<u4")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u4").reshape(-1, TOKENS)


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def signatures(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id, node, tokens, n_shingles``: equal sets have the same node; texts without words have none."""

    def sign(batches):
        for batch in batches:
            nodes, values, sizes = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py())
                nodes.append(_node(found))
                values.append(tokens(found).tobytes() if len(found) else None)
                sizes.append(len(found))
            arrays = [batch.column("id"), pa.array(nodes, pa.int64()), pa.array(values, pa.binary()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "node", "tokens", "n_shingles"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(sign, "id long, node long, tokens binary, n_shingles long")


def _starts(done: int, runs: int) -> np.ndarray:
    """The empty paths that the runs from ``done`` to ``runs`` start with."""
    return mix(np.arange(done + 1, runs + 1, dtype=np.uint64) << np.uint64(32))


def _drawn(paths: np.ndarray) -> np.ndarray:
    """Which tokens each path is split by next: 1 / 0.8 of them on average."""
    return mix(paths[:, None] ^ mix(np.arange(1, TOKENS + 1, dtype=np.uint64))) < np.uint64(2**64 / (SIMILARITY * TOKENS))


def _steps(paths: np.ndarray, values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next step of each path with the row it belongs to. Tokens are drawn by the path, so that
    all sets in a bucket are split by the same draw; row ``rows[i]`` of ``values`` is on ``paths[i]``."""
    different, which = np.unique(paths, return_inverse=True)
    at, token = np.nonzero(_drawn(different)[which])
    drawn = values[rows[at], token].astype(np.uint64) << np.uint64(8) | token.astype(np.uint64)
    return mix(paths[at] * np.uint64(31) + mix(drawn)), rows[at]


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_numpy().view(np.uint64)
        steps, rows = _steps(paths, _matrix(batch.column("tokens")), np.arange(len(paths)))
        yield _batch(path=steps.view(np.int64), node=batch.column("node").to_numpy()[rows])


def _alike(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The share of equal tokens of each pair of rows."""
    shares = [(values[left[k : k + 8192]] == values[right[k : k + 8192]]).mean(axis=1) for k in range(0, len(left), 8192)]
    return np.concatenate(shares) if shares else np.zeros(0)


def _search(path: np.ndarray, node: np.ndarray, values: np.ndarray, depth: int, small: int, enough: int) -> Iterator[pa.RecordBatch]:
    """Split whole buckets until all are small. All buckets take each step together.

    Gives the ties ``a, b``, and for nodes on a path of more than ``enough`` splits ``a, splits``.
    """
    order = np.argsort(node, kind="stable")
    path, node, values = path[order].view(np.uint64), node[order], values[order]
    rows = np.arange(len(path))
    while len(path):
        order = np.lexsort((rows, path))
        path, rows = path[order], rows[order]
        starts = np.flatnonzero(np.concatenate([[True], path[1:] != path[:-1]]))
        sizes = np.diff(np.append(starts, len(path)))
        first, size = np.repeat(rows[starts], sizes), np.repeat(sizes, sizes)

        inside, at_path = rows[size <= small], path[size <= small]
        for lag in range(1, small):  # row i with row i + lag, for all small buckets at once
            at = np.flatnonzero(at_path[:-lag] == at_path[lag:])
            if not len(at):
                break
            at = at[_alike(values, inside[at], inside[at + lag]) >= CANDIDATE]
            yield _ties(node[inside[at]], node[inside[at + lag]])

        path, rows, first = path[size > small], rows[size > small], first[size > small]
        alike = _alike(values, rows, first)
        yield _ties(node[first[alike >= TIED_TO_FIRST]], node[rows[alike >= TIED_TO_FIRST]])
        path, rows = path[alike < NEAR_FIRST], rows[alike < NEAR_FIRST]
        depth += 1
        if depth > enough:
            yield _ties(np.unique(node[rows]), None, depth)
        path, rows = _steps(path, values, rows)


def _ties(a: np.ndarray, b: np.ndarray | None, splits: int | None = None) -> pa.RecordBatch:
    ends = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)
    return pa.RecordBatch.from_arrays([pa.array(a), ends, pa.array([splits] * len(a), pa.int32())], ["a", "b", "splits"])


def _search_buckets(depth: int, small: int, enough: int) -> Callable:
    """Search buckets whose rows come sorted by path, a few thousand rows of whole buckets at a time."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append((batch.column("path").to_numpy(), batch.column("node").to_numpy(), _matrix(batch.column("tokens"))))
            rows += len(batch)
            if rows >= 2 * TASK_BUCKET:
                path, node, values = (np.concatenate(c) for c in zip(*held))
                whole = int(np.searchsorted(path, path[-1]))  # the last bucket may go on in the next batch
                yield from _search(path[:whole], node[:whole], values[:whole], depth, small, enough)
                held, rows = [(path[whole:], node[whole:], values[whole:])], len(path) - whole
        if rows:
            yield from _search(*(np.concatenate(c) for c in zip(*held)), depth, small, enough)

    return search


def _compare_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = (_matrix(batch.column("tokens")) == _matrix(batch.column("first_tokens"))).mean(axis=1)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("path", "node", "tokens", "first")), pa.array(alike)], ["path", "node", "tokens", "first", "alike"])


def miss_chance(depth: int, runs: int) -> float:
    """How likely a pair at the threshold shares no path of ``depth`` splits in any of the runs.

    All nodes start a run with the same draws, so these are counted. All runs draw from the same
    tokens, so the chance is taken over the number of equal ones.
    """
    equal = np.arange(TOKENS + 1)
    chance = np.array([math.comb(TOKENS, k) * SIMILARITY**k * (1 - SIMILARITY) ** (TOKENS - k) for k in range(TOKENS + 1)])
    parted = np.zeros(TOKENS + 1)
    for _ in range(depth - 1):
        parted = (1 - (1 - parted) / (SIMILARITY * TOKENS)) ** equal
    return float(chance @ (1 - equal / TOKENS * (1 - parted)) ** _drawn(_starts(0, runs)).sum())


def runs_needed(depth: int) -> int:
    """The runs after which a pair at the threshold is missed less often than ``MISSED``."""
    runs = RUNS
    while miss_chance(depth, runs) >= MISSED:
        runs += 1
    return runs


def candidate_ties(nodes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of nodes that tie all similar ones together, directly or through others.

    Nodes that were split more often than the runs so far allow for go through further runs.
    """
    spark = nodes.sparkSession
    folder = new_workspace(spark, "near-ties")
    done, runs, part = 0, RUNS, nodes
    while True:
        _tie(part, done, runs, f"{folder}/runs={runs}")
        deep = spark.read.schema("a long, b long, splits int").parquet(f"{folder}/runs={runs}").where("splits IS NOT NULL")
        depth = deep.agg(F.max("splits")).first()[0]
        if depth is None:
            return spark.read.schema("a long, b long").parquet(folder).where("b IS NOT NULL").select("a", "b")
        part, _ = stage(spark, nodes.join(deep.select(F.col("a").alias("node")).distinct(), "node", "left_semi"), "near-deep")
        done, runs = runs, runs_needed(depth)


def _tie(nodes: DataFrame, done: int, runs: int, folder: str) -> None:
    """Write the ties ``a, b`` that the runs from ``done`` to ``runs`` find, and as ``a, splits`` the
    nodes with a path of more splits than that many runs allow for."""
    spark = nodes.sparkSession
    enough = 1
    while runs_needed(enough + 1) <= runs:
        enough += 1
    starts = F.explode(F.array(*(F.lit(int(x)) for x in _starts(done, runs).view(np.int64))))
    open_, depth, ties = nodes.select(starts.alias("path"), "node", "tokens"), 1, "a long, b long, splits int"
    while True:
        paths, _ = stage(spark, open_.mapInArrow(_split, "path long, node long"), "near-paths")
        sizes = paths.groupBy("path").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("first")).where("size > 1")
        live, _ = stage(spark, paths.join(sizes, "path"), "near-buckets")
        fitting = live.where(F.col("size") <= TASK_BUCKET).join(nodes, "node").select("path", "node", "tokens")
        search = _search_buckets(depth, SMALL_BUCKET, enough)
        fitting.repartition("path").sortWithinPartitions("path").mapInArrow(search, ties).distinct().write.mode("append").parquet(folder)
        large = live.where(F.col("size") > TASK_BUCKET)
        if large.isEmpty():
            return
        large = large.join(nodes, "node")
        first = large.where("node = first").select("path", F.col("tokens").alias("first_tokens")).dropDuplicates(["path"])
        compared = large.join(first, "path").select("path", "node", "tokens", "first", "first_tokens").mapInArrow(_compare_first, "path long, node long, tokens binary, first long, alike double")
        compared, _ = stage(spark, compared, "near-first")
        found = compared.where(F.col("alike") >= TIED_TO_FIRST).select(F.col("first").alias("a"), F.col("node").alias("b"), F.lit(None).cast("int").alias("splits"))
        open_ = compared.where(F.col("alike") < NEAR_FIRST).select("path", "node", "tokens")
        depth += 1
        if depth > enough:
            found = found.union(open_.select("node", F.lit(None).cast("long"), F.lit(depth)))
        found.distinct().write.mode("append").parquet(folder)


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the full sets of each pair of blocks. Rows come sorted by ``root, left, right``.

    For each node: the documents it is linked to (``links``) and the smallest node it can be
    reached from within these blocks (``root``).
    """
    key, held = None, []

    def links() -> pa.RecordBatch:
        node, copies, block = (np.array([r[k] for r in held]) for k in ("node", "copies", "block"))
        sets = [np.frombuffer(r["shingles"], dtype=np.uint64) for r in held]
        sizes = np.array([len(s) for s in sets])
        _, place, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), sizes)
        shared = spread[place] > 1
        place, owner = np.unique(place[shared], return_inverse=True)[1], owner[shared]
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        order = np.argsort(place, kind="stable")
        place, owner = place[order], owner[order]
        for start in range(0, int(place.max(initial=-1)) + 1, 4096):
            inside = slice(*np.searchsorted(place, [start, start + 4096]))
            part = np.zeros((len(sets), 4096), dtype=np.float32)
            part[owner[inside], place[inside] - start] = 1
            common += part @ part.T
        linked = common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(linked, False)
        if key[1] != key[2]:
            linked &= block[:, None] != block  # pairs within a block are compared once, by themselves
        root = node.copy()
        while True:
            reached = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
            if (reached == root).all():
                return _batch(node=node, root=root, links=(linked * copies).sum(axis=1))
            root = reached

    for batch in batches:
        for row in batch.to_pylist():
            if key != (row["root"], row["left"], row["right"]):
                if held:
                    yield links()
                key, held = (row["root"], row["left"], row["right"]), []
            held.append(row)
    if held:
        yield links()


def _sets(docs: DataFrame, members: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``node, shingles`` of the members, from one document each.

    Other documents are passed over by a set of hash buckets of ids, which is broadcast and can't
    outgrow ``BUCKETS`` entries. The few that share a bucket by chance are dropped by the join.
    """
    buckets = members.select(F.pmod(F.xxhash64("least"), F.lit(BUCKETS)).alias("bucket")).distinct()
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS))).join(F.broadcast(buckets), "bucket", "left_semi")

    def describe(batches):
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array([_node(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    return texts.select("text").mapInArrow(describe, "node long, shingles binary").dropDuplicates(["node"])


def _compare_classes(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact links within each class. A class with many nodes or long texts is dealt to blocks, and
    every pair of blocks is compared in a group of its own."""
    blocks = F.ceil(F.greatest(F.col("size") / CLASS_BLOCK, F.col("shingles_in_class") / CLASS_BLOCK_SHINGLES)).cast("int")
    dealt = members.select("node", "root", "copies", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = dealt.select("node", "root", "copies", "block", other).withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
    keys = ["root", "left", "right"]
    return (
        pairs.join(sets, "node")
        .select(*keys, "node", "copies", "block", "shingles")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_exact_links, "node long, root long, links long")
    )


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id, class_id, class_size, n_links, node, class_node``.

    ``n_links`` counts the other documents with a similarity of 0.8 or more. Documents joined by
    links, directly or through others, form a class, named by its smallest id. Texts without words
    (null, empty, punctuation) are linked to nothing. Rows that repeat an id or have none are
    documents of their own; equal texts are always linked. An empty table gives no rows.
    ``node`` is equal for texts with equal sets of word runs; ``class_node`` is that of the class's
    smallest id, or the smallest one if no document of the class has an id.
    """
    spark = docs.sparkSession
    signed, _ = stage(spark, signatures(docs, id_column, text_column), "near-signatures")
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(F.first("tokens").alias("tokens"))
    copies = signed.where("node IS NOT NULL").groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"), F.first("n_shingles").alias("n_shingles"))
    nodes, _ = stage(spark, nodes, "near-nodes")
    loose = components(candidate_ties(nodes))

    members = loose.join(copies, "node")
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("shingles_in_class"))
    members, _ = stage(spark, members.join(sizes, "root"), "near-classes")
    compared, _ = stage(spark, _compare_classes(members, _sets(docs, members, id_column, text_column)), "near-links")

    exact = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    found = copies.join(exact, "node", "left").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = found.groupBy("root").agg(F.min(F.struct(F.col("least").isNull().alias("unnamed"), "least", "node")).alias("first"), F.sum("copies").alias("class_size"))
    found = found.join(classes, "root").select("node", F.col("first.least").alias("class_id"), F.col("first.node").alias("class_node"), "class_size", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.join(found, "node", "left").select(
        "id",
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "node",
        "class_node",
    )
