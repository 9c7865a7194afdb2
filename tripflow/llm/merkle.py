"""A manifest of a dataset as a tree of SHA-256 digests, and proofs that a row belongs to it.

The rows of each source are the leaves of one tree, in order of their ids. While several nodes
remain, every three consecutive ones become the digest of their concatenated digests. The roots of
all sources, in order of the source, are the leaves of the top tree.

A parent keeps a copy of the hash state as it was before each of its children. To fold a changed
child into its parent, that state is resumed with the new digest and the siblings to its right;
what stands to the left isn't hashed again.

Trees are built in subtrees of up to 729 leaves, one task each, whose tops are the leaves of the next
round. The way back down hands every subtree the siblings that stand above it.
"""

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.ordered import ranked, runs, to_batches
from tripflow.session import stage

FANOUT = 3
SUBTREE_LEVELS = 6
SUBTREE = FANOUT**SUBTREE_LEVELS

NODE = "tree string, at long, digest string, size long"
PLACE = "tree string, at long, path string, subroot string"
PROOF = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"
PROOF_ARROW = pa.schema([("doc_id", pa.int64()), *((name, pa.string()) for name in ("leaf", "subroot", "proof_sha256", "folded_root"))])
NODE_ARROW = pa.schema([("tree", pa.string()), ("at", pa.int64()), ("digest", pa.string()), ("size", pa.int64())])
PLACE_ARROW = pa.schema([("tree", pa.string()), ("at", pa.int64()), ("path", pa.string()), ("subroot", pa.string())])


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, a colon and the text; NULL as a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def build(digests: list[str], whole: bool) -> tuple[str, list[list[tuple]]]:
    """The top of a subtree, and for each level and node (left siblings, kept state, right siblings).

    A whole tree ends when one node remains; part of a larger tree always has all its levels.
    """
    levels: list[list[tuple]] = []
    while len(digests) > 1 if whole else len(levels) < SUBTREE_LEVELS:
        slots, parents = [], []
        for first in range(0, len(digests), FANOUT):
            children, state = digests[first : first + FANOUT], hashlib.sha256()
            for k, child in enumerate(children):
                slots.append(("".join(children[:k]), state.copy(), "".join(children[k + 1 :])))
                state.update(child.encode())
            parents.append(state.hexdigest())
        levels.append(slots)
        digests = parents
    return digests[0], levels


def fold(digest: str, path: Iterable[tuple]) -> str:
    """The root that follows when a node has this digest, by resuming the state kept in each parent."""
    for _, kept, right in path:
        state = kept.copy()
        state.update((digest + right).encode())
        digest = state.hexdigest()
    return digest


def _own_path(levels: list[list[tuple]], at: int) -> list[tuple]:
    return [slots[at // FANOUT**k] for k, slots in enumerate(levels)]


def _write_path(path: list[tuple]) -> str:
    return ",".join(f"{left}:{right}" for left, _, right in path)


def _read_path(text: str) -> list[tuple]:
    """The siblings above a subtree; states are hashed once for all its leaves."""
    pairs = [level.split(":") for level in text.split(",")] if text else []
    return [(left, hashlib.sha256(left.encode()), right) for left, right in pairs]


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found():
        for (tree, subtree), rows in runs(batches, 2):
            rows = list(rows)
            size = rows[0][4]
            yield tree, subtree, build([r[3] for r in rows], size <= SUBTREE)[0], -(-size // SUBTREE)

    return to_batches(found(), NODE_ARROW)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every node of a subtree the siblings on its way to the root."""

    def found():
        for (tree, _), rows in runs(batches, 2):
            *_, path, subroot = next(rows)
            rows = list(rows)
            _, levels = build([r[3] for r in rows], rows[0][4] <= SUBTREE)
            for at, row in enumerate(rows):
                yield tree, row[2], ",".join(filter(None, (_write_path(_own_path(levels, at)), path))), subroot

    return to_batches(found(), PLACE_ARROW)


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found():
        for _, rows in runs(batches, 2):
            *_, path, subroot = next(rows)
            rows, above = list(rows), _read_path(path)
            siblings_above = "".join(left + right for left, _, right in above)
            _, levels = build([r[3] for r in rows], rows[0][4] <= SUBTREE)
            for at, (*_, leaf, _, changed, doc_id, _, _) in enumerate(rows):
                own = _own_path(levels, at)
                siblings = "".join(left + right for left, _, right in own) + siblings_above
                yield doc_id, leaf, subroot, hashlib.sha256(siblings.encode()).hexdigest(), fold(fold(changed, own), above)

    return to_batches(found(), PROOF_ARROW)


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Rows of one subtree side by side in one task, in order, its place in the larger tree first."""
    return nodes.repartition("tree", "subtree").sortWithinPartitions("tree", "subtree", "at")


def _in_subtrees(nodes: DataFrame) -> DataFrame:
    return nodes.select("tree", F.floor(F.col("at") / SUBTREE).alias("subtree"), "at", "digest", "size", *(c for c in nodes.columns if c in ("changed", "doc_id")))


def _with_places(nodes: DataFrame, places: DataFrame) -> DataFrame:
    """Nodes in subtrees, led by the row that says what stands above each subtree."""
    heads = places.select("tree", F.col("at").alias("subtree"), F.lit(-1).cast("long").alias("at"), "path", "subroot")
    return _subtrees(_in_subtrees(nodes).unionByName(heads, allowMissingColumns=True))


def _grow(nodes: DataFrame, name: str) -> tuple[list[DataFrame], list[DataFrame]]:
    """The nodes of every round of subtrees, and the roots of the trees that end in each round."""
    rounds, roots = [nodes], []
    while True:
        subtrees = _subtrees(_in_subtrees(rounds[-1]).select("tree", "subtree", "at", "digest", "size"))
        tops, _ = stage(nodes.sparkSession, subtrees.mapInArrow(_tops, NODE), name)
        roots.append(tops.where("size = 1"))
        rounds.append(tops.where("size > 1"))
        if rounds[-1].isEmpty():
            return rounds[:-1], roots


def _hand_down(rounds: list[DataFrame], roots: list[DataFrame], above: DataFrame) -> DataFrame:
    """What stands above each subtree of leaves, from what stands above each tree."""
    places = None
    for k in reversed(range(len(rounds))):
        own = roots[k].select("tree", "at").join(above.select("tree", "path", "subroot"), "tree")
        heads = own if places is None else own.unionByName(places)
        if k == 0:
            return heads
        places = _with_places(rounds[k], heads).mapInArrow(_places, PLACE)
    raise ValueError("a tree has at least one round")


def manifest(documents: DataFrame, changed: Column | None = None) -> DataFrame:
    """One row per document with its leaf, the root of its source, its proof and the root of all.

    ``proof_sha256`` is the digest of all siblings on the way to the root, level by level from left
    to right. ``folded_root`` is the root that follows when the text reads as in ``changed`` and all
    else is as it was; ``verified`` tells whether it's the root. Documents with the same id are
    ordered by leaf; NULL ids come first and NULL sources are a source. An empty table gives no row.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaf = leaf_digest(*fields, "text")
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))  # sorts as the source does
    leaves = documents.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), leaf.alias("digest"), (leaf if changed is None else leaf_digest(*fields, changed)).alias("changed"))
    leaves = ranked(leaves, "tree", ["doc_id", "digest"], "manifest-leaves", leaves.columns).withColumnsRenamed({"rank": "at", "group_size": "size"})
    rounds, roots = _grow(leaves, "manifest-subtrees")
    subroots = roots[0]
    for more in roots[1:]:
        subroots = subroots.unionByName(more)

    top = ranked(subroots.select(F.lit("").alias("all"), "tree", "digest"), "all", ["tree"], "manifest-sources", ["all", "tree", "digest"])
    sources = top.select(F.col("all").alias("tree"), F.col("rank").alias("at"), "digest", F.col("group_size").alias("size"), F.col("tree").alias("source"))
    top_rounds, top_roots = _grow(sources, "manifest-top")
    root = top_roots[-1].select("digest").first()
    no_siblings = top_roots[-1].select("tree", F.lit("").alias("path"), F.lit("").alias("subroot"))
    above = _with_places(sources, _hand_down(top_rounds, top_roots, no_siblings)).mapInArrow(_places, PLACE)
    above = sources.join(above.select("at", "path"), "at").select(F.col("source").alias("tree"), "path", F.col("digest").alias("subroot"))

    columns = ["tree", "subtree", "at", "digest", "size", "changed", "doc_id", "path", "subroot"]
    proofs = _with_places(leaves, _hand_down(rounds, roots, above)).select(*columns).mapInArrow(_proofs, PROOF)
    root = F.lit(root and root[0])
    return proofs.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
