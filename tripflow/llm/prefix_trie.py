"""The trie of conversations: every opening that conversations share, with totals over what follows it.

A node stands for one sequence of first turns. Its totals sum over its subtree, and are found by
time-forward processing: nodes are sorted by level, deepest first, and each sends its totals ahead to
its parent through a priority queue, which delivers them when the parent's turn comes. A queue that
grows beyond a fixed size writes sorted runs to a temporary file of its task.

The trie is cut into shards, each the subtree below a node with few turns under it. One task handles
a shard at a time. Nodes above the cuts then take in the totals of the shards' roots in the same way.
"""

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.ordered import ranked, runs, to_batches
from tripflow.session import stage

TURN_BLOCK = 4096  # turns of one conversation that one task sums up at a time
ID_BLOCK = 4096  # ids that are joined into one text at a time
LEAST_SHARD, LARGEST_SHARD, SHARDS = 1 << 10, 1 << 20, 256
QUEUE_SIZE = 1 << 17

KEY = ["depth", "k1", "k2"]
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
TOTALS = "conv_id long, depth long, parent_conv_id long, p1 long, p2 long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
TOTALS_ARROW = pa.schema(
    [*((c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "p1", "p2", "n_convs", "n_children", "n_leaves", "saved_tokens")), ("ends_sha256", pa.string())]
)
ENDS_ARROW = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("ends_sha256", pa.string())])
NO_ENDS = hashlib.sha256(b"").hexdigest()


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``size`` of them in memory."""

    def __init__(self, size: int = QUEUE_SIZE):
        self.size, self.held, self.spilled = size, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.held, item)
        if len(self.held) > self.size:
            run = self._written(sorted(self.held))
            self.held = []
            heapq.heappush(self.spilled, (next(run), len(self.spilled), run))

    @staticmethod
    def _written(items: list) -> Iterator[tuple]:
        """The items, read back one by one from a file that goes with its last reader."""
        file = tempfile.TemporaryFile()
        for item in items:
            pickle.dump(item, file)
        file.seek(0)
        return (pickle.load(file) for _ in range(len(items)))

    def first(self) -> tuple | None:
        heads = [*self.held[:1], *(s[0] for s in self.spilled[:1])]
        return min(heads, default=None)

    def pop(self) -> tuple:
        item = self.first()
        if self.held and self.held[0] == item:
            return heapq.heappop(self.held)
        _, number, run = heapq.heappop(self.spilled)
        following = next(run, None)
        if following is not None:
            heapq.heappush(self.spilled, (following, number, run))
        return item


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Each turn's place in its conversation, from 0, with a digest of role and text, and its length.

    Turns are ordered by ``turn`` (NULL first), then role and text. NULL roles and texts are empty.
    Rows without a conversation are left out. Columns: conv_id, content, code_points, rank, group_size.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    content = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text"))))
    turns = turns.select("*", content.alias("content"), F.length("text").cast("long").alias("code_points"))
    return ranked(turns, "conv_id", ["turn", "role", "text"], "turns", ["conv_id", "content", "code_points"])


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn the key of the opening that ends with it, and that of the opening before.

    A key is the running XOR of 128-bit hashes of the turns and their places, so parts of a long
    conversation can be summed up apart.
    """
    place = [F.col("position"), F.col("content")]
    turns = turns.withColumns({"h1": F.xxhash64(*place), "h2": F.xxhash64(F.lit("second"), *place), "_block": F.floor(F.col("position") / TURN_BLOCK)})
    so_far = Window.partitionBy("conv_id", "_block").orderBy("position")
    turns = turns.withColumns({"k1": F.bit_xor("h1").over(so_far), "k2": F.bit_xor("h2").over(so_far)})
    blocks = turns.where(f"n_turns > {TURN_BLOCK}").groupBy("conv_id", "_block").agg(F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2"))
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "_block", F.bit_xor("b1").over(before).alias("b1"), F.bit_xor("b2").over(before).alias("b2"))
    turns = turns.join(blocks, ["conv_id", "_block"], "left")
    keys = {k: F.col(k).bitwiseXOR(F.coalesce(b, F.lit(0))) for k, b in (("k1", "b1"), ("k2", "b2"))}
    turns = turns.withColumns(keys).withColumns({"p1": F.col("k1").bitwiseXOR(F.col("h1")), "p2": F.col("k2").bitwiseXOR(F.col("h2"))})
    return turns.select("conv_id", (F.col("position") + 1).alias("depth"), "k1", "k2", "p1", "p2", "code_points", "n_turns")


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found():
        for key, blocks in runs(batches, 2):
            digest, comma = hashlib.sha256(), ""
            for *_, ids in blocks:
                digest.update((comma + ids).encode())
                comma = ","
            yield *key, digest.hexdigest()

    return to_batches(found(), ENDS_ARROW)


def _ends(prefixes: DataFrame, members: DataFrame) -> DataFrame:
    """Per node the digest of the ids of the conversations that end there, in blocks of ids."""
    last = prefixes.where("depth = n_turns").select("k1", "k2", "conv_id")
    none = F.lit(0).cast("long")
    last = last.unionByName(members.where("n_turns = 0").select(none.alias("k1"), none.alias("k2"), "conv_id"))
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = last.groupBy("k1", "k2", block).agg(ids.alias("ids"))
    return blocks.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "block").mapInArrow(_end_digests, "k1 long, k2 long, ends_sha256 string")


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of all nodes of each shard. A node's row leaves with its parent's id, the root's without."""

    def found():
        for _, nodes in runs(batches, 3):
            queue = SpillingQueue()
            for *_, up, k1, k2, p1, p2, conv_id, n_convs, code_points, ends, children, leaves, saved in nodes:
                while (sent := queue.first()) and sent[:3] == (up, k1, k2):
                    _, _, _, child, child_convs, below, child_leaves, child_saved, child_ends = queue.pop()
                    yield child, 1 - up, conv_id, k1, k2, child_convs, below, child_leaves, child_saved, child_ends
                    children, leaves, saved = children + 1, leaves + child_leaves, saved + child_saved
                saved += (n_convs - 1) * code_points
                queue.push((up + 1, p1, p2, conv_id, n_convs, children, leaves or 1, saved, ends))
            while sent := queue.first():
                up, p1, p2, conv_id, *counts = queue.pop()
                yield conv_id, 1 - up, None, p1, p2, *counts

    return to_batches(found(), TOTALS_ARROW)


def _time_forward(nodes: DataFrame) -> DataFrame:
    """Nodes go through the queues shard by shard, deepest first."""
    shard, own = ["s0", "s1", "s2"], ["k1", "k2", "p1", "p2", "conv_id", "n_convs", "code_points", "ends_sha256"]
    nodes = nodes.select(*shard, (-F.col("depth")).alias("up"), *own, "n_children", "n_leaves", "saved_tokens")
    return nodes.repartition(*shard).sortWithinPartitions(*shard, "up", "k1", "k2").mapInArrow(_totals, TOTALS)


def prefix_trie(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per node of the trie, from the textless root down.

    ``turns`` has conv_id, position (from 0, without gaps), content, code_points and n_turns (of the
    conversation); ``members`` has conv_id and n_turns of every conversation, those without turns too.
    Per node: conv_id, its smallest member; depth; parent_conv_id; n_convs, its members; n_children;
    n_leaves in its subtree; saved_tokens, what sharing the openings saves over the subtree; and
    ends_sha256, a digest of the ids of the members that end here. No members give no row.
    """
    spark = turns.sparkSession
    prefixes, n_turns = stage(spark, _prefixes(turns), "trie-turns")
    one = F.count(F.lit(1)).alias("n_convs")
    same = [F.min(c).alias(c) for c in ("p1", "p2", "code_points")]
    nodes = prefixes.groupBy(*KEY).agg(one, F.min("conv_id").alias("conv_id"), *same, F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight"))
    zero = F.lit(0).cast("long")
    root = members.groupBy().agg(one, F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    root = root.select(*(zero.alias(c) for c in (*KEY, "p1", "p2", "code_points")), "n_convs", "conv_id", F.lit((1 << 63) - 1).alias("weight"))
    nodes = nodes.unionByName(root).join(_ends(prefixes, members), ["k1", "k2"], "left")
    nodes = nodes.withColumns({"ends_sha256": F.coalesce("ends_sha256", F.lit(NO_ENDS)), "n_children": zero, "n_leaves": zero, "saved_tokens": zero})
    nodes, _ = stage(spark, nodes, "trie-nodes")

    # A shard is the subtree of the topmost node on a path with no more than this many turns below.
    largest = max(LEAST_SHARD, min(LARGEST_SHARD, n_turns // SHARDS))
    upper, lower = nodes.where(F.col("weight") > largest), nodes.where(F.col("weight") <= largest)
    cut = prefixes.join(upper.select(*KEY), KEY, "left_anti").groupBy("conv_id").agg(F.min(F.struct(*KEY)).alias("cut"))
    lower = lower.join(cut, "conv_id").withColumns({"s0": F.col("cut.depth"), "s1": F.col("cut.k1"), "s2": F.col("cut.k2")})
    inside, _ = stage(spark, _time_forward(lower), "trie-shards")

    tops = inside.where("parent_conv_id IS NULL").drop("parent_conv_id").withColumn("above", F.col("depth") - 1)
    sums = tops.groupBy(F.col("above").alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    upper = upper.select(*KEY, "p1", "p2", "conv_id", "n_convs", "code_points", "ends_sha256")
    counted = upper.join(sums, KEY, "left").na.fill(0, ["n_children", "n_leaves", "saved_tokens"])
    over = _time_forward(counted.withColumns({"s0": zero, "s1": zero, "s2": zero}))
    parents = upper.select(F.col("depth").alias("above"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    tops = tops.join(parents, ["above", "p1", "p2"])
    return inside.where("parent_conv_id IS NOT NULL").select(*RESULT).unionByName(tops.select(*RESULT)).unionByName(over.select(*RESULT))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of all conversations as they are (see ``ordered_turns`` and ``prefix_trie``)."""
    turns = ordered_turns(conversations).withColumnsRenamed({"rank": "position", "group_size": "n_turns"})
    return prefix_trie(turns, turns.where("position = 0").select("conv_id", "n_turns"))
