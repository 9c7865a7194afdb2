"""Connected components of a graph given by its edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import stage


def _star(edges: DataFrame, upward: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest of them: those above the node, or all up to it.

    Minima are combined inside each task before the shuffle, and joined back, so a node that most
    others are tied to is never gathered in one place.
    """
    pairs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    if upward:
        pairs = pairs.union(pairs.select("other", "node"))
    least = pairs.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    joined = pairs.join(least, "node")
    moved = joined.where("other > node" if upward else "true").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("node", "least")).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` of every node with an edge; the root is the smallest node of its component.

    ``edges`` has the columns ``a, b`` of type long. Each round is written to the shared folder,
    which cuts the lineage. The number of rounds grows with the logarithm of the longest path.
    """
    edges = edges.where("a != b").select("a", "b").distinct()
    seen = None
    while True:
        edges, count = stage(edges.sparkSession, _star(_star(edges, upward=True), upward=False), "components")
        state = count, edges.agg(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()[0]
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        seen = state
