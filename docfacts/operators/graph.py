"""Graph operators as iterated joins: connected components and bounded breadth-first reach.

Both keep the graph as edge and label tables and iterate with equi-joins and
aggregations. Lineage is cut with ``checkpoint()`` every few rounds, so a
long iteration neither grows the plan nor replays from the start after an
executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.session import checkpoint_root, staged

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``src``, ``dst``): its smallest connected node.

    Alternates the two star steps of Kiveris et al. (2014): every node hangs its
    larger neighbours, then its smaller ones, on the least node it knows. Links
    stay as many as at the start and long chains fold in a logarithmic number of
    rounds, which end when nothing changes. Each round is written out, so a lost
    executor costs one round at most.
    """
    def links(pairs: DataFrame) -> DataFrame:
        return staged(pairs.filter(F.col("src") != F.col("dst")).distinct(), "components")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(src, dst))")).first())

    current = links(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")))
    before, after = None, state(current)
    while after != before:
        both = current.union(current.select("dst", "src"))
        least = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("_least"))
        large = links(both.join(least, "src").filter(F.col("dst") > F.col("src"))
                      .select(F.col("dst").alias("src"), F.col("_least").alias("dst")))
        least = large.groupBy("src").agg(F.min("dst").alias("_least"))
        current = links(large.join(least, "src").select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
                        .union(least))
        before, after = after, state(current)
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())


def bipartite_components(edges: DataFrame, left_nodes: DataFrame) -> DataFrame:
    """Label each left node with the smallest left node of its connected component.

    ``edges`` has columns ``(left, right)``; ``left_nodes`` has ``left`` and
    may hold nodes without edges, which label themselves. Every right node links
    its left nodes to the least of them.
    """
    edges = staged(edges.select("left", "right").dropna().distinct(), "components")
    hubs = edges.groupBy("right").agg(F.min("left").alias("dst"))
    found = connected_components(edges.join(hubs, "right").select(F.col("left").alias("src"), "dst"))
    return (left_nodes.select("left").distinct()
            .join(found.select(F.col("node").alias("left"), "component"), "left", "left")
            .select("left", F.coalesce("component", "left").alias("label")))


def reach_within(seeds: DataFrame, edges: DataFrame, max_depth: int) -> DataFrame:
    """Nodes reachable from ``seeds`` (column ``node``) within ``max_depth`` edges, with the least depth.

    ``edges`` has columns ``(src, dst)``. Each round joins only the newest
    frontier, then drops nodes already reached.
    """
    edges = staged(edges.select("src", "dst").distinct(), "reach")
    reached = seeds.select("node").distinct().withColumn("depth", F.lit(0))
    frontier = reached.select("node")
    for depth in range(1, max_depth + 1):
        nxt = (frontier.join(edges, frontier["node"] == edges["src"]).select(F.col("dst").alias("node")).distinct()
               .join(reached.select("node"), "node", "left_anti"))
        nxt = _cut(nxt, depth) if depth % CHECKPOINT_EVERY == 0 else nxt.cache()
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt.withColumn("depth", F.lit(depth)))
        frontier = nxt
    return reached


def link_ranks(nodes: DataFrame, edges: DataFrame, follow: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """``node`` and ``rank``: how often a reader is there who follows links, and now and then starts anywhere.

    A node passes ``follow`` of its rank on, in equal parts to its outgoing ``edges``
    (``src``, ``dst``); the rest, and all of a node without edges, goes to all ``nodes`` alike.
    As that part is the same everywhere, ranks are in proportion to the sum over all walks
    that end at a node. Walks grow by one link a round, until what a round adds is
    below ``tolerance`` of any node's sum. Each round is written out, so a lost executor costs one round.
    """
    shares = staged(edges.join(edges.groupBy("src").agg((F.lit(follow) / F.count("*")).alias("share")), "src"), "link_shares")
    walks = nodes.select("node", F.lit(1.0).alias("weight"))
    total = walks
    largest = 1.0
    while largest >= tolerance:
        walks = staged(walks.join(shares, F.col("node") == F.col("src")).groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("weight") * F.col("share")).alias("weight")), "link_walks")
        total = total.union(walks)
        largest = walks.agg(F.max("weight")).first()[0] or 0.0
    sums = staged(total.groupBy("node").agg(F.sum("weight").alias("weight")), "link_sums")
    everything = sums.agg(F.sum("weight").alias("_all"))
    return sums.join(F.broadcast(everything)).select("node", (F.col("weight") / F.col("_all")).alias("rank"))
