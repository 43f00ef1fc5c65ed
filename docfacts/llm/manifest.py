"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf of its source's tree, and the sources' subroots are the leaves
of a tree above them. A node stands for an interval of leaf ranks and is the hash of
its run, up to 16 consecutive nodes of the level below, so ranks alone say which node
covers which. Levels are built bottom-up by aggregations that shrink 16 times each.
Ancestors are then attached level by level: the start of a leaf's interval, divided by the
width of a level's intervals, gives the bucket in which the one containing it lies.
A run minus the interval of the node below is that node's siblings.

Texts are hashed where they are read. Only digests are shuffled, and the
ancestors are joined to runs of 16 leaves, not to single ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfacts.session import staged

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 over the fields: ``-`` for null, else the length in bytes, a colon and the value as text."""
    values = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]).cast("binary"), 256)


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` (``tree``, ``digest``, ...) with ``lo``, the rank within the tree, and ``n``, the tree's leaves.

    Rows are range-partitioned, so a large tree spreads over many tasks; each rank is
    its place in the partition plus the sizes of the partitions before.
    """
    placed = staged(leaves.repartitionByRange("tree", *order, "digest").sortWithinPartitions(
        "tree", *order, "digest").withColumn("_at", F.monotonically_increasing_id()), "manifest_leaves")
    part = F.shiftright("_at", 33)
    parts = placed.groupBy("tree", part.alias("_part")).agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    tree = Window.partitionBy("tree")
    offsets = parts.select(
        F.col("tree").alias("_tree"), "_part", F.sum("_rows").over(tree).alias("n"),
        (F.sum("_rows").over(tree.orderBy("_part")) - F.col("_rows") - F.col("_first")).alias("_shift"))
    return placed.join(offsets, placed["tree"].eqNullSafe(offsets["_tree"]) & (part == offsets["_part"])).withColumn(
        "lo", F.col("_at") + F.col("_shift")).drop("_at", "_tree", "_part", "_shift")


def _runs(nodes: DataFrame, width: int, *carried: str) -> DataFrame:
    """Runs of the nodes whose intervals are ``width`` wide: ``lo``, ``children`` in order, and ``digest``.

    A tree's only node is a run by itself and keeps its digest.
    """
    bucket = F.floor(F.col("lo") / (width * FANOUT))
    runs = nodes.groupBy("tree", "n", bucket.alias("bucket")).agg(
        F.sort_array(F.collect_list(F.struct("lo", "digest", *carried))).alias("children"))
    joined = F.sha2(F.array_join("children.digest", "").cast("binary"), 256)
    return runs.select("tree", "n", (F.col("bucket") * width * FANOUT).alias("lo"), "children",
                       F.when(F.col("n") > width, joined).otherwise(F.col("children")[0]["digest"]).alias("digest"))


def _step(children: Column, lo: Column, width: int) -> Column:
    """The siblings' digests left and right of the node whose interval, ``width`` wide, contains leaf ``lo``."""
    return F.struct(
        F.array_join(F.transform(F.filter(children, lambda c: c["lo"] + width <= lo), lambda c: c["digest"]),
                     "").alias("left"),
        F.array_join(F.transform(F.filter(children, lambda c: c["lo"] > lo), lambda c: c["digest"]), "").alias("right"))


def merkle_runs(leaves: DataFrame, order: list[str], *carried: str) -> DataFrame:
    """One row for each run of 16 leaves: ``tree``, ``n``, ``children``, ``above`` and the tree's ``root``.

    ``leaves`` has ``tree`` (any value, null too), ``digest`` and what ``order`` and
    ``carried`` name. ``n`` counts the tree's leaves. Each child has its leaf's ``lo`` (rank), ``digest`` and
    carried columns. ``above`` lists the siblings (``left``, ``right``) of the run's ancestors up to the root.
    """
    runs = staged(_runs(_ranked(leaves, order), 1, *carried), "manifest_runs")
    largest = runs.agg(F.max("n")).first()[0] or 0
    no_steps = F.array().cast("array<struct<left:string,right:string>>")
    width, level, paths = FANOUT, runs, runs.select(
        "tree", "n", "lo", "children", no_steps.alias("above"), F.col("digest").alias("root"))
    while width < largest:
        level = staged(_runs(level.filter(F.col("n") > width), width), "manifest_runs")
        ancestors = level.select(F.col("tree").alias("_tree"), F.col("lo").alias("_lo"),
                                 F.col("children").alias("_run"), F.col("digest").alias("_digest"))
        bucket = F.floor(F.col("lo") / (width * FANOUT)) * (width * FANOUT)
        paths = paths.join(
            ancestors, paths["tree"].eqNullSafe(ancestors["_tree"]) & (bucket == ancestors["_lo"]), "left").select(
            "tree", "n", "lo", "children",
            F.when(F.col("_run").isNull(), F.col("above")).otherwise(
                F.concat("above", F.array(_step(F.col("_run"), F.col("lo"), width)))).alias("above"),
            F.coalesce("_digest", "root").alias("root"))
        width *= FANOUT
    return paths.drop("lo")


def _path(lo: Column) -> Column:
    """The steps from leaf ``lo`` of a run to the root; a leaf alone in its tree is the root."""
    return F.when(F.col("n") > 1, F.concat(F.array(_step(F.col("children"), lo, 1)), "above")).otherwise(F.col("above"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(
        F.concat(step["left"], digest, step["right"]).cast("binary"), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all siblings on a path, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "").cast("binary"), 256)


def manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Each document's ``leaf``, the ``subroot`` of its source, the ``root`` of all, and its ``path``.

    ``docs`` has the columns of ``FIELDS``; others are ignored. ``path`` lists the
    digests left and right of the document's ancestors, level by level up to the
    root; a level has none where the ancestor is alone in its run. ``received`` is the
    text as another party holds it: its digest is returned as ``received_leaf``, to be
    folded with the path. Nulls are values of their own, and long texts are hashed
    whole. Repeated rows are leaves of their own; equal ids are ordered by their
    digests. An empty table gives no rows.
    """
    fields = [F.col(f) for f in FIELDS]
    leaves = docs.select(
        "doc_id", F.col("source").cast("string").alias("tree"), leaf_digest(fields).alias("digest"),
        leaf_digest([*fields[:-1], fields[-1] if received is None else received]).alias("received_leaf"))
    sources = merkle_runs(leaves, ["doc_id"], "doc_id", "received_leaf")
    subroots = sources.select(F.col("tree").alias("source"), F.col("root").alias("digest")).distinct()
    top = merkle_runs(subroots.withColumn("tree", F.lit(0)), ["source"], "source").select(
        "n", "children", "above", "root", F.explode("children").alias("_leaf")).select(
        F.col("_leaf.source").alias("_source"), F.col("root").alias("_root"), _path(F.col("_leaf.lo")).alias("_top"))
    return sources.join(top, sources["tree"].eqNullSafe(top["_source"])).select(
        "tree", "n", "children", "above", "root", "_root", "_top", F.explode("children").alias("_leaf")).select(
        F.col("_leaf.doc_id").alias("doc_id"), F.col("tree").alias("source"), F.col("_leaf.digest").alias("leaf"),
        F.col("_leaf.received_leaf").alias("received_leaf"), F.col("root").alias("subroot"),
        F.col("_root").alias("root"), F.concat(_path(F.col("_leaf.lo")), "_top").alias("path"))
