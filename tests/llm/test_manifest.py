"""The manifest against a plain tree built in memory."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from docfacts.llm.manifest import fold, manifest, proof_digest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row, text) -> str:
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the siblings to the left and right on every level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in leaves]
    nodes = [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 16):
            run = nodes[start:start + 16]
            for i, (_, below) in enumerate(run):
                step = "".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])
                for number in below:
                    paths[number].append(step)
            above.append((digest("".join(d for d, _ in run)), [n for _, below in run for n in below]))
        nodes = above
    return nodes[0][0], paths


def expected(rows) -> dict:
    sources = {}
    for row in sorted(rows, key=lambda r: (r.source is not None, (r.source or "").encode(), r.doc_id)):
        sources.setdefault(row.source, []).append(row)
    trees = [tree([leaf(r, r.text) for r in members]) for members in sources.values()]
    root, tops = tree([subroot for subroot, _ in trees])
    found = {}
    for members, (subroot, paths), top in zip(sources.values(), trees, tops):
        for row, path in zip(members, paths):
            changed = zlib.crc32(str(row.doc_id).encode()) % 5 == 0
            folded = leaf(row, row.text.replace("A", "a") if changed and row.text else row.text)
            for left, right in path + top:
                folded = digest(left + folded + right)
            proof = digest("".join(left + right for left, right in path + top))
            found[row.doc_id] = (leaf(row, row.text), subroot, root, proof, folded)
    return found


@pytest.mark.parametrize("size,sources", [(1, 1), (3, 3), (17, 1), (700, 19)])
def test_manifest_equals_a_plain_tree(spark, size, sources):
    # Most rows share one source; texts are made up for the test.
    source = F.when(F.col("id") % 3 == 0, F.lit("é")).when(F.col("id") % 50 == 1, F.lit(None)).otherwise(
        F.concat(F.lit("s"), F.col("id") % sources))
    docs = spark.range(size).select(
        F.col("id").alias("doc_id"), source.alias("source"), F.when(F.col("id") % 4 > 0, "en").alias("lang"),
        F.col("id").cast("int").alias("n_chars"), F.lit("x").alias("tree"),
        F.when(F.col("id") % 7 > 0, F.concat(F.lit("Año A "), "id")).alias("text")).repartition(5)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = manifest(docs, F.when(changed, F.translate("text", "A", "a")).otherwise(F.col("text"))).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")), fold(F.col("received_leaf"), F.col("path")))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected(docs.collect())


def test_odd_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars int, text string"
    rows = [(None, None, None, None, None), (1, "a", None, 0, ""), (1, "a", None, 0, ""), (1, "a", None, 1, "b" * 100_000)]
    found = manifest(spark.createDataFrame(rows, schema)).withColumn("folded", fold(F.col("received_leaf"), F.col("path")))
    collected = found.collect()
    assert len(collected) == 4 and all(r.folded == r.root for r in collected)
    assert manifest(spark.createDataFrame([], schema)).count() == 0
