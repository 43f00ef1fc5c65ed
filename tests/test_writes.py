"""Writing steps: request drop counts, binary reads, JSON-lines export, quarantine, backfill and rewrites."""

import json
import os

from pyspark.sql import functions as F
from docfacts.sources import documents, requests
from docfacts.sources.tables import Tables


def test_manifest_drop_counts(spark, odd):
    req = Tables(spark, odd).filing_requests
    drops = {r[0]: r[1] for r in requests.manifest_drops(req).collect()}
    assert sum(drops.values()) == req.count() - requests.doc_manifest(req).count()
    assert drops.get("null_url", 0) == req.filter(F.col("file_url").isNull()).count()


def test_read_binary_documents(spark, tmp_path):
    folder = tmp_path / "docs"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"page one\x0cpage two")
    (folder / "b.pdf").write_bytes(b"%PDF-1.4 \xff\xfe")
    docs = documents.read_binary_documents(spark, str(folder))
    got = {os.path.basename(r["file_url"]): bytes(r["content"]) for r in docs.collect()}
    assert got == {"a.txt": b"page one\x0cpage two", "b.pdf": b"%PDF-1.4 \xff\xfe"}
    loaded = {os.path.basename(r["file_url"]): r["status"] for r in documents.doc_load(
        docs.withColumn("doc_id", F.monotonically_increasing_id())).collect()}
    assert loaded == {"a.txt": "ok", "b.pdf": "failed"}
