"""Stored tables and streams: empty retries, damaged markers, tables kept as folders, and HTML rules."""

import pytest
from pyspark.sql import functions as F

from docfacts import jobs
from docfacts.operators.graph import connected_components


def test_streams_read_tables_kept_as_folders(spark, sf001, tmp_path):
    for name in ("risk_mentions", "filing_requests"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.stream_risk_distribution, jobs.request_rate_stream):
        assert sorted(map(str, job(spark, str(tmp_path)).collect())) == sorted(map(str, job(spark, sf001).collect()))


def test_long_chain_is_one_component(spark):
    edges = spark.range(0, 300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(301)}
