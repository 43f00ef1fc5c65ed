"""Streams equal their batch counterparts, across stops and restarts from the same checkpoint."""

import os

from pyspark.sql import functions as F

from docfacts.plans import ingest
from docfacts.sources.tables import Tables
from docfacts.streaming import ingest_stream, monitors


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _write_waves(df, folder, key, cuts):
    """Write the table in waves (by ``key`` ranges) as separate files; returns wave folders' parent."""
    os.makedirs(folder, exist_ok=True)
    bounds = [None, *cuts, None]
    waves = []
    for i in range(len(bounds) - 1):
        part = df
        if bounds[i] is not None:
            part = part.filter(F.col(key) >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.col(key) < bounds[i + 1])
        waves.append(part)
    return waves


def test_stream_ingest_equals_batch_across_restart(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    source = str(tmp_path / "requests")
    tables = str(tmp_path / "tables")
    checkpoint = str(tmp_path / "checkpoint")
    waves = _write_waves(t.filing_requests, source, "batch_id", [2])
    for i, wave in enumerate(waves):
        wave.write.mode("overwrite").parquet(f"{source}/wave={i}")
        q = ingest_stream.start_ingest_stream(spark, source, t.filing_docs, t.page_labels, t.extract_payloads,
                                              tables, checkpoint, max_files_per_trigger=1)
        q.awaitTermination()
    got = ingest_stream.stored_filings(spark, tables)
    want = ingest.ingest_filings(t.filing_requests, t.filing_docs, t.page_labels, t.extract_payloads)
    assert _rows(got) == _rows(want)
    status = spark.read.parquet(f"{tables}/ingest_status")
    assert status.count() == status.select("file_url").distinct().count()
    q = ingest_stream.start_ingest_stream(spark, source, t.filing_docs, t.page_labels, t.extract_payloads,
                                          tables, checkpoint)
    q.awaitTermination()
    assert _rows(ingest_stream.stored_filings(spark, tables)) == _rows(want)


def test_replayed_micro_batch_replaces_its_own_output(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    writer = ingest_stream.IngestBatchWriter(t.filing_docs, t.page_labels, t.extract_payloads, str(tmp_path / "w"))
    writer(t.filing_requests, 0)
    writer(t.filing_requests, 0)
    got = ingest_stream.stored_filings(spark, str(tmp_path / "w"))
    assert got.count() == got.select("file_url").distinct().count()


def test_request_rates_equal_batch(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    source = str(tmp_path / "req")
    waves = _write_waves(t.filing_requests, source, "request_id", [20, 40])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, wave in enumerate(waves):
        wave.write.parquet(f"{source}/wave={i}")
        monitors.start_request_rate_stream(spark, source, out, ckpt).awaitTermination()
    got = monitors.request_rates(spark, out)
    u = F.when(F.trim("file_url") != "", F.trim("file_url"))
    want = (t.filing_requests.groupBy(F.window("submitted_at", "1 hour").start.alias("window_start"), "channel")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct(u).alias("urls")))
    assert _rows(got) == _rows(want)


def test_request_rates_with_watermark_run(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    source = str(tmp_path / "req")
    t.filing_requests.write.parquet(source)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    monitors.start_request_rate_stream(spark, source, out, ckpt, watermark="3650 days").awaitTermination()
    got = monitors.request_rates(spark, out)
    assert got.agg(F.sum("requests")).first()[0] == t.filing_requests.count()
