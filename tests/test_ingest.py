"""Batch ingestion: one outcome per URL, written rows, skipping, merging and stored tables."""

import pytest
from pyspark.sql import functions as F

from docfacts import jobs
from docfacts.plans import ingest
from docfacts.sources.tables import Tables


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    t = Tables(spark, sf001)
    return t.filing_requests, t.filing_docs, t.page_labels, t.extract_payloads, t


def test_every_requested_url_has_exactly_one_status(spark, inputs):
    req = inputs[0]
    report = ingest.ingest_report(*inputs[:4])
    urls = req.select(F.trim("file_url").alias("u")).filter("u <> ''").distinct().count()
    assert report.count() == urls == report.select("file_url").distinct().count()
    assert {r[0] for r in report.select("status").distinct().collect()} <= set(ingest.STATUSES)


def test_written_rows_match_statuses_and_mention_counts(spark, inputs):
    report = ingest.ingest_report(*inputs[:4])
    filings = ingest.ingest_filings(*inputs[:4])
    mentions = ingest.mentions_flatten(*inputs[:4])
    assert filings.count() == report.filter("status = 'written'").count()
    assert mentions.count() == report.agg(F.sum("mention_rows")).first()[0]
    assert report.filter("status <> 'written' AND mention_rows <> 0").count() == 0


def test_failed_urls_are_the_ones_listed_with_errors(spark, inputs):
    report = ingest.ingest_report(*inputs[:4])
    failed = {r[0] for r in report.filter("status = 'failed'").collect()}
    errors = {r[0] for r in ingest.doc_errors(*inputs[:3]).collect()}
    assert failed == errors


def test_repeated_requests_do_not_change_the_result(spark, inputs):
    req, docs, labels, payloads, _ = inputs
    once = sorted(map(tuple, ingest.ingest_report(req, docs, labels, payloads).collect()))
    twice = sorted(map(tuple, ingest.ingest_report(req.unionByName(req), docs, labels, payloads).collect()))
    assert once == twice


def test_skip_existing_marks_stored_urls(spark, inputs):
    req, docs, labels, payloads, t = inputs
    out = ingest.ingest_skip_existing(req, docs, labels, payloads, t.risk_filings)
    stored = {r[0] for r in t.risk_filings.select("file_url").distinct().collect()}
    for r in out.collect():
        assert (r["status"] == "skipped") == (r["file_url"] in stored)


def test_upsert_replaces_all_rows_of_reingested_urls(spark, inputs):
    t = inputs[4]
    new = ingest.ingest_filings(*inputs[:4])
    merged = ingest.upsert_filings(new, t.risk_filings)
    new_urls = {r[0] for r in new.select("file_url").collect()}
    kept = t.risk_filings.filter(~F.col("file_url").isin(list(new_urls))).count()
    assert merged.count() == kept + new.count()


def test_batch_summary_counts_requests_and_urls(spark, inputs):
    summary = jobs.ingest_batch_summary(spark, inputs[4].root).collect()
    assert sum(r["requests"] for r in summary) == inputs[0].count()
    for r in summary:
        assert r["urls"] == r["written"] + r["failed"] + r["no_pages"] + r["no_data"] + r["invalid"]


def test_rule_based_ingestion_writes_records_with_mentions(spark, inputs):
    t = inputs[4]
    out = ingest.rule_outcomes(t.filing_requests, t.filing_docs, t.page_class_specs, t.risk_lexicon)
    written = out.filter("status = 'written'")
    assert written.count() > 0
    assert written.filter("ticker IS NULL OR ticker = ''").count() == 0
    assert written.filter("num_ai_risk_mentions <> size(mentions)").count() == 0


def test_mention_agreement_counts_partition_each_side(spark, inputs):
    t = inputs[4]
    out = jobs.mention_agreement(spark, t.root).collect()
    written = ingest.ingest_report(*inputs[:4]).filter("status = 'written'").count()
    assert len(out) == written
    assert all(min(r["both"], r["rule_only"], r["service_only"]) >= 0 for r in out)
    assert sum(r["both"] for r in out) > 0


def test_requests_from_a_url_list_and_a_text_file(spark, inputs, tmp_path):
    from docfacts.sources import requests as R

    urls = [r[0] for r in inputs[1].select("file_url").distinct().limit(5).collect()]
    listed = R.requests_from_urls(spark, urls + [urls[0], "  ", None])
    assert R.manifest_dedup(listed).count() == len(set(urls))
    path = tmp_path / "urls.txt"
    path.write_text("\n".join(urls + ["", urls[1]]) + "\n")
    from_file = R.requests_from_text(spark, str(path))
    assert from_file.count() == len(urls) + 2
    assert R.manifest_dedup(from_file).count() == len(set(urls))
    report = ingest.ingest_report(listed, *inputs[1:4])
    assert report.count() == len(set(urls))
