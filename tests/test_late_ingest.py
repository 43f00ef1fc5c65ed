"""Tables that arrive in any order, with stops between them, give the filings of one batch run."""

import pytest
from pyspark.sql import functions as F

from docfacts.operators.records import flatten_mentions
from docfacts.plans import ingest
from docfacts.sources.tables import Tables
from docfacts.streaming.late_ingest import SOURCES, LateTables, latest_by_url, arrivals, start_late_ingest


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def batch(spark, sf001):
    t = Tables(spark, sf001)
    outcomes = ingest.url_outcomes(*[getattr(t, name) for name in SOURCES]).cache()
    written = ingest.written_records(outcomes)
    return {"ai_risk_filings": _rows(written.select(*ingest.FILING_COLUMNS)), "ai_risks": _rows(flatten_mentions(written)),
            "ingest_status": _rows(outcomes.select("file_url", "status", "mention_rows"))}


@pytest.mark.parametrize("order", [SOURCES, SOURCES[::-1]])
def test_any_order_of_arrival_equals_one_batch(spark, sf001, tmp_path, batch, order):
    t = Tables(spark, sf001)
    paths = {name: str(tmp_path / name) for name in SOURCES}
    for name in SOURCES:  # the streams' folders exist before anything arrives
        getattr(t, name).limit(0).write.parquet(paths[name])
    tables = LateTables(spark, str(tmp_path / "tables"))

    def run():
        start_late_ingest(spark, paths, tables.location, str(tmp_path / "checkpoint")).awaitTermination()

    half = F.pmod(F.xxhash64("file_url"), F.lit(2))
    for wave in (0, 1):
        for name in order:
            getattr(t, name).filter(half == wave if wave else half.isNull() | (half == 0)).coalesce(1).write.mode(
                "append").parquet(paths[name])
            if name in order[1::2]:
                run()
        if not wave:
            tables.compact()
    for name, expected in batch.items():
        assert _rows(tables.read(name).select(*spark.read.parquet(tables.path(name, 1)).drop("part").columns)) == expected


def test_later_rows_replace_and_remove_filings(spark, tmp_path):
    # One filing made up for the test: its document comes last, then turns out to be unusable.
    url, record = "http://x/a", '{"company_name": "A", "ticker": "A", "filing_type": "10-K", "filing_date": "2025-01-01", ' \
        '"fiscal_year": "2025", "ai_risk_mentioned": true, "ai_risk_mentions": [{"risk_category": "Ethical", ' \
        '"risk_description": "d", "severity_indicator": null, "citation": null}]}'
    schemas = {
        "filing_requests": "file_url string", "filing_docs": "file_url string, doc_id long, content binary, fetched_at timestamp",
        "page_labels": "file_url string, parse_id string, page_classes array<struct<page_class:string,page_numbers:array<int>>>, "
                       "error string, classified_at timestamp",
        "extract_payloads": "file_url string, parse_id string, results array<string>, extracted_at timestamp"}
    when = [F.to_timestamp(F.lit(f"2025-01-0{day} 00:00:00")) for day in (1, 2)]

    def known(docs):
        rows = {"filing_requests": [(url + " ",)], "filing_docs": [], "page_labels": [(url, "p", [("risk_factors", [1])], None, None)],
                "extract_payloads": [(url, "p", [record], None)]}
        tables = [spark.createDataFrame(rows[name], schemas[name]) for name in SOURCES]
        for day, content in enumerate(docs):
            tables[1] = tables[1].union(spark.createDataFrame([(url, day, content, None)], schemas["filing_docs"]).withColumn(
                "fetched_at", when[day]))
        return latest_by_url(arrivals(*tables))

    tables = LateTables(spark, str(tmp_path))
    for part, (docs, filings) in enumerate([([], 0), ([b"text"], 1), ([b"text"], 1), ([b"text", b""], 0)]):
        tables.write(known(docs), part)
        tables.write(known(docs), part)  # a part that is written again replaces itself
        assert tables.read("ai_risk_filings").count() == tables.read("ai_risks").count() == filings
        assert [r.status for r in tables.read("ingest_status").collect()] == ["written" if filings else "failed"]
