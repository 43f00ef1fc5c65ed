"""Built-in rule backends on small made-up pages, and round trips between related outputs."""

import json

import pytest
from pyspark.sql import functions as F

from docfacts import jobs
from docfacts.operators import classify, extract
from docfacts.sources.tables import Tables


@pytest.fixture(scope="module")
def specs(spark):
    return spark.createDataFrame(
        [("risk_factors", "AI risk pages", ["artificial intelligence", "ai"]),
         ("cover_page", "Cover", ["trading symbol"]),
         ("exhibits", "Exhibits", None),
         ("empty", "No terms", [])],
        "class_name string, description string, terms array<string>")


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(
        [("outage", "category", "Operational", 1), ("regulation", "category", "Regulatory", 2),
         ("operating costs", "category", "Operational", 1), ("breach", "category", "Security", 5),
         ("material", "severity", "High", 1), ("cannot predict", "severity", "Medium", 2)],
        "term string, kind string, value string, priority int")


def test_page_classify_matches_consecutive_tokens_any_case(spark, specs):
    # Made-up page texts for the test.
    pages = spark.createDataFrame([
        ("u", 1, "Our ARTIFICIAL-Intelligence tools."),
        ("u", 2, "Artificial and intelligence apart; Trading Symbol: X"),
        ("u", 3, "Maintenance of tools (said: ai)"),
        ("u", 4, "Aide and Sail do not contain the word."),
        ("u", 5, "")], "file_url string, page_no int, page_text string")
    got = sorted(tuple(r) for r in classify.page_classify(pages, specs).collect())
    assert got == [("u", 1, "risk_factors"), ("u", 2, "cover_page"), ("u", 3, "risk_factors")]


def test_extract_mentions_sentences_categories_and_citations(spark, specs, lexicon):
    # Made-up risk-factor page for the test.
    text = ("Intro line without terms\n  Our AI systems may suffer an outage or a breach.  "
            "AI regulation could raise operating costs! Is AI material? "
            "We cannot predict AI\r\nAI")
    pages = spark.createDataFrame([("u", 4, text)], "file_url string, page_no int, page_text string")
    rows = extract.extract_mentions(pages, specs, lexicon).orderBy("sentence_no").collect()
    got = [(r["sentence_no"], r["risk_category"], r["severity_indicator"], r["citation"], r["risk_description"])
           for r in rows]
    assert got[0][1:4] == ("Operational", None, "p. 4")
    assert got[0][4] == "Our AI systems may suffer an outage or a breach."
    assert got[1][1:3] == ("Operational", None)
    assert got[2][1:3] == (None, "High") and got[2][4] == "Is AI material?"
    assert got[3][1:3] == (None, "Medium") and got[3][4] == "We cannot predict AI"
    assert got[4][4] == "AI"
    assert [g[0] for g in got] == [2, 3, 4, 5, 6]


def test_filing_fields_come_from_the_first_page_that_has_them(spark, specs, lexicon):
    # A made-up filing for the test, with a blank first page.
    cover = "FORM 10-Q\nFor the quarter ended May 31, 2025\nACME CORP\nTrading symbol: acm\nFiled: June 3, 2025\n"
    pages = spark.createDataFrame([
        ("u", 1, "", False), ("u", 2, cover, False),
        ("u", 3, "AI may cause an outage. Revenue for the year ended June 30, 2019 fell. Our strategy holds.", True),
        ("v", 1, cover, False)], "file_url string, page_no int, page_text string, selected boolean")
    row, = extract.extract_filing(pages, specs, lexicon).collect()
    assert (row["file_url"], row["company_name"], row["ticker"], row["filing_type"], row["filing_date"],
            row["fiscal_year"], row["fiscal_quarter"]) == ("u", "Acme Corp", "ACM", "10-Q", "June 3, 2025", "2025", "Q2")
    assert (row["ai_risk_mentioned"], row["num_ai_risk_mentions"], row["ai_strategy_mentioned"],
            row["ai_investment_mentioned"]) == (True, 1, True, False)
    assert [tuple(m) for m in row["mentions"]] == [("Operational", "AI may cause an outage.", None, "p. 3")]


def test_mentions_json_round_trips_mention_rows(spark, sf001):
    flat = jobs.mentions_flatten(spark, sf001).collect()
    by_url = {}
    for r in sorted(flat, key=lambda r: (r["file_url"], r["mention_no"])):
        by_url.setdefault(r["file_url"], []).append(
            {k: r[k] for k in ("risk_category", "risk_description", "severity_indicator", "citation")})
    for r in jobs.mentions_json(spark, sf001).collect():
        assert json.loads(r["mentions_json"]) == by_url.get(r["file_url"], [])


def test_classify_agreement_matches_sets(spark, sf001):
    t = Tables(spark, sf001)
    out = {r[0]: tuple(r[1:]) for r in jobs.classify_agreement(spark, sf001).collect()}
    rule = {(r[0], r[1]) for r in jobs.page_classify(spark, sf001).filter("page_class = 'risk_factors'").collect()}
    service = {(r[0], r[2]) for r in classify.class_pages(t.page_labels).filter("page_class = 'risk_factors'").collect()}
    for url, (both, rule_only, service_only) in out.items():
        r = {p for u, p in rule if u == url}
        s = {p for u, p in service if u == url}
        assert (both, rule_only, service_only) == (len(r & s), len(r - s), len(s - r))
