"""Fiscal gaps, the growing risk cube, crawl ranks and document code in SQL."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from docfacts import jobs
from docfacts.functions import json
from docfacts.functions.text import canonical_category, ticker_key
from docfacts.functions.periods import fiscal_period, fiscal_year
from docfacts.operators.graph import link_ranks
from docfacts.plans.analytics import filing_gaps
from docfacts.plans.cube import LEVELS, RiskCube
from docfacts.sources.tables import Tables


def test_gaps_lie_between_stored_periods(spark):
    rows = [(" abc ", "FY2023", "third quarter"), ("ABC", "fy 2025", " q1"), ("ABC", "2025", "Q1"), ("ABC", "20255", None),
            ("ABC", "2010", "H1"), (None, "2020", None), (" ", "2020", None), ("ONE", "2024", None)]
    found = filing_gaps(spark.createDataFrame(rows, "ticker string, fiscal_year string, fiscal_quarter string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("ABC", "2023", None), ("ABC", "2024", "Q1"), ("ABC", "2024", "Q2"), ("ABC", "2024", "Q3"), ("ABC", "2024", None)], key=str)


def test_cube_of_several_runs_equals_a_full_count(spark, sf001, tmp_path):
    mentions = Tables(spark, sf001).risk_mentions
    stored = RiskCube(spark, str(tmp_path))
    part = F.pmod(F.xxhash64("file_url"), F.lit(3))
    for run in (0, 1, 1, 2, 0):  # two runs are repeated
        stored.add(mentions.filter(part == run), f"run {run}")
    rows = mentions.select(
        fiscal_year().alias("fiscal_year"), fiscal_period().alias("fiscal_quarter"),
        F.coalesce(canonical_category("risk_category"), F.lit("Other")).alias("risk_category"),
        F.nullif(ticker_key("ticker"), F.lit("")).alias("company")).dropna(subset=LEVELS[:2])
    expected = {tuple(r) for r in rows.cube(*LEVELS).agg(F.count("*"), F.count_distinct("company")).collect()}
    found = [tuple(r) for r in stored.read().collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_ranks_equal_the_solved_equations(spark):
    rng = np.random.default_rng(6)
    n = 30  # the last ten have no links
    links = sorted({(int(a), int(b)) for a, b in zip(rng.integers(0, 20, 90), rng.integers(0, n, 90))})
    spread = np.full((n, n), 1 / n)
    for a in {a for a, _ in links}:
        targets = [b for c, b in links if c == a]
        spread[:, a] = 0
        spread[targets, a] = 1 / len(targets)
    exact = np.linalg.solve(np.eye(n) - 0.85 * spread, np.full(n, 0.15 / n))
    found = link_ranks(spark.range(n).withColumnRenamed("id", "node"), spark.createDataFrame(links, "src long, dst long"))
    ranks = dict(map(tuple, found.collect()))
    assert len(ranks) == n and max(abs(ranks[i] / exact[i] - 1) for i in range(n)) < 1e-4


def test_frontier_holds_unknown_targets_only(spark, sf001):
    found = jobs.kb_crawl_frontier(spark, sf001).collect()
    unknown = jobs.kb_links(spark, sf001).filter("not is_known").groupBy("target_url").agg(F.count_distinct("page_id"))
    assert {(r.target_url, r.linking_pages) for r in found} == {tuple(r) for r in unknown.collect()}
    assert all(a["rank"] >= b["rank"] for a, b in itertools.pairwise(found)) and 0 < sum(r["rank"] for r in found) < 1


def test_document_code_in_sql(spark, sf001):
    docs = Tables(spark, sf001).filing_docs
    found = jobs.sql_documents(spark, sf001)
    assert found.columns == ["doc_id", "page_no", "chars", "error"]
    expected = set()
    for doc in docs.collect():
        try:
            pages = bytes(doc.content or b"\xff").decode().split("\f")  # no content is as bad as wrong bytes
            expected |= {(doc.doc_id, i, len(p), False) for i, p in enumerate(pages, 1)}
        except UnicodeDecodeError:
            expected.add((doc.doc_id, None, None, True))
    rows = found.collect()
    assert {(r.doc_id, r.page_no, r.chars, bool(r.error)) for r in rows} == expected and len(rows) == len(expected)

    def fails_late(document):
        yield {"n": 1}
        if document["doc_id"] % 2:
            raise RuntimeError("odd")

    counted = jobs.sql_documents(
        spark, sf001, "SELECT count(n) AS good, count(error) AS bad FROM document_pages(TABLE(filing_docs))", fails_late, "n int")
    assert tuple(counted.first()) == (docs.filter("doc_id % 2 = 0").count(), docs.filter("doc_id % 2 = 1").count())
