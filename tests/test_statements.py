"""Support of mentions by pages, changes of risk statements, passages of documents and repeated merges."""
from docfacts.operators.similarity import near_duplicates
from docfacts.plans import analytics, ingest


def test_mention_evidence(spark):
    # Made-up mentions and pages.
    mentions = spark.createDataFrame([
        ("u", 1, "Models may fail, models!", "pp. 2-03"), ("u", 2, None, "p. 1"), ("u", 3, "unrelated", "p. 9"),
        ("u", 4, "fail", None)], "file_url string, mention_no int, risk_description string, citation string")
    pages = spark.createDataFrame([("u", 1, "MODELS may fail."), ("u", 2, "may"), ("u", 3, "models may")],
                                  "file_url string, page_no int, page_text string")
    got = {r[1]: tuple(r)[2:] for r in ingest.mention_evidence(mentions, pages).collect()}
    assert got == {1: (2 / 3, 1, 1.0), 2: (None, None, None), 3: (None, None, 0.0), 4: (None, 1, 1.0)}


def test_risk_statement_changes(spark):
    # Made-up companies and statements.
    filings = spark.createDataFrame([
        ("a23", " x ", "2023", None), ("a24", "X", "2024", None), ("a25", "X", "2025", None), ("q24", "X", "2024", "q1 "),
        ("b24", "Y", "2024", None), ("bad", "X", "2024\n", None), ("odd", "X", "2023", "H1")],
        "file_url string, ticker string, fiscal_year string, fiscal_quarter string")
    statements = spark.createDataFrame([
        ("a23", "Old  risk", "Ethical"), ("a23", "same", None), ("a24", "SAME", None), ("a24", "new", "Security"),
        ("a24", "new", "Security"), ("q24", "quarterly", None), ("b24", "alone", None), ("odd", "new", None)],
        "file_url string, risk_description string, risk_category string")
    got = sorted(tuple(r) for r in analytics.risk_statement_changes(filings, statements).collect())
    assert got == [("X", "2024", None, "new", "added", "Security"), ("X", "2024", None, "old risk", "dropped", "Ethical"),
                   ("X", "2025", None, "new", "dropped", "Security"), ("X", "2025", None, "same", "dropped", None)]


def test_large_bucket_is_compared_in_blocks(spark):
    # Made-up boilerplate: one long text with a different last word each time.
    base = " ".join(f"w{i}" for i in range(60))
    texts = spark.createDataFrame([(f"{base} end{i}",) for i in range(40)], "text string")
    found = near_duplicates(texts, block_rows=7)
    assert found.count() == found.select("text_a", "text_b").distinct().count() == 40 * 39 // 2
