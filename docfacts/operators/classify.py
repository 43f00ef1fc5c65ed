"""Page classification: service answers to page rows, and the built-in term classifier.

The classification service answers per document with entries
``(page_class, page_numbers)``. A document's answer is its latest successful
response. The built-in classifier labels a page with every class one of
whose terms occurs in the page as consecutive tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfacts.functions.frames import latest_rows
from docfacts.operators.terms import TermList, class_terms

RISK_CLASS = "risk_factors"


def latest_answers(labels: DataFrame) -> DataFrame:
    """Per URL, its latest response without an error (greatest classified_at, then parse_id)."""
    ok = labels.filter(F.col("error").isNull()).select("file_url", "parse_id", "classified_at", "page_classes")
    return latest_rows(ok, ["file_url"], [F.col("classified_at").desc(), F.col("parse_id").desc()])


def lists_class(page_class: str = RISK_CLASS) -> Column:
    """True if an answer's ``page_classes`` name at least one page of ``page_class``."""
    return F.exists(F.coalesce("page_classes", F.array()), lambda e: (e["page_class"] == page_class) & F.exists(
        F.coalesce(e["page_numbers"], F.array().cast("array<int>")), lambda p: p.isNotNull()))


def class_pages(labels: DataFrame) -> DataFrame:
    """One row per (file_url, page_class, page_no) of each URL's latest successful answer.

    Entries of one class are merged; null classes, lists and numbers are
    skipped; numbers past the document's end are kept; class case is kept.
    """
    entries = latest_answers(labels).select("file_url", F.inline(F.coalesce("page_classes", F.array().cast(
        "array<struct<page_class:string,page_numbers:array<int>>>"))))
    return (entries.filter(F.col("page_class").isNotNull())
            .select("file_url", "page_class", F.explode(F.coalesce("page_numbers", F.array().cast("array<int>"))).alias("page_no"))
            .filter(F.col("page_no").isNotNull())
            .distinct())


def page_ranges(pages_by_class: DataFrame, page_class: str = RISK_CLASS) -> DataFrame:
    """Per URL, its pages of ``page_class`` as an ascending comma list ('2,3,10') and their count."""
    grouped = (pages_by_class.filter(F.col("page_class") == page_class)
               .groupBy("file_url").agg(F.array_sort(F.collect_set("page_no")).alias("_p")))
    return grouped.select("file_url", F.array_join(F.col("_p").cast("array<string>"), ",").alias("page_list"),
                          F.size("_p").cast("int").alias("pages"))


def docs_with_class(labels: DataFrame, page_class: str = RISK_CLASS) -> DataFrame:
    """Each URL with a successful answer, and whether that answer lists a page of ``page_class``."""
    answered = labels.filter(F.col("error").isNull()).select("file_url").distinct()
    listed = page_ranges(class_pages(labels), page_class).select("file_url", F.lit(True).alias("_listed"))
    return answered.join(listed, "file_url", "left").select(
        "file_url", F.coalesce("_listed", F.lit(False)).alias("has_class"))


def page_restrict(pages: DataFrame, pages_by_class: DataFrame, page_class: str = RISK_CLASS) -> DataFrame:
    """Pages listed under ``page_class``: the extractor's input. Listed pages a document lacks give nothing."""
    wanted = pages_by_class.filter(F.col("page_class") == page_class).select("file_url", "page_no")
    return pages.join(wanted, ["file_url", "page_no"], "left_semi")


def page_classify(pages: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per matching (file_url, page_no, page_class); pages matching nothing give no row."""
    terms = TermList(class_terms(specs))
    return terms.prepare(pages.select("file_url", "page_no", "page_text"), "page_text").select(
        "file_url", "page_no", F.explode(terms.values("class")).alias("page_class"))


def classify_agreement(pages: DataFrame, specs: DataFrame, labels: DataFrame, page_class: str = RISK_CLASS) -> DataFrame:
    """Per URL with pages and a successful answer: pages both, rule_only and service_only put in the class."""
    rule = page_classify(pages, specs).filter(F.col("page_class") == page_class).select(
        "file_url", "page_no", F.lit(True).alias("_rule"))
    service = class_pages(labels).filter(F.col("page_class") == page_class).select(
        "file_url", "page_no", F.lit(True).alias("_service"))
    urls = (pages.select("file_url").distinct()
            .join(labels.filter(F.col("error").isNull()).select("file_url").distinct(), "file_url", "left_semi"))
    both_sides = rule.join(service, ["file_url", "page_no"], "full_outer")
    counts = both_sides.groupBy("file_url").agg(
        F.count_if(F.col("_rule").isNotNull() & F.col("_service").isNotNull()).alias("both"),
        F.count_if(F.col("_rule").isNotNull() & F.col("_service").isNull()).alias("rule_only"),
        F.count_if(F.col("_rule").isNull() & F.col("_service").isNotNull()).alias("service_only"))
    return urls.join(counts, "file_url", "left").select(
        "file_url", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("both", "rule_only", "service_only")])


# DuckDB statements of what the classification queries return, over views named after the tables.

_CLASS_PAGES_CTE = """class_pages AS (
  SELECT DISTINCT file_url, page_class, page_no FROM (
    SELECT file_url, e.page_class AS page_class, unnest(e.page_numbers) AS page_no FROM (
      SELECT file_url, unnest(page_classes) AS e FROM (
        SELECT *, row_number() OVER (PARTITION BY file_url ORDER BY classified_at DESC, parse_id DESC) AS rn
        FROM page_labels WHERE error IS NULL) l WHERE rn = 1) x) y
  WHERE page_class IS NOT NULL AND page_no IS NOT NULL)"""

CLASS_PAGES_SQL = f"WITH {_CLASS_PAGES_CTE} SELECT file_url, page_class, page_no FROM class_pages"

PAGE_RANGES_SQL = f"""
WITH {_CLASS_PAGES_CTE}
SELECT file_url, array_to_string(list_sort(list(page_no)), ',') AS page_list, CAST(COUNT(*) AS INT) AS pages
FROM class_pages WHERE page_class = 'risk_factors' GROUP BY file_url
"""

DOCS_WITH_CLASS_SQL = f"""
WITH {_CLASS_PAGES_CTE}
SELECT DISTINCT file_url,
       file_url IN (SELECT file_url FROM class_pages WHERE page_class = 'risk_factors') AS has_class
FROM page_labels WHERE error IS NULL
"""

_DOC_PAGES_CTE = """doc_pages AS (
  SELECT file_url, CAST(i AS INT) AS page_no, parts[i] AS page_text FROM (
    SELECT file_url, string_split(try(decode(content)), chr(12)) AS parts FROM (
      SELECT *, row_number() OVER (PARTITION BY file_url ORDER BY fetched_at DESC, doc_id DESC) AS rn
      FROM filing_docs) l
    WHERE rn = 1 AND octet_length(content) > 0 AND try(decode(content)) IS NOT NULL) t,
  range(1, len(parts) + 1) r(i))"""

PAGE_RESTRICT_SQL = f"""
WITH {_CLASS_PAGES_CTE}, {_DOC_PAGES_CTE}
SELECT p.file_url, p.page_no, p.page_text FROM doc_pages p
JOIN class_pages c ON c.file_url = p.file_url AND c.page_no = p.page_no AND c.page_class = 'risk_factors'
"""

PAGE_CLASSIFY_SQL = f"""
WITH {_DOC_PAGES_CTE},
tok AS (SELECT file_url, page_no,
               ' ' || array_to_string(regexp_extract_all(lower(page_text), '\\p{{L}}+'), ' ') || ' ' AS t FROM doc_pages),
terms AS (SELECT class_name, ' ' || array_to_string(regexp_extract_all(lower(term), '\\p{{L}}+'), ' ') || ' ' AS k
          FROM (SELECT class_name, unnest(terms) AS term FROM page_class_specs) s
          WHERE len(regexp_extract_all(lower(term), '\\p{{L}}+')) > 0)
SELECT DISTINCT tok.file_url, tok.page_no, terms.class_name AS page_class
FROM tok JOIN terms ON contains(tok.t, terms.k)
"""
