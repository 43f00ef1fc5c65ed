"""Rule-based extraction: risk statements and whole filing records from page text.

This is the built-in stand-in for an extraction model. A sentence on a
selected page is a mention when a term of the risk page class occurs in it;
its category and severity come from a lexicon of terms with priorities.
Identity fields come from the first page that states each, normally the cover
page, and from the running page header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfacts.functions.text import CANONICAL_CATEGORIES, token_string, trim_unicode_ws
from docfacts.operators.classify import RISK_CLASS
from docfacts.operators.records import MENTION_FIELDS, MENTION_TYPE, mentions_json
from docfacts.operators.terms import TermList, class_terms, lexicon_terms

# A sentence: a maximal run of characters other than terminators and line
# breaks, with the one '.', '!' or '?' that ends it when present.
SENTENCE_PATTERN = r"[^.!?\n\r\f]+[.!?]?"


def sentences(pages: DataFrame) -> DataFrame:
    """One row per non-empty trimmed sentence of each page, numbered from 1 per page."""
    found = F.filter(F.transform(F.regexp_extract_all("page_text", F.lit(SENTENCE_PATTERN), 0),
                                 lambda s: trim_unicode_ws(s)), lambda s: s != "")
    return pages.select("file_url", "page_no", F.posexplode(found).alias("_pos", "sentence")).select(
        "file_url", "page_no", (F.col("_pos") + 1).cast("int").alias("sentence_no"), "sentence")


def extract_mentions(pages: DataFrame, specs: DataFrame, lexicon: DataFrame, page_class: str = RISK_CLASS) -> DataFrame:
    """Risk statements on the given pages, with category, severity and a 'p. N' citation."""
    terms = TermList(class_terms(specs.filter(F.col("class_name") == page_class)).union(lexicon_terms(lexicon)))
    return terms.prepare(sentences(pages), "sentence").filter(terms.has("class", page_class)).select(
        "file_url", "page_no", "sentence_no",
        terms.first("category").alias("risk_category"),
        F.col("sentence").alias("risk_description"),
        terms.first("severity").alias("severity_indicator"),
        F.concat(F.lit("p. "), F.col("page_no").cast("string")).alias("citation"))


# Three-letter month prefixes in calendar order; a quarter is the month's calendar quarter.
_MONTH_PREFIXES = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _month_quarter() -> Column:
    return F.create_map(*[x for i, m in enumerate(_MONTH_PREFIXES) for x in (F.lit(m), F.lit(f"Q{i // 3 + 1}"))])


def _cover_fields(text: Column) -> dict[str, Column]:
    period = r"(?i)ended\s+([A-Za-z]+)\.?\s+\d{1,2},\s*(\d{4})"
    form = F.regexp_extract(text, r"(?m)^\s*FORM\s+(\S+)", 1)
    return {
        "cover_company": F.regexp_extract(text, r"(?m)^([^\r\n]+)\r?\nTrading symbol:", 1),
        "ticker": F.regexp_extract(text, r"Trading symbol:\s*([A-Za-z0-9.\-]+)", 1),
        "filing_type": form,
        "filing_date": trim_unicode_ws(F.regexp_extract(text, r"Filed:\s*([^\r\n]+)", 1)),
        "fiscal_year": F.regexp_extract(text, period, 2),
        "period_month": F.lower(F.substring(F.regexp_extract(text, period, 1), 1, 3)),
    }


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def extract_filing(pages: DataFrame, specs: DataFrame, lexicon: DataFrame,
                   page_class: str = RISK_CLASS) -> DataFrame:
    """Whole filing records from rules: identity fields, flags, count and ordered mentions.

    ``pages`` are all pages of the current documents with a boolean column
    ``selected`` marking the pages chosen for extraction. Documents without
    a selected page give no record. One aggregation over the pages collects
    the identity fields (each from the first page that has it), running
    header and flag words; a second collects the mentions of the selected pages. Only small structs are regrouped per
    document, and both aggregates are partitioned on ``file_url`` for the
    final join.
    """
    sel = F.col("selected")
    cover = _cover_fields(F.col("page_text"))
    running = F.regexp_extract("page_text", r"^([^|\r\n]+?)\s*\|\s*Form\s", 1)
    tok = token_string("page_text")
    per_page = pages.select(
        "file_url", "page_no", sel.alias("_sel"),
        *[_nonempty(v).alias(k) for k, v in cover.items()],
        F.when(sel, _nonempty(running)).alias("_running"),
        F.when(sel, tok).alias("_tok"))
    docs = per_page.groupBy("file_url").agg(
        F.bool_or("_sel").alias("_any"),
        *[F.min_by(k, F.when(F.col(k).isNotNull(), F.col("page_no"))).alias(k) for k in cover],
        F.min("_running").alias("running_company"),
        F.bool_or(F.instr("_tok", " strategy ") > 0).alias("_strategy"),
        F.bool_or((F.instr("_tok", " investment ") > 0) | (F.instr("_tok", " investments ") > 0)).alias("_invest"),
    ).filter("_any")
    mentions = extract_mentions(pages.filter(sel), specs, lexicon, page_class)
    per_doc_mentions = mentions.groupBy("file_url").agg(
        F.array_sort(F.collect_list(F.struct("page_no", "sentence_no", *MENTION_FIELDS))).alias("_m"))
    joined = docs.join(per_doc_mentions, "file_url", "left")
    m = F.transform(F.coalesce("_m", F.array()), lambda x: F.struct(*[x[n].alias(n) for n in MENTION_FIELDS]))
    cats = F.transform(m, lambda x: x["risk_category"])
    annual = F.coalesce(F.col("filing_type").startswith("10-K"), F.lit(False))
    return joined.select(
        "file_url",
        F.coalesce("running_company", F.initcap("cover_company")).alias("company_name"),
        F.upper("ticker").alias("ticker"), "filing_type", "filing_date", "fiscal_year",
        F.when(~annual, _month_quarter()[F.col("period_month")]).alias("fiscal_quarter"),
        (F.size(m) > 0).alias("ai_risk_mentioned"),
        m.cast(MENTION_TYPE).alias("mentions"),
        F.size(m).cast("int").alias("num_ai_risk_mentions"),
        F.coalesce("_strategy", F.lit(False)).alias("ai_strategy_mentioned"),
        F.coalesce("_invest", F.lit(False)).alias("ai_investment_mentioned"),
        F.array_contains(cats, CANONICAL_CATEGORIES[2]).alias("ai_competition_mentioned"),
        F.array_contains(cats, CANONICAL_CATEGORIES[1]).alias("regulatory_ai_risk"),
    ).withColumn("ai_risk_mentions", mentions_json(F.col("mentions")))


# DuckDB statement of what the mention extraction returns, over views named after the tables.

def _extract_mentions_sql() -> str:
    from docfacts.operators.classify import _CLASS_PAGES_CTE, _DOC_PAGES_CTE

    tok = "' ' || array_to_string(regexp_extract_all(lower({x}), '\\p{{L}}+'), ' ') || ' '"
    return f"""
WITH {_CLASS_PAGES_CTE}, {_DOC_PAGES_CTE},
sel AS (SELECT p.file_url, p.page_no, p.page_text FROM doc_pages p
        JOIN class_pages c ON c.file_url = p.file_url AND c.page_no = p.page_no AND c.page_class = 'risk_factors'),
s AS (SELECT file_url, page_no,
             list_filter(list_transform(regexp_extract_all(page_text, '[^.!?\\n\\r\\f]+[.!?]?'),
                                        lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                         lambda x: x <> '') AS sents FROM sel),
e AS (SELECT file_url, page_no, i AS sentence_no, sents[i] AS sentence FROM s, range(1, len(sents) + 1) r(i)),
t AS (SELECT *, {tok.format(x="sentence")} AS tok FROM e),
risk AS (SELECT {tok.format(x="term")} AS k FROM (
           SELECT unnest(terms) AS term FROM page_class_specs WHERE class_name = 'risk_factors') x
         WHERE len(regexp_extract_all(lower(term), '\\p{{L}}+')) > 0),
lex AS (SELECT kind, value, priority, {tok.format(x="term")} AS k FROM risk_lexicon),
m AS (SELECT * FROM t WHERE EXISTS (SELECT 1 FROM risk WHERE contains(t.tok, risk.k)))
SELECT file_url, page_no, CAST(sentence_no AS INT) AS sentence_no,
       (SELECT value FROM lex WHERE kind = 'category' AND contains(m.tok, lex.k) ORDER BY priority, value LIMIT 1)
         AS risk_category,
       sentence AS risk_description,
       (SELECT value FROM lex WHERE kind = 'severity' AND contains(m.tok, lex.k) ORDER BY priority, value LIMIT 1)
         AS severity_indicator,
       'p. ' || CAST(page_no AS VARCHAR) AS citation
FROM m
"""


EXTRACT_MENTIONS_SQL = _extract_mentions_sql()
