"""Analyses of the stored mentions and filings beyond the six reports.

Most of these compare companies by ticker (trimmed, upper-cased) and use the
canonical spelling of a category (trimmed, any case), because stored rows
spell both inconsistently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docfacts.functions.periods import PERIODS, fiscal_period, fiscal_year
from docfacts.functions.text import (CANONICAL_CATEGORIES, canonical_category, squeeze_ws, ticker_key,
                                     trim_unicode_ws)

_FOUR_DIGITS = r"^[0-9]{4}\z"


def _canonical_rows(mentions: DataFrame) -> DataFrame:
    return mentions.withColumn("_cat", canonical_category("risk_category")).filter(F.col("_cat").isNotNull())


def risk_category_trend(mentions: DataFrame) -> DataFrame:
    """Per fiscal year, quarter and canonical category: mentions and distinct tickers."""
    return (_canonical_rows(mentions).withColumn("_t", ticker_key("ticker"))
            .groupBy("fiscal_year", "fiscal_quarter", F.col("_cat").alias("risk_category"))
            .agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("_t").alias("companies")))


def company_risk_share(mentions: DataFrame) -> DataFrame:
    """Per ticker and canonical category: mentions and their share of the ticker's mentions."""
    counts = (_canonical_rows(mentions).withColumn("_t", ticker_key("ticker")).filter(F.col("_t").isNotNull())
              .groupBy(F.col("_t").alias("ticker"), F.col("_cat").alias("risk_category"))
              .agg(F.count(F.lit(1)).alias("mentions")))
    # At most six rows per ticker remain, so this window is small whatever the skew.
    total = F.sum("mentions").over(Window.partitionBy("ticker"))
    return counts.select("ticker", "risk_category", "mentions", (F.col("mentions") / total).cast("double").alias("share"))


def severity_by_category(mentions: DataFrame) -> DataFrame:
    """Mentions by canonical category (null when none) and severity (trimmed, lower case; blank is null)."""
    sev = F.lower(trim_unicode_ws("severity_indicator"))
    return (mentions.select(canonical_category("risk_category").alias("risk_category"),
                            F.when(sev != "", sev).alias("severity"))
            .groupBy("risk_category", "severity").agg(F.count(F.lit(1)).alias("mentions")))


def _yearly(mentions: DataFrame) -> DataFrame:
    return (_canonical_rows(mentions).withColumn("_t", ticker_key("ticker"))
            .filter(F.col("_t").isNotNull() & F.col("fiscal_year").rlike(_FOUR_DIGITS)))


def _year_before(c: str) -> F.Column:
    return F.lpad((F.col(c).cast("int") - 1).cast("string"), 4, "0")


def emerging_risks_yoy(mentions: DataFrame) -> DataFrame:
    """Categories a ticker mentions in a year but not the year before, when it has rows that year before."""
    kept = _yearly(mentions)
    per_cat = kept.groupBy(F.col("_t").alias("ticker"), F.col("_cat").alias("risk_category"), "fiscal_year").agg(
        F.count(F.lit(1)).alias("mentions"))
    prev_cat = per_cat.select("ticker", "risk_category", F.col("fiscal_year").alias("_prev"))
    active = kept.select(F.col("_t").alias("ticker"), F.col("fiscal_year").alias("_prev")).distinct()
    cand = per_cat.withColumn("_prev", _year_before("fiscal_year"))
    return (cand.join(prev_cat, ["ticker", "risk_category", "_prev"], "left_anti")
            .join(active, ["ticker", "_prev"], "left_semi")
            .select("ticker", "risk_category", "fiscal_year", "mentions"))


def filing_gaps(filings: DataFrame) -> DataFrame:
    """Fiscal periods without a stored filing, between a company's first and last stored period.

    Periods are numbered through all years, four to a year, so a company has a
    bounded number of them and its gaps are the numbers it lacks.
    """
    ticker = ticker_key("ticker")
    number = fiscal_year().cast("int") * 4 + F.array_position(F.array(*map(F.lit, PERIODS)), fiscal_period()).cast("int") - 1
    stored = filings.select(F.when(ticker != "", ticker).alias("ticker"), number.alias("_n")).dropna().groupBy("ticker").agg(
        F.collect_set("_n").alias("_has"))
    gaps = stored.select("ticker", F.explode(F.array_except(
        F.sequence(F.array_min("_has"), F.array_max("_has")), "_has")).alias("_n"))
    period = F.get(F.array(*map(F.lit, PERIODS)), F.col("_n") % 4)
    return gaps.select("ticker", F.lpad(F.floor(F.col("_n") / 4).cast("string"), 4, "0").alias("fiscal_year"),
                       F.when(period != "annual", period).alias("fiscal_quarter"))


def category_cooccurrence(mentions: DataFrame) -> DataFrame:
    """Filings (file URLs) in which two different canonical categories occur together.

    Pairs are generated inside each filing's category set, which has at most
    six members, so a filing yields at most fifteen pairs.
    """
    sets = _canonical_rows(mentions).groupBy("file_url").agg(F.array_sort(F.collect_set("_cat")).alias("_s"))
    pairs = F.flatten(F.transform("_s", lambda a: F.transform(F.filter("_s", lambda b: a < b),
                                                               lambda b: F.struct(a.alias("a"), b.alias("b")))))
    return (sets.select(F.explode(pairs).alias("_p"))
            .groupBy(F.col("_p.a").alias("category_a"), F.col("_p.b").alias("category_b"))
            .agg(F.count(F.lit(1)).alias("filings")))


def category_first_seen(mentions: DataFrame) -> DataFrame:
    """Per ticker and canonical category, the earliest fiscal period (an annual filing ranks after Q4)."""
    q = F.upper(trim_unicode_ws("fiscal_quarter"))
    rank = (F.when(F.col("fiscal_quarter").isNull(), 5).when(q == "Q1", 1).when(q == "Q2", 2)
            .when(q == "Q3", 3).when(q == "Q4", 4))
    rows = _yearly(mentions).select("_t", "_cat", "fiscal_year", rank.alias("_r"),
                                    F.when(F.col("fiscal_quarter").isNotNull(), q).alias("_q")).filter(
        F.col("_r").isNotNull())
    first = rows.groupBy(F.col("_t").alias("ticker"), F.col("_cat").alias("risk_category")).agg(
        F.min(F.struct("fiscal_year", "_r", "_q")).alias("_f"))
    return first.select("ticker", "risk_category", F.col("_f.fiscal_year").alias("first_year"),
                        F.col("_f._q").alias("first_quarter"))


def risk_distribution_approx(mentions: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Category distribution with an HLL++ estimate of distinct companies.

    Where the estimate is small (below twice ``exact_below``) the count is
    recomputed exactly; those categories have few distinct names, so the
    exact step aggregates little data.
    """
    rows = mentions.filter(F.col("risk_category").isNotNull())
    approx = rows.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("total_mentions"),
        F.approx_count_distinct("company_name", rsd).alias("_approx"))
    small = approx.filter(F.col("_approx") < 2 * exact_below).select("risk_category")
    exact = (rows.join(small, "risk_category", "left_semi").groupBy("risk_category")
             .agg(F.count_distinct("company_name").alias("_exact")))
    return approx.join(exact, "risk_category", "left").select(
        "risk_category", "total_mentions",
        F.coalesce("_exact", "_approx").cast("long").alias("companies_mentioning"))


def normalized_description(c: str = "risk_description") -> F.Column:
    """Lower case, white-space runs (no-break spaces included) made one space, trimmed; empty is null."""
    d = squeeze_ws(F.lower(F.col(c)))
    return F.when(d != "", d)


def boilerplate_descriptions(mentions: DataFrame, min_companies: int = 3) -> DataFrame:
    """Normalised descriptions used by at least ``min_companies`` distinct tickers."""
    return (mentions.select(normalized_description().alias("description"), ticker_key("ticker").alias("_t"))
            .filter(F.col("description").isNotNull())
            .groupBy("description").agg(F.count_distinct("_t").alias("companies"),
                                        F.count(F.lit(1)).alias("mentions"))
            .filter(F.col("companies") >= min_companies))


def filings_by_form(filings: DataFrame) -> DataFrame:
    """Filings and mean mention count per form; amendments ('/A' at the end of the type) count apart."""
    text = F.upper(F.regexp_replace("filing_type", r"(?U)\s+", ""))
    form = F.regexp_replace(text, r"/A\z", "")
    return filings.groupBy(
        F.when(form != "", form).alias("form"), F.coalesce(text.endswith("/A"), F.lit(False)).alias("amended")).agg(
        F.count(F.lit(1)).alias("filings"), F.avg("num_ai_risk_mentions").alias("avg_risk_mentions"))


def risk_statement_changes(filings: DataFrame, statements: DataFrame) -> DataFrame:
    """Risk statements that a company added or dropped against its filings for the same period a year before.

    ``statements`` has ``file_url``, ``risk_description`` and ``risk_category``.
    Every period takes part twice, as its own year's and as the next year's
    past, so one aggregation compares them all without a self-join.
    """
    quarter = F.upper(trim_unicode_ws("fiscal_quarter"))
    periods = filings.select(
        "file_url", ticker_key("ticker").alias("ticker"), "fiscal_year", quarter.alias("fiscal_quarter")).filter(
        (F.col("ticker") != "") & F.col("fiscal_year").rlike(_FOUR_DIGITS)
        & F.coalesce(F.col("fiscal_quarter").isin("Q1", "Q2", "Q3", "Q4"), F.lit(True))).withColumn(
        "_year", F.explode(F.array(F.struct(F.col("fiscal_year").cast("int").alias("year"), F.lit(True).alias("now")),
                                   F.struct((F.col("fiscal_year").cast("int") + 1).alias("year"), F.lit(False).alias("now"))))
    ).select("file_url", "ticker", "fiscal_quarter", "_year.*")
    group = ["ticker", "year", "fiscal_quarter"]
    now, before = F.bool_or("now").alias("_now"), F.bool_or(~F.col("now")).alias("_before")
    compared = periods.groupBy(*group).agg(now, before).filter("_now AND _before").select(
        F.col("ticker").alias("_t"), F.col("year").alias("_y"), F.col("fiscal_quarter").alias("_q"))
    said = statements.select("file_url", normalized_description().alias("statement"), "risk_category").filter(
        F.col("statement").isNotNull())
    changed = periods.join(said, "file_url").groupBy(*group, "statement").agg(
        now, before, F.min("risk_category").alias("risk_category")).filter(F.col("_now") != F.col("_before"))
    return changed.join(compared, (F.col("ticker") == F.col("_t")) & (F.col("year") == F.col("_y"))
                        & F.col("fiscal_quarter").eqNullSafe(F.col("_q")), "left_semi").select(
        "ticker", F.lpad(F.col("year").cast("string"), 4, "0").alias("fiscal_year"), "fiscal_quarter", "statement",
        F.when(F.col("_now"), "added").otherwise("dropped").alias("change"), "risk_category")


def category_variants(mentions: DataFrame) -> DataFrame:
    """Stored categories that are not exactly canonical, with the canonical name they stand for."""
    return (mentions.filter(F.col("risk_category").isNotNull() & ~F.col("risk_category").isin(CANONICAL_CATEGORIES))
            .groupBy("risk_category").agg(F.count(F.lit(1)).alias("mentions"))
            .select("risk_category", canonical_category("risk_category").alias("canonical"), "mentions"))


def normalized_company(c: str = "company_name") -> F.Column:
    """Lower case, characters other than letters, digits and white space removed, spaces squeezed."""
    return squeeze_ws(F.regexp_replace(F.lower(F.col(c)), r"(?U)[^\p{L}\p{Nd}\s]", ""))


def company_name_variants(filings: DataFrame, mentions: DataFrame) -> DataFrame:
    """Normalised company names with two or more raw spellings, and the rows carrying them."""
    names = filings.select("company_name").unionAll(mentions.select("company_name")).filter(
        F.col("company_name").isNotNull())
    per_raw = names.groupBy("company_name").agg(F.count(F.lit(1)).alias("_n"))
    return (per_raw.groupBy(normalized_company().alias("norm_name"))
            .agg(F.array_sort(F.collect_list("company_name")).alias("variants"), F.sum("_n").alias("rows"))
            .filter(F.size("variants") >= 2))


def company_alias_clusters(filings: DataFrame, mentions: DataFrame) -> DataFrame:
    """Each trimmed company name with its cluster: the smallest name linked to it through tickers."""
    from docfacts.operators.graph import bipartite_components

    rows = filings.select("company_name", "ticker").unionAll(mentions.select("company_name", "ticker")).select(
        trim_unicode_ws("company_name").alias("left"), ticker_key("ticker").alias("right"))
    names = rows.filter(F.col("left").isNotNull() & (F.col("left") != "")).select("left")
    edges = rows.filter(F.col("left").isNotNull() & (F.col("left") != "")
                        & F.col("right").isNotNull() & (F.col("right") != ""))
    return bipartite_components(edges, names).select(F.col("left").alias("company_name"),
                                                     F.col("label").alias("cluster"))


# DuckDB statements of what the analyses return, over views named after the stored tables.

CANONICAL_SQL = """CASE lower(trim(risk_category))
  WHEN 'operational' THEN 'Operational' WHEN 'regulatory' THEN 'Regulatory'
  WHEN 'competitive' THEN 'Competitive' WHEN 'ethical' THEN 'Ethical'
  WHEN 'security' THEN 'Security' WHEN 'liability' THEN 'Liability' END"""

RISK_CATEGORY_TREND_SQL = f"""
SELECT fiscal_year, fiscal_quarter, cat AS risk_category, COUNT(*) AS mentions,
       COUNT(DISTINCT upper(trim(ticker))) AS companies
FROM (SELECT *, {CANONICAL_SQL} AS cat FROM risk_mentions) t
WHERE cat IS NOT NULL GROUP BY fiscal_year, fiscal_quarter, cat
"""

COMPANY_RISK_SHARE_SQL = f"""
WITH c AS (
  SELECT upper(trim(ticker)) AS ticker, {CANONICAL_SQL} AS risk_category, COUNT(*) AS mentions
  FROM risk_mentions WHERE ticker IS NOT NULL AND {CANONICAL_SQL} IS NOT NULL GROUP BY 1, 2)
SELECT ticker, risk_category, mentions, mentions / SUM(mentions) OVER (PARTITION BY ticker) AS share FROM c
"""

SEVERITY_BY_CATEGORY_SQL = f"""
SELECT {CANONICAL_SQL} AS risk_category,
       CASE WHEN trim(lower(severity_indicator)) = '' THEN NULL ELSE trim(lower(severity_indicator)) END AS severity,
       COUNT(*) AS mentions
FROM risk_mentions GROUP BY 1, 2
"""

EMERGING_RISKS_YOY_SQL = f"""
WITH k AS (
  SELECT upper(trim(ticker)) AS ticker, {CANONICAL_SQL} AS risk_category, fiscal_year FROM risk_mentions
  WHERE ticker IS NOT NULL AND regexp_full_match(fiscal_year, '[0-9]{{4}}') AND {CANONICAL_SQL} IS NOT NULL),
c AS (SELECT ticker, risk_category, fiscal_year, COUNT(*) AS mentions FROM k GROUP BY 1, 2, 3)
SELECT ticker, risk_category, fiscal_year, mentions FROM c
WHERE NOT EXISTS (SELECT 1 FROM c p WHERE p.ticker = c.ticker AND p.risk_category = c.risk_category
                    AND CAST(p.fiscal_year AS INT) = CAST(c.fiscal_year AS INT) - 1)
  AND EXISTS (SELECT 1 FROM k p WHERE p.ticker = c.ticker AND CAST(p.fiscal_year AS INT) = CAST(c.fiscal_year AS INT) - 1)
"""

CATEGORY_COOCCURRENCE_SQL = f"""
WITH s AS (SELECT DISTINCT file_url, {CANONICAL_SQL} AS cat FROM risk_mentions WHERE {CANONICAL_SQL} IS NOT NULL)
SELECT a.cat AS category_a, b.cat AS category_b, COUNT(*) AS filings
FROM s a JOIN s b ON a.file_url = b.file_url AND a.cat < b.cat GROUP BY 1, 2
"""

CATEGORY_FIRST_SEEN_SQL = f"""
WITH k AS (
  SELECT upper(trim(ticker)) AS ticker, {CANONICAL_SQL} AS risk_category, fiscal_year,
         CASE WHEN fiscal_quarter IS NULL THEN NULL ELSE upper(trim(fiscal_quarter)) END AS q,
         CASE WHEN fiscal_quarter IS NULL THEN 5 WHEN upper(trim(fiscal_quarter)) = 'Q1' THEN 1
              WHEN upper(trim(fiscal_quarter)) = 'Q2' THEN 2 WHEN upper(trim(fiscal_quarter)) = 'Q3' THEN 3
              WHEN upper(trim(fiscal_quarter)) = 'Q4' THEN 4 END AS r
  FROM risk_mentions
  WHERE ticker IS NOT NULL AND regexp_full_match(fiscal_year, '[0-9]{{4}}') AND {CANONICAL_SQL} IS NOT NULL)
SELECT ticker, risk_category, fiscal_year AS first_year, q AS first_quarter FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, risk_category ORDER BY fiscal_year, r) AS rn
  FROM k WHERE r IS NOT NULL) t WHERE rn = 1
"""

BOILERPLATE_DESCRIPTIONS_SQL = """
WITH n AS (
  SELECT trim(regexp_replace(lower(risk_description), '[\\s\\x{00A0}]+', ' ', 'g')) AS description,
         upper(trim(ticker)) AS t FROM risk_mentions)
SELECT description, COUNT(DISTINCT t) AS companies, COUNT(*) AS mentions
FROM n WHERE description IS NOT NULL AND description <> '' GROUP BY description HAVING COUNT(DISTINCT t) >= 3
"""

FILINGS_BY_FORM_SQL = """
WITH t AS (SELECT upper(regexp_replace(filing_type, '[\\s\\x{00A0}]+', '', 'g')) AS f, num_ai_risk_mentions AS n
           FROM risk_filings)
SELECT NULLIF(regexp_replace(f, '/A$', ''), '') AS form, coalesce(f LIKE '%/A', false) AS amended,
       COUNT(*) AS filings, AVG(n) AS avg_risk_mentions
FROM t GROUP BY 1, 2
"""

CATEGORY_VARIANTS_SQL = f"""
SELECT risk_category, {CANONICAL_SQL} AS canonical, COUNT(*) AS mentions FROM risk_mentions
WHERE risk_category IS NOT NULL
  AND risk_category NOT IN ('Operational', 'Regulatory', 'Competitive', 'Ethical', 'Security', 'Liability')
GROUP BY risk_category
"""

COMPANY_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT company_name FROM risk_filings WHERE company_name IS NOT NULL
  UNION ALL SELECT company_name FROM risk_mentions WHERE company_name IS NOT NULL),
k AS (SELECT company_name,
             trim(regexp_replace(regexp_replace(lower(company_name), '[^\\p{L}\\p{Nd}\\s]', '', 'g'), '\\s+', ' ', 'g'))
               AS norm_name FROM n)
SELECT norm_name, list_sort(list(DISTINCT company_name)) AS variants, COUNT(*) AS rows
FROM k GROUP BY norm_name HAVING COUNT(DISTINCT company_name) >= 2
"""

COMPANY_ALIAS_CLUSTERS_SQL = """
WITH RECURSIVE
r AS (SELECT trim(company_name) AS n, upper(trim(ticker)) AS t FROM risk_filings
      UNION ALL SELECT trim(company_name), upper(trim(ticker)) FROM risk_mentions),
names AS (SELECT DISTINCT n FROM r WHERE n IS NOT NULL AND n <> ''),
edges AS (SELECT DISTINCT n, t FROM r WHERE n IS NOT NULL AND n <> '' AND t IS NOT NULL AND t <> ''),
nn AS (SELECT DISTINCT a.n AS a, b.n AS b FROM edges a JOIN edges b ON a.t = b.t),
reach(a, b) AS (SELECT n, n FROM names UNION SELECT reach.a, nn.b FROM reach JOIN nn ON nn.a = reach.b)
SELECT a AS company_name, min(b) AS cluster FROM reach GROUP BY a
"""

FILING_GAPS_SQL = r"""
WITH texts AS (
  SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker,
         regexp_replace(regexp_replace(fiscal_year, '^\s+|\s+$', '', 'g'), '^(fy|FY|Fy|fY)\s*', '') AS year,
         lower(regexp_replace(coalesce(fiscal_quarter, 'q4'), '^\s+|\s+$', '', 'g')) AS quarter
  FROM risk_filings),
stored AS (
  SELECT DISTINCT ticker, CAST(year AS INT) * 4 + CASE
           WHEN quarter IN ('q1', 'first quarter') THEN 0 WHEN quarter IN ('q2', 'second quarter') THEN 1
           WHEN quarter IN ('q3', 'third quarter') THEN 2 ELSE 3 END AS n
  FROM texts
  WHERE ticker <> '' AND regexp_full_match(year, '[0-9]{4}')
    AND quarter IN ('q1', 'q2', 'q3', 'q4', 'first quarter', 'second quarter', 'third quarter', 'fourth quarter')),
calendar AS (
  SELECT ticker, unnest(range(min(n), max(n) + 1)) AS n FROM stored GROUP BY ticker)
SELECT ticker, lpad(CAST(n // 4 AS VARCHAR), 4, '0') AS fiscal_year,
       CASE n % 4 WHEN 0 THEN 'Q1' WHEN 1 THEN 'Q2' WHEN 2 THEN 'Q3' END AS fiscal_quarter
FROM calendar ANTI JOIN stored USING (ticker, n)
"""
