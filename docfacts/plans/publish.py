"""One clean table of risk mentions for analysts, made from the stored filings and mentions.

A published table is written beside the earlier one, and a marker that names it
makes it current in one step. Readers that started before keep the table they had.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.functions import json as J
from docfacts.functions.periods import fiscal_period, fiscal_year
from docfacts.functions.text import canonical_category, ticker_key, trim_unicode_ws
from docfacts.operators.quality import (FILING_DATE_NORMALIZE_SQL, FILINGS_DEDUP_SQL, filings_dedup, mention_text_sql,
                                        parse_filing_date)
from docfacts.operators.records import MENTION_FIELDS, mention_structs
from docfacts.plans.analytics import CANONICAL_SQL, COMPANY_ALIAS_CLUSTERS_SQL, company_alias_clusters
from docfacts.session import staged

PUBLISHED_COLUMNS = ["file_url", "company", "ticker", "fiscal_year", "fiscal_quarter", "filing_date", "risk_category",
                     "severity", "risk_description", "citation"]


def _readable_period() -> F.Column:
    return fiscal_year().isNotNull() & fiscal_period().isNotNull()


def clean_mentions(current: DataFrame, mentions: DataFrame, clusters: DataFrame) -> DataFrame:
    """Every mention of the ``current`` filings (one row a URL), with spellings, periods and dates put right.

    A filing's own list of mentions counts; without one, its distinct stored ``mentions``
    do. ``clusters`` names the company that each spelling stands for. Filings
    without a readable fiscal period give no rows.
    """
    ticker, period = ticker_key("ticker"), fiscal_period()
    filings = current.filter(_readable_period()).select(
        "file_url", trim_unicode_ws("company_name").alias("company_name"), F.when(ticker != "", ticker).alias("ticker"),
        fiscal_year().alias("fiscal_year"), F.when(period != "annual", period).alias("fiscal_quarter"),
        parse_filing_date(F.col("filing_date")).alias("filing_date"),
        mention_structs(J.as_array(J.parse(F.col("ai_risk_mentions"))), F.col("ai_risk_mentions")).alias("_listed"))
    filings = staged(filings.join(clusters, "company_name", "left").withColumnRenamed("cluster", "company"), "clean_filings")
    about = PUBLISHED_COLUMNS[:6]
    listed = filings.select(*about, F.inline("_listed"))
    stored = filings.filter("_listed IS NULL").select(*about).join(
        mentions.select("file_url", *MENTION_FIELDS).distinct(), "file_url")
    severity = F.lower(trim_unicode_ws("severity_indicator"))
    return listed.unionByName(stored).select(
        *about, canonical_category("risk_category").alias("risk_category"), F.when(severity != "", severity).alias("severity"),
        "risk_description", "citation")


def publish_mentions(spark: SparkSession, filings: DataFrame, mentions: DataFrame, location: str) -> DataFrame:
    """Publish the clean mentions under ``location`` and return them; what cannot be published goes to quarantine.

    ``quarantine/filings`` holds filings without a readable fiscal period and
    ``quarantine/mentions`` stored mentions without a filing, both by version.
    The input tables stay as they are.
    """
    version = time.time_ns()
    current = staged(filings_dedup(filings), "current_filings")
    clean = clean_mentions(current, mentions, company_alias_clusters(filings, mentions))
    clean.write.parquet(f"{location}/versions/{version}")
    current.filter(~_readable_period()).write.parquet(f"{location}/quarantine/filings/version={version}")
    mentions.join(current, "file_url", "left_anti").write.parquet(f"{location}/quarantine/mentions/version={version}")
    spark.createDataFrame([(version,)], "version long").write.mode("append").json(f"{location}/current")
    return published_mentions(spark, location)


def published_mentions(spark: SparkSession, location: str) -> DataFrame:
    """The mentions that were published last."""
    version = spark.read.schema("version long").json(f"{location}/current").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{location}/versions/{version}")


# DuckDB statement of the published table, over views named after the stored tables.

PUBLISHED_MENTIONS_SQL = rf"""
WITH current_rows AS ({FILINGS_DEDUP_SQL}),
clusters AS ({COMPANY_ALIAS_CLUSTERS_SQL}),
dates AS ({FILING_DATE_NORMALIZE_SQL}),
texts AS (
  SELECT *, regexp_replace(regexp_replace(fiscal_year, '^\s+|\s+$', '', 'g'), '^(fy|FY|Fy|fY)\s*', '') AS year,
         replace(replace(replace(replace(lower(regexp_replace(coalesce(fiscal_quarter, 'q4'), '^\s+|\s+$', '', 'g')),
           'first quarter', 'q1'), 'second quarter', 'q2'), 'third quarter', 'q3'), 'fourth quarter', 'q4') AS quarter,
         coalesce(try(json_type(ai_risk_mentions)) = 'ARRAY', false) AS has_list
  FROM current_rows),
filings AS (
  SELECT file_url, cluster AS company, NULLIF(upper(trim(ticker)), '') AS ticker, year AS fiscal_year,
         CASE WHEN quarter <> 'q4' THEN upper(quarter) END AS fiscal_quarter, filing_date_parsed AS filing_date,
         has_list, ai_risk_mentions
  FROM texts LEFT JOIN clusters ON clusters.company_name = trim(texts.company_name) LEFT JOIN dates USING (filing_date)
  WHERE regexp_full_match(year, '[0-9]{{4}}') AND quarter IN ('q1', 'q2', 'q3', 'q4')),
elements AS (
  SELECT * EXCLUDE (ai_risk_mentions), unnest(CAST(json_extract(ai_risk_mentions, '$') AS JSON[])) AS m
  FROM filings WHERE has_list),
mentions AS (
  SELECT file_url, company, ticker, fiscal_year, fiscal_quarter, filing_date,
         {", ".join(f"{mention_text_sql(n)} AS {n}" for n in MENTION_FIELDS)}
  FROM elements WHERE json_type(m) = 'OBJECT'
  UNION ALL
  SELECT file_url, company, ticker, fiscal_year, fiscal_quarter, filing_date, {", ".join(MENTION_FIELDS)}
  FROM filings JOIN (SELECT DISTINCT file_url, {", ".join(MENTION_FIELDS)} FROM risk_mentions) USING (file_url)
  WHERE NOT has_list)
SELECT file_url, company, ticker, fiscal_year, fiscal_quarter, filing_date, {CANONICAL_SQL} AS risk_category,
       NULLIF(trim(lower(severity_indicator)), '') AS severity, risk_description, citation
FROM mentions
"""
