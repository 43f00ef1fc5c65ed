"""Ingestion requests: the manifest of document URLs and what is still waiting.

A requested URL is the request's ``file_url`` trimmed of surrounding white
space; null or empty URLs are not usable. URLs are otherwise compared
exactly, so case, query string and fragment distinguish documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.functions.text import request_url
from docfacts.sources.tables import SCHEMAS


def requests_from_urls(spark: SparkSession, urls: list[str], batch_id: int = 0, channel: str = "api") -> DataFrame:
    """A request table for a batch of URLs given in code, one request per list element, in order."""
    rows = [(i + 1, batch_id, u, channel) for i, u in enumerate(urls)]
    return spark.createDataFrame(rows, "request_id long, batch_id long, file_url string, channel string").select(
        "request_id", "batch_id", "file_url", F.current_timestamp().alias("submitted_at"), "channel")


def requests_from_text(spark: SparkSession, path: str, batch_id: int = 0, channel: str = "file") -> DataFrame:
    """A request table from text files holding one URL per line (blank lines become unusable requests)."""
    lines = spark.read.text(path).select(F.col("value").alias("file_url"))
    return lines.select(
        F.monotonically_increasing_id().alias("request_id"), F.lit(batch_id).cast("long").alias("batch_id"),
        "file_url", F.current_timestamp().alias("submitted_at"), F.lit(channel).alias("channel")).select(
        *[F.col(f.name).cast(f.dataType) for f in SCHEMAS["filing_requests"].fields])


def doc_manifest(requests: DataFrame) -> DataFrame:
    """One row per request with a usable URL: request_id, batch_id, file_url (trimmed), submitted_at."""
    return (requests.select("request_id", "batch_id", request_url("file_url").alias("file_url"), "submitted_at")
            .filter(F.col("file_url").isNotNull()))


def manifest_drops(requests: DataFrame) -> DataFrame:
    """How many requests the manifest drops, by reason ('null_url' or 'empty_url')."""
    reason = F.when(F.col("file_url").isNull(), "null_url").when(request_url("file_url").isNull(), "empty_url")
    return (requests.select(reason.alias("reason")).filter(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("requests")))


def requested_urls(requests: DataFrame) -> DataFrame:
    """Distinct requested URLs, de-duplicated before any costly step."""
    return doc_manifest(requests).select("file_url").distinct()


def manifest_dedup(requests: DataFrame) -> DataFrame:
    """One row per distinct URL with its first request id and number of requests."""
    return (doc_manifest(requests).groupBy("file_url")
            .agg(F.min("request_id").alias("first_request_id"), F.count(F.lit(1)).alias("requests")))


def repeat_requests(requests: DataFrame) -> DataFrame:
    """URLs requested more than once: requests, distinct batches, first and last submission."""
    return (doc_manifest(requests).groupBy("file_url")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("batch_id").alias("batches"),
                 F.min("submitted_at").alias("first_submitted_at"),
                 F.max("submitted_at").alias("last_submitted_at"))
            .filter(F.col("requests") >= 2))


def request_backlog(requests: DataFrame, docs: DataFrame, labels: DataFrame, payloads: DataFrame) -> DataFrame:
    """Requested URLs missing a stage: 'not_fetched', else 'not_classified', else 'not_extracted'."""
    per_url = (doc_manifest(requests).groupBy("file_url")
               .agg(F.min("submitted_at").alias("first_submitted_at"), F.count(F.lit(1)).alias("requests")))

    def seen(df: DataFrame, flag: str) -> DataFrame:
        return df.select("file_url").distinct().withColumn(flag, F.lit(True))

    joined = (per_url.join(seen(docs, "_fetched"), "file_url", "left")
              .join(seen(labels, "_classified"), "file_url", "left")
              .join(seen(payloads, "_extracted"), "file_url", "left"))
    stage = (F.when(F.col("_fetched").isNull(), "not_fetched")
             .when(F.col("_classified").isNull(), "not_classified")
             .when(F.col("_extracted").isNull(), "not_extracted"))
    return (joined.select("file_url", stage.alias("stage"), "first_submitted_at", "requests")
            .filter(F.col("stage").isNotNull()))


# DuckDB statements of what the request queries return, over views named after the tables.

_URL_SQL = "NULLIF(regexp_replace(file_url, '^[\\t\\n\\v\\f\\r ]+|[\\t\\n\\v\\f\\r ]+$', '', 'g'), '')"

DOC_MANIFEST_SQL = f"""
SELECT request_id, batch_id, u AS file_url, submitted_at
FROM (SELECT *, {_URL_SQL} AS u FROM filing_requests) t WHERE u IS NOT NULL
"""

MANIFEST_DEDUP_SQL = f"""
SELECT u AS file_url, MIN(request_id) AS first_request_id, COUNT(*) AS requests
FROM (SELECT *, {_URL_SQL} AS u FROM filing_requests) t WHERE u IS NOT NULL GROUP BY u
"""

REPEAT_REQUESTS_SQL = f"""
SELECT u AS file_url, COUNT(*) AS requests, COUNT(DISTINCT batch_id) AS batches,
       MIN(submitted_at) AS first_submitted_at, MAX(submitted_at) AS last_submitted_at
FROM (SELECT *, {_URL_SQL} AS u FROM filing_requests) t WHERE u IS NOT NULL GROUP BY u HAVING COUNT(*) >= 2
"""

REQUEST_BACKLOG_SQL = f"""
WITH r AS (SELECT u AS file_url, MIN(submitted_at) AS first_submitted_at, COUNT(*) AS requests
           FROM (SELECT *, {_URL_SQL} AS u FROM filing_requests) t WHERE u IS NOT NULL GROUP BY u),
s AS (SELECT file_url, first_submitted_at, requests,
        CASE WHEN file_url NOT IN (SELECT file_url FROM filing_docs) THEN 'not_fetched'
             WHEN file_url NOT IN (SELECT file_url FROM page_labels) THEN 'not_classified'
             WHEN file_url NOT IN (SELECT file_url FROM extract_payloads) THEN 'not_extracted' END AS stage FROM r)
SELECT file_url, stage, first_submitted_at, requests FROM s WHERE stage IS NOT NULL
"""
