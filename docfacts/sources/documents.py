"""Fetched documents: decoding, the current fetch of each URL, and pages.

Content is UTF-8 text whose pages are separated by form feeds. A fetch is
usable when its content is non-null, non-empty and valid UTF-8; PDF bytes
fail as invalid UTF-8. The current fetch of a URL is its latest
(greatest ``fetched_at``, then greatest ``doc_id``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


FORM_FEED = "\f"


def content_problem(content: Column) -> Column:
    """Why content cannot be used: 'no_content', 'empty', 'invalid_utf8'; null when usable."""
    return (F.when(content.isNull(), "no_content")
            .when(F.octet_length(content) == 0, "empty")
            .when(~F.is_valid_utf8(content.cast("string")), "invalid_utf8"))


def read_binary_documents(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read files as binary rows ``(file_url, content, fetched_at)`` from a folder or pattern."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(F.col("path").alias("file_url"), "content",
                                    F.col("modificationTime").alias("fetched_at"))


def doc_load(docs: DataFrame) -> DataFrame:
    """Decode every fetch: doc_id, file_url, status ('ok'/'failed'), reason, text (null unless ok)."""
    reason = content_problem(F.col("content"))
    return docs.select(
        "doc_id", "file_url",
        F.when(reason.isNull(), "ok").otherwise("failed").alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("content").cast("string")).alias("text"))


def doc_rejects(loaded: DataFrame) -> DataFrame:
    """Fetches that cannot be decoded, with the reason: the rejects table of decoding."""
    return loaded.filter(F.col("status") == "failed").select("doc_id", "file_url", "reason")


def load_documents(docs: DataFrame, rejects_path: str) -> DataFrame:
    """Decode every fetch, append the undecodable ones with their reason to ``rejects_path``,
    and return the decoded rows."""
    loaded = doc_load(docs)
    doc_rejects(loaded).write.mode("append").parquet(rejects_path)
    return loaded.filter(F.col("status") == "ok")


def latest_fetch_ids(docs: DataFrame) -> DataFrame:
    """Per URL: the doc_id and fetched_at of its latest fetch, and the number of fetches.

    Only narrow key columns travel through the aggregation; content stays put.
    """
    agg = docs.groupBy("file_url").agg(
        F.max(F.struct("fetched_at", "doc_id")).alias("_l"), F.count(F.lit(1)).alias("fetches"))
    return agg.select("file_url", F.col("_l.doc_id").alias("doc_id"),
                      F.col("_l.fetched_at").alias("fetched_at"), "fetches")


def doc_latest(docs: DataFrame) -> DataFrame:
    """One row per URL with the doc_id and fetched_at of its current fetch and its fetch count."""
    return latest_fetch_ids(docs.select("file_url", "doc_id", "fetched_at"))


def latest_fetch_state(docs: DataFrame) -> DataFrame:
    """Per URL: doc_id of its latest fetch and that fetch's content problem (null when usable)."""
    states = docs.select("file_url", "doc_id", "fetched_at", content_problem(F.col("content")).alias("problem"))
    agg = states.groupBy("file_url").agg(F.max(F.struct("fetched_at", "doc_id", "problem")).alias("_l"))
    return agg.select("file_url", F.col("_l.doc_id").alias("doc_id"), F.col("_l.problem").alias("problem"))


def current_fetches(docs: DataFrame) -> DataFrame:
    """Each URL's current fetch: file_url, doc_id, problem (null when usable) and text (null unless usable).

    The latest doc_id per URL is found on narrow columns, then joined back on
    doc_id, so document bytes are read once and shuffled at most once (AQE
    broadcasts the key side at run time when it is small).
    """
    problem = content_problem(F.col("content"))
    latest = latest_fetch_ids(docs).select("doc_id")
    return docs.select("doc_id", "file_url", "content").join(latest, "doc_id", "left_semi").select(
        "file_url", "doc_id", problem.alias("problem"),
        F.when(problem.isNull(), F.col("content").cast("string")).alias("text"))


def current_texts(docs: DataFrame) -> DataFrame:
    """The decoded text of each URL's current fetch, for URLs whose current fetch is usable."""
    return current_fetches(docs).filter(F.col("problem").isNull()).select("file_url", "text")


def scan_partitions(df: DataFrame) -> int:
    """Partitions of a plain table scan (planning only; call it on the table, not on a shuffled plan)."""
    return df.rdd.getNumPartitions()


def split_pages(texts: DataFrame, source_partitions: int | None = None) -> DataFrame:
    """Split texts at every form feed: n form feeds give n+1 pages numbered from 1, untrimmed.

    Page-level work (tokenizing, classifying, extracting) is CPU-bound. A
    large input arrives in many file splits and is left as it is; when the
    documents' scan has fewer partitions than the session has cores (a small
    table stored as one row group), the texts are hash-partitioned on their
    URL before splitting, so every core takes a share of the page work.
    """
    cores = texts.sparkSession.sparkContext.defaultParallelism
    if source_partitions is not None and source_partitions < cores:
        texts = texts.repartition(cores, "file_url")
    return texts.select("file_url", F.posexplode(F.split("text", FORM_FEED, -1)).alias("_pos", "page_text")).select(
        "file_url", (F.col("_pos") + 1).cast("int").alias("page_no"), "page_text")


def doc_pages(docs: DataFrame) -> DataFrame:
    """One row per page of each URL's current, usable fetch (``docs`` is the fetched-documents table)."""
    return split_pages(current_texts(docs), scan_partitions(docs))


def doc_refetch_changes(docs: DataFrame) -> DataFrame:
    """URLs fetched more than once, and whether the first and latest fetch differ in content.

    Content is compared through its SHA-256 digest and byte length, computed
    where the bytes are, so only fixed-size values are shuffled.
    """
    digest = F.when(F.col("content").isNotNull(),
                    F.concat_ws(":", F.sha2("content", 256), F.octet_length("content").cast("string")))
    keyed = docs.select("file_url", "doc_id", "fetched_at", digest.alias("digest"))
    agg = keyed.groupBy("file_url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min(F.struct("fetched_at", "doc_id", "digest")).alias("_first"),
        F.max(F.struct("fetched_at", "doc_id", "digest")).alias("_last"))
    return agg.filter(F.col("fetches") >= 2).select(
        "file_url", "fetches", F.col("_first.doc_id").alias("first_doc_id"),
        F.col("_last.doc_id").alias("last_doc_id"),
        (~F.col("_first.digest").eqNullSafe(F.col("_last.digest"))).alias("changed"))


# DuckDB statements of what the document queries return, over views named after the tables.

_LATEST_DOC_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_url
  ORDER BY fetched_at DESC, doc_id DESC) AS rn FROM filing_docs) t WHERE rn = 1)"""

DOC_LATEST_SQL = """
SELECT file_url, doc_id, fetched_at, fetches FROM (
  SELECT file_url, doc_id, fetched_at, COUNT(*) OVER (PARTITION BY file_url) AS fetches,
         row_number() OVER (PARTITION BY file_url ORDER BY fetched_at DESC, doc_id DESC) AS rn FROM filing_docs) t
WHERE rn = 1
"""

DOC_LOAD_SQL = """
SELECT doc_id, file_url,
       CASE WHEN content IS NULL OR octet_length(content) = 0 OR try(decode(content)) IS NULL THEN 'failed'
            ELSE 'ok' END AS status,
       CASE WHEN content IS NULL THEN 'no_content' WHEN octet_length(content) = 0 THEN 'empty'
            WHEN try(decode(content)) IS NULL THEN 'invalid_utf8' END AS reason,
       CASE WHEN octet_length(content) > 0 THEN try(decode(content)) END AS text
FROM filing_docs
"""

DOC_PAGES_SQL = f"""
WITH t AS (SELECT file_url, string_split(try(decode(content)), chr(12)) AS parts FROM {_LATEST_DOC_SQL} l
           WHERE octet_length(content) > 0 AND try(decode(content)) IS NOT NULL)
SELECT file_url, CAST(i AS INT) AS page_no, parts[i] AS page_text FROM t, range(1, len(parts) + 1) r(i)
"""

DOC_REFETCH_CHANGES_SQL = """
WITH o AS (SELECT *, COUNT(*) OVER (PARTITION BY file_url) AS fetches,
                  row_number() OVER (PARTITION BY file_url ORDER BY fetched_at ASC, doc_id ASC) AS f,
                  row_number() OVER (PARTITION BY file_url ORDER BY fetched_at DESC, doc_id DESC) AS l
           FROM filing_docs)
SELECT a.file_url, a.fetches, a.doc_id AS first_doc_id, b.doc_id AS last_doc_id,
       a.content IS DISTINCT FROM b.content AS changed
FROM o a JOIN o b ON a.file_url = b.file_url AND a.f = 1 AND b.l = 1 WHERE a.fetches >= 2
"""
