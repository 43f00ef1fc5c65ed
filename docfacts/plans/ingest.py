"""Batch ingestion: requested URLs through fetch, classification and extraction.

Every requested URL gets exactly one outcome, checked in this order:

* ``failed``   no fetch, the latest fetch is unusable, or no successful classification;
* ``no_pages`` the latest successful classification lists no risk-factor page;
* ``no_data``  no extraction response, or the latest one has no entries;
* ``invalid``  the latest response's first entry is not a valid record;
* ``written``  a filing row and its mention rows are written.

Each input is reduced to one row per URL on narrow columns first, so the
final joins are between tables already hash-partitioned on ``file_url``.
URLs are de-duplicated before any costly step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.functions.frames import latest_rows
from docfacts.functions.text import basename, tokens
from docfacts.operators.classify import CLASS_PAGES_SQL, RISK_CLASS, class_pages, latest_answers, lists_class
from docfacts.operators.records import RECORD_COLUMNS, REQUIRED_FIELDS, conform_records, flatten_mentions, mentions_json
from docfacts.sources.documents import latest_fetch_state
from docfacts.sources.requests import doc_manifest, requested_urls
from docfacts.sources.tables import FILINGS_SCHEMA

STATUSES = ["written", "failed", "no_pages", "no_data", "invalid"]
FILING_COLUMNS = [f.name for f in FILINGS_SCHEMA.fields]


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """Per URL, its latest extraction response (greatest extracted_at, then parse_id)."""
    return latest_rows(payloads.select("parse_id", "file_url", "results", "extracted_at"), ["file_url"],
                       [F.col("extracted_at").desc(), F.col("parse_id").desc()])


def _answer_state(labels: DataFrame, page_class: str) -> DataFrame:
    return latest_answers(labels).select("file_url", F.lit(True).alias("_answered"), lists_class(page_class).alias("_has_class"))


def url_outcomes(requests: DataFrame, docs: DataFrame, labels: DataFrame, payloads: DataFrame,
                 stored: DataFrame | None = None, page_class: str = RISK_CLASS) -> DataFrame:
    """One row per requested URL: status, mention_rows, and the conformed record with its mentions.

    With ``stored`` (the stored filings table), URLs already stored get
    status ``skipped`` and nothing else is computed for them.
    """
    known = requested_urls(requests)
    if stored is not None:
        known = known.join(stored.select("file_url").distinct().withColumn("_stored", F.lit(True)), "file_url", "left")
    known = known.join(latest_fetch_state(docs), "file_url", "left").join(_answer_state(labels, page_class), "file_url", "left")
    return outcomes_of(known, latest_payloads(payloads))


def outcomes_of(known: DataFrame, latest: DataFrame) -> DataFrame:
    """The outcomes of URLs from what is known of each.

    ``known`` has ``file_url``, the latest fetch (``doc_id``, ``problem``) and answer
    (``_answered``, ``_has_class``), null where there is none, and may have ``_stored``; ``latest`` has
    each URL's latest extraction response.
    """
    entries = latest.select("file_url", (F.coalesce(F.size("results"), F.lit(0)) > 0).alias("_entries"))
    conformed = conform_records(latest, keep_mentions=True).drop("parse_id", "extracted_at")
    joined = known.join(entries, "file_url", "left").join(conformed, "file_url", "left")
    failed = F.col("doc_id").isNull() | F.col("problem").isNotNull() | F.col("_answered").isNull()
    if "_stored" in known.columns:
        status = F.when(F.col("_stored").isNotNull(), "skipped").when(failed, "failed")
    else:
        status = F.when(failed, "failed")
    status = (status.when(~F.col("_has_class"), "no_pages")
              .when(~F.coalesce("_entries", F.lit(False)), "no_data")
              .when(~F.col("valid"), "invalid")
              .otherwise("written"))
    return joined.select(
        "file_url", status.alias("status"),
        F.when(status == "written", F.col("mention_count")).otherwise(0).cast("long").alias("mention_rows"),
        F.col("problem").alias("fetch_problem"), "violations", *RECORD_COLUMNS, "mentions")


def ingest_report(requests: DataFrame, docs: DataFrame, labels: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every requested URL with its one outcome and the mention rows written for it."""
    return url_outcomes(requests, docs, labels, payloads).select("file_url", "status", "mention_rows")


def written_records(outcomes: DataFrame) -> DataFrame:
    """Filing rows (plus the mention structs) of the URLs whose outcome is ``written``."""
    return outcomes.filter(F.col("status") == "written").select(
        "file_url", basename("file_url").alias("source_file"), *RECORD_COLUMNS[:7],
        mentions_json(F.col("mentions")).alias("ai_risk_mentions"), *RECORD_COLUMNS[7:], "mentions")


def ingest_filings(requests: DataFrame, docs: DataFrame, labels: DataFrame, payloads: DataFrame) -> DataFrame:
    """One filing row per written URL, with the stored table's columns."""
    return written_records(url_outcomes(requests, docs, labels, payloads)).select(*FILING_COLUMNS)


def mentions_flatten(requests: DataFrame, docs: DataFrame, labels: DataFrame, payloads: DataFrame) -> DataFrame:
    """The mention rows of every written filing, numbered in list order."""
    return flatten_mentions(written_records(url_outcomes(requests, docs, labels, payloads)))


def mentions_json_rows(requests: DataFrame, docs: DataFrame, labels: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each written filing's mention list as the JSON text stored in the filings table."""
    return written_records(url_outcomes(requests, docs, labels, payloads)).select(
        "file_url", F.col("ai_risk_mentions").alias("mentions_json"))


def ingest_skip_existing(requests: DataFrame, docs: DataFrame, labels: DataFrame, payloads: DataFrame,
                         stored: DataFrame) -> DataFrame:
    """As the ingestion report, with URLs already in the stored filings table marked ``skipped``."""
    return url_outcomes(requests, docs, labels, payloads, stored=stored).select("file_url", "status", "mention_rows")


def upsert_filings(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows after a merge: URLs of ``new_rows`` lose all their stored rows, the new rows are added once."""
    kept = stored.join(new_rows.select("file_url"), "file_url", "left_anti")
    return kept.select(*new_rows.columns).unionByName(new_rows)


def doc_errors(requests: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Requested URLs that fail, with the stage and reason (first match wins) and the service error."""
    urls = requested_urls(requests)
    fetch = latest_fetch_state(docs).withColumn("_fetched", F.lit(True))
    any_label = latest_rows(labels.select("file_url", "parse_id", "classified_at", "error"), ["file_url"],
                            [F.col("classified_at").desc(), F.col("parse_id").desc()]).select(
        "file_url", F.lit(True).alias("_labeled"), F.col("error").alias("_latest_error"))
    ok_label = labels.filter(F.col("error").isNull()).select("file_url").distinct().withColumn("_ok", F.lit(True))
    j = (urls.join(fetch, "file_url", "left").join(any_label, "file_url", "left")
         .join(ok_label, "file_url", "left"))
    stage_reason = (F.when(F.col("_fetched").isNull(), F.array(F.lit("fetch"), F.lit("not_fetched")))
                    .when(F.col("problem") == "no_content", F.array(F.lit("fetch"), F.lit("no_content")))
                    .when(F.col("problem").isNotNull(), F.array(F.lit("decode"), F.col("problem")))
                    .when(F.col("_labeled").isNull(), F.array(F.lit("classify"), F.lit("no_response")))
                    .when(F.col("_ok").isNull(), F.array(F.lit("classify"), F.lit("error"))))
    return (j.select("file_url", stage_reason.alias("_sr"), "_latest_error").filter(F.col("_sr").isNotNull())
            .select("file_url", F.col("_sr")[0].alias("stage"), F.col("_sr")[1].alias("reason"),
                    F.when(F.col("_sr")[0] == "classify", F.col("_latest_error")).alias("error")))


def ingest_batch_summary(requests: DataFrame, report: DataFrame) -> DataFrame:
    """Per request batch: requests, distinct URLs, and those URLs counted by ingestion status."""
    per_batch = requests.groupBy("batch_id").agg(F.count(F.lit(1)).alias("requests"))
    pairs = doc_manifest(requests).select("batch_id", "file_url").distinct().join(
        report.select("file_url", "status"), "file_url", "left")
    counts = pairs.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("urls"), *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    return per_batch.join(counts, "batch_id", "left").select(
        "batch_id", "requests", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["urls", *STATUSES]])


def ingest_latency_quantiles(requests: DataFrame, payloads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month of first request: URLs and approximate p50/p90/p99 of hours until the latest extraction.

    ``percentile_approx`` keeps a bounded sketch per group, merged map-side,
    so a month holding most URLs costs no more memory than any other.
    """
    first = doc_manifest(requests).groupBy("file_url").agg(F.min("submitted_at").alias("first_at"))
    last = payloads.groupBy("file_url").agg(F.max("extracted_at").alias("last_at"))
    lat = first.join(last, "file_url").select(
        F.date_format(F.to_utc_timestamp("first_at", F.current_timezone()), "yyyy-MM").alias("month"),
        ((F.unix_micros("last_at") - F.unix_micros("first_at")) / F.lit(3_600_000_000.0)).alias("hours"))
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return lat.groupBy("month").agg(F.count(F.lit(1)).alias("urls"), q.alias("_q")).select(
        "month", "urls", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def rule_outcomes(requests: DataFrame, docs: DataFrame, specs: DataFrame, lexicon: DataFrame,
                  page_class: str = RISK_CLASS) -> DataFrame:
    """Ingestion with the built-in rules in place of the services, one outcome per requested URL.

    Pages are classified by the term classifier and records are extracted
    from the risk pages by the rule extractor. Outcomes: ``failed`` (no
    usable fetch), ``no_pages`` (no risk page found), ``invalid`` (a required
    field was not found) or ``written``. Current texts are stored once, so
    document bytes are read once for all that is derived from them.
    """
    from docfacts.operators.extract import extract_filing
    from docfacts.operators.terms import TermList, class_terms
    from docfacts.session import staged
    from docfacts.sources.documents import current_fetches, scan_partitions, split_pages

    urls = requested_urls(requests)
    current = staged(current_fetches(docs.join(urls, "file_url", "left_semi")), "current_texts")
    fetch = current.select("file_url", "doc_id", "problem").dropDuplicates(["file_url"])
    texts = current.filter(F.col("problem").isNull()).select("file_url", "text")
    terms = TermList(class_terms(specs.filter(F.col("class_name") == page_class)))
    pages = terms.prepare(split_pages(texts, scan_partitions(docs)), "page_text").select(
        "file_url", "page_no", "page_text", terms.has("class", page_class).alias("selected"))
    records = extract_filing(pages, specs, lexicon)
    incomplete = F.exists(F.array(*[F.col(name).isNull() for name in REQUIRED_FIELDS]), lambda missing: missing)
    status = (F.when(F.col("doc_id").isNull() | F.col("problem").isNotNull(), "failed")
              .when(F.col("_rec").isNull(), "no_pages").when(incomplete, "invalid").otherwise("written"))
    joined = (urls.join(fetch, "file_url", "left")
              .join(records.withColumn("_rec", F.lit(True)), "file_url", "left"))
    return joined.select(
        "file_url", status.alias("status"),
        F.when(status == "written", F.size("mentions")).otherwise(0).cast("long").alias("mention_rows"),
        basename("file_url").alias("source_file"), *RECORD_COLUMNS, "ai_risk_mentions", "mentions")


def ingest_filings_rules(requests: DataFrame, docs: DataFrame, specs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Filing rows of a rule-based ingestion: documents classified and extracted by the built-in rules."""
    return rule_outcomes(requests, docs, specs, lexicon).filter(F.col("status") == "written").select(*FILING_COLUMNS)


def run_ingestion(spark: SparkSession, requests: DataFrame, docs: DataFrame, labels: DataFrame, payloads: DataFrame,
                  location: str, skip_existing: bool = False, run_id: str | None = None) -> DataFrame:
    """Ingest a batch into the store at ``location`` and return the per-URL status table.

    The costly pass (classification answers, payload parsing and conforming)
    runs once: its per-URL outcomes are staged as Parquet, and the filings,
    mentions, rejects and status tables are all derived from the staged rows.
    With ``skip_existing`` URLs already stored are skipped and nothing is
    written for them, so a rerun adds nothing.
    """
    import uuid

    from docfacts.plans.store import FilingStore

    store = FilingStore(spark, location)
    store.ensure_tables()
    run_id = run_id or uuid.uuid4().hex
    stored = store.filings() if skip_existing else None
    staged_path = f"{store.location}/_staging/{run_id}"
    url_outcomes(requests, docs, labels, payloads, stored=stored).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    written = written_records(staged)
    store.append(run_id=run_id,
                 ai_risk_filings=written,
                 ai_risks=flatten_mentions(written),
                 ingest_rejects=staged.filter(~F.col("status").isin("written", "skipped")),
                 ingest_status=staged)
    return staged.select("file_url", "status", "mention_rows")


def merge_filings(spark: SparkSession, new_filings: DataFrame, new_mentions: DataFrame, location: str) -> int:
    """Merge a batch into the store: URLs in the batch lose all stored filing and mention rows, and the
    batch's rows are added once. Both tables switch together. A row that is stored already keeps its time
    of loading, so rerunning the merge changes nothing."""
    from docfacts.plans.store import FilingStore

    store = FilingStore(spark, location)
    store.ensure_tables()
    urls = new_filings.select("file_url").distinct()
    row = F.xxhash64(*FILING_COLUMNS).alias("_row")
    known = store.filings().join(urls, "file_url", "left_semi").groupBy("file_url", row).agg(
        F.min("loaded_at").alias("_loaded_at"))
    dated = new_filings.select(*FILING_COLUMNS, row).join(known, ["file_url", "_row"], "left").select(
        *FILING_COLUMNS, F.coalesce("_loaded_at", F.current_timestamp()).alias("loaded_at"))
    mentions = store.mentions().join(urls, "file_url", "left_anti").unionByName(
        new_mentions.select(*store.mentions().columns))
    return store.rewrite(ai_risk_filings=upsert_filings(dated, store.filings()), ai_risks=mentions)


# DuckDB statements of what the ingestion queries return, over views named after the tables.

def _ingest_sql() -> str:
    from docfacts.operators.records import record_conform_sql

    return f"""
WITH urls AS (
  SELECT DISTINCT u AS file_url FROM (
    SELECT NULLIF(regexp_replace(file_url, '^[\\t\\n\\v\\f\\r ]+|[\\t\\n\\v\\f\\r ]+$', '', 'g'), '') AS u
    FROM filing_requests) t WHERE u IS NOT NULL),
latest_fetch AS (
  SELECT file_url, content IS NOT NULL AND octet_length(content) > 0 AND try(decode(content)) IS NOT NULL AS ok
  FROM (SELECT *, row_number() OVER (PARTITION BY file_url ORDER BY fetched_at DESC, doc_id DESC) AS rn
        FROM filing_docs) x WHERE rn = 1),
ans AS (
  SELECT file_url, len(list_filter(coalesce(page_classes, []), lambda e: e.page_class = 'risk_factors'
           AND len(list_filter(coalesce(e.page_numbers, []), lambda p: p IS NOT NULL)) > 0)) > 0 AS has
  FROM (SELECT *, row_number() OVER (PARTITION BY file_url ORDER BY classified_at DESC, parse_id DESC) AS rn
        FROM page_labels WHERE error IS NULL) x WHERE rn = 1),
latest_payloads AS (
  SELECT parse_id, file_url, results
  FROM (SELECT *, row_number() OVER (PARTITION BY file_url ORDER BY extracted_at DESC, parse_id DESC) AS rn
        FROM extract_payloads) x WHERE rn = 1),
conf AS ({record_conform_sql("latest_payloads")}),
outcome AS (
  SELECT u.file_url,
         CASE WHEN f.file_url IS NULL OR NOT f.ok OR a.file_url IS NULL THEN 'failed'
              WHEN NOT a.has THEN 'no_pages'
              WHEN p.file_url IS NULL OR coalesce(len(p.results), 0) = 0 THEN 'no_data'
              WHEN NOT c.valid THEN 'invalid' ELSE 'written' END AS status,
         c.* EXCLUDE (file_url, parse_id)
  FROM urls u LEFT JOIN latest_fetch f ON f.file_url = u.file_url LEFT JOIN ans a ON a.file_url = u.file_url
  LEFT JOIN latest_payloads p ON p.file_url = u.file_url LEFT JOIN conf c ON c.parse_id = p.parse_id)"""


def _mention_field_sql(name: str) -> str:
    return (f"CASE WHEN json_type(m, '$.{name}') = 'VARCHAR' THEN json_extract_string(m, '$.{name}') "
            f"WHEN json_type(m, '$.{name}') = 'NULL' THEN NULL ELSE CAST(json_extract(m, '$.{name}') AS VARCHAR) END")


INGEST_REPORT_SQL = _ingest_sql() + """
SELECT file_url, status, CAST(CASE WHEN status = 'written' THEN mention_count ELSE 0 END AS BIGINT) AS mention_rows
FROM outcome
"""

INGEST_SKIP_EXISTING_SQL = _ingest_sql() + """
SELECT file_url,
       CASE WHEN file_url IN (SELECT file_url FROM risk_filings) THEN 'skipped' ELSE status END AS status,
       CAST(CASE WHEN status = 'written' AND file_url NOT IN (SELECT file_url FROM risk_filings)
                 THEN mention_count ELSE 0 END AS BIGINT) AS mention_rows
FROM outcome
"""

INGEST_BATCH_SUMMARY_SQL = _ingest_sql() + """,
pairs AS (SELECT DISTINCT batch_id, u AS file_url FROM (
  SELECT batch_id, NULLIF(regexp_replace(file_url, '^[\\t\\n\\v\\f\\r ]+|[\\t\\n\\v\\f\\r ]+$', '', 'g'), '') AS u
  FROM filing_requests) t WHERE u IS NOT NULL),
counts AS (SELECT batch_id, COUNT(*) AS urls,
                  COUNT(*) FILTER (WHERE status = 'written') AS written,
                  COUNT(*) FILTER (WHERE status = 'failed') AS failed,
                  COUNT(*) FILTER (WHERE status = 'no_pages') AS no_pages,
                  COUNT(*) FILTER (WHERE status = 'no_data') AS no_data,
                  COUNT(*) FILTER (WHERE status = 'invalid') AS invalid
           FROM pairs JOIN outcome USING (file_url) GROUP BY batch_id),
req AS (SELECT batch_id, COUNT(*) AS requests FROM filing_requests GROUP BY batch_id)
SELECT r.batch_id, r.requests, coalesce(c.urls, 0) AS urls, coalesce(c.written, 0) AS written,
       coalesce(c.failed, 0) AS failed, coalesce(c.no_pages, 0) AS no_pages, coalesce(c.no_data, 0) AS no_data,
       coalesce(c.invalid, 0) AS invalid
FROM req r LEFT JOIN counts c ON c.batch_id = r.batch_id
"""

MENTIONS_FLATTEN_SQL = _ingest_sql() + f""",
w AS (SELECT *, list_filter(CASE WHEN json_type(rec, '$.ai_risk_mentions') = 'ARRAY'
                                 THEN CAST(json_extract(rec, '$.ai_risk_mentions') AS JSON[]) ELSE [] END,
                            lambda x: json_type(x) = 'OBJECT') AS objs
      FROM outcome WHERE status = 'written'),
e AS (SELECT w.*, i, objs[i] AS m FROM w, range(1, len(objs) + 1) r(i))
SELECT file_url, CAST(i AS INT) AS mention_no, company_name, ticker, fiscal_year, fiscal_quarter,
       regexp_extract(file_url, '([^/]*)$', 1) AS source_file,
       {", ".join(f"{_mention_field_sql(n)} AS {n}" for n in ("risk_category", "risk_description",
                                                             "severity_indicator", "citation"))}
FROM e
"""

DOC_ERRORS_SQL = """
WITH urls AS (
  SELECT DISTINCT u AS file_url FROM (
    SELECT NULLIF(regexp_replace(file_url, '^[\\t\\n\\v\\f\\r ]+|[\\t\\n\\v\\f\\r ]+$', '', 'g'), '') AS u
    FROM filing_requests) t WHERE u IS NOT NULL),
latest_fetch AS (SELECT file_url, content FROM (
  SELECT *, row_number() OVER (PARTITION BY file_url ORDER BY fetched_at DESC, doc_id DESC) AS rn FROM filing_docs) x
  WHERE rn = 1),
lab AS (SELECT file_url, error FROM (
  SELECT *, row_number() OVER (PARTITION BY file_url ORDER BY classified_at DESC, parse_id DESC) AS rn
  FROM page_labels) x WHERE rn = 1),
ok AS (SELECT DISTINCT file_url FROM page_labels WHERE error IS NULL),
s AS (
  SELECT u.file_url, l.error AS latest_error,
         CASE WHEN f.file_url IS NULL THEN ['fetch', 'not_fetched']
              WHEN f.content IS NULL THEN ['fetch', 'no_content']
              WHEN octet_length(f.content) = 0 THEN ['decode', 'empty']
              WHEN try(decode(f.content)) IS NULL THEN ['decode', 'invalid_utf8']
              WHEN l.file_url IS NULL THEN ['classify', 'no_response']
              WHEN o.file_url IS NULL THEN ['classify', 'error'] END AS sr
  FROM urls u LEFT JOIN latest_fetch f ON f.file_url = u.file_url LEFT JOIN lab l ON l.file_url = u.file_url
  LEFT JOIN ok o ON o.file_url = u.file_url)
SELECT file_url, sr[1] AS stage, sr[2] AS reason, CASE WHEN sr[1] = 'classify' THEN latest_error END AS error
FROM s WHERE sr IS NOT NULL
"""


def mention_agreement(rule_mentions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per written document, how the rule extractor's mentions agree with the service's.

    Both sides are reduced to distinct (page, canonical category) pairs: the
    rule side from its page number, the service side from the first number
    in each mention's citation. ``both``, ``rule_only`` and ``service_only``
    count pairs; a document's pairs stay on one key, so the comparison is a
    join on (file_url, page, category).
    """
    from docfacts.functions.text import canonical_category

    written = outcomes.filter(F.col("status") == "written").select("file_url", "mentions")
    service = (written.select("file_url", F.explode("mentions").alias("m"))
               .select("file_url",
                       F.regexp_extract("m.citation", r"[0-9]+", 0).alias("_p"),
                       canonical_category(F.col("m.risk_category")).alias("category"))
               .filter((F.col("_p") != "") & F.col("category").isNotNull())
               .select("file_url", F.col("_p").try_cast("int").alias("page_no"), "category").distinct()
               .withColumn("_s", F.lit(True)))
    rule = (rule_mentions.join(written.select("file_url"), "file_url", "left_semi")
            .select("file_url", "page_no", canonical_category("risk_category").alias("category"))
            .filter(F.col("category").isNotNull()).distinct().withColumn("_r", F.lit(True)))
    both = rule.join(service, ["file_url", "page_no", "category"], "full_outer")
    counts = both.groupBy("file_url").agg(
        F.count_if(F.col("_r").isNotNull() & F.col("_s").isNotNull()).alias("both"),
        F.count_if(F.col("_r").isNotNull() & F.col("_s").isNull()).alias("rule_only"),
        F.count_if(F.col("_r").isNull() & F.col("_s").isNotNull()).alias("service_only"))
    return written.select("file_url").join(counts, "file_url", "left").select(
        "file_url", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("both", "rule_only", "service_only")])


def cited_pages(citation: F.Column) -> F.Column:
    """Every run of digits in a citation, as text without leading zeros, so that no number is too large."""
    return F.transform(F.regexp_extract_all(citation, F.lit("[0-9]+"), F.lit(0)),
                       lambda digits: F.regexp_replace(digits, "^0+(?=[0-9])", ""))


def mention_page_density(labels: DataFrame, payloads: DataFrame, page_class: str = RISK_CLASS) -> DataFrame:
    """Per document, its mentions for each page of ``page_class``, and those that cite a page outside the class."""
    answered = latest_answers(labels).select("file_url")
    pages = class_pages(labels).filter(F.col("page_class") == page_class).groupBy("file_url").agg(
        F.collect_set(F.col("page_no").cast("string")).alias("_pages"))
    empty = F.array().cast("array<string>")
    valid = conform_records(latest_payloads(payloads), keep_mentions=True).filter("valid").select("file_url", "mentions")
    listed = valid.join(answered, "file_url", "left_semi").join(pages, "file_url", "left").select(
        "file_url", F.coalesce("_pages", empty).alias("_pages"),
        F.coalesce(F.transform("mentions", lambda m: F.coalesce(cited_pages(m["citation"]), empty)),
                   F.array().cast("array<array<string>>")).alias("_cited"))
    n, n_pages = F.size("_cited").cast("long"), F.size("_pages").cast("long")
    outside = F.filter("_cited", lambda cited: F.size(F.array_except(cited, F.col("_pages"))) > 0)
    return listed.select(
        "file_url", n.alias("mentions"), n_pages.alias("risk_pages"),
        F.when(n_pages > 0, n / n_pages).alias("density"), F.size(outside).cast("long").alias("unselected"))


def mention_evidence(mentions: DataFrame, pages: DataFrame) -> DataFrame:
    """How well each mention's words are found on the pages it cites, and on the page that has most of them.

    Support is the share of the description's distinct tokens that a page has.
    A mention meets the pages of its own document only, and is reduced to one
    row before anything is shuffled again.
    """
    said = mentions.select("file_url", "mention_no", F.array_distinct(tokens("risk_description")).alias("_said"),
                           cited_pages(F.col("citation")).alias("_cited"))
    shown = pages.select("file_url", "page_no", F.array_distinct(tokens("page_text")).alias("_shown"))
    support = F.when(F.size("_said") > 0, F.size(F.array_intersect("_said", "_shown")) / F.size("_said"))
    cited = F.array_contains("_cited", F.col("page_no").cast("string"))
    best = said.join(shown, "file_url", "left").select(
        "file_url", "mention_no", "page_no", support.alias("_support"), cited.alias("_is_cited")).groupBy(
        "file_url", "mention_no").agg(
        F.max(F.when(F.col("_is_cited"), F.col("_support"))).alias("cited_support"),
        F.max(F.struct("_support", (-F.col("page_no")).alias("_page"))).alias("_best"))
    return best.select("file_url", "mention_no", "cited_support",
                       F.when(F.col("_best._support") > 0, -F.col("_best._page")).cast("int").alias("best_page"),
                       F.col("_best._support").alias("best_support"))


def _written_filings_sql() -> str:
    fields = ("risk_category", "risk_description", "severity_indicator", "citation")
    obj = "{" + ", ".join(f"'{n}': {_mention_field_sql(n)}" for n in fields) + "}"
    return _ingest_sql() + f""",
w AS (SELECT *, list_filter(CASE WHEN json_type(rec, '$.ai_risk_mentions') = 'ARRAY'
                                 THEN CAST(json_extract(rec, '$.ai_risk_mentions') AS JSON[]) ELSE [] END,
                            lambda x: json_type(x) = 'OBJECT') AS objs
      FROM outcome WHERE status = 'written'),
j AS (SELECT *, CAST(to_json(list_transform(objs, lambda m: {obj})) AS VARCHAR) AS mentions_json FROM w)"""


INGEST_FILINGS_SQL = _written_filings_sql() + """
SELECT file_url, regexp_extract(file_url, '([^/]*)$', 1) AS source_file, company_name, ticker, filing_type,
       filing_date, fiscal_year, fiscal_quarter, ai_risk_mentioned, mentions_json AS ai_risk_mentions,
       num_ai_risk_mentions, ai_strategy_mentioned, ai_investment_mentioned, ai_competition_mentioned,
       regulatory_ai_risk
FROM j
"""

MENTIONS_JSON_SQL = _written_filings_sql() + """
SELECT file_url, mentions_json FROM j
"""

UPSERT_FILINGS_SQL = f"""
WITH new_rows AS ({INGEST_FILINGS_SQL})
SELECT file_url, source_file, company_name, ticker, filing_type, filing_date, fiscal_year, fiscal_quarter,
       ai_risk_mentioned, ai_risk_mentions, num_ai_risk_mentions, ai_strategy_mentioned, ai_investment_mentioned,
       ai_competition_mentioned, regulatory_ai_risk
FROM risk_filings WHERE file_url NOT IN (SELECT file_url FROM new_rows)
UNION ALL SELECT * FROM new_rows
"""

INGEST_AND_REPORT_SQL = f"""
WITH added AS ({MENTIONS_FLATTEN_SQL})
SELECT risk_category, COUNT(*) AS total_mentions, COUNT(DISTINCT company_name) AS companies_mentioning
FROM (SELECT risk_category, company_name FROM risk_mentions UNION ALL SELECT risk_category, company_name FROM added) t
WHERE risk_category IS NOT NULL GROUP BY risk_category
"""

MENTION_PAGE_DENSITY_SQL = _ingest_sql() + f""",
pages AS (SELECT file_url, list(DISTINCT CAST(page_no AS HUGEINT)) AS pages FROM ({CLASS_PAGES_SQL}) t
          WHERE page_class = 'risk_factors' GROUP BY file_url),
listed AS (
  SELECT file_url, list_transform(list_filter(CASE WHEN json_type(rec, '$.ai_risk_mentions') = 'ARRAY'
           THEN CAST(json_extract(rec, '$.ai_risk_mentions') AS JSON[]) ELSE [] END, lambda x: json_type(x) = 'OBJECT'),
           lambda m: list_transform(regexp_extract_all(coalesce({_mention_field_sql("citation")}, ''), '[0-9]+'),
                                    lambda d: CAST(d AS HUGEINT))) AS cited
  FROM conf WHERE valid AND file_url IN (SELECT file_url FROM page_labels WHERE error IS NULL))
SELECT l.file_url, len(cited) AS mentions, coalesce(len(pages), 0) AS risk_pages, len(cited) / len(pages) AS density,
       len(list_filter(cited, lambda c: len(list_filter(c, lambda d: NOT list_contains(coalesce(pages, []), d))) > 0))
         AS unselected
FROM listed l LEFT JOIN pages p ON p.file_url = l.file_url
"""
