"""Jobs: each reads the tables it needs from a folder of Parquet tables and runs one analysis.

Every job has the signature ``job(spark, root) -> DataFrame``; ``root`` is a
folder holding ``<table>.parquet`` for the tables named in the job. Jobs that
store tables write below ``location``, by default a new folder below the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.operators import backends, classify, extract, learned, quality, records, tagger
from docfacts.operators.similarity import near_duplicates
from docfacts.plans import analytics, cube, ingest, knowledge, people, publish, reports, themes
from docfacts.plans.store import FilingStore
from docfacts.session import scratch_dir, staged
from docfacts.streaming import ingest_stream, late_ingest, monitors
from docfacts.sources import documents, requests
from docfacts.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Requests and documents

def doc_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Usable ingestion requests with trimmed URLs; the numbers of dropped ones are stored by reason."""
    rows = _t(spark, root).filing_requests
    requests.manifest_drops(rows).write.parquet(scratch_dir(spark, "rejects/requests"))
    return requests.doc_manifest(rows)


def manifest_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requested URLs with their first request and request count."""
    return requests.manifest_dedup(_t(spark, root).filing_requests)


def repeat_requests(spark: SparkSession, root: str) -> DataFrame:
    """URLs requested more than once."""
    return requests.repeat_requests(_t(spark, root).filing_requests)


def request_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Requested URLs still waiting for fetch, classification or extraction."""
    t = _t(spark, root)
    return requests.request_backlog(t.filing_requests, t.filing_docs, t.page_labels, t.extract_payloads)


def doc_load(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch decoded to text, or marked failed with a reason; failed ones are also stored as rejects."""
    docs = _t(spark, root).filing_docs
    documents.doc_rejects(documents.doc_load(docs)).write.parquet(scratch_dir(spark, "rejects/documents"))
    return documents.doc_load(docs)


def doc_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current fetch of each document URL."""
    return documents.doc_latest(_t(spark, root).filing_docs)


def doc_pages(spark: SparkSession, root: str) -> DataFrame:
    """Numbered pages of each current, decodable document."""
    return documents.doc_pages(_t(spark, root).filing_docs)


def doc_refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    """URLs fetched more than once and whether their content changed."""
    return documents.doc_refetch_changes(_t(spark, root).filing_docs)


# Classification and extraction

def class_pages(spark: SparkSession, root: str) -> DataFrame:
    """Service classification answers as (file_url, page_class, page_no) rows."""
    return classify.class_pages(_t(spark, root).page_labels)


def page_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Risk-factor pages of each document as a comma list."""
    return classify.page_ranges(classify.class_pages(_t(spark, root).page_labels))


def docs_with_class(spark: SparkSession, root: str) -> DataFrame:
    """Classified documents split by whether they have a risk-factor page."""
    return classify.docs_with_class(_t(spark, root).page_labels)


def page_restrict(spark: SparkSession, root: str) -> DataFrame:
    """The selected risk-factor pages: the extractor's input."""
    t = _t(spark, root)
    return classify.page_restrict(documents.doc_pages(t.filing_docs), classify.class_pages(t.page_labels))


def page_classify(spark: SparkSession, root: str) -> DataFrame:
    """Pages labelled by the built-in term classifier."""
    t = _t(spark, root)
    return classify.page_classify(documents.doc_pages(t.filing_docs), t.page_class_specs)


def classify_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per document, agreement of the term classifier with the service's labels."""
    t = _t(spark, root)
    return classify.classify_agreement(documents.doc_pages(t.filing_docs), t.page_class_specs, t.page_labels)


def _selected_pages(t: Tables) -> tuple[DataFrame, DataFrame]:
    pages = documents.doc_pages(t.filing_docs)
    return pages, classify.page_restrict(pages, classify.class_pages(t.page_labels))


def extract_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Risk statements on the selected pages, by the built-in rules."""
    t = _t(spark, root)
    _, selected = _selected_pages(t)
    return extract.extract_mentions(selected, t.page_class_specs, t.risk_lexicon)


def extract_filing(spark: SparkSession, root: str) -> DataFrame:
    """Whole filing records from the selected pages, by the built-in rules."""
    t = _t(spark, root)
    pages = documents.doc_pages(t.filing_docs)
    risk = classify.class_pages(t.page_labels).filter(F.col("page_class") == classify.RISK_CLASS).select(
        "file_url", "page_no", F.lit(True).alias("selected"))
    flagged = pages.join(risk, ["file_url", "page_no"], "left").withColumn(
        "selected", F.coalesce("selected", F.lit(False)))
    return extract.extract_filing(flagged, t.page_class_specs, t.risk_lexicon).drop("mentions")


# Extraction payloads

def skip_empty_results(spark: SparkSession, root: str) -> DataFrame:
    """Extraction responses that carry entries."""
    return records.skip_empty_results(_t(spark, root).extract_payloads)


def payload_first_record(spark: SparkSession, root: str) -> DataFrame:
    """The shape of each response's first entry."""
    return records.payload_first_record(_t(spark, root).extract_payloads)


def record_conform(spark: SparkSession, root: str) -> DataFrame:
    """Each response's first entry conformed to the filing record; invalid ones are also stored as rejects."""
    conformed = staged(records.record_conform(_t(spark, root).extract_payloads), "conformed")
    records.record_rejects(conformed).write.parquet(scratch_dir(spark, "rejects/records"))
    return conformed


def record_split(spark: SparkSession, root: str) -> DataFrame:
    """Valid records' mention list size next to their stated count."""
    return records.record_split(_t(spark, root).extract_payloads)


def source_file(spark: SparkSession, root: str) -> DataFrame:
    """Each extracted URL with its source file name."""
    return records.source_file(_t(spark, root).extract_payloads)


# Ingestion

def _ingest_inputs(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return t.filing_requests, t.filing_docs, t.page_labels, t.extract_payloads


def _filing_store(spark: SparkSession, t: Tables, location: str | None) -> FilingStore:
    """The filing store at ``location``; a new one takes over the stored filings and mentions."""
    store = FilingStore(spark, location or scratch_dir(spark, "filing-store"))
    if store.current_snapshot() is None:
        store.append(run_id="taken-over", ai_risk_filings=t.risk_filings, ai_risks=t.risk_mentions)
    return store


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """One ingestion outcome per requested URL."""
    return ingest.ingest_report(*_ingest_inputs(_t(spark, root)))


def ingest_filings(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Ingest all requests into a filing store; returns its filing rows."""
    location = location or scratch_dir(spark, "filing-store")
    ingest.run_ingestion(spark, *_ingest_inputs(_t(spark, root)), location)
    return FilingStore(spark, location).filings().select(*ingest.FILING_COLUMNS)


def ingest_and_report(spark: SparkSession, root: str, choice: str | int = "risk-distribution",
                      location: str | None = None) -> DataFrame:
    """Ingest all requests on top of the stored tables, then run a report on the result."""
    t = _t(spark, root)
    store = _filing_store(spark, t, location)
    ingest.run_ingestion(spark, *_ingest_inputs(t), store.location)
    return reports.report_by_name(store.filings(), store.mentions(), choice)


def mentions_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Mention rows of the filings a batch ingestion writes."""
    return ingest.mentions_flatten(*_ingest_inputs(_t(spark, root)))


def mentions_json(spark: SparkSession, root: str) -> DataFrame:
    """JSON mention lists of the filings a batch ingestion writes."""
    return ingest.mentions_json_rows(*_ingest_inputs(_t(spark, root)))


def ingest_skip_existing(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Ingest the requested URLs that are not stored yet; returns the outcome of every requested URL."""
    t = _t(spark, root)
    store = _filing_store(spark, t, location)
    return ingest.run_ingestion(spark, *_ingest_inputs(t), store.location, skip_existing=True)


def upsert_filings(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Merge a batch ingestion into the stored filings and mentions; returns the filings after it."""
    t = _t(spark, root)
    store = _filing_store(spark, t, location)
    new = staged(ingest.written_records(ingest.url_outcomes(*_ingest_inputs(t))), "written_records")
    ingest.merge_filings(spark, new, records.flatten_mentions(new), store.location)
    return store.filings().select(*ingest.FILING_COLUMNS)


def doc_errors(spark: SparkSession, root: str) -> DataFrame:
    """Requested documents that cannot be processed, with stage and reason."""
    t = _t(spark, root)
    return ingest.doc_errors(t.filing_requests, t.filing_docs, t.page_labels)


def ingest_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per request batch, URLs counted by ingestion outcome."""
    t = _t(spark, root)
    return ingest.ingest_batch_summary(t.filing_requests, ingest.ingest_report(*_ingest_inputs(t)))


def ingest_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of request-to-extraction latency per month."""
    t = _t(spark, root)
    return ingest.ingest_latency_quantiles(t.filing_requests, t.extract_payloads)


# Reports

def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Report 0: mentions and companies per category."""
    return reports.risk_distribution(_t(spark, root).risk_mentions)


def operational_risks(spark: SparkSession, root: str) -> DataFrame:
    """Report 1: each company's longest Operational mention."""
    return reports.operational_risks(_t(spark, root).risk_mentions)


def risk_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Report 2: every mention of fiscal year 2025."""
    return reports.risk_evolution(_t(spark, root).risk_mentions)


def risk_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Report 3: filings and mention counts per fiscal period."""
    return reports.risk_timeline(_t(spark, root).risk_filings)


def risk_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Report 4: mentions per company, ticker and category."""
    return reports.risk_profiles(_t(spark, root).risk_mentions)


def company_summary(spark: SparkSession, root: str) -> DataFrame:
    """Report 5: filings, mean mentions and flag counts per company."""
    return reports.company_summary(_t(spark, root).risk_filings)


def report_by_name(spark: SparkSession, root: str, choice: str | int = "risk-distribution") -> DataFrame:
    """A report chosen by name or index; the default is the category distribution."""
    t = _t(spark, root)
    return reports.report_by_name(t.risk_filings, t.risk_mentions, choice)


def report_json(spark: SparkSession, root: str, choice: str | int = "risk-distribution",
                location: str | None = None) -> DataFrame:
    """A report's rows as numbered JSON records, also written to ``location`` as JSON lines."""
    report = report_by_name(spark, root, choice)
    reports.write_report_json(report, location or scratch_dir(spark, "reports"))
    return reports.report_json(report)


DEFAULT_ADHOC_SQL = """
SELECT f.fiscal_year, COUNT(DISTINCT f.file_url) AS filings, COUNT(r.file_url) AS mention_rows
FROM ai_risk_filings f LEFT JOIN ai_risks r ON r.file_url = f.file_url
GROUP BY f.fiscal_year
"""


def adhoc_sql(spark: SparkSession, root: str, query: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """A SQL text run over the stored filings and mentions tables."""
    t = _t(spark, root)
    return reports.adhoc_sql(spark, t.risk_filings, t.risk_mentions, query)


DOCUMENT_SQL = "SELECT doc_id, page_no, chars, error FROM document_pages(TABLE(filing_docs))"


def sql_documents(spark: SparkSession, root: str, query: str = DOCUMENT_SQL, process=backends.page_lengths,
                  fields: str = "page_no int, chars int") -> DataFrame:
    """A SQL text that calls the user's document code as ``document_pages``."""
    t = _t(spark, root)
    return reports.adhoc_sql(spark, t.risk_filings, t.risk_mentions, query, tables={"filing_docs": t.filing_docs},
                             functions={"document_pages": backends.document_function(process, fields)})


# Analyses of the stored tables

def filing_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal periods for which a company's filing is missing between stored ones."""
    return analytics.filing_gaps(_t(spark, root).risk_filings)


def risk_cube(spark: SparkSession, root: str, location: str | None = None, run: str = "all") -> DataFrame:
    """Mentions and distinct companies at every level of year, quarter and category, with one more run added."""
    stored = cube.RiskCube(spark, location or scratch_dir(spark, "risk-cube"))
    stored.add(_t(spark, root).risk_mentions, run)
    return stored.read()


def risk_themes(spark: SparkSession, root: str, k: int = 20, location: str | None = None) -> DataFrame:
    """Themes of the risk descriptions, beyond the fixed categories."""
    return themes.find_themes(spark, _t(spark, root).risk_mentions, location or scratch_dir(spark, "risk-themes"), k)


def risk_category_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mentions and companies per fiscal period and canonical category."""
    return analytics.risk_category_trend(_t(spark, root).risk_mentions)


def company_risk_share(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's mentions split by canonical category."""
    return analytics.company_risk_share(_t(spark, root).risk_mentions)


def severity_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mentions by canonical category and stated severity."""
    return analytics.severity_by_category(_t(spark, root).risk_mentions)


def emerging_risks_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Categories a company mentions in a year but not the year before."""
    return analytics.emerging_risks_yoy(_t(spark, root).risk_mentions)


def category_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Filings in which two categories occur together."""
    return analytics.category_cooccurrence(_t(spark, root).risk_mentions)


def category_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """The first fiscal period each company mentioned each category."""
    return analytics.category_first_seen(_t(spark, root).risk_mentions)


def risk_distribution_approx(spark: SparkSession, root: str) -> DataFrame:
    """Category distribution with an approximate distinct company count."""
    return analytics.risk_distribution_approx(_t(spark, root).risk_mentions)


def boilerplate_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions repeated word for word across companies."""
    return analytics.boilerplate_descriptions(_t(spark, root).risk_mentions)


def near_duplicate_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of nearly identical risk descriptions."""
    texts = _t(spark, root).risk_mentions.select(analytics.normalized_description().alias("text")).filter(
        F.col("text").isNotNull())
    return near_duplicates(texts).select(F.col("text_a").alias("description_a"),
                                         F.col("text_b").alias("description_b"), "jaccard")


def filings_by_form(spark: SparkSession, root: str) -> DataFrame:
    """Filings and mean mentions per filing type, amendments apart."""
    return analytics.filings_by_form(_t(spark, root).risk_filings)


def risk_statement_changes(spark: SparkSession, root: str) -> DataFrame:
    """Risk statements that companies added or dropped against the same period a year before."""
    t = _t(spark, root)
    return analytics.risk_statement_changes(ingest.ingest_filings(*_ingest_inputs(t)), extract_mentions(spark, root))


def category_variants(spark: SparkSession, root: str) -> DataFrame:
    """Stored categories that are not canonical."""
    return analytics.category_variants(_t(spark, root).risk_mentions)


def company_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Company names that differ only in case, punctuation or spacing."""
    t = _t(spark, root)
    return analytics.company_name_variants(t.risk_filings, t.risk_mentions)


def company_alias_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Company names grouped with the tickers they co-occur with."""
    t = _t(spark, root)
    return analytics.company_alias_clusters(t.risk_filings, t.risk_mentions)


# Repairs of the stored tables

def filings_dedup(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Reduce the stored filings to one current row per URL; returns the filings after it."""
    store = _filing_store(spark, _t(spark, root), location)
    quality.rewrite_deduplicated(spark, store.location)
    return store.filings().select(*quality.FILINGS_TABLE_COLUMNS)


def publish_mentions(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """One clean, typed table of all mentions, published in place of the earlier one."""
    t = _t(spark, root)
    return publish.publish_mentions(spark, t.risk_filings, t.risk_mentions, location or scratch_dir(spark, "published"))


def filings_validate(spark: SparkSession, root: str) -> DataFrame:
    """Stored filing rows with schema violations; the whole rows go to a quarantine table."""
    return quality.quarantine_invalid(_t(spark, root).risk_filings, scratch_dir(spark, "quarantine")).select(
        "file_url", "loaded_at", "violations")


def mention_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored filings whose counts disagree."""
    t = _t(spark, root)
    return quality.mention_count_audit(t.risk_filings, t.risk_mentions)


def mentions_backfill(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Rebuild and store mention rows of stored filings that lack them; returns the added rows."""
    return quality.append_backfill(spark, _filing_store(spark, _t(spark, root), location).location)


def filing_date_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Stored filing dates parsed into dates."""
    return quality.filing_date_normalize(_t(spark, root).risk_filings)


def citation_check(spark: SparkSession, root: str) -> DataFrame:
    """Stored mentions citing a page past the end of their document."""
    t = _t(spark, root)
    counts = documents.current_texts(t.filing_docs).select(
        "file_url", F.size(F.split("text", documents.FORM_FEED, -1)).alias("doc_pages"))
    return quality.citation_check(t.risk_mentions, counts)


def mention_page_density(spark: SparkSession, root: str) -> DataFrame:
    """Mentions for each risk-factor page, and mentions that cite other pages, per document."""
    t = _t(spark, root)
    return ingest.mention_page_density(t.page_labels, t.extract_payloads)


def mention_evidence(spark: SparkSession, root: str) -> DataFrame:
    """How well the pages of its document support each extracted mention."""
    return ingest.mention_evidence(mentions_flatten(spark, root), doc_pages(spark, root))


# Knowledge base

def doc_index(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Index the current documents as embedded passages with their page; returns the stored index."""
    return knowledge.index_documents(spark, doc_pages(spark, root), location or scratch_dir(spark, "document-index"))


def kb_select_pages(spark: SparkSession, root: str, page_type: str = "actors") -> DataFrame:
    """Current stored pages of one page type."""
    return knowledge.kb_select_pages(_t(spark, root).kb_pages, page_type)


def kb_html_text(spark: SparkSession, root: str) -> DataFrame:
    """Title and article text of every current page."""
    return knowledge.kb_html_text(_t(spark, root).kb_pages)


def kb_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping word windows of every current page's text."""
    return knowledge.kb_chunks(_t(spark, root).kb_pages)


def kb_embed(spark: SparkSession, root: str) -> DataFrame:
    """Hashed bag-of-words vectors of every chunk."""
    return knowledge.kb_embed(_t(spark, root).kb_pages)


def kb_facts(spark: SparkSession, root: str) -> DataFrame:
    """Birth date, highlights and event years of every current page."""
    return knowledge.kb_facts(_t(spark, root).kb_pages)


def kb_links(spark: SparkSession, root: str) -> DataFrame:
    """Resolved outgoing links of every current page."""
    return knowledge.kb_links(_t(spark, root).kb_pages)


def kb_crawl_reach(spark: SparkSession, root: str, page_type: str = "actors", max_depth: int = 3) -> DataFrame:
    """Pages reachable within a few link hops from the pages of one type."""
    return knowledge.kb_crawl_reach(_t(spark, root).kb_pages, page_type, max_depth)


def kb_crawl_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Pages to fetch next: link targets that are not stored, by rank."""
    return knowledge.kb_crawl_frontier(_t(spark, root).kb_pages)


def kb_entity_links(spark: SparkSession, root: str) -> DataFrame:
    """People who are named in the text of another page, linked there or not."""
    return people.kb_entity_links(_t(spark, root).kb_pages)


def kb_answer(spark: SparkSession, root: str) -> DataFrame:
    """The person each stored question means, with stored facts and the passage that fits best."""
    t = _t(spark, root)
    return people.kb_answer(t.kb_pages, t.kb_questions)


def kb_search(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Exact top-k chunks for every stored question."""
    t = _t(spark, root)
    return knowledge.kb_search(t.kb_pages, t.kb_questions, k)


def kb_search_approx(spark: SparkSession, root: str, k: int = 5, location: str | None = None) -> DataFrame:
    """Approximate top-k chunks for every stored question; the index stays in ``location`` for later questions."""
    t = _t(spark, root)
    return knowledge.kb_search_approx(t.kb_pages, t.kb_questions, k, location=location)


def kb_build(spark: SparkSession, root: str, page_type: str = "actors", location: str | None = None) -> DataFrame:
    """Build and store the knowledge base of one page type; returns the stored chunk index.

    Without ``location`` the index goes to a new folder below the session's
    checkpoint folder.
    """
    location = location or scratch_dir(spark, "knowledge-base")
    return knowledge.build_knowledge_base(spark, _t(spark, root).kb_pages, location, page_type)


# Streaming

def _stream_path(root: str, table: str) -> str:
    """A pattern that file streams accept for a table stored as one file as well as for a folder of files."""
    return f"{root}/{table}.parque[t]"


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the request table as a stream to completion; returns the filings table it wrote."""
    work = scratch_dir(spark, "stream-ingest")
    t = _t(spark, root)
    q = ingest_stream.start_ingest_stream(spark, _stream_path(root, "filing_requests"), t.filing_docs, t.page_labels,
                                          t.extract_payloads, f"{work}/tables", f"{work}/checkpoint")
    q.awaitTermination()
    return ingest_stream.stored_filings(spark, f"{work}/tables")


def stream_ingest_late(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all four tables as streams, in whatever order they arrive; returns the filings table."""
    work = scratch_dir(spark, "late-ingest")
    paths = {name: _stream_path(root, name) for name in late_ingest.SOURCES}
    late_ingest.start_late_ingest(spark, paths, f"{work}/tables", f"{work}/checkpoint").awaitTermination()
    return late_ingest.LateTables(spark, f"{work}/tables").read("ai_risk_filings").select(*ingest.FILING_COLUMNS)


def request_rate_stream(spark: SparkSession, root: str) -> DataFrame:
    """Requests and distinct URLs per hour and channel, kept by a streaming monitor."""
    work = scratch_dir(spark, "request-rates")
    q = monitors.start_request_rate_stream(
        spark, _stream_path(root, "filing_requests"), f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return monitors.request_rates(spark, f"{work}/out")


def stream_risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """The category distribution kept current by a streaming aggregation over mention rows."""
    work = scratch_dir(spark, "risk-distribution-stream")
    q = monitors.start_risk_distribution_stream(
        spark, _stream_path(root, "risk_mentions"), f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return monitors.risk_distribution_current(spark, f"{work}/out")


# Learned classifiers and user code

def page_classify_learned(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Every page scored by a classifier trained on the service's risk-factor labels."""
    t = _t(spark, root)
    model_path = model_path or scratch_dir(spark, "models/page-classifier")
    scores, metrics = learned.page_classify_learned(documents.doc_pages(t.filing_docs), t.page_labels, model_path)
    learned.record_metrics(spark, f"{model_path}_metrics", precision=metrics.precision, recall=metrics.recall,
                           f1=metrics.f1, held_out_pages=metrics.held_out)
    return scores


def risk_category_learned(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Predicted canonical categories for mentions without one."""
    model_path = model_path or scratch_dir(spark, "models/category-classifier")
    pred, accuracy = learned.risk_category_learned(_t(spark, root).risk_mentions, model_path)
    learned.record_metrics(spark, f"{model_path}_metrics", held_out_accuracy=accuracy)
    return pred


def extract_filing_learned(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Identity fields of every document, read from its text by a model that the service's records taught.

    The model is stored at ``model_path``, and next to it how often each field is right for companies
    that it never saw, by the model and by the built-in rules.
    """
    t = _t(spark, root)
    model_path = model_path or scratch_dir(spark, "models/filing-fields")
    fronts = staged(tagger.front_matter(documents.current_texts(t.filing_docs)), "front_matter")
    taught = staged(records.conform_records(ingest.latest_payloads(t.extract_payloads)).filter("valid").select(
        "file_url", *tagger.FIELDS), "taught_records")
    found = staged(tagger.read_fields(fronts, tagger.learn_fields(fronts, taught, model_path)), "learned_fields")
    accuracy = tagger.field_accuracy(found, taught).withColumn("by", F.lit("model")).union(
        tagger.field_accuracy(extract_filing(spark, root), taught).withColumn("by", F.lit("rules")))
    accuracy.write.mode("overwrite").parquet(f"{model_path}_accuracy")
    return found


def map_documents(spark: SparkSession, root: str) -> DataFrame:
    """The default document backend applied to every fetched document, with per-row errors."""
    docs = _t(spark, root).filing_docs.select("doc_id", "file_url", "content")
    return backends.map_documents(docs, backends.TextStatsBackend, backends.TextStatsBackend.schema)


def ingest_filings_rules(spark: SparkSession, root: str) -> DataFrame:
    """Filing rows of an ingestion that classifies and extracts with the built-in rules."""
    t = _t(spark, root)
    return ingest.ingest_filings_rules(t.filing_requests, t.filing_docs, t.page_class_specs, t.risk_lexicon)


def mention_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per written document, agreement of rule-extracted mentions with the service's mentions."""
    t = _t(spark, root)
    _, selected = _selected_pages(t)
    rules = extract.extract_mentions(selected, t.page_class_specs, t.risk_lexicon)
    outcomes = ingest.url_outcomes(t.filing_requests, t.filing_docs, t.page_labels, t.extract_payloads)
    return ingest.mention_agreement(rules, outcomes)
