"""Learned classifiers reach their quality bars; user code runs per document with per-row errors."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfacts.operators import backends, learned
from docfacts.plans import ingest
from docfacts.sources import documents
from docfacts.sources.tables import Tables


def test_page_classifier_holds_out_urls_and_reaches_f1(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    pages = documents.doc_pages(t.filing_docs)
    scores, metrics = learned.page_classify_learned(pages, t.page_labels, str(tmp_path / "model"))
    assert metrics.f1 >= 0.9 and metrics.held_out > 0
    assert scores.count() == pages.count()
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scores.filter(F.col("is_risk") != (F.col("score") >= 0.5)).count() == 0
    from pyspark.ml import PipelineModel

    assert PipelineModel.load(str(tmp_path / "model")) is not None


def test_page_texts_are_read_once_for_training_metrics_and_scores(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(url, page_no):
        reads.add(1)
        return f"risk factors loss {url}" if page_no == 2 else f"revenue table {url}"

    pages = spark.range(120).select(F.concat(F.lit("u"), (F.col("id") / 3).cast("int")).alias("file_url"),
                                    (F.col("id") % 3 + 1).cast("int").alias("page_no"))
    pages = pages.withColumn("page_text", text.asNondeterministic()("file_url", "page_no"))
    labels = spark.range(30).select(
        F.col("id").cast("string").alias("parse_id"), F.concat(F.lit("u"), "id").alias("file_url"),
        F.expr("array(named_struct('page_class', 'risk_factors', 'page_numbers', array(2)))").alias("page_classes"),
        F.lit(None).cast("string").alias("error"), F.current_timestamp().alias("classified_at"))
    scores, metrics = learned.page_classify_learned(pages, labels)
    rows = scores.collect()
    assert len(rows) == 120 and all(r.is_risk == (r.page_no == 2) for r in rows)
    assert metrics.f1 == 1 and 0 < metrics.held_out < 90
    assert reads.value == 120


def test_category_classifier_accuracy(spark, sf001, tmp_path):
    mentions = Tables(spark, sf001).risk_mentions
    pred, accuracy = learned.risk_category_learned(mentions, str(tmp_path / "cat"))
    assert accuracy >= 0.9
    names = {"Operational", "Regulatory", "Competitive", "Ethical", "Security", "Liability"}
    rows = pred.collect()
    assert rows and all(r["predicted"] in names and 0 <= r["confidence"] <= 1 for r in rows)
    assert len(rows) == len({(r["file_url"], r["risk_description"]) for r in rows})


class Flaky:
    """A stand-in model for the test: fails on one document."""

    def process(self, row):
        if row["doc_id"] == 2:
            raise RuntimeError("model crashed")
        return {"n": len(row["content"] or b"")}


def test_map_documents_reports_errors_per_row(spark):
    # Made-up documents for the test.
    docs = spark.createDataFrame([(1, "u1", bytearray(b"abc")), (2, "u2", bytearray(b"x")), (3, "u3", None)],
                                 "doc_id long, file_url string, content binary")
    out = {r["doc_id"]: r for r in backends.map_documents(
        docs, Flaky, T.StructType([T.StructField("n", T.IntegerType())])).collect()}
    assert out[1]["n"] == 3 and out[1]["error"] is None
    assert out[2]["n"] is None and "model crashed" in out[2]["error"]
    assert out[3]["n"] == 0


def test_default_backend_counts_pages_and_fails_binary(spark, sf001):
    t = Tables(spark, sf001)
    out = backends.map_documents(t.filing_docs.select("doc_id", "file_url", "content"), backends.TextStatsBackend,
                                 backends.TextStatsBackend.schema)
    loaded = documents.doc_load(t.filing_docs)
    ok = {r[0] for r in loaded.filter("status = 'ok'").collect()}
    rows = out.collect()
    assert len(rows) == t.filing_docs.count()
    assert {r["doc_id"] for r in rows if r["error"] is None} == ok


def test_latency_quantiles_within_one_percent_rank(spark, sf001):
    t = Tables(spark, sf001)
    got = {r["month"]: r for r in ingest.ingest_latency_quantiles(t.filing_requests, t.extract_payloads).collect()}
    u = F.trim("file_url")
    first = t.filing_requests.filter(u != "").groupBy(u.alias("file_url")).agg(F.min("submitted_at").alias("f"))
    last = t.extract_payloads.groupBy("file_url").agg(F.max("extracted_at").alias("l"))
    df = first.join(last, "file_url").select(F.date_format("f", "yyyy-MM").alias("m"),
                                             ((F.unix_micros("l") - F.unix_micros("f")) / 3.6e9).alias("h")).toPandas()
    for month, g in df.groupby("m"):
        vals = sorted(g["h"])
        n = len(vals)
        assert got[month]["urls"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = next(i for i, v in enumerate(vals, 1) if i >= q * n)
            ranks = [i for i, v in enumerate(vals, 1) if v == got[month][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n
