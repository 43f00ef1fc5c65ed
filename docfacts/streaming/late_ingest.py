"""Ingest while requests, documents, page labels and extraction results arrive in any order.

The four tables are read as one stream of events. For each URL a streaming
aggregation keeps whether it was requested and the latest fetch, answer and
extraction result; that state lives in the checkpoint, so a URL waits there for
whatever is still missing, also across a restart. A micro-batch judges only the URLs
that it touches, by the rules of batch ingestion, and writes their outcomes as one
part. A URL's outcome is the one in its latest part, so a later row replaces or
removes the filing and its mentions together, and a part that is written again
replaces itself.

Parts add up over time. ``compact`` puts the current outcomes into one part of a new
generation of the tables, which readers and writers use once it is complete.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docfacts.functions.text import request_url
from docfacts.operators.classify import RISK_CLASS, lists_class
from docfacts.operators.records import flatten_mentions
from docfacts.plans.ingest import FILING_COLUMNS, outcomes_of, written_records
from docfacts.session import is_missing, write_part
from docfacts.sources.documents import content_problem
from docfacts.sources.tables import SCHEMAS

PART = "part"
SOURCES = ("filing_requests", "filing_docs", "page_labels", "extract_payloads")
TABLES = ("ingest_status", "ai_risk_filings", "ai_risks")
_COMPACTED = -1  # earlier than any micro-batch


def arrivals(requests: DataFrame, docs: DataFrame, labels: DataFrame, payloads: DataFrame,
             page_class: str = RISK_CLASS) -> DataFrame:
    """One row for each row of the four tables that says something about a URL."""
    parts = {
        "requested": requests.select(request_url("file_url").alias("file_url"), F.lit(True).alias("requested")),
        "fetch": docs.select("file_url", F.struct(
            "fetched_at", "doc_id", content_problem(F.col("content")).alias("problem")).alias("fetch")),
        "answer": labels.filter(F.col("error").isNull()).select("file_url", F.struct(
            "classified_at", "parse_id", lists_class(page_class).alias("has_class")).alias("answer")),
        "result": payloads.select("file_url", F.struct("extracted_at", "parse_id", "results").alias("result")),
    }
    types = {name: df.schema[name].dataType for name, df in parts.items()}
    rows = [df.filter(F.col("file_url").isNotNull()).select("file_url", *[
        F.col(name) if name == own else F.lit(None).cast(dtype).alias(name) for name, dtype in types.items()])
        for own, df in parts.items()]
    return rows[0].union(rows[1]).union(rows[2]).union(rows[3])


def latest_by_url(events: DataFrame) -> DataFrame:
    """What is known of each URL: ``requested`` and its latest ``fetch``, ``answer`` and ``result``."""
    return events.groupBy("file_url").agg(*[F.max(c).alias(c) for c in ("requested", "fetch", "answer", "result")])


def judged(known: DataFrame) -> DataFrame:
    """The outcome of each requested URL in ``known``, as batch ingestion gives it."""
    asked = known.filter("requested")
    return outcomes_of(
        asked.select("file_url", F.col("fetch.doc_id").alias("doc_id"), F.col("fetch.problem").alias("problem"),
                     F.when(F.col("answer").isNotNull(), True).alias("_answered"), F.col("answer.has_class").alias("_has_class")),
        asked.filter(F.col("result").isNotNull()).select("file_url", "result.*"))


class LateTables:
    """The outcome tables under one location, in numbered generations."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def generation(self) -> int:
        try:
            found = self.spark.read.schema("generation int").json(f"{self.location}/_generations")
        except AnalysisException as error:
            if is_missing(error):  # never compacted
                return 0
            raise
        return found.agg(F.max("generation")).first()[0]

    def path(self, table: str, generation: int) -> str:
        return f"{self.location}/generation={generation}/{table}"

    def write(self, known: DataFrame, part: int) -> None:
        """Judges the URLs of ``known`` and writes them as ``part``, in place of an earlier try."""
        generation = self.generation()
        outcomes = f"{self.location}/_judged/{PART}={part}"
        judged(known).write.mode("overwrite").parquet(outcomes)
        judged_rows = self.spark.read.parquet(outcomes)
        written = written_records(judged_rows)
        # The status goes last: until it is there, readers take the outcomes of earlier parts.
        for table, rows in (("ai_risk_filings", written.select(*FILING_COLUMNS)), ("ai_risks", flatten_mentions(written)),
                            ("ingest_status", judged_rows.select("file_url", "status", "mention_rows"))):
            write_part(rows, self.path(table, generation), PART, part)

    def read(self, table: str) -> DataFrame:
        """The current rows of ``table``: for each URL those of its latest part."""
        generation = self.generation()
        latest = self.spark.read.parquet(self.path("ingest_status", generation)).groupBy("file_url").agg(
            F.max(PART).alias(PART))
        return self.spark.read.parquet(self.path(table, generation)).join(latest, ["file_url", PART], "left_semi").drop(PART)

    def compact(self) -> None:
        """Writes the current rows as one part of the next generation. No stream may write meanwhile."""
        following = self.generation() + 1
        for table in TABLES:
            write_part(self.read(table).withColumn(PART, F.lit(_COMPACTED)), self.path(table, following), PART, _COMPACTED)
        self.spark.createDataFrame([(following,)], "generation int").write.mode("overwrite").json(
            f"{self.location}/_generations/generation={following}")


def start_late_ingest(spark: SparkSession, paths: dict[str, str], location: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over the folders that ``paths`` names for each of ``SOURCES``."""
    def stream(name: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(paths[name])

    tables = LateTables(spark, location)
    writer = latest_by_url(arrivals(*map(stream, SOURCES))).writeStream.outputMode("update").foreachBatch(
        tables.write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
