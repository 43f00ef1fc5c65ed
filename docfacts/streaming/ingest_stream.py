"""Ingest requests as they arrive, resuming from a checkpoint after a stop.

Requests are read as a file stream. Each micro-batch runs the batch
ingestion for the URLs it brings that no earlier micro-batch processed, and
writes every output table partitioned by the micro-batch id with dynamic
partition overwrite: a micro-batch replayed after a failure replaces exactly
its own output, so the tables never hold a batch twice. The file-source
checkpoint is the only streaming state; documents, classification answers
and extraction responses are read whole.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docfacts.operators.records import flatten_mentions
from docfacts.plans.ingest import FILING_COLUMNS, url_outcomes, written_records
from docfacts.session import is_missing, write_part
from docfacts.sources.tables import SCHEMAS

EPOCH = "epoch"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if is_missing(error):  # before the first micro-batch
            return None
        raise


class IngestBatchWriter:
    """The ``foreachBatch`` body: ingest one micro-batch of requests into the tables under ``warehouse``."""

    def __init__(self, docs: DataFrame, labels: DataFrame, payloads: DataFrame, warehouse: str):
        self.docs = docs
        self.labels = labels
        self.payloads = payloads
        self.warehouse = warehouse.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.warehouse}/{table}"

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        outcomes = url_outcomes(batch, self.docs, self.labels, self.payloads)
        earlier = _read_or_none(spark, self.path("ingest_status"))
        if earlier is not None:
            done = earlier.filter(F.col(EPOCH) < epoch_id).select("file_url")
            outcomes = outcomes.join(done, "file_url", "left_anti")
        staged_path = f"{self.path('_staging')}/{EPOCH}={epoch_id}"
        outcomes.write.mode("overwrite").parquet(staged_path)
        staged = spark.read.parquet(staged_path).withColumn(EPOCH, F.lit(epoch_id))
        written = written_records(staged).withColumn(EPOCH, F.lit(epoch_id))
        parts = {
            "ai_risk_filings": written.select(*FILING_COLUMNS),
            "ai_risks": flatten_mentions(written),
            "ingest_rejects": staged.filter(F.col("status") != "written").select(
                "file_url", "status", "fetch_problem", "violations"),
            "ingest_status": staged.select("file_url", "status", "mention_rows"),
        }
        for table, rows in parts.items():
            write_part(rows, self.path(table), EPOCH, epoch_id)


def start_ingest_stream(spark: SparkSession, requests_path: str, docs: DataFrame, labels: DataFrame,
                        payloads: DataFrame, warehouse: str, checkpoint: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingestion stream over the request files under ``requests_path``."""
    reader = spark.readStream.schema(SCHEMAS["filing_requests"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(requests_path)
    writer = stream.writeStream.foreachBatch(IngestBatchWriter(docs, labels, payloads, warehouse)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stored_filings(spark: SparkSession, warehouse: str) -> DataFrame:
    """The filings table written by the stream, with the batch ingestion's columns."""
    return spark.read.parquet(f"{warehouse.rstrip('/')}/ai_risk_filings").select(*FILING_COLUMNS)
