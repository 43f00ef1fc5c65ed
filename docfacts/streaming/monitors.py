"""Running monitors: request rates per hour and channel, and the category distribution.

Both are stateful streaming aggregations whose state lives in the
checkpoint. In update mode each micro-batch hands its changed groups to
``foreachBatch``, which writes them partitioned by micro-batch id (a replay
overwrites its own partition). The current value of a group is the one from
its latest micro-batch; the report folds groups into its final rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docfacts.functions.text import request_url
from docfacts.session import write_part
from docfacts.sources.tables import SCHEMAS

EPOCH = "epoch"


class _UpdateWriter:
    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        write_part(batch, self.path, EPOCH, epoch_id)


def _start(agg: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = agg.writeStream.outputMode("update").foreachBatch(_UpdateWriter(output)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _current(updates: DataFrame, keys: list[str], value: str) -> DataFrame:
    return updates.groupBy(*keys).agg(F.max_by(value, EPOCH).alias(value))


def start_request_rate_stream(spark: SparkSession, requests_path: str, output: str, checkpoint: str,
                              file_glob: str | None = None, max_files_per_trigger: int | None = None,
                              available_now: bool = True, watermark: str | None = None) -> StreamingQuery:
    """Count requests per UTC hour, channel and requested URL as requests stream in.

    By default there is no watermark: late requests still count, at the
    price of keeping every (hour, channel, URL) group in the state store.
    With ``watermark`` (for example "3 days") Spark drops state for hours
    older than the watermark and ignores requests arriving later than that.
    """
    reader = spark.readStream.schema(SCHEMAS["filing_requests"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(requests_path)
    if watermark:
        stream = stream.withWatermark("submitted_at", watermark)
    agg = (stream.select(F.window("submitted_at", "1 hour").alias("w"), "channel", request_url("file_url").alias("url"))
           .groupBy("w", "channel", "url").agg(F.count(F.lit(1)).alias("requests"))
           .select(F.col("w.start").alias("window_start"), "channel", "url", "requests"))
    return _start(agg, output, checkpoint, available_now)


def request_rates(spark: SparkSession, output: str) -> DataFrame:
    """Requests and distinct URLs per hour window and channel, from the monitor's output."""
    cur = _current(spark.read.parquet(output), ["window_start", "channel", "url"], "requests")
    return cur.groupBy("window_start", "channel").agg(F.sum("requests").alias("requests"),
                                                      F.count("url").alias("urls"))


def start_risk_distribution_stream(spark: SparkSession, mentions_path: str, output: str, checkpoint: str,
                                   file_glob: str | None = None, max_files_per_trigger: int | None = None,
                                   available_now: bool = True) -> StreamingQuery:
    """Count mention rows per category and company name as mention rows stream in."""
    reader = spark.readStream.schema(SCHEMAS["risk_mentions"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(mentions_path)
    agg = (stream.filter(F.col("risk_category").isNotNull()).groupBy("risk_category", "company_name")
           .agg(F.count(F.lit(1)).alias("rows")))
    return _start(agg, output, checkpoint, available_now)


def risk_distribution_current(spark: SparkSession, output: str) -> DataFrame:
    """The category distribution from the monitor's output: mentions and distinct company names."""
    cur = _current(spark.read.parquet(output), ["risk_category", "company_name"], "rows")
    return cur.groupBy("risk_category").agg(F.sum("rows").alias("total_mentions"),
                                            F.count("company_name").alias("companies_mentioning"))


# DuckDB statement of what the request-rate monitor reports once the whole table has streamed in.

REQUEST_RATES_SQL = """
SELECT date_trunc('hour', submitted_at) AS window_start, channel, COUNT(*) AS requests, COUNT(DISTINCT u) AS urls
FROM (SELECT *, NULLIF(regexp_replace(file_url, '^[\\t\\n\\v\\f\\r ]+|[\\t\\n\\v\\f\\r ]+$', '', 'g'), '') AS u
      FROM filing_requests) t
GROUP BY 1, 2
"""
