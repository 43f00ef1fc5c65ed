"""The published table of mentions: replaced in one step, and nothing is lost on the way."""

from pyspark.sql import functions as F

from docfacts import jobs
from docfacts.plans.publish import publish_mentions, published_mentions
from docfacts.sources.tables import Tables


def test_second_version_replaces_the_first(spark, sf001, tmp_path):
    t, location = Tables(spark, sf001), str(tmp_path / "published")
    first = publish_mentions(spark, t.risk_filings, t.risk_mentions, location)
    n, orphans = first.count(), t.risk_mentions.join(t.risk_filings, "file_url", "left_anti").count()
    assert n and spark.read.parquet(f"{location}/quarantine/mentions").count() == orphans

    url = first.first().file_url
    unreadable = t.risk_filings.filter(F.col("file_url") == url).withColumn("fiscal_year", F.lit("soon"))
    second = publish_mentions(spark, unreadable, t.risk_mentions, location)
    assert second.count() == published_mentions(spark, location).count() == 0
    assert first.count() == n  # who reads the earlier table can finish
    assert [r.file_url for r in spark.read.parquet(f"{location}/quarantine/filings").filter("fiscal_year = 'soon'").collect()] == [url]


def test_repeated_rows_change_nothing(spark, odd, tmp_path):
    t = Tables(spark, odd)
    twice = publish_mentions(spark, t.risk_filings.union(t.risk_filings), t.risk_mentions.union(t.risk_mentions), str(tmp_path))
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, jobs.publish_mentions(spark, odd).collect()))
