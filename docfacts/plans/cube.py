"""A dashboard cube of risk mentions that grows run by run: counts and exact distinct companies.

Distinct counts of several runs do not add up, so each run stores its companies as
bitmaps, which do: the bits of a level are the union of the bits below it. A
company's bit is its number in a table of companies that only grows. A run writes only the
finest level, as a part of its own, and a repeated run replaces that part. All eight
levels are put together when the cube is read; stored mentions are never read again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfacts.functions.periods import fiscal_period, fiscal_year
from docfacts.functions.text import canonical_category, ticker_key
from docfacts.session import is_missing, staged, write_part

LEVELS = ["fiscal_year", "fiscal_quarter", "risk_category"]
_RUN = "run"
_SLOTS = 16  # companies are numbered in so many groups at once


class RiskCube:
    """The cube stored under ``location``. One run writes at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def _companies(self) -> DataFrame:
        schema = "company string, number long"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.location}/companies")
        except AnalysisException as error:
            if is_missing(error):  # the first run
                return self.spark.createDataFrame([], schema)
            raise

    def _number(self, companies: DataFrame) -> DataFrame:
        """Numbers for all ``companies``; new ones are stored first, and no number ever changes."""
        known = self._companies()
        slot = F.pmod(F.xxhash64("company"), F.lit(_SLOTS))
        used = known.groupBy(slot.alias("slot")).agg(F.count("*").alias("used"))
        order = Window.partitionBy("slot").orderBy("company")
        new = companies.join(known, "company", "left_anti").withColumn("slot", slot).withColumn(
            "_place", F.row_number().over(order) - 1).join(used, "slot", "left").select(
            "company", ((F.col("_place") + F.coalesce("used", F.lit(0))) * _SLOTS + F.col("slot") + 1).alias("number"))
        staged(new, "new_companies").write.mode("append").parquet(f"{self.location}/companies")
        return self._companies().join(companies, "company", "left_semi")

    def add(self, mentions: DataFrame, run: str) -> None:
        """Adds the mentions of one run; a run that is added again replaces its earlier part."""
        company = ticker_key("ticker")
        rows = mentions.select(
            fiscal_year().alias("fiscal_year"), fiscal_period().alias("fiscal_quarter"),
            F.coalesce(canonical_category("risk_category"), F.lit("Other")).alias("risk_category"),
            F.when(company != "", company).alias("company")).filter(
            F.col("fiscal_year").isNotNull() & F.col("fiscal_quarter").isNotNull())
        cells = staged(rows.groupBy(*LEVELS, "company").agg(F.count("*").alias("mentions")), "cube_cells")
        numbers = self._number(cells.select("company").filter("company is not null").distinct())
        bits = cells.join(numbers, "company").groupBy(*LEVELS, F.bitmap_bucket_number("number").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("companies"))
        counts = cells.groupBy(*LEVELS).agg(F.sum("mentions").alias("mentions"))
        part = counts.select(*LEVELS, F.lit(None).cast("long").alias("bucket"), "mentions",
                             F.lit(None).cast("binary").alias("companies")).union(
            bits.select(*LEVELS, "bucket", F.lit(0).cast("long"), "companies"))
        write_part(part.withColumn(_RUN, F.lit(run)), f"{self.location}/cells", _RUN, run)

    def read(self) -> DataFrame:
        """``mentions`` and ``companies`` for every combination of the levels; null stands for all."""
        stored = self.spark.read.parquet(f"{self.location}/cells").groupBy(*LEVELS, "bucket").agg(
            F.sum("mentions").alias("mentions"), F.bitmap_or_agg("companies").alias("companies"))
        levels = F.array(*[F.struct(*[(F.col(c) if bits >> i & 1 else F.lit(None).cast("string")).alias(c)
                                      for i, c in enumerate(LEVELS)]) for bits in range(8)])
        return stored.select(F.inline(levels), "bucket", "mentions", "companies").groupBy(*LEVELS, "bucket").agg(
            F.sum("mentions").alias("mentions"), F.bitmap_or_agg("companies").alias("companies")).groupBy(*LEVELS).agg(
            F.sum("mentions").alias("mentions"),
            F.sum(F.when(F.col("bucket").isNotNull(), F.bitmap_count("companies")).otherwise(0)).alias("companies"))
