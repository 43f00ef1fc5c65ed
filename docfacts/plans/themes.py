"""Themes of risk statements beyond the fixed categories, kept so that later mentions can join them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfacts.functions.text import ticker_key
from docfacts.functions.vectors import dot, hashed_embedding
from docfacts.operators.clusters import k_means, nearest_centre
from docfacts.plans.analytics import normalized_description
from docfacts.session import staged

TYPICAL = 3  # statements that name a theme


def find_themes(spark: SparkSession, mentions: DataFrame, location: str, k: int = 20, dim: int = 64) -> DataFrame:
    """Group all different risk statements into ``k`` themes: ``statement``, ``theme`` (from 1) and ``mentions``.

    Two tables go to ``location``, a new folder: ``themes``, with each theme's most
    typical statements and what ``assign_themes`` needs, and ``years``, with its mentions and
    distinct companies per fiscal year.
    """
    said = staged(mentions.select(normalized_description().alias("statement"), "fiscal_year", ticker_key("ticker").alias("ticker"))
                  .filter("statement IS NOT NULL").groupBy("statement", "fiscal_year", "ticker").agg(
                      F.count("*").alias("mentions")), "statements")
    statements = staged(said.groupBy("statement").agg(F.sum("mentions").alias("mentions")).withColumn(
        "vector", hashed_embedding(F.col("statement"), dim)), "statement_vectors")
    points = staged(statements.groupBy("vector").agg(F.count("*").alias("weight")), "theme_points")
    borders, centres = k_means(points, k)
    themes = spark.createDataFrame([(i + 1, b.tolist(), c.tolist()) for i, (b, c) in enumerate(zip(borders, centres))],
                                   "theme int, border array<double>, centre array<double>")
    # one decision for each vector, so that equal ones stay together
    grouped = staged(statements.join(points.select("vector", (nearest_centre("vector", borders) + 1).alias("theme")), "vector"),
                     "statement_themes")

    nearness = dot(F.col("vector"), F.col("centre")) - dot(F.col("vector"), F.col("vector")) / 2
    order = Window.partitionBy("theme").orderBy(F.desc("nearness"), F.desc("mentions"), "statement")
    typical = (grouped.join(F.broadcast(themes), "theme").withColumn("nearness", nearness)
               .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= TYPICAL)
               .groupBy("theme").agg(F.array_sort(F.collect_list(F.struct("place", "statement")))["statement"].alias("typical")))
    themes.join(typical, "theme").write.parquet(f"{location}/themes")
    said.join(grouped.select("statement", "theme"), "statement").groupBy("theme", "fiscal_year").agg(
        F.sum("mentions").alias("mentions"), F.count_distinct("ticker").alias("companies")).write.parquet(f"{location}/years")
    return grouped.select("statement", "theme", "mentions")


def assign_themes(spark: SparkSession, mentions: DataFrame, location: str) -> DataFrame:
    """``mentions`` with ``theme``, the stored theme of each one's description; null without a description."""
    themes = spark.read.parquet(f"{location}/themes").orderBy("theme").select("border").collect()
    borders = np.array([r.border for r in themes])
    vector = hashed_embedding(normalized_description(), borders.shape[1])
    return mentions.withColumn("_vector", vector).withColumn(
        "theme", F.when(normalized_description().isNotNull(), nearest_centre("_vector", borders) + 1)).drop("_vector")
