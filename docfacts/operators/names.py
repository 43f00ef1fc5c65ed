"""Finding whole names in texts by joins, however many names and texts there are.

A text is cut into runs of one to three tokens at every position. A name of up to
three tokens is one such run; a longer one is a chain of them, found where all its
runs follow from the same start. So both sides meet in an equi-join, no task holds
the list of names, and the work grows with the length of the texts alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfacts.functions.text import tokens

_RUN = 3


def _with_positions(df: DataFrame, *columns: str) -> DataFrame:
    """A row for each token of ``_tokens``: its place ``at`` and ``next``, it and the tokens behind it."""
    following = [F.slice("_tokens", i + 1, F.greatest(F.size("_tokens"), F.lit(1))) for i in range(_RUN)]
    named = [part.alias(f"t{i}") for i, part in enumerate(following)]
    return df.select(*columns, F.posexplode(F.arrays_zip(*named)).alias("at", "next"))


def _run(length: int) -> F.Column:
    return F.concat_ws(" ", *[F.col(f"next.t{i}") for i in range(length)])


def name_key(text: str) -> F.Column:
    """A name's tokens, joined by spaces; null without any."""
    key = F.array_join(tokens(text), " ")
    return F.when(key != "", key)


def names_in_texts(texts: DataFrame, key: str, text: str, names: DataFrame) -> DataFrame:
    """``key``, ``name``, ``name_tokens`` and ``mentions``: how often each of ``names`` occurs in each text.

    ``names`` has ``name`` as ``name_key`` gives it. Tokens must stand next to each
    other; places that overlap and names within longer names count. ``key`` names a text.
    """
    known = names.select("name").dropna().distinct().withColumn("_tokens", F.split("name", " ")).withColumn(
        "name_tokens", F.size("_tokens"))
    last = F.greatest(F.col("name_tokens") - _RUN, F.lit(0))
    runs = _with_positions(known, "name", "name_tokens").filter(
        (F.col("at") == last) | ((F.col("at") < last) & (F.col("at") % _RUN == 0))).select(
        "name", "name_tokens", F.col("at").alias("offset"), _run(_RUN).alias("run"))
    places = _with_positions(texts.select(key, tokens(text).alias("_tokens")), key).select(
        key, "at", F.explode(F.array(*[F.when(F.col(f"next.t{n - 1}").isNotNull(), _run(n)) for n in range(1, _RUN + 1)]))
        .alias("run")).filter(F.col("run").isNotNull())
    starts = places.join(runs, "run").groupBy(key, "name", "name_tokens", (F.col("at") - F.col("offset")).alias("start")).agg(
        F.count("*").alias("_runs"))
    return starts.filter(F.col("_runs") == F.ceil(F.col("name_tokens") / _RUN)).groupBy(key, "name", "name_tokens").agg(
        F.count("*").alias("mentions"))
