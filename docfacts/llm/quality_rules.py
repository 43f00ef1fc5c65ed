"""Quality rules: fixed limits on text statistics, then robust outliers by language and source.

For each language and source the minimum covariance determinant gives the centre
and spread of the statistics of ordinary documents: from several robust starts,
each step estimates from the half nearest to the last estimate, and the result with
the least determinant counts. Ordinary documents by that measure then give the final
estimate. All groups take a step together in one aggregation over sums of products,
so a large group is combined before it is shuffled and no group is gathered.
Documents far from their group's centre in Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from docfacts.llm.common import raw_texts, table, with_batch_columns
from docfacts.session import staged

WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

# The vector's entries, and the least standard deviation of each. It counts only where a group's own is smaller: most
# texts have no repeats and no symbols, so one repeated line would be infinitely far away.
STATISTICS = {
    "log10(n_words)": 0.05,
    "log10(word_chars / n_words)": 0.01,
    "sqrt(n_symbols / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_words)": 0.06,
    "sqrt(n_repeat_words / n_words)": 0.1,
}
STEPS = 4
# Squared distances (chi-square, 5 degrees of freedom) within which 97.5 % and 99.9 % of normal texts lie: the first
# bounds the texts of the final estimate, the second those that are kept.
ORDINARY_SQUARED_DISTANCE = 12.83
MAX_SQUARED_DISTANCE = 20.52
# Variance of a normal over that of its nearest half, and of its nearest 97.5 %, in 1 to 5 dimensions.
HALF = (7.01, 3.26, 2.46, 2.11, 1.91)
ORDINARY = (1.17, 1.1, 1.08, 1.06, 1.06)
# Documents that the spread over all groups counts for within each group.
SHARED_WEIGHT = 50

_COUNTS = StructType([StructField(n, LongType()) for n in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])


def repeated_window_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``size`` words found twice or more."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    index: dict[bytes, int] = {}
    ids = np.array([index.setdefault(w, len(index)) for w in words], np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(size):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + (ids[i:i + n] + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[size:size + n] -= twice
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated windows."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = sum(map(len, words)) - (0 if text.isascii() else _continuations(text))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_window_words(words)


def _continuations(text: bytes) -> int:
    return int(((np.frombuffer(text, np.uint8) & 0xC0) == 0x80).sum())


def with_text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of ``text_counts``; a null text has no words."""
    return with_batch_columns(docs, _COUNTS, lambda batch: [
        pa.array(column, pa.int64())
        for column in np.array([text_counts(t) for t in raw_texts(batch)], np.int64).reshape(-1, 5).T])


_SIZE = len(STATISTICS)
_PAIRS = list(combinations_with_replacement(range(_SIZE), 2))
_ESTIMATES = StructType([
    StructField("group_key", LongType()), StructField("start", LongType()), StructField("centre", ArrayType(DoubleType())),
    StructField("inverse", ArrayType(DoubleType())), StructField("log_determinant", DoubleType())])


def _values() -> list[Column]:
    return [F.col("vector")[i] for i in range(_SIZE)]


def _estimates(near: DataFrame, consistency: tuple[float, ...]) -> DataFrame:
    """Centre, inverse covariance and its determinant for each group and start, from the rows ``near`` the last centre."""
    x = _values()
    sums = staged(near.groupBy("group_key", "start").agg(
        F.count("*").alias("n"), *[F.sum(x[i]).alias(f"s{i}") for i in range(_SIZE)],
        *[F.sum(x[i] * x[j]).alias(f"p{i}{j}") for i, j in _PAIRS]), "robust_sums")
    shared = sums.groupBy(F.col("start").alias("_start")).agg(*[
        (F.sum(F.col(f"p{i}{j}") - F.col(f"s{i}") * F.col(f"s{j}") / F.col("n")) / F.sum("n")).alias(f"c{i}{j}")
        for i, j in _PAIRS])
    least = np.square(list(STATISTICS.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array([column.to_numpy(zero_copy_only=False) for column in batch.columns[2:]], float).T
            n, first, second, shared = np.split(table, np.cumsum([1, _SIZE, len(_PAIRS)]), axis=1)
            centre = first / n
            spread = np.zeros((len(n), _SIZE, _SIZE))
            for p, (i, j) in enumerate(_PAIRS):
                own = second[:, p] - n[:, 0] * centre[:, i] * centre[:, j]
                spread[:, i, j] = spread[:, j, i] = (own + SHARED_WEIGHT * shared[:, p]) / (n[:, 0] + SHARED_WEIGHT)
            # Statistics that hardly vary do not count as dimensions of the nearest rows.
            varied = (np.diagonal(spread, axis1=1, axis2=2) > least / 4).sum(axis=1)
            spread *= np.array(consistency)[np.maximum(varied, 1) - 1][:, None, None]
            for i in range(_SIZE):
                spread[:, i, i] = np.maximum(spread[:, i, i], least[i])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(list(centre), pa.list_(pa.float64())),
                pa.array(list(np.linalg.inv(spread).reshape(len(n), -1)), pa.list_(pa.float64())),
                pa.array(np.linalg.slogdet(spread)[1])], names=_ESTIMATES.names)

    return sums.join(F.broadcast(shared), sums["start"] == shared["_start"]).drop("_start").mapInArrow(run, _ESTIMATES)


def _measured(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """``vectors`` with ``start`` and ``distance``, squared, by each estimate for the row's group."""
    offset = [x - F.col("centre")[i] for i, x in enumerate(_values())]
    distance = sum((F.col("inverse")[i * _SIZE + j] * offset[i] * offset[j] * (1 if i == j else 2)
                    for i, j in _PAIRS), F.lit(0.0))
    return vectors.join(estimates, "group_key").withColumn("distance", distance).drop(
        "centre", "inverse", "log_determinant")


def _starts(vectors: DataFrame) -> DataFrame:
    """``vectors`` once for each ``start``, a way to sum up distances from the medians in scaled median deviations."""
    def medians(rows: DataFrame, values: list[Column], name: str) -> DataFrame:
        return staged(rows.groupBy("group_key").agg(
            F.array(*[F.percentile_approx(v, 0.5, 1000) for v in values]).alias(name)), "robust_medians")

    centred = vectors.join(medians(vectors, _values(), "_middle"), "group_key")
    offset = [F.abs(x - F.col("_middle")[i]) for i, x in enumerate(_values())]
    scaled = [offset[i] / F.greatest(1.4826 * F.col("_width")[i], F.lit(least))
              for i, least in enumerate(STATISTICS.values())]
    ways = [sum((z * z for z in scaled), F.lit(0.0)), F.greatest(*scaled),
            sum((F.tanh(z) for z in scaled), F.lit(0.0))]
    return centred.join(medians(centred, offset, "_width"), "group_key").select(
        "group_key", "vector", F.posexplode(F.array(*ways)).alias("start", "distance")).withColumn(
        "start", F.col("start").cast("long"))


def robust_distances(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """``vectors`` with ``distance``, squared, from the robust centre of the row's group.

    ``vectors`` has ``group_key`` and ``vector``, an array with one number for each
    of ``STATISTICS``. The covariance within all groups counts as ``SHARED_WEIGHT``
    more rows of each, so small groups have a usable spread. A group without any row
    near its centre, as a few widely spread ones, keeps the estimate of its nearest
    half. Every row of ``vectors`` is returned.
    """
    narrow = vectors.select("group_key", "vector")
    measured = _starts(narrow)
    for _ in range(steps):
        limits = staged(measured.groupBy("group_key", "start").agg(
            F.percentile_approx("distance", 0.5, 1000).alias("_limit")), "robust_limits")
        # The sums behind a distance may come in another order than they did for the limit.
        near = F.col("distance") <= F.col("_limit") * (1 + 1e-6) + 1e-9
        estimates = _estimates(measured.join(limits, ["group_key", "start"]).filter(near), HALF)
        measured = _measured(narrow, estimates)
    best = estimates.groupBy("group_key").agg(
        F.min(F.struct("log_determinant", "start", "centre", "inverse")).alias("best")).select(
        "group_key", F.lit(0).cast("long").alias("start"), "best.centre", "best.inverse", "best.log_determinant")
    best = staged(best, "robust_best")
    ordinary = _measured(narrow, best).filter(F.col("distance") <= ORDINARY_SQUARED_DISTANCE)
    final = staged(_estimates(ordinary, ORDINARY), "robust_final")
    return _measured(vectors, final.union(best.join(final, "group_key", "left_anti"))).drop("start")


def judge_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text counts, ``base_failed``, ``distance`` and ``kept`` of each document.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; nulls in the last two
    are values like others. A text fails the base rules with fewer than 20 words,
    or with more than 30 % of them in repeated windows; only texts that pass shape
    the estimates, and only they have a distance. Repeated rows stay.
    """
    counts = staged(with_text_counts(docs.select(
        "doc_id", F.xxhash64(F.coalesce("lang", F.lit("\0")), F.coalesce("source", F.lit("\0"))).alias("group_key"),
        "text")).drop("text").withColumn("base_failed", (F.col("n_words") < 20)
                                         | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))), "text_counts")
    vectors = counts.filter(~F.col("base_failed")).withColumn("vector", F.array(*map(F.expr, STATISTICS)))
    names = ["doc_id", *_COUNTS.names, "base_failed"]
    return robust_distances(vectors).select(
        *names, "distance", (F.col("distance") <= MAX_SQUARED_DISTANCE).alias("kept")).union(
        counts.filter("base_failed").select(
            *names, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return judge_documents(table(spark, folder, "documents"))
