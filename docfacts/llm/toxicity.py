"""Toxicity by class-conditional Kneser-Ney models of the letters in words.

One model is counted on toxic, one on ordinary documents. Both discount their
counts and give what they save to the same backoff distribution, built from how
many different contexts a letter follows in either class, so an expression that
neither class has often is about as likely in both. A word's log-likelihood ratio
sums over its letters; a document is judged by the ratio for its length and by how
strong its strongest words are.

Counts and backoff levels are tables, and Spark works out the ratios from them. What
tasks hold is one number for each sequence of letters that occurs, 12 bytes each:
all of them, rare ones too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from docfacts.llm.common import held_out, table, texts, with_batch_columns
from docfacts.session import staged

ORDER = 5
DISCOUNT = 0.75
CALIBRATION_DOCUMENTS = 20_000  # labelled documents, at most, that fit the final scale of the scores
STRONG = 3.0  # log-likelihood ratio from which a word counts as evidence by itself
_WORDS_AT_ONCE = 1 << 20
_START, _END = "\x02", "\x03"
_WORDS = re.compile(r"[^\W\d_]+")
_FACTOR = 0x9E3779B97F4A7C15


def _padded(word: str) -> str:
    return _START * (ORDER - 1) + word + _END


def _grams(word: str) -> list[str]:
    padded = _padded(word)
    return [padded[i:i + ORDER] for i in range(len(padded) - ORDER + 1)]


def _words(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


def _keys(letters: str, size: int) -> np.ndarray:
    """A 64-bit hash of each sequence of ``size`` letters."""
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    keys = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        keys = (keys ^ codes[i:i + len(keys)]) * np.uint64(_FACTOR)
        keys ^= keys >> np.uint64(29)
    return keys


def ratio_table(counts: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``, the log-likelihood of its last letter in toxic over ordinary documents.

    ``counts`` has how often ``ordinary`` and ``toxic`` documents hold each ``gram`` of ``ORDER`` letters.
    Shorter grams are contexts; their ratio holds for letters that neither class has after them.
    """
    def over(size: int) -> Window:
        return Window.partitionBy(F.substring("gram", 1, size - 1))

    levels = []
    current = counts.select("gram")
    for _ in range(ORDER - 1):  # in how many contexts each shorter gram occurs
        current = current.groupBy(F.substring("gram", 2, ORDER).alias("gram")).agg(F.count("*").alias("n"))
        levels.append(current)
        current = current.select("gram")
    shared = None
    for size, level in enumerate(reversed(levels), 1):
        if shared is None:
            below = level.withColumn("_lower", 1 / (F.count("*").over(over(size)) + 1))
        else:
            lower = shared.select(F.col("gram").alias("_rest"), F.col("p").alias("_lower"))
            below = level.join(lower, F.substring("gram", 2, ORDER) == F.col("_rest"))
        shared = staged(below.select("gram", (
            (F.col("n") - DISCOUNT + DISCOUNT * F.count("*").over(over(size)) * F.col("_lower"))
            / F.sum("n").over(over(size))).alias("p")), "letter_levels")

    def saved(c: str) -> Column:
        kinds = F.sum((F.col(c) > 0).cast("int")).over(over(ORDER))
        return F.when(F.sum(c).over(over(ORDER)) > 0, DISCOUNT * kinds / F.sum(c).over(over(ORDER))).otherwise(1.0)

    def p(c: str) -> Column:
        return F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.greatest(F.lit(1), F.col(f"{c}_all")) + F.col(f"{c}_saved") * F.col("p")

    classes = ("ordinary", "toxic")
    seen = counts.select("gram", *classes, *[F.sum(c).over(over(ORDER)).alias(f"{c}_all") for c in classes],
                         *[saved(c).alias(f"{c}_saved") for c in classes])
    lower = shared.select(F.col("gram").alias("_rest"), "p")
    grams = seen.join(lower, F.substring("gram", 2, ORDER) == F.col("_rest")).select(
        "gram", F.log(p("toxic") / p("ordinary")).alias("ratio"))
    return grams.union(seen.groupBy(F.substring("gram", 1, ORDER - 1).alias("gram")).agg(
        F.first(F.log(F.col("toxic_saved") / F.col("ordinary_saved"))).alias("ratio")))


class RatioModel:
    """Log-likelihood ratio, toxic over ordinary, of words."""

    def __init__(self, ratios: pa.Table):
        """``ratios``: the rows of ``ratio_table``."""
        found = {ORDER - 1: ([], []), ORDER: ([], [])}
        for batch in ratios.to_batches():
            values = batch.column(1).to_numpy(zero_copy_only=False)
            grams = np.array(batch.column(0).to_pylist(), object)
            sizes = np.fromiter(map(len, grams), int, len(grams))
            for size, (keys, kept) in found.items():
                if (sizes == size).any():
                    keys.append(_keys("".join(grams[sizes == size]), size)[::size])
                    kept.append(values[sizes == size].astype(np.float32))
        self._tables = {}
        for size, (keys, kept) in found.items():
            joined = np.concatenate([np.zeros(0, np.uint64), *keys])
            order = np.argsort(joined)
            self._tables[size] = joined[order], np.concatenate([np.zeros(0, np.float32), *kept])[order]

    def _find(self, keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        known, values = self._tables[size]
        if not len(known):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.float32)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return known[at] == keys, values[at]

    def ratios(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros(0)
        letters = "".join(map(_padded, words))
        sizes = np.fromiter(map(len, words), int, len(words)) + 1  # a word's letters and its end
        starts = np.cumsum(sizes + ORDER - 1) - sizes - ORDER + 1
        first = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(starts - first, sizes)
        known, values = self._find(_keys(letters, ORDER)[places], ORDER)
        in_context, backed = self._find(_keys(letters, ORDER - 1)[places[~known]], ORDER - 1)
        values = values.astype(float)
        values[~known] = np.where(in_context, backed, 0)
        return np.add.reduceat(values, first)


EVIDENCE = 5


def document_evidence(model: RatioModel, batch: list[str]) -> np.ndarray:
    """A row of evidence for each text: its ratio for its length, and how strong its strongest words are."""
    rows = np.zeros((len(batch), EVIDENCE))
    index: dict[str, int] = {}
    waiting: list[tuple[int, np.ndarray]] = []
    held = 0

    def flush() -> None:
        ratios, sizes = model.ratios(list(index)), np.fromiter(map(len, index), int, len(index))
        for row, words in waiting:
            values = ratios[words]
            letters = int(sizes[words].sum()) + 1
            strong = float(np.maximum(values - STRONG, 0).sum())
            rows[row] = (10 * float(values.sum()) / letters, log(strong / letters + 1e-3) + 7, log(1 + strong),
                         max(0.0, float(values.max(initial=0))) / 5, 1.0)
        index.clear()
        waiting.clear()

    for row, text in enumerate(batch):
        words = _words(text)
        waiting.append((row, np.fromiter((index.setdefault(w, len(index)) for w in words), int, len(words))))
        held += len(words)
        if held > _WORDS_AT_ONCE:
            flush()
            held = 0
    flush()
    return rows


@dataclass
class ToxicityModel:
    ratios: RatioModel
    weights: np.ndarray


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge * weights
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Counts the two language models on every document that ``labels`` (``doc_id``, ``label``) marks 0 or 1.

    A fifth of them first stands apart to learn how evidence turns into a
    probability, then joins the counts. Without labelled documents every score is 0.5.
    """
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    known = labels.filter(F.col(label).isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("toxic"), apart.cast("int").alias("apart"))
    names = ["ordinary", "toxic", "ordinary_apart", "toxic_apart"]
    schema = StructType([StructField("gram", StringType())] + [StructField(n, LongType()) for n in names])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: list[Counter] = [Counter() for _ in names]
            for text, toxic, apart in zip(texts(batch), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words[2 * apart + toxic].update(_words(text))
            grams: dict[str, list[int]] = {}
            for kind, counted in enumerate(words):
                for word, n in counted.items():
                    for gram in _grams(word):
                        grams.setdefault(gram, [0, 0, 0, 0])[kind] += n
            columns = zip(*grams.values()) if grams else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(grams), pa.string()), *[pa.array(c, pa.int64()) for c in columns]], names=schema.names)

    # The join sorts both sides at any size: labels grow with the documents, so they are never sent to every task.
    labelled = docs.select("doc_id", "text").join(known.hint("merge"), "doc_id").select("text", "toxic", "apart")
    counts = staged(labelled.mapInArrow(count, schema).groupBy("gram").agg(*[F.sum(n).alias(n) for n in names]), "letter_counts")
    everything = RatioModel(ratio_table(counts.select(
        "gram", *[(F.col(c) + F.col(f"{c}_apart")).alias(c) for c in ("ordinary", "toxic")])).toArrow())
    first = RatioModel(ratio_table(counts.filter("ordinary + toxic > 0").select("gram", "ordinary", "toxic")).toArrow())
    shared = docs.sparkSession.sparkContext.broadcast(first)
    sample = known.filter("apart = 1").orderBy(F.xxhash64("doc_id")).limit(CALIBRATION_DOCUMENTS)
    evidence = with_batch_columns(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic"),
        StructType([StructField("evidence", ArrayType(DoubleType()))]),
        lambda batch: [pa.array(list(document_evidence(shared.value, texts(batch))), pa.list_(pa.float64()))]).select(
        "evidence", "toxic").toPandas()
    weights = np.zeros(EVIDENCE)
    if len(evidence):
        weights = _logistic(np.array(evidence["evidence"].tolist()), evidence["toxic"].to_numpy(float))
    return ToxicityModel(everything, weights)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that ``text`` is toxic.

    Null and empty texts are scored too, long ones whole; repeated rows stay and score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        found = document_evidence(shared.value.ratios, texts(batch))
        return [pa.array(1 / (1 + np.exp(-np.clip(found @ shared.value.weights, -30, 30))))]

    return with_batch_columns(docs, StructType([StructField("score", DoubleType())]), score)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by models that never saw the labels of the held-out quarter."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.filter(~held_out("doc_id", 4, 2)))
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
