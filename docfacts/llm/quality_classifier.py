"""Quality classifier: kernel ridge regression on document statistics, with calibrated scores.

Random Fourier features approximate a Gaussian kernel over a short vector of text
statistics, so the regression needs only sums of products: each task sums its own
part and the parts are added. Isotonic regression on scores from the other half of
the labelled documents turns the regression's output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, StructField, StructType

from docfacts.llm.common import held_out, raw_texts, table, with_batch_columns
from docfacts.session import staged

FEATURES = 300
RIDGE = 0.1
WIDTH = 3.0  # of the Gaussian kernel, in standard deviations of a statistic
SCORE_BINS = 400
_UPPER, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_SYMBOLS, _STOPS = b"#*$%&|<>{}[]=_~^@\\/", b".,;:!?"
N_STATISTICS = 16


def document_statistics(text: bytes) -> list[float]:
    """Shares of character kinds, repetition of words and lines, and the worst line's shares."""
    words, n = text.split(), max(1, len(text))
    n_words = max(1, len(words))

    def share(kind: bytes, part: bytes) -> float:
        return (len(part) - len(part.translate(None, kind))) / max(1, len(part))

    lines = [line for line in text.split(b"\n") if line.strip()]
    worst_upper = worst_symbols = worst_repeats = 0.0
    for line in lines:
        if len(line) >= 40:
            own = line.split()
            worst_upper = max(worst_upper, share(_UPPER, line))
            worst_symbols = max(worst_symbols, share(_SYMBOLS, line))
            worst_repeats = max(worst_repeats, 1 - (len(set(own)) / len(own)) ** 0.5)
    return [
        np.log1p(len(words)), np.log1p(n / n_words), np.log1p(max(map(len, words), default=0)),
        share(_UPPER, text) ** 0.5, share(_DIGITS, text) ** 0.5, share(_SYMBOLS, text) ** 0.5,
        share(_STOPS, text) ** 0.5, (text.count(b"!") / n) ** 0.5, (text.count(b"|") / n) ** 0.5,
        np.log(len(set(words)) / n_words + 0.01) + 0.1 * np.log1p(n_words),
        (sum(map(bytes.__eq__, words, words[1:])) / n_words) ** 0.5,
        1 - len(set(lines)) / max(1, len(lines)), np.log1p(n / max(1, len(lines))),
        worst_upper ** 0.5, worst_symbols ** 0.5, worst_repeats]


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.centre) / self.scale, -6, 6)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(z), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw_scores, self.probabilities)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1] += w
            last[2] += n
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def _labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``x``, ``y`` and ``half`` of every labelled document; statistics are taken before the join, so no text moves."""
    vectors = with_batch_columns(
        docs.select("doc_id", "text"), StructType([StructField("x", ArrayType(DoubleType()))]),
        lambda batch: [pa.array([document_statistics(t) for t in raw_texts(batch)], pa.list_(pa.float64()))])
    known = labels.filter(F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("y"))
    return staged(vectors.select("doc_id", "x").join(known, "doc_id").select(
        "x", "y", (F.xxhash64("doc_id").bitwiseAND(1)).cast("int").alias("half")), "quality_labels")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).values.to_numpy().reshape(-1, N_STATISTICS)


def _normal_equations(labelled: DataFrame, model: QualityModel) -> np.ndarray:
    """For each half, the features' products with each other and, in the last column, with the label."""
    shape = (2, FEATURES + 1, FEATURES + 2)
    schema = StructType([StructField("sums", BinaryType())])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            features, half = model.features(_matrix(batch)), batch.column(2).to_numpy()
            both = np.hstack([features, batch.column(1).to_numpy()[:, None]])
            yield np.stack([features[half == h].T @ both[half == h] for h in (0, 1)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (np.frombuffer(row.as_py()).reshape(shape) for batch in batches for row in batch.column(0))

    def summed(parts):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(parts(batches), np.zeros(shape))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])
        return run

    by_task = labelled.mapInArrow(summed(products), schema)
    rows = by_task.repartition(8).mapInArrow(summed(read), schema).collect()
    return sum((np.frombuffer(row.sums).reshape(shape) for row in rows), np.zeros(shape))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", seed: int = 7) -> QualityModel:
    """A model of ``label`` (0 or 1) from all of ``labels`` (``doc_id``, ``label``) that ``docs`` has.

    Labels without a document and null labels are ignored. Without any labelled
    document, or with one class only, every score is that class's share, 0.5 if none.
    """
    labelled = _labelled(docs, labels, label)
    x = [F.col("x")[i] for i in range(N_STATISTICS)]
    totals = labelled.agg(F.avg("y"), *map(F.avg, x), *map(F.stddev_pop, x)).first()
    random = np.random.default_rng(seed)
    directions = random.normal(0, 1 / WIDTH, (N_STATISTICS, FEATURES))
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    share = 0.5 if totals[0] is None else float(totals[0])
    if share in (0.0, 0.5, 1.0) and labelled.select("y").distinct().count() < 2:
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), directions, phases,
                            np.zeros(FEATURES + 1), np.array([0.0]), np.array([share]))
    model = QualityModel(np.array(totals[1:1 + N_STATISTICS]), np.array(totals[1 + N_STATISTICS:]) + 0.02,
                         directions, phases, np.zeros(FEATURES + 1), np.array([0.0]), np.array([share]))
    halves = _normal_equations(labelled, model)

    def solve(sums: np.ndarray) -> np.ndarray:
        return np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(FEATURES + 1), sums[:, -1])

    others = [solve(halves[1]), solve(halves[0])]  # each half is scored by the weights from the other

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, half = model.features(_matrix(batch)), batch.column(2).to_numpy()
            raw = np.where(half == 0, features @ others[0], features @ others[1])
            at = np.clip((raw + 0.5) / 2 * SCORE_BINS, 0, SCORE_BINS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column(1)], names=["bin", "y"])

    counts = labelled.mapInArrow(bins, StructType([StructField("bin", IntegerType()), StructField("y", IntegerType())]))
    rows = sorted(counts.groupBy("bin").agg(F.sum("y").alias("ones"), F.count("*").alias("n")).collect())
    n = np.array([row.n for row in rows], float)
    # One more document at the common rate in each bin keeps scores off 0 and 1.
    rates = np.array([row.ones + share for row in rows]) / (n + 1)
    model.raw_scores = (np.array([row.bin for row in rows]) + 0.5) * 2 / SCORE_BINS - 0.5
    model.probabilities = isotonic(rates, n + 1)
    model.weights = solve(halves.sum(axis=0))
    return model


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability of label 1 by ``text``; null and empty texts are scored too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_batch_columns(docs, StructType([StructField("score", DoubleType())]), lambda batch: [pa.array(
        shared.value.score(np.array([document_statistics(t) for t in raw_texts(batch)]).reshape(-1, N_STATISTICS)))])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that never saw the labels of the held-out third."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = fit_quality(docs, labels.filter(~held_out("doc_id", 3, 1)))
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
