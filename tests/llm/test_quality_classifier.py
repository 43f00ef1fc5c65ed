"""The quality classifier's parts against plain versions, and its accuracy on documents it never saw."""

import numpy as np
from pyspark.sql import functions as F

from docfacts.llm.common import table
from docfacts.llm.quality_classifier import (FEATURES, RIDGE, WIDTH, document_statistics, fit_quality, isotonic,
                                             quality_scores)


def test_weights_equal_a_plain_ridge_regression(spark):
    # Made-up texts: prose is good, symbols and repetition are not.
    rng = np.random.default_rng(5)
    words = np.array(["river", "road", "and", "the", "light.", "stone,", "under"])
    texts = [" ".join(rng.choice(words, 30 + i)) if i % 3 else "BUY $$$ " * (i + 2) for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)] + [(500, 1)], "doc_id long, quality int")
    model = fit_quality(docs, labels)

    statistics = np.array([document_statistics(t.encode()) for t in texts])
    assert np.allclose(model.centre, statistics.mean(axis=0)) and np.allclose(model.scale, statistics.std(axis=0) + 0.02)
    features, y = model.features(statistics), np.array([i % 3 > 0 for i in range(90)], float)
    plain = np.linalg.solve(features.T @ features + RIDGE * np.eye(FEATURES + 1), features.T @ y)
    assert np.allclose(model.weights, plain, atol=1e-6)

    z = np.clip((statistics - model.centre) / model.scale, -6, 6)
    kernel = np.exp(-((z[:, None] - z) ** 2).sum(axis=2) / (2 * WIDTH ** 2))
    assert np.abs(features[:, :-1] @ features[:, :-1].T - kernel).mean() < 0.06


def test_isotonic_equals_its_definition():
    rng = np.random.default_rng(6)
    for n in (1, 2, 15, 40):
        values, weights = rng.integers(0, 5, n) / 4, rng.integers(1, 9, n).astype(float)
        expected = [max(min(np.average(values[a:b], weights=weights[a:b]) for b in range(i + 1, n + 1)) for a in range(i + 1))
                    for i in range(n)]
        assert np.allclose(isotonic(values, weights), expected)


def test_accuracy_on_held_out_documents(spark, sf001):
    labels = table(spark, sf001, "labels").filter("quality IS NOT NULL").select("doc_id", "quality")
    found = quality_scores(spark, sf001).filter("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert found[0] >= 0.95 and found[1] > 50
