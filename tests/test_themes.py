"""Themes of risk statements: every statement has one, and it is the nearest."""

import numpy as np
import pytest
from docfacts.operators.clusters import k_means
from docfacts.plans.analytics import normalized_description
from docfacts.plans.themes import find_themes


def _check_nearest(vectors, groups, k):
    assert set(groups) == set(range(1, k + 1))
    centres = np.array([vectors[groups == g].mean(axis=0) for g in range(1, k + 1)])
    distance = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    return np.mean(distance[np.arange(len(groups)), groups - 1] <= distance.min(axis=1) + 0.001)


def test_a_small_sample_gives_full_groups(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(np.concatenate([rng.normal(m, 0.05, (60, 4)) for m in (0, 1, 3, 5)]), 6)
    points = spark.createDataFrame([(v.tolist(), 1) for v in vectors], "vector array<double>, weight long")
    borders, centres = k_means(points, 6, sample_rows=8)
    groups = ((vectors[:, None] - borders) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert _check_nearest(vectors, groups, 6) >= 0.99
    assert np.allclose(centres, [vectors[groups == g].mean(axis=0) for g in range(1, 7)])


def test_fewer_vectors_than_themes(spark, tmp_path):
    rows = [("A b", "X"), ("b  a", "Y"), ("c", None), ("1", "X"), ("2", "X"), (None, "X"), (" ", "X")]  # "1" and "2" have no letters
    mentions = spark.createDataFrame([(d, t, "2024") for d, t in rows], "risk_description string, ticker string, fiscal_year string")
    found = {r.statement: r.theme for r in find_themes(spark, mentions, f"{tmp_path}/t").collect()}
    assert len(found) == 5 and found["a b"] == found["b a"] and found["1"] == found["2"] and set(found.values()) == {1, 2, 3}
    assert find_themes(spark, mentions.limit(0), f"{tmp_path}/none").count() == 0
