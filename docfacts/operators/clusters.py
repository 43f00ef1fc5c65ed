"""k-means over any number of vectors: a fit on a bounded sample, then full passes until groups are settled.

A pass sends on one sum for each group and dimension from every task, so what reaches
the driver depends on the number of groups only.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MARGIN = 5e-4  # a vector is settled if no other centre is nearer by more than this, in squared distance
UNSETTLED = 0.005  # the share of all weight that may be left unsettled


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less the part that is the same for all centres."""
    return (centres ** 2).sum(axis=1) - 2 * vectors @ centres.T


def nearest_centre(vector: str, centres: np.ndarray) -> Column:
    """The number of the nearest of ``centres``, from 0."""
    def nearest(vectors: pd.Series) -> pd.Series:
        return pd.Series(_distances(np.stack(vectors).astype(np.float64), centres).argmin(axis=1))

    return F.pandas_udf(nearest, "int")(vector)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _pass(points: DataFrame, centres: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Each group's sum and weight by ``centres``, and the weight that ``before`` grouped in another, worse way."""
    k, dim = centres.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dim + 2))
        for batch in batches:
            if batch.num_rows:
                vectors, weight = _matrix(batch.column(0)), batch.column(1).to_numpy().astype(np.float64)
                now = _distances(vectors, centres)
                own, rows = now.argmin(axis=1), np.arange(len(now))
                np.add.at(sums, own, np.column_stack([vectors * weight[:, None], weight, weight * (
                    now[rows, _distances(vectors, before).argmin(axis=1)] > now[rows, own] + MARGIN)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["cell", "value"])

    sums = np.zeros(k * (dim + 2))
    for cell, value in points.select("vector", "weight").mapInArrow(run, "cell long, value double").groupBy("cell").agg(
            F.sum("value")).collect():
        sums[cell] = value
    sums = sums.reshape(k, dim + 2)
    return sums[:, :dim], sums[:, dim], sums[:, dim + 1].sum()


def _spread_out(vectors: np.ndarray, weight: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` different vectors to start from, far ones more likely (k-means++)."""
    rng = np.random.default_rng(seed)
    chosen = [rng.choice(len(vectors), p=weight / weight.sum())]
    distance = np.full(len(vectors), np.inf)
    while len(chosen) < k:
        distance = np.minimum(distance, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(rng.choice(len(vectors), p=distance * weight / (distance * weight).sum()))
    return vectors[chosen]


def _fit_sample(vectors: np.ndarray, weight: np.ndarray, k: int, seed: int, rounds: int = 100) -> np.ndarray:
    centres = _spread_out(vectors, weight, k, seed)
    own = None
    for _ in range(rounds):
        before, own = own, _distances(vectors, centres).argmin(axis=1)
        if before is not None and (before == own).all():
            break
        sums, total = np.zeros_like(centres), np.bincount(own, weight, k)
        np.add.at(sums, own, vectors * weight[:, None])
        centres = np.where(total[:, None] > 0, sums / np.maximum(total, 1e-300)[:, None], centres)
    return centres


def _farthest(points: DataFrame, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` vectors with the greatest distance to their centre."""
    def distance(vectors: pd.Series) -> pd.Series:
        matrix = np.stack(vectors).astype(np.float64)
        return pd.Series((matrix ** 2).sum(axis=1) + _distances(matrix, centres).min(axis=1))

    found = points.select("vector", F.pandas_udf(distance, "double")("vector").alias("far")).orderBy(F.desc("far")).limit(n)
    return np.array([r.vector for r in found.collect()], np.float64)


def k_means(points: DataFrame, k: int, sample_rows: int = 20_000, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """``(borders, centres)``: vectors belong to the nearest of ``borders``, and ``centres`` are the means of these groups.

    ``points`` has different ``vector`` values and the ``weight`` of each; store it
    before, as it is read in every pass. There are ``k`` groups, none empty, or one for each vector if
    these are fewer. All but a share of ``UNSETTLED`` of the weight lies nearest to its own group's centre.
    The fit starts from at most ``sample_rows`` vectors, but groups and centres cover all.
    """
    sample = points.orderBy(F.xxhash64("vector")).limit(sample_rows).collect()
    if not sample:
        return np.zeros((0, 1)), np.zeros((0, 1))
    vectors, weight = np.array([r.vector for r in sample], np.float64), np.array([r.weight for r in sample], np.float64)
    borders = centres = _fit_sample(vectors, weight, min(k, len(vectors)), seed)
    settled = False
    while True:
        sums, total, unsettled = _pass(points, centres, borders)
        if settled and unsettled <= UNSETTLED * total.sum():
            return borders, centres
        settled = bool((total > 0).all())  # the next centres are the means of groups that all have members
        means = sums / np.maximum(total, 1e-300)[:, None]
        if not settled:
            means[total == 0] = _farthest(points, centres, int((total == 0).sum()))
        borders, centres = centres, means
