"""Exact top-k search by inner product: tiled matrix products and merged top lists.

Vectors are packed into tiles of a few thousand. Every query tile meets every
tile of the corpus once; a pair costs one matrix product and leaves the best k
of each query, which a task merges with what it already has. The tasks' lists
are then merged in two levels. Work is the product of queries and corpus, as an
exact search over vectors without structure needs; data moved is not: the corpus
is never shuffled, and a task sends k rows a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from docfacts.llm.common import table
from docfacts.session import staged

TILE_ROWS = 4096
_FAN_IN = 32

_TILES = StructType([StructField("tile", LongType()), StructField("width", IntegerType()),
                     StructField("ids", BinaryType()), StructField("values", BinaryType())])
_LISTS = StructType([StructField("tile", LongType()), StructField("row", IntegerType()),
                     StructField("query_id", LongType()), StructField("vec_id", LongType()),
                     StructField("score", LongType()), StructField("task", IntegerType())])


def _tiles(vectors: DataFrame) -> DataFrame:
    """Rows of up to ``TILE_ROWS`` vectors of one width, in order of id; unusable vectors are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = TaskContext.get().partitionId() << 40
        for batch in batches:
            kept = batch.filter(pa.compute.and_(batch.column(0).is_valid(), batch.column(1).is_valid()))
            ids, lists = kept.column(0).to_numpy(), kept.column(1)
            ends = lists.offsets.to_numpy()
            flat = lists.values.to_numpy(zero_copy_only=False)  # a null component becomes NaN
            widths = np.diff(ends)
            for width in np.unique(widths).tolist():
                rows = np.flatnonzero(widths == width)
                matrix = flat[ends[rows][:, None] + np.arange(width)]
                finite = np.isfinite(matrix).all(axis=1)
                rows, matrix = rows[finite], matrix[finite]
                order = np.argsort(ids[rows], kind="stable")
                for start in range(0, len(order), TILE_ROWS):
                    part = order[start:start + TILE_ROWS]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([tile], pa.int64()), pa.array([width], pa.int32()),
                        pa.array([ids[rows[part]].tobytes()], pa.binary()),
                        pa.array([matrix[part].astype("<f8").tobytes()], pa.binary())], names=_TILES.names)
                    tile += 1

    return vectors.mapInArrow(run, _TILES)


def integer_scores(queries: np.ndarray, corpus: np.ndarray, scale: int) -> np.ndarray:
    """Exact inner products of the components floor(scale * x); beyond 64 bits they stay at its ends."""
    a, b = np.floor(scale * queries), np.floor(scale * corpus)
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2 ** 53:  # every partial sum is a whole number that a double holds
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    end = 2 ** 63 - 1
    return np.clip(whole(a) @ whole(b).T, -end, end).astype(np.int64)


def best_of(scores: np.ndarray, ids: np.ndarray, usable: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best columns of each row by falling score, then rising id, as (scores, ids, usable)."""
    n = scores.shape[1]
    if n > 4 * k and np.abs(scores).max(initial=0) < 2 ** 62 // n:
        # One number for score and place, ids rising from left to right, so ties are settled before the selection.
        key = np.where(usable, scores * n + np.arange(n - 1, -1, -1), np.iinfo(np.int64).min)
        part = np.argpartition(key, n - k, axis=1)[:, n - k:]
        part.sort(axis=1)
        scores, ids, usable = (np.take_along_axis(x, part, axis=1) for x in (scores, ids, usable))
    order = np.lexsort((ids, -scores, ~usable), axis=1)[:, :k]
    return tuple(np.take_along_axis(x, order, axis=1) for x in (scores, ids, usable))


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's k best vectors.

    Both tables have ``vec_id`` (long) and ``embedding`` (array of numbers).
    Components count as floor(scale * x) and scores are whole. Ties go to the
    smaller ``vec_id``; a query never finds rows with its own ``vec_id``. Vectors
    that are null or hold a null or non-finite component take no part, and only
    vectors of equal length meet. Each row of ``queries`` is a query of its own.
    """
    def narrow(df: DataFrame) -> DataFrame:
        kind = df.schema["embedding"].dataType
        wanted = kind if kind.simpleString() in ("array<float>", "array<double>") else ArrayType(DoubleType())
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(wanted).alias("embedding"))

    queries = narrow(queries)
    full_tiles = max(1, -(-queries.count() // TILE_ROWS))
    query_tiles = staged(_tiles(queries.repartition(full_tiles)), "query_tiles")
    corpus_tiles = staged(_tiles(narrow(vectors)), "corpus_tiles")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, ...]] = {}
        query_ids: dict[int, np.ndarray] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                tile, width, own, a, other_width, ids, b = (column[i].as_py() for column in batch.columns)
                if width != other_width:
                    continue
                own, ids = np.frombuffer(own, np.int64), np.frombuffer(ids, np.int64)
                scores = integer_scores(np.frombuffer(a, "<f8").reshape(len(own), width),
                                        np.frombuffer(b, "<f8").reshape(len(ids), width), scale)
                found = best_of(scores, np.broadcast_to(ids, scores.shape), own[:, None] != ids, k)
                if tile in best:
                    found = best_of(*(np.concatenate(x, axis=1) for x in zip(best[tile], found)), k)
                best[tile], query_ids[tile] = found, own
        task = TaskContext.get().partitionId()
        for tile, (scores, ids, usable) in best.items():
            row, place = np.nonzero(usable)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(row), tile)), pa.array(row.astype(np.int32)), pa.array(query_ids[tile][row]),
                pa.array(ids[row, place]), pa.array(scores[row, place]),
                pa.array(np.full(len(row), task, np.int32))], names=_LISTS.names)

    pairs = query_tiles.crossJoin(corpus_tiles.select(
        F.col("width").alias("other_width"), F.col("ids").alias("other_ids"), F.col("values").alias("other_values")))
    lists = pairs.mapInArrow(run, _LISTS)

    def merged(lists: DataFrame, *keys: str | F.Column) -> DataFrame:
        order = Window.partitionBy("tile", "row", *keys).orderBy(F.desc("score"), "vec_id")
        return lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    return merged(merged(lists, F.col("task") % _FAN_IN).drop("rank")).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all stored vectors, of every vector whose id is divisible by 50."""
    vectors = table(spark, folder, "embeddings")
    return exact_top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)
