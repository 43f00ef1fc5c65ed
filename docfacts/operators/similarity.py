"""Near-duplicate texts by MinHash locality-sensitive hashing, verified exactly.

Each text becomes a set of word 3-shingles, each shingle hashed once in the
JVM. ``bands * rows`` MinHash values per text come from universal hash
permutations of those shingle hashes, computed with numpy inside an
Arrow-batched pandas UDF. Texts that agree on all values of some band become
candidate pairs through an equi-join on (band, bucket), and every candidate
is checked with the exact Jaccard similarity of its shingle sets. With the
defaults (10 bands of 5) a pair at similarity 0.8 becomes a candidate with
probability about 0.98.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from docfacts.session import staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)


def _mix(z: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a 64-bit mixing bijection (multiplications wrap modulo 2**64)."""
    z = (z ^ (z >> np.uint64(30))) * _M1
    z = (z ^ (z >> np.uint64(27))) * _M2
    return z ^ (z >> np.uint64(31))


def _minhash(hashes: pd.Series, n: pd.Series, seed: pd.Series) -> pd.Series:
    """For each row's shingle hashes, the minimum under ``n`` independent 64-bit mixings."""
    count = int(n.iloc[0]) if len(n) else 0
    first = int(seed.iloc[0]) if len(seed) else 0
    offsets = _mix(np.arange(first, first + count, dtype=np.uint64) * _GOLDEN)
    out = []
    with np.errstate(over="ignore"):
        for h in hashes:
            x = np.asarray(h if h is not None else [], dtype=np.int64).view(np.uint64)
            if x.size == 0:
                out.append(np.zeros(count, dtype=np.int64))
                continue
            out.append(_mix(x[:, None] ^ offsets[None, :]).min(axis=0).view(np.int64))
    return pd.Series(out)


minhash_signature = pandas_udf(_minhash, T.ArrayType(T.LongType()))


def shingles(words: Column, width: int = 3) -> Column:
    """Distinct sequences of ``width`` consecutive words; the whole word list when shorter.

    ``words`` should be a column reference (not an expression), so the word
    array is computed once rather than once per window.
    """
    n = F.size(words)
    grams = F.transform(F.sequence(F.lit(0), n - width), lambda i: F.array_join(F.slice(words, i + 1, width), " "))
    return F.array_distinct(F.when(n < width, F.array(F.array_join(words, " "))).otherwise(grams))


def jaccard(a: Column, b: Column) -> Column:
    return (F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).cast("double")


def _candidate_pairs(keys: DataFrame, block_rows: int) -> DataFrame:
    """Pairs ``_a`` < ``_b`` of ids that agree in some element of ``_keys``, each pair once.

    A text in a large bucket goes to one of the bucket's blocks and meets all of
    the bucket's texts there, so several tasks share the bucket. A pair counts
    in the first band that it shares only.
    """
    banded = keys.select("_id", "_keys", F.posexplode("_keys").alias("_band", "_bucket"))
    sizes = banded.groupBy("_band", "_bucket").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(
        "_band", "_bucket", F.ceil(F.col("_n") / block_rows).cast("int").alias("_blocks"))
    shared = banded.join(sizes, ["_band", "_bucket"])
    left = shared.select("_band", "_bucket", F.pmod(F.xxhash64("_id"), F.col("_blocks")).cast("int").alias("_block"),
                         F.col("_id").alias("_a"), F.col("_keys").alias("_ka"))
    right = shared.select("_band", "_bucket", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"),
                          F.col("_id").alias("_b"), F.col("_keys").alias("_kb"))
    first_shared = F.array_position(F.zip_with("_ka", "_kb", lambda a, b: a == b), True) - 1
    return left.join(right, ["_band", "_bucket", "_block"]).filter(
        (F.col("_a") < F.col("_b")) & (first_shared == F.col("_band"))).select("_a", "_b")


def near_duplicates(texts: DataFrame, threshold: float = 0.8, bands: int = 10, rows: int = 5,
                    width: int = 3, seed: int = 11, block_rows: int = 2000) -> DataFrame:
    """Pairs of distinct texts (column ``text``) with shingle Jaccard similarity at least ``threshold``.

    Output: text_a < text_b by code point, and the exact ``jaccard``. A bucket of
    more than ``block_rows`` texts is compared in blocks of that size.
    """
    words = texts.select("text").distinct().select("text", F.split("text", " ").alias("_w"))
    docs = words.select("text", F.xxhash64("text").alias("_id"), shingles(F.col("_w"), width).alias("_sh"))
    signed = docs.select("_id", minhash_signature(F.transform("_sh", lambda s: F.xxhash64(s)),
                                                  F.lit(bands * rows), F.lit(seed)).alias("_mh"))
    keys = staged(signed.select("_id", F.array(*[F.xxhash64(F.slice("_mh", b * rows + 1, rows)) for b in range(bands)])
                                .alias("_keys")), "minhash_bands")
    cand = _candidate_pairs(keys, block_rows)
    a = docs.select(F.col("_id").alias("_a"), F.col("text").alias("_ta"), F.col("_sh").alias("_sa"))
    b = docs.select(F.col("_id").alias("_b"), F.col("text").alias("_tb"), F.col("_sh").alias("_sb"))
    scored = cand.join(a, "_a").join(b, "_b").select(
        "_ta", "_tb", jaccard(F.col("_sa"), F.col("_sb")).alias("jaccard")).filter(F.col("jaccard") >= threshold)
    return scored.select(F.least("_ta", "_tb").alias("text_a"), F.greatest("_ta", "_tb").alias("text_b"), "jaccard")
