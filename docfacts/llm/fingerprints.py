"""Near-duplicate documents by SimHash, found through an inverted index of fingerprint bytes.

A fingerprint has eight bytes. Two that differ in d bits or fewer share at least
8 - d of them, each in its place. Posting lists of single bytes would hold 1/256 of
the corpus each, so the index joins positions to keys of four bytes or more, chosen so
that such a pair shares at least one key whole. For pairs that meet, all shared bytes are
counted; those with 8 - d or more are kept, and their bits are compared. Equal
fingerprints are one entry, so a large group of copies costs no pairs at all.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from docfacts.llm.common import raw_texts, table, with_batch_columns
from docfacts.operators.graph import connected_components
from docfacts.session import staged

_HASHES_AT_ONCE = 1 << 16
_KEY_BYTES = 4  # keeps posting lists short for billions of fingerprints


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(n)]))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, len(words) - n + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[start:start + _HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int.from_bytes(majority.tobytes(), "little", signed=True)


def with_simhash(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` with ``simhash``, the fingerprint of ``text`` as a signed 64-bit number."""
    return with_batch_columns(docs, StructType([StructField("simhash", LongType())]), lambda batch: [
        pa.array([simhash(t, shingle_words) for t in raw_texts(batch)], pa.int64())])


def _index_keys(max_distance: int) -> list[list[int]]:
    """Sets of byte positions; two fingerprints within ``max_distance`` bits agree on all of at least one set.

    Positions are dealt to n groups, of which at most ``max_distance`` can differ;
    each choice of the others is a set. The fewest groups that give long enough keys win.
    """
    for n in range(max_distance + 1, 9):
        groups = [list(range(i, 8, n)) for i in range(n)]
        keys = [sum(chosen, []) for chosen in combinations(groups, n - max_distance)]
        if min(map(len, keys)) >= _KEY_BYTES:
            break
    return keys


def _byte(column: str, position: int) -> F.Column:
    return F.shiftrightunsigned(column, 8 * position).bitwiseAND(255)


def linked_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``(src, dst)`` of different values of ``simhash`` that differ in ``max_distance`` bits or fewer.

    ``fingerprints`` holds each value once; ``max_distance`` is 0 to 7.
    """
    keys = []
    for i, positions in enumerate(_index_keys(max_distance)):
        mask = sum(0xFF << 8 * p for p in positions)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(i).alias("at"), F.col("simhash").bitwiseAND(F.lit(mask)).alias("bytes")))
    index = fingerprints.select("simhash", F.inline(F.array(*keys)))
    left = index.withColumnRenamed("simhash", "src")
    right = index.withColumnRenamed("simhash", "dst")
    same_bytes = sum(((_byte("src", p) == _byte("dst", p)).cast("int") for p in range(8)), F.lit(0))
    return (left.join(right, ["at", "bytes"])
            .filter((F.col("src") > F.col("dst")) & (same_bytes >= 8 - max_distance)
                    & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance))
            .select("src", "dst").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``simhash`` and ``group``, a value shared by linked documents.

    Documents are linked when their fingerprints differ in ``max_distance`` bits
    or fewer, directly or through others. Null and blank texts have the
    fingerprint 0 and are linked like any other. Repeated rows stay.
    """
    prints = staged(with_simhash(docs.select("doc_id", "text"), shingle_words)
                    .select("doc_id", F.xxhash64("text").alias("text_key"), "simhash"), "simhash")
    distinct = staged(prints.select("simhash").distinct(), "simhash")
    found = connected_components(linked_fingerprints(distinct, max_distance))
    return (prints.join(found, prints["simhash"] == found["node"], "left")
            .select("doc_id", "text_key", "simhash", F.coalesce("component", "simhash").alias("group")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    first = groups.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("_no_id"), F.col("doc_id").alias("_id"),
                       F.col("text_key").alias("_key"))).alias("_first")).select("_first.*")
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    return (keyed.join(first, keyed["doc_id"].eqNullSafe(first["_id"]) & (keyed["_text_key"] == first["_key"]))
            .dropDuplicates(["_id", "_key"]).select(*[keyed[c] for c in docs.columns]))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id of its near-duplicate group."""
    groups = staged(near_duplicate_groups(table(spark, folder, "documents")), "simhash")
    smallest = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return groups.join(smallest, "group").select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
