"""Token-id files: Simple-8b word-aligned coding of every document's ids, in order of document id.

Format. A file is a Parquet file whose rows are blocks of consecutive whole
documents, so Spark's writers commit it and a retried task replaces its own.

=============  =========================================================================
column         content
=============  =========================================================================
shard, block   order of the blocks: all of shard 0, then shard 1 ..., by block within
doc_ids        ids of the documents in the block
n_tokens       the number of token ids of each, end id included
words          the ids of all documents, one after the other, in 64-bit little-endian words
escapes        ids too large for any slot, as 32-bit little-endian integers, in order
=============  =========================================================================

A word's top four bits select how many ids it holds and how many bits each has
(``SLOTS``); the first id lies lowest. A slot of 20 bits that are all one stands
for the next escape. The last word of a block may have unused slots. Every word
can be decoded on its own, so a whole block is decoded with one numpy expression
for each selector in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from docfacts.llm.common import table, tokenizer_file
from docfacts.llm.tokens import worker_encoder
from docfacts.session import scratch_dir

# Ids in a word and bits of each, by selector.
SLOTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20)]
ESCAPE = (1 << 20) - 1

BLOCKS = StructType([
    StructField("shard", IntegerType()), StructField("block", IntegerType()),
    StructField("doc_ids", ArrayType(LongType())), StructField("n_tokens", ArrayType(LongType())),
    StructField("words", BinaryType()), StructField("escapes", BinaryType())])


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes]:
    """Simple-8b words and escapes of unsigned 32-bit ids."""
    large = ids >= ESCAPE
    values = np.where(large, ESCAPE, ids).astype(np.uint64)
    n = len(values)
    values = np.concatenate([values, np.zeros(60, np.uint64)])
    # From each position: the selector that fits most ids, the first of SLOTS whose slots hold the next ones.
    most = {1: values}
    for size in (2, 4, 8, 16, 32):
        half = most[size // 2]
        most[size] = np.maximum(half[:len(half) - size // 2], half[size // 2:])
    selector = np.full(n, len(SLOTS) - 1, np.uint8)
    for s in range(len(SLOTS) - 2, -1, -1):
        count, bits = SLOTS[s]
        size = 1 << (count.bit_length() - 1)
        largest = np.maximum(most[size][:n], most[size][count - size:count - size + n])
        selector[largest < (1 << bits)] = s
    step = np.array([count for count, _ in SLOTS], np.uint8)[selector].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    first = np.array(starts, np.int64)
    chosen = selector[first] if n else selector
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen).tolist():
        count, bits = SLOTS[s]
        rows = np.flatnonzero(chosen == s)
        slots = values[first[rows, None] + np.arange(count)] << (np.arange(count, dtype=np.uint64) * np.uint64(bits))
        words[rows] |= np.bitwise_or.reduce(slots, axis=1)
    return words.astype("<u8").tobytes(), ids[large].astype("<u4").tobytes()


def decode_ids(words: bytes, escapes: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``encode_ids`` packed."""
    packed = np.frombuffer(words, "<u8")
    chosen = (packed >> np.uint64(60)).astype(np.int64)
    counts = np.array([count for count, _ in SLOTS])[chosen]
    first = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint32)
    for s in np.unique(chosen).tolist():
        count, bits = SLOTS[s]
        rows = np.flatnonzero(chosen == s)
        shifts = np.arange(count, dtype=np.uint64) * np.uint64(bits)
        out[first[rows, None] + np.arange(count)] = (packed[rows, None] >> shifts) & np.uint64((1 << bits) - 1)
    out = out[:n]
    out[out == ESCAPE] = np.frombuffer(escapes, "<u4")
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, spaces_in_tokens: bool = True,
                      ids_per_block: int = 1 << 18) -> None:
    """Writes every document's ids, ``end_id`` after each, below ``path`` in ascending order of ``doc_id``.

    A null or empty text is its end id alone. Rows that repeat a ``doc_id`` stay,
    next to each other; null ids come first. A block ends with the document that
    brings it to ``ids_per_block``. An empty table gives files without blocks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition.value, spaces_in_tokens)
        shard, block = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        encoded: list[bytes] = []

        def row() -> pa.RecordBatch:
            words, escapes = encode_ids(np.frombuffer(b"".join(encoded), "<u4"))
            values = [shard, block, doc_ids, [len(e) // 4 for e in encoded], words, escapes]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=BLOCKS.names)

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                encoded.append(encoder.encode(text or "") + end)
                size += len(encoded[-1]) // 4
                if size >= ids_per_block:
                    yield row()
                    doc_ids, encoded, size, block = [], [], 0, block + 1
        if doc_ids:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(run, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (4 bytes each), from the files.

    Starts are summed in three steps, over shards, the blocks of one shard and the
    documents of one block, so no step orders all documents.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.select("shard", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("_n"))
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("_n").alias("_n")).select(
        "shard", F.coalesce(F.sum("_n").over(before("shard")), F.lit(0)).alias("_shard_start"))
    starts = sizes.join(shards, "shard").select("shard", "block", (F.col("_shard_start") + F.coalesce(
        F.sum("_n").over(before("block").partitionBy("shard")), F.lit(0))).alias("_start"))
    schema = StructType([StructField("doc_id", LongType()), StructField("start", LongType()),
                         StructField("n_tokens", LongType()), StructField("ids", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["n_tokens"])
                ids = decode_ids(row["words"], row["escapes"], int(ends[-1])).astype("<u4")
                first = ends - row["n_tokens"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(first + row["_start"], pa.int64()),
                    pa.array(row["n_tokens"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())], names=schema.names)

    return blocks.join(starts, ["shard", "block"]).mapInArrow(run, schema)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token ids and read back: where each starts, its length and the CRC-32 of its ids."""
    path = scratch_dir(spark, "token_files")
    write_token_files(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
