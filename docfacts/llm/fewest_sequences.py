"""Packing documents into as few training sequences as possible: a grouping genetic algorithm.

Documents longer than a sequence are cut into full ones. The other pieces are dealt into
shards, and each shard starts from best-fit decreasing. Where that needs no more sequences
than a proven lower bound, the shard is done. For the rest, islands breed packings: a
child takes whole well-filled sequences of one parent, loses the sequences of the other that
hold the same pieces, and best-fits the pieces that this displaces. Between
epochs each island passes its best packing to the next one.

Shards hold piece lengths only. Ids and other columns stay where they are until
the places are joined to them.
"""

from __future__ import annotations

import random
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from docfacts.llm.common import table, tokenizer_file
from docfacts.llm.packing import RoomTree, best_fit_decreasing
from docfacts.llm.tokens import worker_encoder
from docfacts.session import staged

SHARD_PIECES = 16_384
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 3, 2, 12, 6

Packing = list[list[int]]  # sequences of piece numbers

_PIECES = StructType([
    StructField("doc_id", LongType()), StructField("piece", IntegerType()), StructField("start", LongType()),
    StructField("length", LongType()), StructField("ids", BinaryType())])
_ELITES = StructType([
    StructField("shard", LongType()), StructField("island", IntegerType()), StructField("keys", ArrayType(LongType())),
    StructField("lengths", ArrayType(IntegerType())), StructField("sequence_of", ArrayType(IntegerType())),
    StructField("n", LongType()), StructField("bound", LongType())])
_ARROW = {LongType: pa.int64(), IntegerType: pa.int32()}
_ELITE_FIELDS = pa.schema([pa.field(f.name, pa.list_(_ARROW[type(f.dataType.elementType)])
                                    if isinstance(f.dataType, ArrayType) else _ARROW[type(f.dataType)]) for f in _ELITES])


def lower_bound(lengths: list[int], size: int) -> int:
    """Sequences that any packing needs.

    For each limit up to half a sequence: pieces longer than ``size - limit`` share with none that counts,
    those over half a sequence not with each other, and the rest, from ``limit`` up, fills what room is left.
    """
    count = np.bincount(np.asarray(lengths, np.int64), minlength=size + 1)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(size + 1))
    half = size // 2
    limit = np.arange(half + 1)
    alone = number[size] - number[size - limit]
    large = number[size - limit] - number[half]
    room = large * size - (total[size - limit] - total[half])
    small = total[half] - np.where(limit > 0, total[limit - 1], 0)
    return int((alone + large + np.maximum(0, -((room - small) // size))).max())


def crossover(giver: Packing, taker: Packing, lengths: list[int], size: int, chance: random.Random) -> Packing:
    """A packing with some of the fullest sequences of ``giver``, and what they leave whole of ``taker``."""
    fill = [sum(lengths[i] for i in sequence) for sequence in giver]
    fullest = sorted(range(len(giver)), key=lambda s: -fill[s])[:max(1, (2 * len(giver)) // 3)]
    child = [list(giver[s]) for s in chance.sample(fullest, max(1, len(fullest) // 2))]
    taken = {i for sequence in child for i in sequence}
    displaced = []
    for sequence in taker:
        rest = [i for i in sequence if i not in taken]
        if len(rest) == len(sequence):
            child.append(list(sequence))
        else:
            displaced += rest
    return _best_fit(child, displaced, lengths, size)


def mutated(packing: Packing, lengths: list[int], size: int, chance: random.Random) -> Packing:
    """The packing with its emptiest sequence and a few others taken apart and packed again."""
    emptiest = min(range(len(packing)), key=lambda s: sum(lengths[i] for i in packing[s]))
    apart = {emptiest, *chance.sample(range(len(packing)), min(len(packing), 12))}
    loose = [i for s in apart for i in packing[s]]
    return _best_fit([list(sequence) for s, sequence in enumerate(packing) if s not in apart], loose, lengths, size)


def _exchange(packing: Packing, loose: list[int], lengths: list[int], size: int) -> list[int]:
    """Swaps packed pieces for longer loose ones that still fit; returns what is loose then."""
    waiting = sorted((lengths[i], i) for i in loose)
    for sequence in packing:
        room = size - sum(lengths[i] for i in sequence)
        for at, i in enumerate(sequence):
            if not room:
                break
            best = bisect_right(waiting, (lengths[i] + room, len(lengths))) - 1
            if best >= 0 and waiting[best][0] > lengths[i]:
                length, sequence[at] = waiting.pop(best)
                insort(waiting, (lengths[i], i))
                room -= length - lengths[i]
    return [i for _, i in waiting]


def _best_fit(packing: Packing, loose: list[int], lengths: list[int], size: int) -> Packing:
    loose = _exchange(packing, loose, lengths, size)
    tree = RoomTree(size)
    for s, sequence in enumerate(packing):
        tree.add(size - sum(lengths[i] for i in sequence), s)
    for i in sorted(loose, key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found = size, len(packing)
            packing.append([])
        room, s = found
        packing[s].append(i)
        tree.add(room - lengths[i], s)
    return packing


def _cost(packing: Packing, lengths: list[int]) -> tuple[int, int]:
    """Fewer sequences are better; among as many, those that are full or nearly empty."""
    return len(packing), -sum(sum(lengths[i] for i in sequence) ** 2 for sequence in packing)


def evolve(population: list[Packing], lengths: list[int], size: int, bound: int, seed: int) -> Packing:
    """The best packing after some generations, or the first one that reaches ``bound``."""
    chance = random.Random(seed)
    ranked = [(_cost(p, lengths), p) for p in population]
    while len(ranked) < POPULATION:
        new = mutated(chance.choice(population), lengths, size, chance)
        ranked.append((_cost(new, lengths), new))
    for _ in range(GENERATIONS):
        ranked.sort(key=lambda r: r[0])
        if ranked[0][0][0] <= bound:
            break
        parents = ranked[:POPULATION // 2]
        ranked = parents[:]
        while len(ranked) < POPULATION:
            (_, giver), (_, taker) = chance.sample(parents, 2)
            child = mutated(crossover(giver, taker, lengths, size, chance), lengths, size, chance)
            ranked.append((_cost(child, lengths), child))
    return min(ranked, key=lambda r: r[0])[1]


def _elite(shard: int, island: int, keys: list[int], lengths: list[int], packing: Packing, bound: int) -> pa.Table:
    sequence_of = [0] * len(keys)
    for s, sequence in enumerate(packing):
        for i in sequence:
            sequence_of[i] = s
    values = shard, island, keys, lengths, sequence_of, len(packing), bound
    return pa.table([pa.array([v], f.type) for v, f in zip(values, _ELITE_FIELDS)], _ELITE_FIELDS)


def _packing(sequence_of: list[int], n: int) -> Packing:
    packing: Packing = [[] for _ in range(n)]
    for i, s in enumerate(sequence_of):
        packing[s].append(i)
    return packing


def _best_packings(pieces: DataFrame, size: int) -> DataFrame:
    """One row of ``_ELITES`` for each ``shard`` of ``pieces`` (``shard``, ``key``, ``length``)."""
    def start(table: pa.Table) -> pa.Table:
        shard, keys, lengths = (column.to_pylist() for column in table.columns)
        return _elite(shard[0], 0, keys, lengths, best_fit_decreasing(lengths, size), lower_bound(lengths, size))

    def breed(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        first = rows[0]
        best = evolve([_packing(r["sequence_of"], r["n"]) for r in rows], first["lengths"], size, first["bound"],
                      first["shard"] * ISLANDS + first["island"])
        return _elite(first["shard"], first["island"], first["keys"], first["lengths"], best, first["bound"])

    elites = staged(pieces.select("shard", "key", "length").groupBy("shard").applyInArrow(start, _ELITES), "packing_elites")
    found = elites
    for epoch in range(EPOCHS):
        # Islands of a shard go on until one of them reaches the bound.
        unsolved = elites.groupBy("shard").agg(F.min(F.col("n") - F.col("bound")).alias("over")).filter("over > 0")
        going = elites.join(unsolved.select("shard"), "shard", "left_semi")
        if going.isEmpty():
            break
        if epoch == 0:
            islands = going.withColumn("island", F.explode(F.array([F.lit(i) for i in range(ISLANDS)])))
        else:
            islands = going.union(going.withColumn("island", (F.col("island") + 1) % ISLANDS))
        elites = staged(islands.select(_ELITES.names).groupBy("shard", "island").applyInArrow(breed, _ELITES), "packing_elites")
        found = found.union(elites)
    return found.groupBy("shard").agg(F.min_by(F.struct("keys", "lengths", "sequence_of"), F.struct("n", "island")).alias("best"))


def pack_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place there.

    ``pieces`` has ``length`` (1 to ``size``); all other columns are kept, and those
    called as the added ones are replaced. Every row is placed once, repeated rows too.
    An empty table gives no rows. Each shard of about 16,384 pieces may leave one sequence partly empty.
    """
    keyed = staged(pieces.drop("sequence_id", "offset").withColumn("_key", F.monotonically_increasing_id()), "pieces")
    short = keyed.filter(F.col("length") < size)
    shards = max(1, -(-short.count() // SHARD_PIECES))
    best = _best_packings(short.select(
        F.pmod(F.xxhash64("_key"), F.lit(shards)).alias("shard"), F.col("_key").alias("key"),
        F.col("length").cast("int").alias("length")), size)
    fields = StructType([StructField(n, LongType()) for n in ("_placed", "_sequence", "_offset")])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, best in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ends: dict[int, int] = {}
                offsets = []
                for s, length in zip(best["sequence_of"], best["lengths"]):
                    offsets.append(ends.get(s, 0))
                    ends[s] = offsets[-1] + length
                sequences = (np.array(best["sequence_of"], np.int64) + (shard << 32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(best["keys"], pa.int64()), pa.array(sequences), pa.array(offsets, pa.int64())], names=fields.names)

    placed = best.mapInArrow(places, fields)
    columns = [c for c in keyed.columns if c != "_key"]
    alone = keyed.filter(F.col("length") >= size).select(
        *columns, (-1 - F.col("_key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return short.join(placed, short["_key"] == placed["_placed"]).select(
        *columns, F.col("_sequence").alias("sequence_id"), F.col("_offset").alias("offset")).union(alone)


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 0,
                 spaces_in_tokens: bool = False) -> DataFrame:
    """Documents as ids, ``end_id`` after each, cut only if longer than ``size``.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. A null
    or empty text is its end id alone. ``ids`` has 4 bytes each, little-endian, and
    ``start`` counts the document's ids before the piece.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition.value, spaces_in_tokens)

        def rows(found: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=_PIECES.names)

        for batch in batches:
            found, held = [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    found.append((doc, piece, at // 4, len(part) // 4, part))
                held += len(ids)
                if held > 1 << 23:
                    yield rows(found)
                    found, held = [], 0
            if found:
                yield rows(found)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _PIECES)


def fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few sequences of 2,048 ids as possible, each piece with the CRC-32 of its ids."""
    pieces = token_pieces(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
