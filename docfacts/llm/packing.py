"""Packing documents into training sequences of a fixed length: best-fit decreasing.

A document longer than a sequence is first cut into full ones. The rest goes,
longest first, into the open sequence with the least room that still holds it,
found by a segment tree over the room left. Sequences that stay short of full
by more than a few ids are opened again and filled by cutting pieces, and what
a task has left at its end makes sequences whose lengths are powers of two,
which need no padding. Each task packs its own part of the documents and nothing
is shuffled; where the order of the input matters, as in a mixture of sources, only
documents near each other are packed together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from docfacts.llm.common import table, tokenizer_file
from docfacts.llm.tokens import worker_encoder

Piece = tuple[int, int, int, bytes]  # document, start, ids of the document, ids as 4 bytes each

PIECES = StructType([
    StructField("doc_id", LongType()), StructField("start", LongType()), StructField("length", LongType()),
    StructField("doc_tokens", LongType()), StructField("sequence_id", LongType()), StructField("offset", LongType()),
    StructField("ids", BinaryType())])


class RoomTree:
    """Open sequences by the room they have left; finds the least room of at least a given size."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, room: int, sequence: int) -> None:
        self._open[room].append(sequence)
        node = room + self._leaves
        while node:
            self._count[node] += 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns (room, sequence) of the tightest open sequence, or None."""
        node = need + self._leaves
        while not self._count[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        while node:
            self._count[node] -= 1
            node >>= 1
        return room, self._open[room].pop()


def best_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """Indexes of ``lengths`` (each 1 to ``size``) grouped so that no group's sum exceeds ``size``."""
    tree, groups = RoomTree(size), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found = size, len(groups)
            groups.append([])
        room, group = found
        groups[group].append(i)
        if room > lengths[i]:
            tree.add(room - lengths[i], group)
    return groups


def _cut(piece: Piece, n: int) -> tuple[Piece, Piece]:
    doc, start, total, ids = piece
    return (doc, start, total, ids[:4 * n]), (doc, start + n, total, ids[4 * n:])


def _fill(pieces: list[Piece], sizes: Iterator[int]) -> Iterator[list[Piece]]:
    """Sequences of exactly the given sizes, cutting pieces where one ends; an unfinished one comes last."""
    current, room = [], next(sizes, 0)
    for piece in pieces:
        while len(piece[3]) // 4 > room:
            head, piece = _cut(piece, room)
            yield [*current, head]
            current, room = [], next(sizes)
        current.append(piece)
        room -= len(piece[3]) // 4
        if not room:
            yield current
            current, room = [], next(sizes, 0)
    if current:
        yield current


def pack(pieces: list[Piece], size: int, slack: int, in_order: bool = False) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences that lack at most ``slack`` ids, and the pieces of one that is not full yet.

    With ``in_order`` the first pieces are not among those left, so that none waits again and again.
    """
    full, short = [], []
    groups = best_fit_decreasing([len(p[3]) // 4 for p in pieces], size)
    for group in sorted(groups, key=min) if in_order else groups:
        held = [pieces[i] for i in group]
        (full if sum(len(p[3]) for p in held) // 4 >= size - slack else short).append(held)
    filled = list(_fill([p for held in short for p in held], iter(lambda: size, None)))
    rest = filled.pop() if filled and sum(len(p[3]) for p in filled[-1]) // 4 < size else []
    return full + filled, rest


def powers_of_two(n: int) -> list[int]:
    """Distinct powers of two with the sum ``n``, largest first."""
    return [1 << i for i in range(n.bit_length() - 1, -1, -1) if n >> i & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1, slack: int = 8,
                   spaces_in_tokens: bool = False, ids_at_once: int = 4_000_000,
                   ids_in_order: int | None = None, max_parts: int = 500_000) -> DataFrame:
    """Pieces of documents with the sequence and offset where each belongs, and their ids.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Every
    id of every document, ``end_id`` after each, lies in exactly one piece. A null
    or empty text is its end id alone; rows that repeat a ``doc_id`` are documents
    of their own; an empty table gives no rows. At most ``ids_at_once`` ids wait in
    a task before they are packed, besides those of one document. With
    ``ids_in_order`` documents are packed whenever the task has read that many ids,
    so that sequences follow the order of ``docs`` to within about as many. Python workers
    remember the ids of up to twice ``max_parts`` words, also while they run other jobs.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition.value, spaces_in_tokens, max_parts)
        next_id = TaskContext.get().partitionId() << 40

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal next_id
            out: list[list] = [[] for _ in PIECES]
            for sequence in sequences:
                offset = 0
                for doc, start, total, ids in sequence:
                    for column, value in zip(out, (doc, start, len(ids) // 4, total, next_id, offset, ids)):
                        column.append(value)
                    offset += len(ids) // 4
                next_id += 1
            types = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names=PIECES.names)

        waiting: list[Piece] = []
        held = passed = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                total = len(ids) // 4
                whole = total // size * size
                if whole:
                    yield rows([[(doc, i, total, ids[4 * i:4 * (i + size)])] for i in range(0, whole, size)])
                if total > whole:
                    waiting.append((doc, whole, total, ids[4 * whole:]))
                    held += total - whole
                passed += total
                if held >= ids_at_once or ids_in_order and passed >= ids_in_order:
                    passed = 0
                    sequences, waiting = pack(waiting, size, slack, ids_in_order is not None)
                    held = sum(len(p[3]) for p in waiting) // 4
                    yield rows(sequences)
        sequences, rest = pack(waiting, size, slack)
        left = sum(len(p[3]) for p in rest) // 4
        yield rows(sequences + list(_fill(rest, iter(powers_of_two(left)))))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2,048 ids, each piece with the CRC-32 of its ids."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
