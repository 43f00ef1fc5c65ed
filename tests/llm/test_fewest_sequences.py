"""Packing into few sequences: nothing is lost, bounds hold, and breeding improves on best-fit decreasing."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docfacts.llm import fewest_sequences as packing
from docfacts.llm.common import tokenizer_file
from docfacts.llm.packing import best_fit_decreasing


def fewest(lengths: list[int], size: int) -> int:
    """The least number of sequences, by trying everything."""
    best = len(lengths)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= lengths[i]:
                left = rooms.copy()
                left[left.index(room)] -= lengths[i]
                place(i + 1, left)
        place(i + 1, [*rooms, size - lengths[i]])

    place(0, [])
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_no_packing_needs_less_than_the_bound(lengths):
    assert packing.lower_bound(lengths, 20) <= fewest(lengths, 20)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 63), min_size=2, max_size=60), st.integers(0, 99))
def test_children_hold_every_piece_once(lengths, seed):
    chance = random.Random(seed)
    parents = best_fit_decreasing(lengths, 64), [[i] for i in range(len(lengths))]
    for child in (packing.crossover(*parents, lengths, 64, chance), packing.mutated(parents[0], lengths, 64, chance)):
        assert sorted(i for s in child for i in s) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in s) <= 64 for s in child)


def test_breeding_saves_sequences():
    # Triples that fill a sequence exactly, which best-fit decreasing does not find.
    rng = np.random.default_rng(4)
    lengths = []
    for _ in range(40):
        a, b = rng.integers(260, 400, 2).tolist()
        lengths += [a, b, 1000 - a - b]
    start = best_fit_decreasing(lengths, 1000)
    bound = packing.lower_bound(lengths, 1000)
    best = packing.evolve([start], lengths, 1000, bound, 1)
    assert bound == 40 and len(best) < len(start)


def test_islands_place_every_piece(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 100)
    lengths = F.when(F.col("id") % 50 == 0, 1000).otherwise(260 + F.col("id") * 37 % 180)
    pieces = spark.range(400).select("id", lengths.alias("length"), F.lit("x").alias("offset"), F.lit(1).alias("key"))
    found = packing.pack_pieces(pieces, 1000).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(found["id"]) == list(range(400))
    before = found.groupby("sequence_id")["length"].cumsum() - found["length"]
    assert (before == found["offset"]).all() and found.groupby("sequence_id")["length"].sum().max() <= 1000
    assert packing.pack_pieces(pieces.limit(0), 1000).count() == 0


def test_documents_are_cut_only_if_too_long(spark):
    schema = "doc_id long, text string, length string"
    docs = spark.createDataFrame([(1, "a b c d e", ""), (2, None, ""), (3, "", ""), (4, "a b", ""), (4, "a b", "")], schema)
    path = tokenizer_file("word_bpe_49k.json")
    found = packing.pack_pieces(packing.token_pieces(docs, path, size=4), 4).orderBy("doc_id", "piece").collect()
    assert [(r.doc_id, r.piece, r.start, r.length) for r in found] == [
        (1, 0, 0, 4), (1, 1, 4, 2), (2, 0, 0, 1), (3, 0, 0, 1), (4, 0, 0, 3), (4, 0, 0, 3)]
    assert all(len(r.ids) == 4 * r.length for r in found) and bytes(found[1].ids[-4:]) == bytes(4)
