"""Ids from remembered parts equal the tokenizer's ids of the whole text."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docfacts.llm.common import tokenizer_file
from docfacts.llm.packing import best_fit_decreasing, pack, powers_of_two
from docfacts.llm.token_files import decode_ids, encode_ids
from docfacts.llm.tokens import TextEncoder

FILES = [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
PIECES = st.sampled_from([" ", "  ", "\n", "\t", "\x1c", " ", " ", "a", "Hello", "word.", "end.,", ".", "It's", "ño", "é", "12", "!?", "漢字", "<|x|>", "<|endoftext|>"])


@pytest.mark.parametrize("name,spaces_in_tokens", FILES)
def test_ids_equal_those_of_the_whole_text(name, spaces_in_tokens):
    path = tokenizer_file(name)
    assert os.path.exists(path)
    whole = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = TextEncoder(file.read(), spaces_in_tokens, max_parts=5)

    @settings(max_examples=300, deadline=None)
    @given(st.one_of(st.lists(PIECES, max_size=12).map("".join), st.text(max_size=30)))
    def check(text):
        expected = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected

    check()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**32 - 1)), max_size=400))
def test_word_aligned_coding_round_trip(ids):
    words, escapes = encode_ids(np.array(ids, np.uint32))
    assert decode_ids(words, escapes, len(ids)).tolist() == ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=80))
def test_best_fit_takes_the_tightest_open_sequence(lengths):
    rooms, expected = [], []  # a plain search over all open sequences
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        open_rooms = [r for r in rooms if r >= lengths[i]]
        if open_rooms:
            rooms[rooms.index(min(open_rooms))] -= lengths[i]
        else:
            rooms.append(64 - lengths[i])
        expected = sorted(rooms)
    groups = best_fit_decreasing(lengths, 64)
    assert sorted(i for g in groups for i in g) == list(range(len(lengths)))
    assert sorted(64 - sum(lengths[i] for i in g) for g in groups) == expected


@given(st.lists(st.integers(1, 64), max_size=60))
def test_packing_loses_nothing_and_leaves_little_room(lengths):
    pieces = [(i, 0, n, bytes(4 * n)) for i, n in enumerate(lengths)]
    full, rest = pack(pieces, 64, slack=3)
    sizes = [sum(len(p[3]) for p in s) // 4 for s in full]
    assert all(61 <= n <= 64 for n in sizes)
    left = sum(len(p[3]) for p in rest) // 4
    assert left < 64 and sum(sizes) + left == sum(lengths) and sum(powers_of_two(left)) == left
