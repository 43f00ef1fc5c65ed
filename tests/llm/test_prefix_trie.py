"""The trie of conversation prefixes against a plain one built in memory."""

from hashlib import sha256

import numpy as np
import pytest

from docfacts.llm import prefix_trie
from docfacts.llm.prefix_trie import RadixNode, messages, prefix_nodes

SCHEMA = "conv_id long, messages array<struct<role:string,text:string>>, depth string"


def expected(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members, found = {}, {}
    for conv, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv, len(turns)))
    for path in sorted(members, key=len, reverse=True):
        children = [p for p in members if len(p) == len(path) + 1 and p[:-1] == path]
        ends = ",".join(str(c) for c, n in sorted(members[path]) if n == len(path))
        saved = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        found[path] = (
            min(members[path])[0], len(path), min(members[path[:-1]])[0] if path else None, len(members[path]),
            len(children), sum(found[c][5] for c in children) or 1, saved + sum(found[c][6] for c in children),
            sha256(ends.encode()).hexdigest())
    return set(found.values())


@pytest.mark.parametrize("block_bits", [0, 2, 13])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, block_bits):
    monkeypatch.setattr(prefix_trie, "_BLOCK_BITS", block_bits)
    rng = np.random.default_rng(1)
    # Short turns made up for the test; a third of the conversations are copies of one.
    texts = [("user", "hi"), ("user", "hé"), ("assistant", "hi"), (None, None), ("", "ok")]
    made = {int(i): [texts[t] for t in rng.integers(0, 5, rng.integers(0, 5))] for i in rng.permutation(90)}
    made |= {i: [texts[0]] * 3 for i in range(90, 130)} | {200: [texts[1]] * 60, 201: [texts[1]] * 55, 7: None}
    conversations = spark.createDataFrame([(i, m, "x") for i, m in made.items()] + [(None, [texts[0]], "x")], SCHEMA)
    rows = [tuple(r) for r in prefix_nodes(conversations).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(made)


def test_no_and_empty_conversations(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
    only = prefix_nodes(spark.createDataFrame([(5, [], "x")], SCHEMA)).collect()
    assert [tuple(r) for r in only] == [(5, 0, None, 1, 0, 1, 0, sha256(b"5").hexdigest())]


def test_turns_in_order(spark):
    rows = [(1, 1, "user", "b"), (1, None, None, "a"), (1, 1, "user", "a"), (2, 0, "user", None)]
    found = messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: [tuple(m) for m in r.messages] for r in found} == {
        1: [("", "a"), ("user", "a"), ("user", "b")], 2: [("user", "")]}


def test_radix_tree_holds_all_keys_in_every_layout():
    rng = np.random.default_rng(2)
    keys = [bytes(rng.integers(0, limit, rng.integers(0, 6)).astype(np.uint8)) for limit in (3, 14, 40, 256) for _ in range(900)]
    root = RadixNode(b"")
    for i, key in enumerate(keys):
        root.insert(key, i)
    todo, found = [(root, b"")], {}
    while todo:
        node, at = todo.pop()
        found |= {i: at + node.prefix for i in node.ends}
        todo += [(child, at + node.prefix) for child in node.children()]
    assert [found[i] for i in range(len(keys))] == keys
