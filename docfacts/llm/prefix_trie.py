"""The trie of shared conversation prefixes, from adaptive radix trees over turn ids.

A turn's id is 128 bits of its role and text, and a conversation's key is its turn
ids in a row. Keys are range-partitioned in order and cut into blocks, so a prefix
that a third of all conversations share spreads over many tasks. Each block builds an
adaptive radix tree and reads the trie's nodes off it: only depths where a turn
ends are nodes. A node whose members all lie in one block is complete. The few on
the borders between blocks carry counts that add up, and are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from docfacts.session import staged

ID_BYTES = 16
_BLOCK_BITS = 13  # 8,192 conversations in a block

NODES = StructType([StructField(n, LongType()) for n in (
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [StructField("ends_sha256", StringType())])
_PARTS = StructType(NODES.fields + [
    StructField("path", BinaryType()), StructField("parent_path", BinaryType()), StructField("block", LongType()),
    StructField("ends", StringType())])


class RadixNode:
    """A node of an adaptive radix tree: ``prefix`` leads to it, ``ends`` lists the keys that stop there.

    Up to 4, then 16 children are found by searching their first bytes, up to 48
    through an index of all bytes, and more by place.
    """

    __slots__ = ("prefix", "ends", "_bytes", "_index", "_children", "_room")

    def __init__(self, prefix: bytes):
        self.prefix, self.ends = prefix, []
        self._bytes, self._index, self._children, self._room = bytearray(), None, [], 4

    def child(self, byte: int) -> RadixNode | None:
        if self._room == 256:
            return self._children[byte]
        place = self._bytes.find(byte) if self._index is None else self._index[byte] - 1
        return self._children[place] if place >= 0 else None

    def put(self, node: RadixNode) -> None:
        """Adds a child, or replaces the one that starts with the same byte."""
        byte = node.prefix[0]
        if self._room < 256 and self.child(byte) is None and len(self._children) == self._room:
            self._grow()
        if self._room == 256:
            self._children[byte] = node
            return
        place = self._bytes.find(byte) if self._index is None else self._index[byte] - 1
        if place >= 0:
            self._children[place] = node
            return
        self._bytes.append(byte)
        self._children.append(node)
        if self._index is not None:
            self._index[byte] = len(self._children)

    def _grow(self) -> None:
        self._room = {4: 16, 16: 48, 48: 256}[self._room]
        if self._room == 48:
            self._index = bytearray(256)
            for place, byte in enumerate(self._bytes, 1):
                self._index[byte] = place
        elif self._room == 256:
            by_byte: list[RadixNode | None] = [None] * 256
            for node in self._children:
                by_byte[node.prefix[0]] = node
            self._children = by_byte

    def children(self) -> list[RadixNode]:
        return [node for node in self._children if node is not None]

    def insert(self, key: bytes, value: int) -> None:
        """Adds ``value`` at ``key``, both counted from this node."""
        node, at = self, 0
        while at < len(key):
            below = node.child(key[at])
            if below is None:
                below = RadixNode(key[at:])
                node.put(below)
            prefix = below.prefix
            if not key.startswith(prefix, at):
                same = next(i for i, byte in enumerate(prefix) if at + i == len(key) or key[at + i] != byte)
                split = RadixNode(prefix[:same])
                below.prefix = prefix[same:]
                split.put(below)
                node.put(split)
                below = split
            node, at = below, at + len(below.prefix)
        node.ends.append(value)


def _common_turns(a: bytes | None, b: bytes) -> int:
    """Turns that two keys share from the start; -1 if there is no key ``a``."""
    if a is None:
        return -1
    most = min(len(a), len(b)) // ID_BYTES
    return next((i for i in range(most) if a[i * ID_BYTES:(i + 1) * ID_BYTES] != b[i * ID_BYTES:(i + 1) * ID_BYTES]), most)


def _path_ids(key: bytes, turns: int) -> list[bytes]:
    """A digest of each prefix of 0 to ``turns`` turns."""
    state, ids = md5(), []
    for i in range(turns + 1):
        ids.append(state.copy().digest())
        state.update(key[i * ID_BYTES:(i + 1) * ID_BYTES])
    return ids


class _Members:
    """What is known of the keys below a place of the tree: counts, and the rows that still lack a parent."""

    __slots__ = ("first", "last", "n", "conv_id", "below", "leaves", "saved")

    def __init__(self, parts: list[_Members], ends: list[int], conv_ids: list[int]):
        self.first = min([p.first for p in parts] + ends[:1])
        self.last = max([p.last for p in parts] + ends[-1:])
        self.n = sum(p.n for p in parts) + len(ends)
        self.conv_id = min([p.conv_id for p in parts] + [conv_ids[i] for i in ends])
        self.below = [row for p in parts for row in p.below]
        self.leaves = sum(p.leaves for p in parts)
        self.saved = sum(p.saved for p in parts)


def block_nodes(keys: list[bytes], conv_ids: list[int], chars: list[list[int]], before: bytes | None,
                after: bytes | None, block: int) -> list[list]:
    """Rows of ``_PARTS`` for one block of keys, in order; ``before`` and ``after`` are the neighbouring keys."""
    root = RadixNode(b"")
    for i, key in enumerate(keys):
        root.insert(key, i)
    shared_before, shared_after = _common_turns(before, keys[0]), _common_turns(after, keys[-1])
    paths_before, paths_after = _path_ids(keys[0], shared_before), _path_ids(keys[-1], shared_after)
    rows = []

    def emit(members: _Members, depth: int, ends: list[int]) -> None:
        """Adds the node of ``depth`` turns above ``members``."""
        earlier = members.first == 0 and depth <= shared_before
        later = members.last == len(keys) - 1 and depth <= shared_after
        length = chars[members.first][depth - 1] if depth else 0
        # Each block counts its own members; the first one takes off the copy that is kept, the last one knows
        # whether anything follows.
        members.saved += length * (members.n - (not earlier))
        if not members.below:
            members.leaves = int(not later)
        path = paths_before[depth] if earlier else paths_after[depth] if later else None
        for row, _ in members.below:
            if path is None:
                row[2] = members.conv_id
            else:
                row[9] = path
        joined = ",".join(str(conv_ids[i]) for i in ends)
        row = [members.conv_id, depth, None, members.n, sum(new for _, new in members.below), members.leaves,
               members.saved, sha256(joined.encode()).hexdigest() if path is None else None, path, None, block,
               None if path is None else joined]
        rows.append(row)
        members.below = [(row, not earlier)]

    found: dict[int, _Members] = {}
    todo = [(root, 0, False)]
    while todo:
        node, start, ready = todo.pop()
        if not ready:
            todo.append((node, start, True))
            todo.extend((child, start + len(node.prefix), False) for child in node.children())
            continue
        members = _Members([found.pop(id(child)) for child in node.children()], node.ends, conv_ids)
        end = start + len(node.prefix)
        for depth in range(end // ID_BYTES, start // ID_BYTES if node is not root else -1, -1):
            emit(members, depth, node.ends if depth * ID_BYTES == end else [])
        found[id(node)] = members
    return rows


def _hashed_ends(shared: DataFrame) -> DataFrame:
    """``path`` and the SHA-256 of its blocks' lists of ids, read one after the other and never gathered."""
    schema = StructType([StructField("path", BinaryType()), StructField("ends_sha256", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, state, empty = None, sha256(), True
        for batch in batches:
            done = []
            for next_path, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if next_path != path:
                    if path is not None:
                        done.append((path, state.hexdigest()))
                    path, state, empty = next_path, sha256(), True
                if ends:
                    state.update((ends if empty else "," + ends).encode())
                    empty = False
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], names=schema.names)
        if path is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([path], pa.binary()), pa.array([state.hexdigest()], pa.string())], names=schema.names)

    return shared.select("path", "block", "ends").repartition("path").sortWithinPartitions("path", "block").select(
        "path", "ends").mapInArrow(run, schema)


def messages(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with its ``messages`` (``role``, ``text``) by ``turn``, null first.

    Nulls become empty. Rows of one turn are ordered by role, then text.
    """
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("_turns")).select(
        "conv_id", F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("messages"))


def _turn_id(message: Column) -> Column:
    role = F.coalesce(message["role"], F.lit(""))
    return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role,
                          F.coalesce(message["text"], F.lit(""))).cast("binary"))


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """The trie's nodes: each distinct sequence of first turns, and the root that all conversations share.

    ``conversations`` has one row for each ``conv_id`` (long, distinct) with its ``messages``
    (``role``, ``text``); other columns are ignored, and so are rows without an id.
    A null list is empty, and nulls in a message are empty texts. A node is named by its smallest
    ``conv_id`` and its ``depth``. ``n_leaves`` and ``saved_tokens`` cover its subtree: the nodes without children,
    and the characters that storing each turn once saves. ``ends_sha256`` digests the ids of the
    conversations that end there. An empty table gives no rows. One conversation must fit into a row.
    """
    messages = F.coalesce("messages", F.array().cast(conversations.schema["messages"].dataType))
    keyed = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", F.unhex(F.array_join(F.transform(messages, _turn_id), "")).alias("key"),
        F.transform(messages, lambda m: F.coalesce(F.char_length(m["text"]), F.lit(0))).alias("chars"))
    ordered = staged(keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").withColumn(
        "block", F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS)), "conversation_keys")
    # Each block also gets the last key before it and the first one after it. This orders blocks, not conversations.
    blocks = ordered.groupBy("block").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    order = Window.orderBy("block")
    edges = blocks.select("block", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after")).select(
        "block", F.inline(F.array(F.struct(F.lit(-1).alias("side"), F.col("before").alias("key")),
                                  F.struct(F.lit(1).alias("side"), F.col("after").alias("key"))))).select(
        "block", "side", F.lit(None).cast("long").alias("conv_id"), "key", F.lit(None).cast("array<int>").alias("chars"))
    rows = ordered.select("block", F.lit(0).alias("side"), "conv_id", "key", "chars").union(edges)

    def run(table: pa.Table) -> pa.Table:
        block, side, conv_id, key, chars = (column.to_pylist() for column in table.columns)
        before, after = (next(k for s, k in zip(side, key) if s == edge) for edge in (-1, 1))
        own = sorted((i for i, s in enumerate(side) if s == 0), key=lambda i: (key[i], conv_id[i]))
        found = block_nodes([key[i] for i in own], [conv_id[i] for i in own], [chars[i] for i in own],
                            before, after, block[0])
        return pa.table([pa.array(column, field.type) for column, field in zip(zip(*found), out)], out)

    out = pa.schema([pa.field(f.name, {LongType: pa.int64(), StringType: pa.string(), BinaryType: pa.binary()}[type(f.dataType)])
                     for f in _PARTS])
    parts = staged(rows.groupBy("block").applyInArrow(run, _PARTS), "trie_parts")
    shared = parts.filter(F.col("path").isNotNull())
    sums = [F.sum(n).alias(n) for n in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = staged(shared.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *sums,
        F.min("parent_path").alias("parent_path")).join(_hashed_ends(shared), "path"), "trie_borders")
    parents = whole.select(F.col("path").alias("_path"), F.col("conv_id").alias("_parent"))
    columns = [c for c in NODES.names if c != "parent_conv_id"] + ["parent_path"]
    nodes = parts.filter(F.col("path").isNull()).select("parent_conv_id", *columns).union(
        whole.select(F.lit(None).cast("long"), *columns))
    return nodes.join(parents, nodes["parent_path"] == parents["_path"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_parent")).select(NODES.names)
