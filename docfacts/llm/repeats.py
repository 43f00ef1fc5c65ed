"""Removing long strings that occur more than once in a corpus, by prefix-free parsing.

Wanted is every byte that lies in a string of ``length`` bytes (200) which also
starts anywhere else. Rolling hashes cut the documents into phrases: among the
96-byte strings inside each 200-byte string the one with the least hash is its
trigger, and neighbouring 200-byte strings with one trigger form a phrase. Equal
strings have equal triggers, whatever surrounds them, so each string of the corpus
needs comparing only with those of phrases that have the same trigger.

1. Triggers that occur once end the search for their phrase; most text ends here.
2. A phrase of the parse that occurs twice is repeated as a whole.
3. The rest is the dictionary: phrases that occur once but share their trigger, as
   where a copied passage begins or ends. Each is kept once, and the suffixes of
   dictionary phrases with one trigger are put in order of their first 200 bytes,
   where equal ones become neighbours.

Nothing depends on how often a passage occurs: repeated phrases are counted, not
gathered, and the dictionary of a very common trigger is compared through an
aggregation of suffixes. Counts are stored before they are joined, so that Spark
can split the partition of a common trigger. Strings are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from docfacts.llm.common import raw_texts, table, with_batch_columns
from docfacts.session import staged

LENGTH = 200
_TRIGGER = 96
_BYTES_AT_ONCE = 1 << 19
_COMMON = 20_000  # phrases with one trigger that one task compares; more are compared by an aggregation
_PHRASE, _ONCE, _STRINGS = 0, 1, 2
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)

_PHRASES = StructType([StructField("key", LongType()), StructField("trigger", LongType()),
                       StructField("variant", LongType()), StructField("start", IntegerType()),
                       StructField("n", IntegerType())])
_RUNS = StructType([StructField("key", LongType()), StructField("start", IntegerType()), StructField("n", IntegerType())])


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def _rolling(data: np.ndarray, longest: int) -> dict[int, np.ndarray]:
    """Hashes of the strings of 1, 2, 4 ... ``longest`` bytes that start at each place."""
    size, hashes = 1, {1: _BYTE_CODES[data]}
    while size < longest:
        last = hashes[size]
        hashes[2 * size] = last[:-size] * _power(size) + last[size:]
        size *= 2
    return hashes


def _joined(hashes: dict[int, np.ndarray], sizes: tuple[int, ...], n: int) -> np.ndarray:
    """Hashes of the strings whose length is the sum of ``sizes``, at the first ``n`` places."""
    total, at = np.zeros(n, np.uint64), 0
    for size in sizes:
        total = total * _power(size) + hashes[size][at:at + n]
        at += size
    return total


def find_phrases(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, trigger hash, variant (hash of the phrase), first string and number of strings of each phrase."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    data = np.frombuffer(b"".join(texts) + bytes(2 * LENGTH), np.uint8)
    hashes = _rolling(data, 128)
    triggers = _joined(hashes, (64, 32), total + LENGTH)
    # Least hash first, then the leftmost place: the low bits hold the place.
    bits = np.uint64(int(len(data)).bit_length())
    least = (triggers >> bits << bits) | np.arange(len(triggers), dtype=np.uint64)
    places, size = LENGTH - _TRIGGER + 1, 1
    while 2 * size <= places:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:total], least[places - size:places - size + total])
    owner = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    for end, length in zip(ends.tolist(), sizes.tolist()):
        owner[max(end - length, end - LENGTH + 1):end] = -1
    start = np.flatnonzero(np.diff(owner, prepend=-2))
    n = np.diff(start, append=total)
    kept = owner[start] >= 0
    start, n = start[kept], n[kept]
    last = start + n + LENGTH - 1 - 128
    whole = hashes[128]
    variant = n.astype(np.uint64)
    for part in (start, (start + last) // 2, last):
        # Shifted bits keep the sum from being linear, or bytes that change places could leave it as it was.
        variant = (variant ^ variant >> np.uint64(32)) * _power(3) + whole[part]
    text = np.searchsorted(ends, start, side="right")
    return text, triggers[owner[start]].view(np.int64), variant.view(np.int64), start - (ends - sizes)[text], n


def _phrases(docs: DataFrame) -> DataFrame:
    """The parse of every document: phrases with the place of their first string."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, keys, shifts, waiting = [], [], [], 0
            pieces = ((key, text[at:at + _BYTES_AT_ONCE + LENGTH - 1], at)
                      for key, text in zip(batch.column(0).to_pylist(), raw_texts(batch))
                      for at in range(0, max(1, len(text) - LENGTH + 1), _BYTES_AT_ONCE))
            for key, part, at in (*pieces, (None, b"", 0)):
                if key is None or waiting + len(part) > _BYTES_AT_ONCE:
                    text, trigger, variant, start, n = find_phrases(parts)
                    own = np.array(keys, np.int64)[text] if parts else text
                    shift = np.array(shifts, np.int64)[text] if parts else text
                    yield pa.RecordBatch.from_arrays([
                        pa.array(own), pa.array(trigger), pa.array(variant), pa.array((start + shift).astype(np.int32)),
                        pa.array(n.astype(np.int32))], names=_PHRASES.names)
                    parts, keys, shifts, waiting = [], [], [], 0
                parts.append(part)
                keys.append(key)
                shifts.append(at)
                waiting += len(part)

    return docs.select("key", "text").mapInArrow(run, _PHRASES)


def _suffixes(phrases: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase number, place and hash of every 200-byte string in the phrases' ``bytes``."""
    n = phrases["n"].to_numpy()
    data = b"".join(phrases["bytes"].to_pylist())
    phrase = np.repeat(np.arange(len(n)), n)
    offset = np.arange(len(phrase)) - np.repeat(np.cumsum(n) - n, n)
    hashes = _joined(_rolling(np.frombuffer(data + bytes(LENGTH), np.uint8), 128), (128, 64, 8), len(data))
    first = np.cumsum(n + LENGTH - 1) - (n + LENGTH - 1)
    return phrase, offset, hashes[first[phrase] + offset]


_DICTIONARY = StructType([StructField("trigger", LongType()), StructField("common", IntegerType()),
                          StructField("key", LongType()), StructField("start", IntegerType()),
                          StructField("n", IntegerType()), StructField("single", IntegerType()),
                          StructField("bytes", BinaryType())])


def _with_bytes(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """The dictionary's phrases with their bytes, from the document where each was found."""
    found = phrases.groupBy("key").agg(F.collect_list(F.struct("trigger", "common", "start", "n", "single")).alias("all"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, phrases in zip(batch.column(0).to_pylist(), raw_texts(batch), batch.column(3).to_pylist()):
                rows = [{**p, "key": key, "bytes": text[p["start"]:p["start"] + p["n"] + LENGTH - 1]} for p in phrases]
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("trigger", pa.int64()), ("common", pa.int32()), ("key", pa.int64()), ("start", pa.int32()),
                    ("n", pa.int32()), ("single", pa.int32()), ("bytes", pa.binary())]))

    return docs.join(found, "key").select("key", "text", "doc_id", "all").mapInArrow(run, _DICTIONARY)


def _repeated_suffixes(dictionary: DataFrame) -> DataFrame:
    """Runs of strings in phrases that occur once, each string being found in another phrase too."""
    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of trigger; a trigger's phrases are compared together."""
        waiting: list[pa.RecordBatch] = []
        rows = 0

        def compared(phrases: pa.Table) -> pa.RecordBatch:
            phrase, offset, suffix = _suffixes(phrases)
            order = np.argsort(suffix, kind="stable")
            same = suffix[order][1:] == suffix[order][:-1]
            repeated = np.zeros(len(suffix), bool)
            repeated[order[1:][same]] = True
            repeated[order[:-1][same]] = True
            repeated &= phrases["single"].to_numpy()[phrase] == 1
            at = np.flatnonzero(repeated)
            first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(phrase[at], prepend=-1) != 0))
            own = phrase[at[first]]
            return pa.RecordBatch.from_arrays([
                pa.array(phrases["key"].to_numpy()[own]),
                pa.array((phrases["start"].to_numpy()[own] + offset[at[first]]).astype(np.int32)),
                pa.array(np.diff(first, append=len(at)).astype(np.int32))], names=_RUNS.names)

        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            trigger = batch.column(0).to_numpy()
            if rows >= _COMMON and (trigger[0] != trigger[-1]):
                cut = int(np.flatnonzero(trigger != trigger[-1])[-1]) + 1
                waiting[-1] = batch.slice(0, cut)
                yield compared(pa.Table.from_batches(waiting))
                waiting = [batch.slice(cut)]
                rows = batch.num_rows - cut
        if waiting:
            yield compared(pa.Table.from_batches(waiting))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = pa.Table.from_batches([batch])
            phrase, offset, suffix = _suffixes(phrases)
            yield pa.RecordBatch.from_arrays([
                pa.array(phrases["key"].to_numpy()[phrase]),
                pa.array((phrases["start"].to_numpy()[phrase] + offset).astype(np.int32)),
                pa.array(np.ones(len(phrase), np.int32)), pa.array(phrases["single"].to_numpy()[phrase]),
                pa.array(suffix.view(np.int64))], names=[*_RUNS.names, "single", "suffix"])

    near = dictionary.filter("common = 0").repartition("trigger").sortWithinPartitions("trigger").mapInArrow(ordered, _RUNS)
    strings = dictionary.filter("common = 1").mapInArrow(spread, StructType(
        _RUNS.fields + [StructField("single", IntegerType()), StructField("suffix", LongType())]))
    twice = strings.groupBy("suffix").agg(F.count("*").alias("_times")).filter("_times > 1")
    return near.union(strings.filter("single = 1").join(twice, "suffix").select(*_RUNS.names))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (the bytes of ``text`` that stay) and ``removed`` (start and end of each removed run).

    Each byte in a 200-byte string that starts at two or more places of the corpus
    goes, at all of these places; overlaps count, and strings are judged on the
    input. Strings never run from one document into the next. A null text has no
    bytes. Rows that repeat a document are documents of their own, so they lose
    all they share. Input columns named like the added ones are replaced.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text", "doc_id")
    phrases = _phrases(keyed)
    triggers = staged(phrases.groupBy("trigger").agg(
        F.count("*").alias("_times"), F.min("variant").alias("_low"), F.max("variant").alias("_high")).filter(
        "_times > 1").select("trigger", (F.col("_low") == F.col("_high")).alias("whole"),
                             (F.col("_times") > _COMMON).cast("int").alias("common")), "repeated_triggers")
    found = staged(phrases.join(triggers, "trigger"), "repeated_phrases")
    open_phrases = found.filter("not whole")
    kinds = staged(open_phrases.groupBy("trigger", "variant").agg(
        F.count("*").alias("_times"), F.min(F.struct("key", "start", "n", "common")).alias("first")), "dictionary")
    dictionary = kinds.select("trigger", "first.*", (F.col("_times") == 1).cast("int").alias("single"))
    # Every phrase found counts as repeated unless its document also lists it as occurring once.
    runs = found.select(*_RUNS.names, F.lit(_PHRASE).alias("kind")).union(
        dictionary.filter("single = 1").select(*_RUNS.names, F.lit(_ONCE))).union(
        _repeated_suffixes(_with_bytes(keyed, dictionary)).select(*_RUNS.names, F.lit(_STRINGS)))
    # A set: rows that repeat a document have the same runs, which count once however many there are.
    ranges = runs.groupBy("key").agg(F.collect_set(F.struct("start", "n", "kind")).alias("ranges"))
    return _cut_out(docs, keyed, ranges)


def _cut_out(docs: DataFrame, keyed: DataFrame, ranges: DataFrame) -> DataFrame:
    added = StructType([StructField("kept", BinaryType()), StructField("removed", ArrayType(StructType([
        StructField("start", IntegerType()), StructField("end", IntegerType())])))])
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        kept, removed = [], []
        for text, runs in zip(raw_texts(batch), batch.column(batch.schema.get_field_index("_ranges")).to_pylist()):
            once = {r["start"] for r in runs or [] if r["kind"] == _ONCE}
            own = merged_runs([(r["start"], r["start"] + r["n"] + LENGTH - 1) for r in runs or []
                               if r["kind"] == _STRINGS or r["kind"] == _PHRASE and r["start"] not in once])
            edges = [0, *[edge for run in own for edge in run], len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in own])
        return [pa.array(kept, pa.binary()), pa.array(removed, spans)]

    if set(docs.columns) - {"doc_id", "text"}:
        keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    else:
        keyed = keyed.withColumnRenamed("key", "_key")
    joined = keyed.join(ranges.select(F.col("key").alias("_found"), F.col("ranges").alias("_ranges")),
                        F.col("_key") == F.col("_found"), "left").drop("_key", "_found")
    return with_batch_columns(joined, added, cut).drop("_ranges")


def merged_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open runs as maximal runs in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut from ``text`` and, if there is such a column, ``n_chars`` counted anew.

    A character that loses a part of its bytes goes as a whole. A null text stays null.
    """
    text = with_batch_columns(without_repeats(docs).drop("removed"), StructType([StructField("_text", StringType())]),
                              lambda batch: [pa.array([t.decode("utf-8", "ignore") for t in raw_texts(batch, "kept")],
                                                      pa.string())])
    columns = {"text": F.when(F.col("text").isNotNull(), F.col("_text"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length(columns["text"]).cast(docs.schema["n_chars"].dataType)
    return text.withColumns(columns).select(docs.columns)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to strings of 200 bytes that occur elsewhere too, and the SHA-256 of what stays."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
