"""Every operator on small made-up tables: odd rows, empty tables and comparison with plain versions."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from docfacts.llm import (exact_search, fingerprints, language, mixing, packing, quality_classifier, quality_rules,
                          repeats, token_files, toxicity)
from docfacts.llm.common import tokenizer_file
from docfacts.session import scratch_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, `key` string"
# Made-up texts; the last columns clash with names that operators use.
PROSE = " ".join(f"w{i % 91} of the river{i % 37}" for i in range(120))
ROWS = [
    (1, PROSE, "en", "a", 1, 0.5, "x"), (2, PROSE, "en", "a", 1, 0.5, "x"), (2, PROSE, "en", "a", 1, 0.5, "x"),
    (3, None, None, None, None, None, None), (4, "", "en", "b", 0, 0.1, "y"), (5, " \n\t ", "de", "b", 3, 0.1, "y"),
    (6, "ñandú 漢字 " * 30, "es", None, 1, None, None), (None, "no id here", "en", "a", 1, 1.0, "z"),
    (7, "x" * 300_000, "de", "c", 1, 1.0, "z"), (8, "stupid weather " * 40, "en", "c", 1, 1.0, "z")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, 1, 0), (8, 0, 1), (5, None, None), (99, 1, 1)],
                                 "doc_id long, quality int, toxic int")


def _tokens(docs):
    spark = docs.sparkSession
    path = scratch_dir(spark, "test_token_files")
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


ONE_ROW_EACH = {
    "toxicity": lambda d, l: toxicity.with_toxicity(d, toxicity.fit_toxicity(d, l)),
    "language": lambda d, l: language.with_language(d, language.fit_languages(d, tokenizer_file("piece_bpe_32k.model"), 1)),
    "quality": lambda d, l: quality_classifier.with_quality(d, quality_classifier.fit_quality(d, l)),
    "rules": lambda d, l: quality_rules.judge_documents(d),
    "mixing": lambda d, l: mixing.mixed_order(d),
    "mixed": lambda d, l: mixing.mix_documents(d),
    "near duplicates": lambda d, l: fingerprints.near_duplicate_groups(d),
    "repeats": lambda d, l: repeats.without_repeats(d),
    "without repeats": lambda d, l: repeats.drop_repeats(d),
    "token files": lambda d, l: _tokens(d),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_odd_rows_and_empty_tables(docs, labels, name):
    rows = ONE_ROW_EACH[name](docs, labels).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r[0] for r in ROWS)
    if name in ("toxicity", "quality", "language"):
        assert all(0 <= r.score <= 1 for r in rows)
    assert ONE_ROW_EACH[name](docs.limit(0), labels.limit(0)).count() == 0


def test_packed_pieces_hold_every_document(docs):
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).toPandas()
    total = pieces.groupby("doc_id", dropna=False)["length"].sum()
    assert total[1.0] * 2 == total[2.0] and total[4.0] == 1 and len(total) == 9
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 2048
    assert packing.pack_documents(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_one_near_duplicate_stays(docs):
    kept = fingerprints.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 1 in ids and 2 not in ids and 3 in ids and 4 not in ids
    assert fingerprints.drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 6])
def test_linked_fingerprints_are_all_pairs_within_the_distance(spark, distance):
    random = np.random.default_rng(3)
    values = {0, -1}
    for base in random.integers(-2**63, 2**63, 20).tolist():
        for _ in range(6):
            flipped = base
            for bit in random.integers(0, 64, random.integers(0, 4)).tolist():
                flipped ^= (1 << bit) if bit < 63 else -(1 << 63)
            values.add(flipped)
    expected = {(a, b) for a in values for b in values if a > b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
    found = fingerprints.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "simhash long"), distance)
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("common", [20_000, 2])
def test_repeated_strings_against_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "_COMMON", common)
    random = np.random.default_rng(0)
    parts = [bytes(random.integers(97, 100, random.integers(0, 900)).astype(np.uint8)) for _ in range(20)]
    texts = [b"a" * 500, b"ab" * 300, b"", b"a" * 199] + [
        b"".join(parts[i][random.integers(0, 200):] for i in random.integers(0, 20, 3)) for _ in range(60)]
    starts = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    expected = {}
    for number, text in enumerate(texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if starts[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        expected[number] = hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()
    docs = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)], "doc_id long, text string")
    found = repeats.without_repeats(docs).select("doc_id", F.sha2("kept", 256)).collect()
    assert {r[0]: r[1] for r in found} == expected


def test_exact_search_with_ties_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [0.1 * (i % 7), -0.25, 0.5]) for i in range(120)] + [
        (200, None), (201, [nan, 0.0, 0.0]), (202, [inf, 0.0, 0.0]), (203, [None, 1.0, 1.0]), (204, [9.0]), (205, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = exact_search.exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows[:120]}
    expected = []
    for q in (0, 50, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == expected
    assert exact_search.exact_top_k(vectors.limit(0), vectors, 5).count() == 0


def test_schedule_stays_within_one_block_of_every_target(spark):
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 1.0), ("d", 0.001), ("e", 0.0001), (None, 0.5)],
                                    "source string, weight double")
    streams = {r.stream: r for r in mixing.pfair_streams(weights).collect()}
    period = next(iter(streams.values())).period
    assert sorted(slot for r in streams.values() for slot in r.slots) == list(range(period))
    for r in streams.values():
        placed = np.cumsum(np.isin(np.arange(period), r.slots))
        assert (np.abs(placed - np.arange(1, period + 1) * r.share / period) < 1).all()


def test_repeated_window_words():
    words = b"a b c d e f g h x a b c d e f g h".split()
    assert quality_rules.repeated_window_words(words) == 16
    assert quality_rules.repeated_window_words(words[:9]) == 0


def test_fingerprints_against_a_plain_count(spark):
    # Made-up texts, odd ones included.
    texts = ["One two  three\tfour", "ONE TWO three four", "É é x", "one", "a b", "", " \n", None, "x " * 500 + "y"]
    expected = []
    for text in texts:
        words = [w for w in re.split(rb"[\x20\x09-\x0d]+", (text or "").encode().lower()) if w]
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        expected.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in fingerprints.near_duplicate_groups(docs).collect()}
    assert [rows[i].simhash % 2**64 for i in range(len(texts))] == expected
    linked = {(a, b) for a in rows for b in rows if (expected[a] ^ expected[b]).bit_count() <= 2}
    assert all(rows[a].group == rows[b].group for a, b in linked) and rows[0].group != rows[2].group
