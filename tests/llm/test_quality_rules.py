import numpy as np

from docfacts.llm.quality_rules import judge_documents, robust_distances

SCHEMA = "doc_id long, text string, lang string, source string"


def ordinary_texts(n: int) -> list[list[str]]:
    """Words made up for the test, in texts of about 200 words."""
    rng = np.random.default_rng(5)
    words = ["".join(map(chr, rng.integers(97, 123, size))) for size in rng.integers(2, 10, 5000)]
    return [[words[i] for i in rng.integers(0, len(words), int(size))] for size in rng.lognormal(5.3, 0.3, n) + 30]


def kept(spark, texts: list[list[str]]) -> list[bool]:
    docs = spark.createDataFrame([(i, " ".join(t), "en", "web") for i, t in enumerate(texts)], SCHEMA)
    return [row.kept for row in judge_documents(docs).orderBy("doc_id").collect()]


def test_copies_of_a_junk_text_do_not_set_the_measure(spark):
    texts = ordinary_texts(401)
    junk = [f"{word}$$" for word in texts.pop()]
    found = kept(spark, texts + [junk] * 200)
    assert not any(found[400:])
    assert sum(found[:400]) >= 392


def test_each_statistic_can_reject_a_text(spark):
    texts = ordinary_texts(402)
    usual = [w for t in texts[400:] for w in t][:200]
    repeated = usual[:26] + usual[:174]
    symbols = [f"{word}#" if i % 2 else word for i, word in enumerate(usual)]
    long_words = [a + b for a, b in zip(usual, reversed(usual))]
    found = kept(spark, texts[:400] + [usual, repeated, symbols, long_words, usual[:20], [*usual[:100], *sum(texts[:60], [])]])
    assert sum(found[:400]) >= 392
    assert found[400:] == [True, False, False, False, False, False]


def test_small_widely_spread_groups_keep_all_rows(spark):
    rng = np.random.default_rng(9)
    rows = [(size, (rng.standard_normal(5) * 50).tolist()) for size in (1, 2, 5, 8, 10) for _ in range(size)]
    rows += [(400, (rng.standard_normal(5) * 0.2).tolist()) for _ in range(400)]
    vectors = spark.createDataFrame(rows, "group_key long, vector array<double>")
    found = robust_distances(vectors).groupBy("group_key").count().collect()
    assert {r.group_key: r["count"] for r in found} == {1: 1, 2: 2, 5: 5, 8: 8, 10: 10, 400: 400}
