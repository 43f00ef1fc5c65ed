"""Fields read from front matter: held-out accuracy, stored models, and labels on small made-up texts."""

import itertools

import pytest

from docfacts import jobs
from docfacts.operators import tagger

TEXT = "FORM 10-K/A\nfor the year ended Sept 30, 2024\nNEW ACME CORP.\nSymbol: ACME\nFiled: October 2, 2024"
RECORD = {"company_name": "newacmecorp", "ticker": "acme", "filing_type": "10ka", "filing_date": "2024-10-02",
          "fiscal_year": "2024", "fiscal_quarter": "annual"}


def test_values_label_their_words():
    words = tagger._TOKEN.findall(TEXT)
    found = {}
    for word, label in zip(words, tagger._aligned(words, RECORD)):
        found.setdefault(label, []).append(word)
    assert found["company_name"] == ["NEW", "ACME", "CORP"] and found["ticker"] == ["ACME"]
    assert found["filing_type"] == ["10-K/A"] and found["fiscal_year"] == ["2024"]
    assert found["filing_date"] == ["October", "2", ",", "2024"]


def test_labels_are_the_most_likely_sequence(spark):
    rows = spark.createDataFrame([{"front": TEXT, **RECORD}] * 3)
    reader = tagger.FieldReader([tuple(r) for r in tagger.count_labels(rows).collect()])
    words = tagger._TOKEN.findall("Symbol: XY\nFiled")
    features = tagger._features(words)

    def score(labels):
        total = 0.0
        for before, label, seen in zip(("start", *labels), labels, features):
            n = reader._words[label]
            total += reader._chance(label, f"follows {before}", n) + tagger.log(n + 1) + sum(
                reader._chance(label, f, n) for f in seen)
        return total

    assert score(reader.labels(words)) == pytest.approx(max(map(score, itertools.product(tagger._LABELS, repeat=len(words)))))
    assert reader.read("") == dict.fromkeys(tagger.FIELDS)


def test_held_out_companies_are_read_right(spark, sf01, tmp_path):
    found = jobs.extract_filing_learned(spark, sf01, str(tmp_path / "model"))
    assert found.count() == found.select("file_url").distinct().count() == jobs.doc_pages(spark, sf01).select(
        "file_url").distinct().count()
    accuracy = spark.read.parquet(str(tmp_path / "model_accuracy")).collect()
    assert {r.by for r in accuracy} == {"model", "rules"}
    right = {r.field: r.right for r in accuracy if r.by == "model"}
    assert set(right) == set(tagger.FIELDS) and min(right.values()) >= 0.9, right
