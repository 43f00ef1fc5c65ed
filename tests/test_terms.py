"""Long term lists give the results of short ones, and of a plain search."""

import numpy as np
from pyspark.sql import functions as F

from docfacts.operators import classify, extract, terms
from docfacts.sources import documents
from docfacts.sources.tables import Tables


def test_automaton_equals_expressions(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)
    pages = documents.doc_pages(t.filing_docs).filter("page_no < 8")

    def results():
        return [sorted(map(repr, df.collect())) for df in (
            classify.page_classify(pages, t.page_class_specs),
            extract.extract_mentions(pages, t.page_class_specs, t.risk_lexicon))]

    expected = results()
    monkeypatch.setattr(terms, "COMPILED_TERMS", 0)
    assert results() == expected and all(expected)


def test_two_hundred_thousand_terms(spark):
    # Words made up for the test: every number is a word of letters.
    def word(i: int) -> str:
        return "".join(chr(97 + int(d)) for d in str(i))

    rows = [("class", i % 5, f"v{i % 97}", f"{word(i)} {word(i * 7 % 1000)}") for i in range(200_000)]
    rows += [("class", 1, "never", "123"), ("other", 0, "o", word(3))]
    listed = terms.TermList(spark.createDataFrame(rows, "kind string, priority int, value string, term string"))
    rng = np.random.default_rng(3)
    texts = [" ".join(word(i) + "," * int(i % 2) for i in rng.integers(0, 1000, 60)) for _ in range(40)] + [
        f"{word(i)}--{word(i * 7 % 1000).upper()}" for i in range(5000, 5040)] + ["", None]
    leads_to = {}
    for kind, priority, value, term in rows:
        if kind == "class":
            leads_to.setdefault(tuple(term.split()), set()).add((priority, value))
    found = listed.prepare(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "text").select(
        "id", F.array_sort(listed.values("class")), listed.first("class"), listed.has("other", "o")).collect()
    hits = 0
    for number, values, first, other in found:
        words = (texts[number] or "").lower().replace("-", " ").replace(",", " ").split()
        expected = {hit for pair in zip(words, words[1:]) for hit in leads_to.get(pair, ())}
        assert (values or []) == sorted({v for _, v in expected}) and first == (min(expected)[1] if expected else None)
        assert bool(other) == (word(3) in words)
        hits += len(expected)
    assert len(found) == len(texts) and hits > 40
