"""Near-duplicate pairs and company clusters against brute force."""

import itertools

from pyspark.sql import functions as F

from docfacts.operators.graph import bipartite_components
from docfacts.operators.similarity import near_duplicates
from docfacts.plans import analytics
from docfacts.sources.tables import Tables


def _shingles(text):
    w = text.split(" ")
    return {" ".join(w)} if len(w) < 3 else {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}


def test_near_duplicates_are_exact_and_recall_at_least_ninety_percent(spark, sf001):
    mentions = Tables(spark, sf001).risk_mentions
    texts = mentions.select(analytics.normalized_description().alias("text")).filter(F.col("text").isNotNull())
    docs = sorted({r[0] for r in texts.distinct().collect()})
    sets = [_shingles(d) for d in docs]
    truth = {}
    for i, j in itertools.combinations(range(len(docs)), 2):
        jac = len(sets[i] & sets[j]) / len(sets[i] | sets[j])
        if jac >= 0.8:
            truth[(docs[i], docs[j])] = jac
    got = {(r[0], r[1]): r[2] for r in near_duplicates(texts).collect()}
    assert all(a < b for a, b in got)
    for pair, jac in got.items():
        assert pair in truth and abs(truth[pair] - jac) < 1e-12
    assert len(got) >= 0.9 * len(truth)


def test_small_near_duplicates(spark):
    # Made-up sentences for the test: one exact-Jaccard pair above the threshold, one below, one short text.
    rows = [("a b c d e f g h i j",), ("a b c d e f g h i j k",), ("a b c x y z",), ("a b",), ("a b",)]
    got = {(r[0], r[1]): r[2] for r in near_duplicates(spark.createDataFrame(rows, "text string")).collect()}
    assert got == {("a b c d e f g h i j", "a b c d e f g h i j k"): 8 / 9}


def test_components_match_union_find(spark):
    edges = [("A", "1"), ("B", "1"), ("B", "2"), ("C", "2"), ("D", "3"), ("F", "4"), ("E", "4")]
    nodes = ["A", "B", "C", "D", "E", "F", "G"]
    out = bipartite_components(spark.createDataFrame(edges, "left string, right string"),
                               spark.createDataFrame([(n,) for n in nodes], "left string"))
    got = {r[0]: r[1] for r in out.collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "D": "D", "E": "E", "F": "E", "G": "G"}


def test_company_alias_clusters_on_tables(spark, odd):
    t = Tables(spark, odd)
    got = {r[0]: r[1] for r in analytics.company_alias_clusters(t.risk_filings, t.risk_mentions).collect()}
    rows = [(r[0], r[1]) for r in t.risk_filings.select("company_name", "ticker").union(
        t.risk_mentions.select("company_name", "ticker")).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    names = set()
    for name, ticker in rows:
        n = name.strip() if name else None
        if not n:
            continue
        names.add(n)
        find(("n", n))
        tk = ticker.strip().upper() if ticker else None
        if tk:
            a, b = find(("n", n)), find(("t", tk))
            if a != b:
                parent[a] = b
    groups = {}
    for n in names:
        groups.setdefault(find(("n", n)), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    assert got == want
