"""Letter models against a plain Kneser-Ney model."""

from collections import Counter, defaultdict
from math import log

import numpy as np
from pyspark.sql import functions as F

from docfacts.llm.toxicity import DISCOUNT, ORDER, RatioModel, ratio_table


def plain_ratio(counts: dict[str, tuple[int, int]], word: str) -> float:
    """The log-likelihood ratio of a word, each probability worked out from the definition."""
    def backoff(gram: str) -> float:
        """The chance of the last letter by the number of contexts that it follows."""
        if not gram:
            return 1 / (len({g[-1] for g in counts}) + 1)
        contexts = defaultdict(set)
        for g in counts:
            contexts[g[-len(gram):]].add(g[-len(gram) - 1:])
        after = {g: len(c) for g, c in contexts.items() if g[:-1] == gram[:-1]}
        return (max(after.get(gram, 0) - DISCOUNT, 0) + DISCOUNT * len(after) * backoff(gram[1:])) / sum(after.values())

    total = 0.0
    padded = "\x02" * (ORDER - 1) + word + "\x03"
    for i in range(len(padded) - ORDER + 1):
        gram = padded[i:i + ORDER]
        after = {g: n for g, n in counts.items() if g[:-1] == gram[:-1]}
        if not after:
            continue
        saved, direct = [], []
        for c in (0, 1):
            n = sum(v[c] for v in after.values())
            saved.append(DISCOUNT * sum(v[c] > 0 for v in after.values()) / n if n else 1.0)
            direct.append(max(after.get(gram, (0, 0))[c] - DISCOUNT, 0) / max(1, n))
        if gram in after:
            lower = backoff(gram[1:])
            total += log((direct[1] + saved[1] * lower) / (direct[0] + saved[0] * lower))
        else:  # the shared part cancels out
            total += log(saved[1] / saved[0])
    return total


def test_ratios_equal_a_plain_model(spark):
    rng = np.random.default_rng(8)
    counts = defaultdict(Counter)
    words = ["".join(rng.choice(list("abcñ漢"), rng.integers(1, 7))) for _ in range(120)]
    for i, word in enumerate(words[:80]):
        padded = "\x02" * (ORDER - 1) + word + "\x03"
        for j in range(len(padded) - ORDER + 1):
            counts[padded[j:j + ORDER]][i % 3 == 0] += 1 + i % 4
    plain = {g: (c[False], c[True]) for g, c in counts.items()}
    table = spark.createDataFrame([(g, *c) for g, c in plain.items()], "gram string, ordinary long, toxic long")
    model = RatioModel(ratio_table(table.repartition(3)).toArrow())
    assert np.allclose(model.ratios(words), [plain_ratio(plain, w) for w in words], atol=1e-5)
    assert len(model.ratios([])) == 0 and (RatioModel(ratio_table(table.filter(F.lit(False))).toArrow()).ratios(["a"]) == 0).all()
