"""Language models against sums over every single segmentation, and what counts as text in a language."""

from math import prod

import numpy as np

from docfacts.llm.common import tokenizer_file
from docfacts.llm.language import UNKNOWN, LanguageModel, Segmentations, _expected, fit_languages, with_language

PIECES = ["▁", "▁a", "a", "b", "ab", "ba", "aba", "▁ab", "é"]  # c is no piece
WORDS = ["a", "ab", "abab", "ababa", "cab", "bécba", "c"]


def _cuts(text):
    """All lists of pieces, by number, that make up ``text``."""
    if not text:
        return [[]]
    return [[number, *rest] for n in range(1, len(text) + 1) if (part := text[:n]) in PIECES or n == 1
            for number in [PIECES.index(part) if part in PIECES else len(PIECES)] for rest in _cuts(text[n:])]


def test_scores_sum_all_segmentations(spark):
    chances = np.random.default_rng(1).uniform(0.01, 0.3, (len(PIECES) + 1, 3))
    model = LanguageModel(["x", "y", "z"], PIECES, chances)
    texts = [" ".join(WORDS[i:i + n]) for i in range(len(WORDS)) for n in (1, 2, 4)]
    found = {r.text: r for r in with_language(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()}
    for text in texts:
        sums = np.prod([[sum(prod(chances[cut, i]) for cut in _cuts("▁" + word)) for i in range(3)] for word in text.split()], axis=0)
        assert found[text].lang_pred == "xyz"[sums.argmax()] and np.isclose(found[text].score, sums.max() / sums.sum())


def test_training_counts_pieces_over_all_segmentations():
    chances = np.random.default_rng(2).uniform(0.01, 0.3, (len(PIECES) + 1, 2))
    language, times = np.arange(len(WORDS)) % 2, np.arange(1, len(WORDS) + 1)
    expected = np.zeros_like(chances)
    for word, own, n in zip(WORDS, language, times):
        cuts = _cuts("▁" + word)
        weight = np.array([prod(chances[cut, own]) for cut in cuts])
        for cut, share in zip(cuts, n * weight / weight.sum()):
            np.add.at(expected[:, own], cut, share)
    assert np.allclose(_expected(Segmentations(PIECES), chances, WORDS, language, times), expected)


def test_texts_without_a_letter_have_no_language(spark):
    # Sentences made up for the test.
    rows = [(1, "the river and the road", "en"), (2, "der Fluss und die Straße", "de"), (3, "½ ² 12 !", "en"),
            (4, None, "en"), (5, "_", None), (6, "x²", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.filter("doc_id < 3"), tokenizer_file("piece_bpe_32k.model"), 1)
    found = {r.doc_id: r.lang_pred for r in with_language(docs, model).collect()}
    assert [found[i] for i in (3, 4, 5)] == [UNKNOWN] * 3
    assert found[1] == "en" and found[2] == "de" and found[6] in ("en", "de")
