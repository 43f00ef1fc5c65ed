"""Language identification by unigram models of word pieces, summed over all segmentations.

Every language has a probability for each piece of one fixed public vocabulary.
A word can be cut into pieces in many ways; the forward algorithm sums the
probability of all of them, so no tokeniser has to choose one. Training estimates
the piece probabilities by expectation maximisation on the words of each language.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from docfacts.llm.common import held_out, table, texts, tokenizer_file, with_batch_columns
from docfacts.session import staged

ROUNDS = 3
UNKNOWN = "und"
_WORD_LETTERS = 24
_MARK = "▁"  # the vocabulary's sign for the start of a word
_LEAST = 1e-9  # probability of a letter that no piece covers, and of a piece never seen in a language
_BASE = 0x9E3779B97F4A7C15  # of the polynomial hash of letters
_WORDS = re.compile(r"[^\W\d_]+")


def _words(text: str) -> list[str]:
    found = _WORDS.findall(text.lower())
    if not any(c.isalpha() for word in found for c in word):  # signs such as ½ are no letters
        return []
    if max(map(len, found), default=0) > _WORD_LETTERS:  # long runs are scored whole, in parts
        found = [w[i:i + _WORD_LETTERS] for w in found for i in range(0, len(w), _WORD_LETTERS)]
    return found


@dataclass
class Span:
    """Words that have a piece between two of their letters."""
    start: int
    end: int
    words: np.ndarray
    pieces: np.ndarray


class Segmentations:
    """All ways to cut words into pieces of a vocabulary.

    Pieces are looked up by a 64-bit hash of their letters, for all words of one
    length at once. A letter that is no piece counts as the piece ``unknown``.
    """

    def __init__(self, pieces: list[str]):
        unique = list(dict.fromkeys(pieces))
        self.unknown = len(unique)
        self._longest = max(map(len, unique), default=1)
        hashes = np.zeros(len(unique) + 1, np.uint64)
        for i, piece in enumerate(unique):
            hashes[i] = sum(ord(c) * pow(_BASE, len(piece) - 1 - k, 1 << 64) for k, c in enumerate(piece)) % (1 << 64)
        hashes[-1] = np.iinfo(np.uint64).max  # so that every search ends at a place of the table
        self._numbers = np.argsort(hashes, kind="stable")
        self._hashes = hashes[self._numbers]
        self._likely = np.zeros(1 << 20, bool)  # by the hash's first bits: most strings are no piece
        self._likely[hashes >> np.uint64(44)] = True

    def by_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, int, list[Span]]]:
        """For words of each length: their places in ``words``, their length, and their pieces by end."""
        lengths = defaultdict(list)
        for i, word in enumerate(words):
            lengths[len(word) + 1].append(i)
        for length, at in lengths.items():
            text = "".join([_MARK + words[i] for i in at])
            letters = np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(-1, length).T.astype(np.uint64)
            before = np.zeros((length + 1, len(at)), np.uint64)
            for i in range(length):
                before[i + 1] = before[i] * np.uint64(_BASE) + letters[i]
            spans = []
            for size in range(1, min(length, self._longest) + 1):
                hashes = before[size:] - before[:-size] * np.uint64(pow(_BASE, size, 1 << 64))
                start, word = np.nonzero(self._likely[hashes >> np.uint64(44)] | (size == 1))
                asked = hashes[start, word]
                place = np.searchsorted(self._hashes, asked)
                found = self._hashes[place] == asked
                piece = np.where(found, self._numbers[place], self.unknown)
                if size > 1:
                    start, word, piece = start[found], word[found], piece[found]
                edges = np.searchsorted(start, np.arange(length - size + 2))
                spans += [Span(i, i + size, word[a:b], piece[a:b]) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            yield np.array(at), length, sorted(spans, key=lambda span: span.end)

    def forward(self, n: int, length: int, spans: list[Span], chances: np.ndarray,
                language: np.ndarray | None = None) -> np.ndarray:
        """Summed probability of the beginnings of ``n`` words, by length; ``chances`` is (pieces, languages).

        With ``language`` each word counts in its own language only.
        """
        sums = np.zeros((length + 1, n) if language is not None else (length + 1, n, chances.shape[1]))
        sums[0] = 1
        for span in spans:
            chance = chances[span.pieces] if language is None else chances[span.pieces, language[span.words]]
            sums[span.end, span.words] += sums[span.start, span.words] * chance
        return sums


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: list[str]
    chances: np.ndarray  # (pieces and the unknown one, languages)


def _expected(segmentations: Segmentations, chances: np.ndarray, words: list[str], language: np.ndarray,
              n: np.ndarray) -> np.ndarray:
    """Expected number of times each piece is used, by language."""
    places, uses = [], []
    for at, length, spans in segmentations.by_length(words):
        own = language[at]
        before = segmentations.forward(len(at), length, spans, chances, own)
        after = np.zeros_like(before)
        after[length] = n[at] / before[length]
        for span in sorted(spans, key=lambda span: -span.start):
            chance = chances[span.pieces, own[span.words]] * after[span.end, span.words]
            after[span.start, span.words] += chance
            places.append(span.pieces * chances.shape[1] + own[span.words])
            uses.append(before[span.start, span.words] * chance)
    if not places:
        return np.zeros_like(chances)
    return np.bincount(np.concatenate(places), np.concatenate(uses), chances.size).reshape(chances.shape)


def _normalised(used: np.ndarray) -> np.ndarray:
    """Probabilities from piece counts; the last row is for letters that are no piece."""
    chances = np.maximum((used + 0.01) / (used[:-1] + 0.01).sum(axis=0), _LEAST)
    chances[-1] = _LEAST
    return chances


def fit_languages(docs: DataFrame, vocabulary_path: str, rounds: int = ROUNDS) -> LanguageModel:
    """Piece probabilities for each non-null ``lang`` of ``docs`` from all words of its texts.

    The model holds one number for each piece and language, whatever the corpus.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path)
    pieces = list(dict.fromkeys(processor.id_to_piece(i) for i in range(processor.get_piece_size())))
    context = docs.sparkSession.sparkContext
    schema = StructType([StructField("lang", StringType()), StructField("word", StringType()),
                         StructField("n", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, Counter] = defaultdict(Counter)
            for text, lang in zip(texts(batch), batch.column(1).to_pylist()):
                by_language[lang].update(_words(text))
            for lang, counted in by_language.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(counted), pa.string()), pa.array(list(counted), pa.string()),
                    pa.array(list(counted.values()), pa.int64())], names=schema.names)

    known = docs.filter(F.col("lang").isNotNull()).select("text", "lang")
    words = staged(known.mapInArrow(count, schema).groupBy("lang", "word").agg(F.sum("n").alias("n")), "language_words")
    languages = sorted(row.lang for row in words.select("lang").distinct().collect())
    number = {lang: i for i, lang in enumerate(languages)}
    chances = _normalised(np.ones((len(pieces) + 1, len(languages))))
    used_schema = StructType([StructField("piece", IntegerType()), StructField("language", IntegerType()),
                              StructField("n", DoubleType())])
    segmentations = context.broadcast(Segmentations(pieces))
    for _ in range(rounds if languages else 0):
        current = context.broadcast(chances)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            used = np.zeros_like(current.value)
            for batch in batches:
                used += _expected(segmentations.value, current.value, batch.column(1).to_pylist(),
                                  np.array([number[lang] for lang in batch.column(0).to_pylist()]),
                                  batch.column(2).to_numpy())
            piece, language = np.nonzero(used)
            yield pa.RecordBatch.from_arrays([
                pa.array(piece.astype(np.int32)), pa.array(language.astype(np.int32)), pa.array(used[piece, language])],
                names=used_schema.names)

        sums = words.mapInArrow(expect, used_schema).groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas()
        used = np.zeros_like(chances)
        used[sums["piece"], sums["language"]] = sums["n"]
        chances = _normalised(used)
    return LanguageModel(languages, pieces, chances)


class TextScorer:
    """Log-likelihoods of texts by language, with those of words already met."""

    def __init__(self, model: LanguageModel, max_words: int = 300_000):
        self.model, self._segmentations, self._max_words = model, Segmentations(model.pieces), max_words
        self._place: dict[str, int] = {}
        self._scores = np.zeros((0, len(model.languages)))

    def _learn(self, words: set[str]) -> None:
        new = [word for word in words if word not in self._place]
        if len(self._place) + len(new) > self._max_words:
            self._place, self._scores, new = {}, self._scores[:0], list(words)
        scores = np.zeros((len(new), len(self.model.languages)))
        for at, length, spans in self._segmentations.by_length(new):
            scores[at] = np.log(self._segmentations.forward(len(at), length, spans, self.model.chances)[length])
        self._place.update(zip(new, range(len(self._scores), len(self._scores) + len(new))))
        self._scores = np.concatenate([self._scores, scores])

    def __call__(self, batch_of_texts: list[str]) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for start in range(0, len(batch_of_texts), 500):
            words = [_words(text) for text in batch_of_texts[start:start + 500]]
            self._learn({word for own in words for word in own})
            for own in words:
                if not own or not self.model.languages:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = self._scores[np.fromiter(map(self._place.__getitem__, own), np.int64, len(own))].sum(axis=0)
                best = int(total.argmax())
                names.append(self.model.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
        return names, scores


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability among the learned languages.

    A text that is null or has no letter gets ``und`` and 0.
    """
    scorer = docs.sparkSession.sparkContext.broadcast(TextScorer(model))
    added = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        names, scores = scorer.value(texts(batch))
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return with_batch_columns(docs, added, predict)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by models learned without the held-out quarter."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.filter(~held_out("doc_id", 4, 2)), tokenizer_file("piece_bpe_32k.model"))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
