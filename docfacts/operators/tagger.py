"""Reading a filing's identity fields from its front matter, learned from records of other filings.

The service's records are the teacher. Where a record's value stands in a document's front
matter, its words get the field's label, and Spark counts which words and shapes
surround each label and which label follows which. Reading a document is finding its most
likely sequence of labels by those counts (Viterbi). The quarter is not written out, so it is
judged from pairs of words instead, such as ``ended March``.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfacts.functions.periods import fiscal_period, fiscal_year
from docfacts.functions.text import ticker_key
from docfacts.operators.quality import MONTHS, parse_filing_date

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELDS = ["company_name", "ticker", "filing_type", "filing_date", "fiscal_year", "fiscal_quarter"]
TRAINING_DOCUMENTS = 50_000  # labelled documents, at most, that the model is counted on
_OTHER = "other"
_LABELS = [_OTHER, *FIELDS[:5]]
_TOKEN = re.compile(r"\w+(?:[-/&'.]\w+)*|[^\w\s]|\n")
_SMOOTHING = 0.1


def front_matter(texts: DataFrame) -> DataFrame:
    """``file_url`` and ``front``: a document's first page that is not blank, and the header of the next one."""
    pages = F.filter(F.split("text", "\f", -1), lambda p: F.trim(F.regexp_replace(p, r"\s+", " ")) != "")
    return texts.select("file_url", pages.alias("_pages")).select("file_url", F.concat_ws(
        "\n", F.get("_pages", 0), F.substring_index(F.ltrim(F.get("_pages", 1)), "\n", 1)).alias("front"))


def comparable(df: DataFrame) -> DataFrame:
    """The fields in one spelling each: letters and digits in lower case, ISO dates, four-digit years, quarters."""
    def plain(c: str) -> Column:
        return F.lower(F.regexp_replace(c, r"[^\p{L}\p{N}]", ""))

    return df.select("file_url", *[plain(c).alias(c) for c in FIELDS[:3]],
                     parse_filing_date(F.col("filing_date")).cast("string").alias("filing_date"),
                     fiscal_year().alias("fiscal_year"), fiscal_period().alias("fiscal_quarter"))


def _plain(text: str) -> str:
    return "".join(c for c in text.lower() if c.isalnum())


def _spans(words: list[str], value: str) -> Iterator[range]:
    """Where consecutive words spell ``value``, punctuation aside."""
    plain = [_plain(w) for w in words]
    for start, first in enumerate(plain):
        joined, end = "", start
        while first and end < len(plain) and value.startswith(joined) and len(joined) < len(value):
            joined += plain[end]
            end += 1
        if joined == value:
            yield range(start, end)


def _date_spans(words: list[str], value: str) -> Iterator[range]:
    """Where the words are a month, a day and a year that make the ISO date ``value``."""
    year, month, day = value.split("-")
    name = MONTHS[int(month) - 1]
    for start in range(len(words) - 2):
        span = [w for w in words[start:start + 5] if w not in ",."][:3]
        if len(span) == 3 and len(span[0]) > 2 and name.startswith(span[0].lower()[:4].rstrip(".")) and span[1].lstrip("0") == day.lstrip("0") \
                and span[2] == year:
            yield range(start, words.index(year, start) + 1)
    yield from _spans(words, value.replace("-", ""))


def _aligned(words: list[str], record: dict) -> list[str]:
    """A label for each word, from the values of the record."""
    labels = [_OTHER] * len(words)
    for field in ("filing_date", "company_name", "filing_type", "ticker", "fiscal_year"):
        value = record[field]
        if value:
            for span in (_date_spans if field == "filing_date" else _spans)(words, value):
                if all(labels[i] == _OTHER for i in span):
                    labels[span.start:span.stop] = [field] * len(span)
    return labels


def _features(words: list[str]) -> list[list[str]]:
    """What is seen of each word: itself, its shape, its neighbours and how its line begins."""
    lower = ["", "", *(w.lower() for w in words), ""]
    found, line = [], ""
    for i, word in enumerate(words):
        begins = i == 0 or words[i - 1] == "\n"
        line = lower[i + 2] if begins else line
        shape = re.sub(r"(.)\1+", r"\1", re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d", "9", word)))
        found.append([f"word {lower[i + 2]}", f"shape {shape} {min(len(word), 6)}", f"before {lower[i + 1]}",
                      f"before 2 {lower[i]} {lower[i + 1]}", f"after {lower[i + 3]}", f"line {begins} {line}"])
    return found


def _pairs(words: list[str]) -> list[str]:
    letters = [w.lower() for w in words if w[0].isalnum()]
    return [f"{a} {b}" for a, b in zip(letters, letters[1:])]


def count_labels(labelled: DataFrame) -> DataFrame:
    """The model: ``label``, ``feature`` and how often they meet, counted on ``front`` and the record's fields."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter = Counter()
            for record in batch.to_dict("records"):
                words = _TOKEN.findall(record["front"] or "")
                before = "start"
                for label, features in zip(_aligned(words, record), _features(words)):
                    counts.update((label, f) for f in features)
                    counts[label, f"follows {before}"] += 1
                    before = label
                if record["fiscal_quarter"]:
                    counts.update((f"quarter {record['fiscal_quarter']}", pair) for pair in set(_pairs(words)))
                    counts[f"quarter {record['fiscal_quarter']}", "documents"] += 1
            yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["label", "feature", "n"])

    return labelled.select("front", *FIELDS).mapInPandas(run, "label string, feature string, n long").groupBy(
        "label", "feature").agg(F.sum("n").alias("n"))


class FieldReader:
    """Reads the fields of front matter by the counts of ``count_labels``."""

    def __init__(self, rows: list[tuple[str, str, int]]):
        self._counts: dict[str, dict[str, int]] = defaultdict(dict)
        for label, feature, n in rows:
            self._counts[label][feature] = n
        self._words = {y: sum(n for f, n in self._counts[y].items() if f.startswith("follows ")) for y in _LABELS}
        self._quarters = {y: c["documents"] for y, c in self._counts.items() if y.startswith("quarter ")}

    def _chance(self, label: str, feature: str, total: int) -> float:
        return log((self._counts[label].get(feature, 0) + _SMOOTHING) / (total + 10 * _SMOOTHING))

    def labels(self, words: list[str]) -> list[str]:
        """The most likely sequence of labels."""
        best = {"start": 0.0}
        steps = []
        for features in _features(words):
            came_from, scores = {}, {}
            for label in _LABELS:
                total = self._words[label]
                before = max(best, key=lambda b: best[b] + self._chance(label, f"follows {b}", total))
                came_from[label] = before
                scores[label] = (best[before] + self._chance(label, f"follows {before}", total) + log(total + 1)
                                 + sum(self._chance(label, f, total) for f in features))
            best = scores
            steps.append(came_from)
        found = []
        if steps:
            label = max(best, key=best.get)
            for came_from in reversed(steps):
                found.append(label)
                label = came_from[label]
        return found[::-1]

    def read(self, text: str) -> dict[str, str | None]:
        places = list(_TOKEN.finditer(text))
        words = [p[0] for p in places]
        fields: dict[str, str | None] = dict.fromkeys(FIELDS)
        before = None
        for place, label in zip(places, self.labels(words)):
            if label != before and label != _OTHER and fields[label] is None:
                start = place.start()
                fields[label] = place[0]
            elif label == before and label != _OTHER and text[start:].startswith(fields[label]):
                fields[label] = text[start:place.end()]
            before = label
        pairs = set(_pairs(words))
        if self._quarters and words:
            quarter = max(self._quarters, key=lambda y: log(self._quarters[y]) + sum(
                self._chance(y, p, self._quarters[y]) for p in pairs))
            fields["fiscal_quarter"] = None if quarter == "quarter annual" else quarter.removeprefix("quarter ")
        return fields


def read_fields(fronts: DataFrame, model: DataFrame) -> DataFrame:
    """``file_url`` and the fields that the model reads from ``front``; null where none is found."""
    reader = fronts.sparkSession.sparkContext.broadcast(FieldReader([tuple(r) for r in model.collect()]))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([reader.value.read(t or "") for t in batch["front"]], columns=FIELDS, dtype=object)
            found.insert(0, "file_url", batch["file_url"].to_numpy())
            yield found

    return fronts.select("file_url", "front").mapInPandas(run, "file_url string, " + ", ".join(f"{f} string" for f in FIELDS))


def held_out_company() -> Column:
    """True for a fifth of all companies, by ticker."""
    return F.pmod(F.xxhash64(ticker_key("ticker")), F.lit(5)) == 0


def learn_fields(fronts: DataFrame, records: DataFrame, path: str) -> DataFrame:
    """Counts the model on the companies that are not held out, stores it at ``path`` and returns it.

    ``records`` has ``file_url`` and the fields as the service gives them.
    """
    training = comparable(records.filter(~F.coalesce(held_out_company(), F.lit(False)))).join(fronts, "file_url").orderBy(
        F.xxhash64("file_url")).limit(TRAINING_DOCUMENTS)
    count_labels(training).write.mode("overwrite").parquet(path)
    return fronts.sparkSession.read.parquet(path)


def field_accuracy(predicted: DataFrame, records: DataFrame) -> DataFrame:
    """``field``, ``documents`` and the share of held-out companies' documents whose field is ``right``."""
    truth = comparable(records.filter(held_out_company()))
    found = comparable(predicted).select("file_url", *[F.col(f).alias(f"_{f}") for f in FIELDS])
    return truth.join(found, "file_url").select(F.inline(F.array(*[F.struct(
        F.lit(f).alias("field"), F.col(f).eqNullSafe(F.col(f"_{f}")).cast("double").alias("right")) for f in FIELDS]))).groupBy(
        "field").agg(F.count("*").alias("documents"), F.avg("right").alias("right"))
