"""Finding the terms of a list in texts, however long the list is.

A short list becomes a column expression and stays inside Spark's generated code. A
long one becomes an automaton that finds every term of a text in one pass, so the
time per text does not depend on the number of terms. Both ways compare whole tokens
and give the same results. The list itself is held by every task: some 200 bytes a term.
"""

from __future__ import annotations

import sys

import ahocorasick
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfacts.functions.text import any_term, token_string

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPILED_TERMS = 1_000  # longer lists are searched by an automaton

Term = tuple[str, int, str, str]  # kind, priority, value and the term's tokens
_MATCHES = "array<struct<kind:string,priority:int,value:string>>"


def class_terms(specs: DataFrame) -> DataFrame:
    """The terms of page classes as rows for a ``TermList``, of the kind ``class``."""
    return specs.select(F.lit("class").alias("kind"), F.lit(0).alias("priority"), F.col("class_name").alias("value"),
                        F.explode("terms").alias("term"))


def lexicon_terms(lexicon: DataFrame) -> DataFrame:
    """The terms of a lexicon as rows for a ``TermList``."""
    return lexicon.select("kind", F.col("priority").cast("int").alias("priority"), "value", "term")


class _Search:
    """The outcomes of the terms that occur in texts; each task builds the automaton once."""

    def __init__(self, terms: Broadcast):
        self._terms, self._automaton, self._outcomes = terms, None, []

    def _build(self) -> None:
        numbers: dict[tuple, int] = {}
        leads_to: dict[str, list[int]] = {}
        for kind, priority, value, key in self._terms.value:
            leads_to.setdefault(key, []).append(numbers.setdefault((kind, priority, value), len(numbers)))
        automaton = ahocorasick.Automaton()
        for key, outcomes in leads_to.items():
            automaton.add_word(key, outcomes)
        automaton.make_automaton()
        self._automaton = automaton
        self._outcomes = [dict(zip(("kind", "priority", "value"), outcome)) for outcome in numbers]

    def __call__(self, texts: pd.Series) -> pd.Series:
        if self._automaton is None:
            self._build()
        return texts.map(lambda text: None if text is None else [
            self._outcomes[i] for i in sorted({i for _, numbers in self._automaton.iter(text) for i in numbers})])


class TermList:
    """Terms with what each stands for: a ``value`` of some ``kind``, and a ``priority`` where several occur.

    ``terms`` has ``kind``, ``priority``, ``value`` and ``term``; terms without a letter are never
    found. ``prepare`` comes first, then the other methods give columns of its result.
    """

    def __init__(self, terms: DataFrame):
        keyed = terms.select("kind", "priority", "value", token_string("term").alias("key")).filter(F.trim("key") != "").distinct()
        rows = sorted(map(tuple, keyed.collect()))
        self._terms: list[Term] | None = rows if len(rows) <= COMPILED_TERMS else None
        if self._terms is None:
            search = _Search(terms.sparkSession.sparkContext.broadcast(rows))

            def found(texts: pd.Series) -> pd.Series:
                return search(texts)

            self._found = F.pandas_udf(found, _MATCHES)

    def prepare(self, df: DataFrame, text: str) -> DataFrame:
        """``df`` with ``_tokens``, the tokens of ``text``, and for a long list the terms found there."""
        tokens = df.withColumn("_tokens", token_string(text))
        if self._terms is not None:
            return tokens
        return tokens.withColumn("_found", self._found(F.col("_tokens")))

    def has(self, kind: str, value: str) -> Column:
        """True where a term for this value occurs."""
        if self._terms is None:
            return F.exists("_found", lambda m: (m["kind"] == kind) & (m["value"] == value))
        return any_term(F.col("_tokens"), [key for k, _, v, key in self._terms if (k, v) == (kind, value)])

    def values(self, kind: str) -> Column:
        """All values of a kind for which a term occurs."""
        if self._terms is None:
            return F.array_distinct(F.transform(F.filter("_found", lambda m: m["kind"] == kind), lambda m: m["value"]))
        values = sorted({v for k, _, v, _ in self._terms if k == kind})
        if not values:
            return F.array().cast("array<string>")
        return F.filter(F.array(*[F.when(self.has(kind, v), F.lit(v)) for v in values]), lambda v: v.isNotNull())

    def first(self, kind: str) -> Column:
        """The value of least priority for which a term occurs, then the least value; else null."""
        if self._terms is None:
            return F.array_min(F.filter("_found", lambda m: m["kind"] == kind))["value"]
        found = F.lit(None).cast("string")
        for k, _, value, key in reversed(self._terms):
            if k == kind:
                found = F.when(F.instr("_tokens", key) > 0, F.lit(value)).otherwise(found)
        return found
