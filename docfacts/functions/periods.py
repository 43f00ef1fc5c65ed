"""Fiscal years and periods in one spelling, from the many that stored filings use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docfacts.functions.text import col, trim_unicode_ws

PERIODS = ["Q1", "Q2", "Q3", "annual"]  # the four filings of a fiscal year, in order
_SPELLINGS = {"q1": "Q1", "first quarter": "Q1", "q2": "Q2", "second quarter": "Q2", "q3": "Q3", "third quarter": "Q3",
              "q4": "annual", "fourth quarter": "annual"}


def fiscal_year(c: str | Column = "fiscal_year") -> Column:
    """A year's four digits, with or without ``FY`` before them; else null."""
    year = F.regexp_replace(trim_unicode_ws(c), r"(?U)^(?i:fy)\s*", "")
    return F.when(year.rlike(r"^[0-9]{4}\z"), year)


def fiscal_period(c: str | Column = "fiscal_quarter") -> Column:
    """One of ``PERIODS``; no quarter and the fourth one mean the annual filing, other texts give null."""
    key = F.lower(trim_unicode_ws(c))
    known = F.create_map(*[F.lit(x) for pair in _SPELLINGS.items() for x in pair])
    return F.when(col(c).isNull(), "annual").otherwise(F.try_element_at(known, key))
