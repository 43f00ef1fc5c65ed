"""Text expressions: trimming, keys, tokens, term matching and categories.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the loop.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six risk categories of the filing record, in their canonical spelling.
CANONICAL_CATEGORIES = ["Operational", "Regulatory", "Competitive", "Ethical", "Security", "Liability"]

# Letters only: digits, punctuation and spaces separate tokens.
TOKEN_PATTERN = r"\p{L}+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii_ws(c: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(col(c), r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")


def trim_unicode_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, no-break spaces included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def squeeze_ws(c: str | Column) -> Column:
    """Collapse white-space runs (no-break spaces included) into one space and trim."""
    return F.trim(F.regexp_replace(col(c), r"(?U)\s+", " "))


def request_url(c: str | Column = "file_url") -> Column:
    """A requested URL: trimmed of surrounding white space; null when empty."""
    t = trim_ascii_ws(c)
    return F.when(t != "", t)


def ticker_key(c: str | Column = "ticker") -> Column:
    """A company key from a ticker: trimmed and upper-cased; null stays null."""
    return F.upper(trim_unicode_ws(c))


def canonical_category(c: str | Column = "risk_category") -> Column:
    """The canonical spelling of a category, matched trimmed and ignoring case; else null."""
    key = F.lower(trim_unicode_ws(c))
    expr = None
    for name in CANONICAL_CATEGORIES:
        cond = key == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def basename(c: str | Column = "file_url") -> Column:
    """The text after the last '/', taken whole (query strings stay; a trailing '/' gives '')."""
    return F.substring_index(col(c), "/", -1)


def tokens(c: str | Column) -> Column:
    """Maximal runs of Unicode letters of the lower-cased text."""
    return F.regexp_extract_all(F.lower(col(c)), F.lit(TOKEN_PATTERN), 0)


def token_string(c: str | Column) -> Column:
    """Tokens joined by single spaces and padded with one space on each side.

    Replacing every run of non-letters by one space gives the same string as
    joining the letter runs, in one pass and without building an array. A
    term matches a text exactly when the term's own token string occurs in
    the text's token string, because both are bounded by spaces.
    """
    joined = F.trim(F.regexp_replace(F.lower(col(c)), r"\P{L}+", " "))
    return F.concat(F.lit(" "), joined, F.lit(" "))


def any_term(tokstr: Column, keys: list[str]) -> Column:
    """True when any of the token-string keys occurs in ``tokstr``.

    One regular expression over the token string, so the token string is
    referenced once even when the optimizer inlines it into a filter.
    """
    words = sorted({k.strip() for k in keys if k.strip()})
    if not words:
        return F.lit(False)
    return tokstr.rlike(" (?:" + "|".join(re.escape(w) for w in words) + ") ")
