"""Operators that turn a raw document collection into training data for language models.

Each module holds one operator and, at its end, the query that runs it over the
stored tables. Nothing outside this package imports it.
"""
