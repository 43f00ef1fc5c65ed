"""docfacts: turn document collections into queryable tables with Spark.

The library ingests filings (pages, page classes, extracted records), keeps
two stored tables (filings and risk mentions), runs reports over them, and
builds a small knowledge base from stored web pages. Every step is a
function from DataFrames to a DataFrame; ``docfacts.jobs`` wires those steps
to a folder of Parquet tables.
"""

__version__ = "0.1.0"
