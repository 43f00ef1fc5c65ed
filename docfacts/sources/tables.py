"""Declared schemas of the stored tables and a reader that applies them.

Reading with a declared schema keeps types stable (no inference), lets the
Parquet scan prune columns and push filters, and fails loudly when a table
drifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PAGE_CLASS_ENTRY = T.StructType([
    T.StructField("page_class", _S, True),
    T.StructField("page_numbers", T.ArrayType(_I, True), True),
])

FILINGS_COLUMNS = [
    ("file_url", _S), ("source_file", _S), ("company_name", _S), ("ticker", _S),
    ("filing_type", _S), ("filing_date", _S), ("fiscal_year", _S), ("fiscal_quarter", _S),
    ("ai_risk_mentioned", _B), ("ai_risk_mentions", _S), ("num_ai_risk_mentions", _I),
    ("ai_strategy_mentioned", _B), ("ai_investment_mentioned", _B),
    ("ai_competition_mentioned", _B), ("regulatory_ai_risk", _B),
]

MENTIONS_COLUMNS = [
    ("file_url", _S), ("company_name", _S), ("ticker", _S), ("fiscal_year", _S),
    ("fiscal_quarter", _S), ("source_file", _S), ("risk_category", _S),
    ("risk_description", _S), ("severity_indicator", _S), ("citation", _S),
]

SCHEMAS: dict[str, T.StructType] = {
    "filing_requests": _schema(("request_id", _L), ("batch_id", _L), ("file_url", _S),
                               ("submitted_at", _TS), ("channel", _S)),
    "filing_docs": _schema(("doc_id", _L), ("file_url", _S), ("content_type", _S),
                           ("http_status", _I), ("content", T.BinaryType()), ("fetched_at", _TS)),
    "page_labels": _schema(("parse_id", _S), ("file_url", _S),
                           ("page_classes", T.ArrayType(PAGE_CLASS_ENTRY, True)),
                           ("error", _S), ("classified_at", _TS)),
    "extract_payloads": _schema(("parse_id", _S), ("file_url", _S),
                                ("results", T.ArrayType(_S, True)), ("extracted_at", _TS)),
    "risk_filings": _schema(*FILINGS_COLUMNS, ("loaded_at", _TS)),
    "risk_mentions": _schema(*MENTIONS_COLUMNS),
    "page_class_specs": _schema(("class_name", _S), ("description", _S),
                                ("terms", T.ArrayType(_S, True))),
    "risk_lexicon": _schema(("term", _S), ("kind", _S), ("value", _S), ("priority", _I)),
    "kb_pages": _schema(("page_id", _L), ("url", _S), ("page_type", _S), ("html", _S),
                        ("fetched_at", _TS)),
    "kb_questions": _schema(("question_id", _L), ("question", _S), ("asked_at", _TS)),
}

FILINGS_SCHEMA = _schema(*FILINGS_COLUMNS)
MENTIONS_SCHEMA = _schema(*MENTIONS_COLUMNS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).risk_mentions``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
