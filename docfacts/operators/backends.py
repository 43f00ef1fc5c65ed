"""User code applied to every document in parallel, with a declared schema and per-row errors.

A backend is any object with ``process(row: dict) -> dict``, made by a
factory once per partition (a model is loaded once per task, not per row).
It runs inside ``mapInPandas``: Arrow batches in, Arrow batches out. A row
whose processing raises is kept with its ``error`` text, so one bad
document never fails the job.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def map_documents(docs: DataFrame, make_backend: Callable[[], object], output_schema: T.StructType,
                  key_columns: tuple[str, ...] = ("doc_id", "file_url")) -> DataFrame:
    """Apply ``make_backend().process`` to every row; output: key columns, the declared fields, error."""
    fields = [f for f in output_schema.fields if f.name not in key_columns]
    key_fields = [docs.schema[c] for c in key_columns]
    schema = T.StructType([*key_fields, *fields, T.StructField("error", T.StringType(), True)])
    names = [f.name for f in fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        backend = make_backend()
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                rec = {k: row.get(k) for k in key_columns}
                try:
                    result = backend.process(row) or {}
                    rec.update({n: result.get(n) for n in names})
                    rec["error"] = None
                except Exception as exc:  # a failing document is reported, not fatal
                    rec.update({n: None for n in names})
                    rec["error"] = f"{type(exc).__name__}: {exc}"
                out.append(rec)
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return docs.mapInPandas(run, schema)


class TextStatsBackend:
    """Default backend: decodes UTF-8 text and reports page, line and word counts.

    It stands where an OCR or extraction model would; binary formats it
    cannot read raise, and end up as a row error.
    """

    schema = T.StructType([T.StructField("pages", T.IntegerType()), T.StructField("lines", T.IntegerType()),
                           T.StructField("words", T.IntegerType())])

    def process(self, row: dict) -> dict:
        content = row.get("content")
        if content is None:
            raise ValueError("no content")
        text = bytes(content).decode("utf-8")
        if not text:
            raise ValueError("empty content")
        return {"pages": text.count("\f") + 1, "lines": len(text.splitlines()), "words": len(text.split())}


def document_function(process: Callable[[dict], Iterable[dict]], fields: str, key: str = "doc_id"):
    """A table function for SQL that calls ``process`` for each row of a table of documents.

    ``process`` gets a row and returns any number of rows with the columns that
    ``fields`` declares. Each comes with the document's ``key`` (long) and a null ``error``. Where
    ``process`` fails, the document gives one row with the error and nothing else. In SQL it is called with
    the table: ``SELECT * FROM name(TABLE(documents))``.
    """
    names = T.StructType.fromDDL(fields).names

    class DocumentRows:
        def eval(self, row):
            document = row.asDict()
            try:
                found = [tuple(r.get(n) for n in names) for r in process(document)]
            except Exception as error:  # a failing document is reported, not fatal
                yield (document[key], *[None] * len(names), f"{type(error).__name__}: {error}")
                return
            for values in found:
                yield (document[key], *values, None)

    return F.udtf(DocumentRows, returnType=f"{key} long, {fields}, error string")


def page_lengths(document: dict) -> Iterator[dict]:
    """The characters on each page of a document; fails where its content cannot be decoded."""
    content = document["content"]
    if not content:
        raise ValueError("no content")
    for number, page in enumerate(bytes(content).decode("utf-8").split("\f"), 1):
        yield {"page_no": number, "chars": len(page)}
