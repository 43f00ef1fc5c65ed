"""Extraction payloads to typed filing records, and records to stored rows.

A payload row carries ``results``: JSON texts returned by an extractor. Only
the first entry is read. It is a record when it is a JSON object, or a JSON
array led by an object. The record is conformed to the filing schema:
types are checked exactly, optional fields get defaults, and absent required
fields are named in ``violations``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfacts.functions import json as J
from docfacts.functions.text import basename

# Fields of the filing record, in record order, and which of them are required.
TEXT_FIELDS = ["company_name", "ticker", "filing_type", "filing_date", "fiscal_year", "fiscal_quarter"]
FLAG_FIELDS = ["ai_strategy_mentioned", "ai_investment_mentioned", "ai_competition_mentioned", "regulatory_ai_risk"]
REQUIRED_FIELDS = ["company_name", "ticker", "filing_type", "filing_date", "fiscal_year", "ai_risk_mentioned"]
MENTION_FIELDS = ["risk_category", "risk_description", "severity_indicator", "citation"]

RECORD_COLUMNS = ["company_name", "ticker", "filing_type", "filing_date", "fiscal_year", "fiscal_quarter",
                  "ai_risk_mentioned", "num_ai_risk_mentions", *FLAG_FIELDS]

MENTION_TYPE = T.ArrayType(T.StructType([T.StructField(n, T.StringType(), True) for n in MENTION_FIELDS]))


def with_entries(payloads: DataFrame) -> DataFrame:
    """Responses whose ``results`` is non-null and has at least one element (a null element counts)."""
    return payloads.filter(F.size("results") > 0)


def skip_empty_results(payloads: DataFrame) -> DataFrame:
    """Drop responses without entries; ``entries`` is the number of elements kept."""
    return with_entries(payloads).select("parse_id", "file_url", F.size("results").alias("entries"))


def _first_entry(results: Column) -> Column:
    return J.parse(F.get(results, 0))


def payload_first_record(payloads: DataFrame) -> DataFrame:
    """The shape of each response's first entry: 'object', 'list' (led by an object) or 'not_a_record'."""
    p = with_entries(payloads).select("parse_id", "file_url", _first_entry(F.col("results")).alias("_v"))
    v = F.col("_v")
    shape = (F.when(J.is_object(v), "object")
             .when(J.is_array(v) & J.is_object(J.element(v, 0)), "list")
             .otherwise("not_a_record"))
    return p.select("parse_id", "file_url", shape.alias("shape"),
                    F.when(J.is_array(v), F.size(J.as_array(v))).cast("int").alias("list_size"))


def _record(v: Column) -> Column:
    return F.when(J.is_object(v), v).when(J.is_array(v) & J.is_object(J.element(v, 0)), J.element(v, 0))


def _mentions(rec: Column, text: Column) -> Column:
    """The object elements of ``ai_risk_mentions`` as structs of four strings; null when absent."""
    listed = F.from_json(text, "ai_risk_mentions string")["ai_risk_mentions"]
    return mention_structs(J.as_array(J.field(rec, "ai_risk_mentions")), listed)


def mention_structs(listed: Column, text: Column) -> Column:
    """The objects of a list of VARIANTs, whose JSON text is ``text``, as structs of four strings."""
    found = F.transform(listed, lambda x, i: F.when(J.is_object(x), F.struct(*[
        J.text_of(x, J.element_text(text, i), n, objects_as_json=True).alias(n) for n in MENTION_FIELDS])))
    return F.filter(found, lambda x: x.isNotNull())


def conform_records(payloads: DataFrame, keep_mentions: bool = False) -> DataFrame:
    """Parse and conform the first entry of every response that has entries.

    Output: parse_id, file_url, valid, violations, the twelve record fields,
    mention_count, and (with ``keep_mentions``) ``mentions`` as an array of
    four-string structs in list order.
    """
    base = with_entries(payloads).select(
        "parse_id", "file_url", *[c for c in ("extracted_at",) if c in payloads.columns],
        _first_entry(F.col("results")).alias("_entry"), F.get("results", 0).alias("_json")).withColumns({
            "_rec": _record(F.col("_entry")),
            "_json": F.when(J.is_array(F.col("_entry")), J.element_text(F.col("_json"), 0)).otherwise(F.col("_json")),
        }).drop("_entry")
    rec, text = F.col("_rec"), F.col("_json")
    has = rec.isNotNull()
    fields: dict[str, Column] = {}
    for name in TEXT_FIELDS:
        fields[name] = J.text_of(rec, text, name)
    fields["ai_risk_mentioned"] = J.boolean_of(J.field(rec, "ai_risk_mentioned"))
    fields["num_ai_risk_mentions"] = F.when(has, F.coalesce(J.integer_of(J.field(rec, "num_ai_risk_mentions")), F.lit(0)))
    for name in FLAG_FIELDS:
        fields[name] = F.when(has, F.coalesce(J.boolean_of(J.field(rec, name)), F.lit(False)))
    mentions = _mentions(rec, text)
    missing = F.filter(F.array(*[F.when(fields[n].isNull(), F.lit(n)) for n in REQUIRED_FIELDS]),
                       lambda x: x.isNotNull())
    cols = [c for c in base.columns if c not in ("_rec", "_json")]
    staged = base.select(*cols, has.alias("_has"), *[fields[n].alias(n) for n in RECORD_COLUMNS],
                         mentions.alias("mentions"), missing.alias("_missing"))
    violations = F.when(F.col("_has"), F.col("_missing")).otherwise(F.array(F.lit("not_a_record")))
    out = staged.select(
        *cols, (F.size(violations) == 0).alias("valid"), violations.alias("violations"),
        *RECORD_COLUMNS, F.coalesce(F.size("mentions"), F.lit(0)).cast("int").alias("mention_count"),
        *(["mentions"] if keep_mentions else []))
    return out


def record_conform(payloads: DataFrame) -> DataFrame:
    """The conformed record of each response, with its validity and violations."""
    return conform_records(payloads).select(
        "parse_id", "file_url", "valid", "violations", *RECORD_COLUMNS, "mention_count")


def record_rejects(conformed: DataFrame) -> DataFrame:
    """Responses whose record is not valid, with the violations that reject them."""
    return conformed.filter(~F.col("valid")).select("parse_id", "file_url", "violations")


def conform_with_rejects(payloads: DataFrame, rejects_path: str) -> DataFrame:
    """Conform every response, append invalid ones with their violations to ``rejects_path``,
    and return the valid records."""
    conformed = record_conform(payloads)
    record_rejects(conformed).write.mode("append").parquet(rejects_path)
    return conformed.filter("valid")


def record_split(payloads: DataFrame) -> DataFrame:
    """For valid records: the mention list size next to the stated count (never replaced)."""
    return (conform_records(payloads).filter("valid")
            .select("parse_id", "file_url", F.col("mention_count").alias("mention_list_size"),
                    F.col("num_ai_risk_mentions").alias("stated_count")))


def source_file(payloads: DataFrame) -> DataFrame:
    """Each distinct extracted URL with its source file name (last path segment, whole)."""
    return payloads.select("file_url").distinct().select("file_url", basename("file_url").alias("source_file"))


def mentions_json(mentions: Column) -> Column:
    """The mention list as a JSON array of four-key objects, nulls written as null; '[]' when absent."""
    return F.to_json(F.coalesce(mentions, F.array().cast(MENTION_TYPE)), {"ignoreNullFields": "false"})


def flatten_mentions(records: DataFrame) -> DataFrame:
    """One row per mention of each record, numbered from 1, with the filing's identity fields.

    A lateral explode: each record expands in place, with no shuffle.
    """
    return records.select(
        "file_url", F.posexplode(F.coalesce("mentions", F.array().cast(MENTION_TYPE))).alias("_pos", "_m"),
        "company_name", "ticker", "fiscal_year", "fiscal_quarter", "source_file",
    ).select("file_url", (F.col("_pos") + 1).cast("int").alias("mention_no"),
             "company_name", "ticker", "fiscal_year", "fiscal_quarter", "source_file",
             *[F.col("_m")[n].alias(n) for n in MENTION_FIELDS])


# DuckDB statements of what the payload queries return, over views named after the tables.

SKIP_EMPTY_RESULTS_SQL = """
SELECT parse_id, file_url, CAST(len(results) AS INT) AS entries FROM extract_payloads WHERE len(results) > 0
"""

SOURCE_FILE_SQL = """
SELECT DISTINCT file_url, regexp_extract(file_url, '([^/]*)$', 1) AS source_file FROM extract_payloads
"""

PAYLOAD_FIRST_RECORD_SQL = """
WITH p AS (SELECT parse_id, file_url, results[1] AS j, try(json_type(results[1])) AS t
           FROM extract_payloads WHERE len(results) > 0)
SELECT parse_id, file_url,
       CASE WHEN t = 'OBJECT' THEN 'object'
            WHEN t = 'ARRAY' AND json_type(j, '$[0]') = 'OBJECT' THEN 'list' ELSE 'not_a_record' END AS shape,
       CASE WHEN t = 'ARRAY' THEN CAST(json_array_length(j) AS INT) END AS list_size
FROM p
"""


def _text_sql(name: str) -> str:
    return (f"CASE json_type(rec, '$.{name}') WHEN 'VARCHAR' THEN json_extract_string(rec, '$.{name}') "
            f"WHEN 'BIGINT' THEN CAST(json_extract(rec, '$.{name}') AS VARCHAR) "
            f"WHEN 'UBIGINT' THEN CAST(json_extract(rec, '$.{name}') AS VARCHAR) "
            f"WHEN 'DOUBLE' THEN CAST(json_extract(rec, '$.{name}') AS VARCHAR) "
            f"WHEN 'BOOLEAN' THEN CAST(json_extract(rec, '$.{name}') AS VARCHAR) END")


def _flag_sql(name: str) -> str:
    return f"CASE WHEN json_type(rec, '$.{name}') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.{name}') AS BOOLEAN) END"


_COUNT_SQL = ("CASE WHEN json_type(rec, '$.num_ai_risk_mentions') IN ('BIGINT', 'UBIGINT') "
              "THEN TRY_CAST(CAST(json_extract(rec, '$.num_ai_risk_mentions') AS VARCHAR) AS INTEGER) "
              "WHEN json_type(rec, '$.num_ai_risk_mentions') = 'VARCHAR' "
              "AND regexp_full_match(json_extract_string(rec, '$.num_ai_risk_mentions'), '[0-9]+') "
              "THEN TRY_CAST(json_extract_string(rec, '$.num_ai_risk_mentions') AS INTEGER) END")

_MENTION_COUNT_SQL = ("CASE WHEN json_type(rec, '$.ai_risk_mentions') = 'ARRAY' THEN CAST(len(list_filter("
                      "CAST(json_extract(rec, '$.ai_risk_mentions') AS JSON[]), lambda x: json_type(x) = 'OBJECT')) AS INT) "
                      "ELSE 0 END")

def record_conform_sql(source: str = "extract_payloads") -> str:
    """DuckDB SQL conforming the first entry of every response in ``source`` (a table or view name)."""
    return f"""
WITH p AS (SELECT parse_id, file_url, results[1] AS j, try(json_type(results[1])) AS t
           FROM {source} WHERE len(results) > 0),
r AS (SELECT parse_id, file_url,
             CASE WHEN t = 'OBJECT' THEN CAST(j AS JSON)
                  WHEN t = 'ARRAY' AND json_type(j, '$[0]') = 'OBJECT' THEN json_extract(j, '$[0]') END AS rec FROM p),
f AS (SELECT parse_id, file_url, rec, rec IS NOT NULL AS has,
             {", ".join(f"{_text_sql(n)} AS {n}" for n in TEXT_FIELDS)},
             {_flag_sql("ai_risk_mentioned")} AS ai_risk_mentioned,
             CASE WHEN rec IS NOT NULL THEN coalesce({_COUNT_SQL}, 0) END AS num_ai_risk_mentions,
             {", ".join(f"CASE WHEN rec IS NOT NULL THEN coalesce({_flag_sql(n)}, false) END AS {n}" for n in FLAG_FIELDS)},
             {_MENTION_COUNT_SQL} AS mention_count FROM r),
v AS (SELECT *, CASE WHEN has THEN list_filter([{", ".join(f"CASE WHEN {n} IS NULL THEN '{n}' END" for n in REQUIRED_FIELDS)}],
                                                lambda x: x IS NOT NULL)
                     ELSE ['not_a_record'] END AS violations FROM f)
SELECT parse_id, file_url, len(violations) = 0 AS valid, violations, {", ".join(RECORD_COLUMNS)}, mention_count, rec FROM v
"""


RECORD_CONFORM_SQL = f"""
SELECT parse_id, file_url, valid, violations, {", ".join(RECORD_COLUMNS)}, mention_count
FROM ({record_conform_sql()}) c
"""

RECORD_SPLIT_SQL = f"""
SELECT parse_id, file_url, mention_count AS mention_list_size, num_ai_risk_mentions AS stated_count
FROM ({record_conform_sql()}) c WHERE valid
"""
