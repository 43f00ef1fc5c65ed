"""Extraction payloads: shapes, conforming, defaults, violations and mention lists."""

import json

import pytest

from docfacts.operators import records

# A made-up filing record for the test; the cases below alter it.
GOOD = {"company_name": "Acme", "ticker": "ACM", "filing_type": "10-Q", "filing_date": "2025-05-01",
        "fiscal_year": "2025", "fiscal_quarter": "Q1", "ai_risk_mentioned": True,
        "ai_risk_mentions": [{"risk_category": "Operational", "risk_description": "Outage", "severity_indicator": None,
                              "citation": "p. 3"}],
        "num_ai_risk_mentions": 1}


def payload(spark, results):
    rows = [(f"p{i}", f"https://x.example/{i}.pdf", r) for i, r in enumerate(results)]
    return spark.createDataFrame(rows, "parse_id string, file_url string, results array<string>")


def with_(**changes):
    rec = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            rec.pop(k, None)
        else:
            rec[k] = v
    return json.dumps(rec)


def conform(spark, results):
    return {r["parse_id"]: r for r in records.conform_records(payload(spark, results), keep_mentions=True).collect()}


def test_empty_results_are_skipped(spark):
    df = payload(spark, [None, [], [None], [json.dumps(GOOD)], [json.dumps(GOOD), "{}"]])
    assert sorted((r["parse_id"], r["entries"]) for r in records.skip_empty_results(df).collect()) == [
        ("p2", 1), ("p3", 1), ("p4", 2)]


@pytest.mark.parametrize("text,shape,size", [
    (json.dumps(GOOD), "object", None), ("{}", "object", None), (json.dumps([GOOD, GOOD]), "list", 2),
    ("[]", "not_a_record", 0), ("null", "not_a_record", None), ("7", "not_a_record", None),
    ('{"company_name": "Acme", ', "not_a_record", None), ("[7, {}]", "not_a_record", 2), (None, "not_a_record", None)])
def test_first_entry_shape(spark, text, shape, size):
    out = records.payload_first_record(payload(spark, [[text]])).first()
    assert (out["shape"], out["list_size"]) == (shape, size)


def test_object_and_list_give_the_first_record(spark):
    out = conform(spark, [[json.dumps(GOOD)], [json.dumps([json.loads(with_(ticker="FIRST")), json.loads(with_(ticker="SECOND"))])],
                          [with_(ticker="ONE"), with_(ticker="TWO")]])
    assert out["p0"]["valid"] and out["p0"]["ticker"] == "ACM"
    assert out["p1"]["ticker"] == "FIRST"
    assert out["p2"]["ticker"] == "ONE"


@pytest.mark.parametrize("text", ["[]", "{}", "null", "7", "{broken"])
def test_non_records_are_invalid(spark, text):
    out = conform(spark, [[text]])["p0"]
    assert not out["valid"]
    assert out["violations"] == (["not_a_record"] if text != "{}" else
                                 ["company_name", "ticker", "filing_type", "filing_date", "fiscal_year",
                                  "ai_risk_mentioned"])


def test_missing_required_field_is_named(spark):
    out = conform(spark, [[with_(ticker=KeyError)], [with_(ticker=None)], [with_(ai_risk_mentioned="true")]])
    assert out["p0"]["violations"] == ["ticker"] and not out["p0"]["valid"]
    assert out["p1"]["violations"] == ["ticker"]
    assert out["p2"]["violations"] == ["ai_risk_mentioned"]


def test_types_and_defaults(spark):
    out = conform(spark, [[with_(num_ai_risk_mentions="3", fiscal_year=2025)],
                          [with_(num_ai_risk_mentions=KeyError, fiscal_quarter=KeyError)],
                          [with_(num_ai_risk_mentions=2.5, ai_strategy_mentioned="yes", regulatory_ai_risk=True)],
                          [with_(fiscal_year="FY2025", ai_risk_mentions=None)]])
    assert out["p0"]["num_ai_risk_mentions"] == 3 and out["p0"]["fiscal_year"] == "2025"
    assert out["p1"]["num_ai_risk_mentions"] == 0 and out["p1"]["fiscal_quarter"] is None
    assert out["p1"]["ai_strategy_mentioned"] is False and out["p1"]["regulatory_ai_risk"] is False
    assert out["p2"]["num_ai_risk_mentions"] == 0 and out["p2"]["ai_strategy_mentioned"] is False
    assert out["p2"]["regulatory_ai_risk"] is True
    assert out["p3"]["fiscal_year"] == "FY2025" and out["p3"]["mention_count"] == 0 and out["p3"]["valid"]


def test_stated_count_is_never_recounted(spark):
    two = [GOOD["ai_risk_mentions"][0], {"risk_category": "Ethical", "risk_description": "Bias", "citation": "p. 4"}]
    df = payload(spark, [[with_(num_ai_risk_mentions=5, ai_risk_mentions=two)]])
    out = records.record_split(df).first()
    assert (out["mention_list_size"], out["stated_count"]) == (2, 5)


def test_mentions_keep_order_case_and_nulls_and_skip_non_objects(spark):
    ms = [{"risk_category": "operational", "risk_description": "A", "citation": "p. 1"}, 7,
          {"risk_category": "Operational", "risk_description": "B", "severity_indicator": 3, "citation": None}]
    rec = conform(spark, [[with_(ai_risk_mentions=ms)]])["p0"]
    assert rec["mention_count"] == 2
    assert [tuple(m) for m in rec["mentions"]] == [("operational", "A", None, "p. 1"), ("Operational", "B", "3", None)]


def test_mentions_json_keeps_null_keys(spark):
    from pyspark.sql import functions as F

    df = records.conform_records(payload(spark, [[json.dumps(GOOD)], [with_(ai_risk_mentions=KeyError)]]),
                                 keep_mentions=True)
    out = {r["parse_id"]: json.loads(r["j"]) for r in df.select("parse_id", records.mentions_json(F.col("mentions"))
                                                                 .alias("j")).collect()}
    assert out["p0"] == [{"risk_category": "Operational", "risk_description": "Outage", "severity_indicator": None,
                          "citation": "p. 3"}]
    assert out["p1"] == []


def test_source_file_is_last_segment_whole(spark):
    df = spark.createDataFrame([("https://h/x/b.pdf?x=1",), ("https://h/x/",), ("noslash",)], "file_url string")
    got = dict((r[0], r[1]) for r in records.source_file(df).collect())
    assert got == {"https://h/x/b.pdf?x=1": "b.pdf?x=1", "https://h/x/": "", "noslash": "noslash"}


def test_rejects_tables(spark, tmp_path):
    from docfacts.sources import documents

    df = payload(spark, [[json.dumps(GOOD)], ["[]"], [with_(ticker=KeyError)]])
    valid = records.conform_with_rejects(df, str(tmp_path / "rejects"))
    assert [r["parse_id"] for r in valid.collect()] == ["p0"]
    rejected = {r["parse_id"]: r["violations"] for r in spark.read.parquet(str(tmp_path / "rejects")).collect()}
    assert rejected == {"p1": ["not_a_record"], "p2": ["ticker"]}
    # Made-up documents for the test: one readable, one deliberately invalid UTF-8, one without content.
    docs = spark.createDataFrame([(1, "u1", bytearray(b"ok")), (2, "u2", bytearray(b"\xff")), (3, "u3", None)],
                                 "doc_id long, file_url string, content binary")
    ok = documents.load_documents(docs, str(tmp_path / "doc_rejects"))
    assert [r["doc_id"] for r in ok.collect()] == [1]
    reasons = {r["doc_id"]: r["reason"] for r in spark.read.parquet(str(tmp_path / "doc_rejects")).collect()}
    assert reasons == {2: "invalid_utf8", 3: "no_content"}


def test_fractions_keep_their_point_and_the_last_of_repeated_keys_counts(spark):
    # Made-up payloads for the test.
    text = with_(fiscal_year="Y", ai_risk_mentions="M").replace('"Y"', "2025.0").replace(
        '"M"', '[7, {"risk_category": 4.0, "citation": 3}, {"risk_category": "x"}]')
    repeated = json.dumps(GOOD)[:-1] + ', "ticker": "LAST", "ai_strategy_mentioned": "true"}'
    got = conform(spark, [[text], [f"[{text}, 3]"], [repeated]])
    for name in ("p0", "p1"):
        assert got[name]["fiscal_year"] == "2025.0"
        assert [(m["risk_category"], m["citation"]) for m in got[name]["mentions"]] == [("4.0", "3"), ("x", None)]
    assert got["p2"]["valid"] and got["p2"]["ticker"] == "LAST" and not got["p2"]["ai_strategy_mentioned"]
