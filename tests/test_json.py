"""JSON metadata queries checked against a plain-Python reading of the same documents."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerlens.functions import json as js
from ledgerlens.operators import layout
from ledgerlens.plans import metadata
from ledgerlens.sources.tables import LEDGER_SCHEMAS
from tests.conftest import data_dir

# Documents made up for the test: repeated keys, a cut-off document, JSON
# null, a score written as text, nested arrays and an empty object.
DOCS = [
    ("t1", '{"priority":"urgent","channel":"web","risk":{"score":42},"tags":["card","intl"]}'),
    ("t2", '{"priority":"low","priority":"urgent","tags":["intl"]}'),
    ("t3", '{"priority":null,"risk":{"score":null}}'),
    ("t4", '{"priority":"urgent","risk":{"score":"99"},"tags":[["intl"]]}'),
    ("t5", '{"priority":"high","risk":{"score":99}, "tags":[]}'),
    ("t6", '{"priority":"urgent","tags":["intl"'),
    ("t7", None),
    ("t8", '["priority","urgent"]'),
    ("t9", '{"risk":{"score":99.0,"level":{"a":[1,2,{"b":true}]}},"note":"x"}'),
    ("t10", '{"priority":"URGENT","tags":["INTL","intl","intl"],"extra":{}}'),
    ("t11", '{"risk":{"score":1e2},"tags":[1.50,2]}'),
    ("t12", '{"risk":{"score":1.5e-11},"tags":[-0.0,1e30,-12.5e1]}'),
    ("t13", '{"risk":{"score":0.000000000015},"tags":[1000000000000000000000000000000,0,5.6843418860808015e-14]}'),
]


def _load(text):
    if text is None:
        return None
    try:
        return json.loads(text, object_pairs_hook=lambda pairs: dict(pairs), parse_float=Decimal)
    except json.JSONDecodeError:
        return None


def _same_scalar(a, b) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return isinstance(a, bool) and isinstance(b, bool) and a == b
    if isinstance(a, (int, Decimal)) and isinstance(b, (int, Decimal)):
        return Decimal(a) == Decimal(b)
    return type(a) is type(b) and a == b


def _contains(value, pattern) -> bool:
    if isinstance(pattern, dict):
        return isinstance(value, dict) and all(k in value and _contains(value[k], p) for k, p in pattern.items())
    if isinstance(pattern, list):
        return isinstance(value, list) and all(any(_contains(v, p) for v in value) for p in pattern)
    if pattern is None:
        return value is None and not isinstance(value, (dict, list))
    return not isinstance(value, (dict, list)) and value is not None and _same_scalar(value, pattern)


def _text(value):
    if value is None:
        return None
    if isinstance(value, (dict, list)):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def _leaves(value, path=""):
    if isinstance(value, dict):
        for k, v in value.items():
            yield from _leaves(v, f"{path}.{k}" if path else k)
    elif isinstance(value, list):
        for v in value:
            yield from _leaves(v, path)
    else:
        yield path, value


def _txns(spark, docs):
    rows = [(i, "a1", None, Decimal("1.00"), "credit", None, "settled", 1, d) for i, d in docs]
    return spark.createDataFrame(rows, LEDGER_SCHEMAS["txns"])


@pytest.mark.parametrize(
    "pattern",
    [
        {"priority": "urgent", "tags": ["intl"]},
        {"risk": {"score": 99}},
        {"priority": None},
        {"tags": []},
        {"risk": {}},
        {"tags": [["intl"]]},
        {"risk": {"level": {"a": [{"b": True}, 2]}}},
        {"risk": {"score": 1.5e-11}},
        {"tags": [1e30, 0]},
        {"tags": [-125]},
    ],
)
def test_contains_matches_brute_force(spark, pattern):
    got = {r["id"] for r in metadata.containing(_txns(spark, DOCS), pattern).collect()}
    expected = {i for i, d in DOCS if _load(d) is not None and _contains(_load(d), _load(json.dumps(pattern)))}
    assert got == expected


def test_containment_on_real_metadata(spark):
    location = data_dir("sf0.01")
    table = pq.read_table(f"{location}/txns.parquet", columns=["id", "metadata"]).to_pylist()
    pattern = {"priority": "urgent", "tags": ["intl"]}
    expected = Counter(r["id"] for r in table if _load(r["metadata"]) is not None
                       and _contains(_load(r["metadata"]), pattern))
    txns = spark.read.schema(LEDGER_SCHEMAS["txns"]).parquet(f"{location}/txns.parquet")
    got = Counter(r["id"] for r in metadata.containing(txns, pattern).collect())
    assert got == expected and got


def test_field_json_and_text(spark):
    df = _txns(spark, DOCS)
    as_json = {r["id"]: (r["risk_json"], r["priority_json"]) for r in metadata.risk_and_priority_json(df).collect()}
    as_text = {r["id"]: (r["priority"], r["risk_score"]) for r in metadata.priority_and_score_text(df).collect()}
    for i, d in DOCS:
        doc = _load(d)
        obj = doc if isinstance(doc, dict) else None
        risk = obj.get("risk", "missing") if obj is not None else "missing"
        prio = obj.get("priority", "missing") if obj is not None else "missing"
        risk_json, prio_json = as_json[i]
        assert (risk_json is None) == (risk == "missing")
        if risk != "missing":
            assert json.loads(risk_json, parse_float=Decimal) == risk
        assert (prio_json is None) == (prio == "missing")
        if prio != "missing":
            assert json.loads(prio_json) == prio
        score = risk.get("score") if isinstance(risk, dict) else None
        assert as_text[i][0] == (None if prio == "missing" else _text(prio))
        got_score = as_text[i][1]
        assert (got_score is None) == (score is None)
        if score is not None:
            assert Decimal(got_score) == Decimal(str(score))


def test_priority_totals_groups_every_row(spark):
    out = metadata.priority_totals(_txns(spark, DOCS)).collect()
    counts = {r["priority"]: r["tx_count"] for r in out}
    assert counts == {"urgent": 3, "high": 1, "URGENT": 1, None: 8}


def test_postings_hold_every_leaf_and_narrow_search(spark):
    df = _txns(spark, DOCS)
    postings = layout.json_leaves(df, "id", "metadata")
    got = {(r["id"], r["path"], r["value"]) for r in postings.collect()}
    expected = set()
    for i, d in DOCS:
        doc = _load(d)
        if doc is None:
            continue
        for path, value in _leaves(doc):
            expected.add((i, path, value))
    assert {v for i, p, v in got if (i, p) == ("t12", "tags")} == {"0", "1" + "0" * 30, "-125"}
    assert ("t12", "risk.score", "0.000000000015") in got
    normalised = {(i, p, json.loads(v, parse_float=Decimal)) for i, p, v in got}
    assert normalised == {(i, p, v) for i, p, v in expected}
    for pattern in (
        {"priority": "urgent", "tags": ["intl"]}, {"risk": {"score": 99}}, {"tags": []},
        {"risk": {"score": 100}}, {"tags": [1.5]}, {"risk": {"score": 100.0}},
        {"risk": {"score": 1.5e-11}}, {"tags": [1e30]}, {"tags": [5.6843418860808015e-14]}, {"tags": [1.5, 1.50, 2.0, 2]},
    ):
        via_index = {r["id"] for r in layout.contains_via_postings(df, postings, "metadata", pattern).collect()}
        scan = {r["id"] for r in metadata.containing(df, pattern).collect()}
        assert via_index == scan and (scan or "priority" in pattern)


def test_containment_parses_each_document_once(spark):
    found = metadata.containing(_txns(spark, DOCS), {"priority": "urgent", "tags": ["intl"]})
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") + plan.count("try_parse_json") == 1


def test_pattern_leaves():
    assert sorted(js.pattern_leaves({"a": {"b": [1, "x"]}, "c": None})) == [("a.b", "\"x\""), ("a.b", "1"), ("c", "null")]


def test_indexed_search_equals_scan_on_real_data(spark):
    from ledgerlens import jobs

    location = data_dir("sf0.01")
    indexed = [tuple(r) for r in jobs.json_contains_indexed(spark, location).collect()]
    scanned = [tuple(r) for r in jobs.json_contains(spark, location).collect()]
    assert Counter(indexed) == Counter(scanned) and scanned
