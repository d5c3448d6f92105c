import json

import pytest

from loanrisk.operators import requests as rq
from loanrisk.sources.tables import SCHEMAS

# Made up for these tests: a car-owning applicant with a short card history.
VALID = {
    "AMT_ANNUITY": 23817.5, "AMT_GOODS_PRICE": 412500, "PAYMENT_RATE": 0.0562, "OWN_CAR_AGE": 7,
    "CODE_GENDER": "F", "NAME_EDUCATION_TYPE": "Incomplete higher", "DAYS_BIRTH": -14873, "DAYS_EMPLOYED": -2216,
    "EXT_SOURCE_1": 0.48, "EXT_SOURCE_2": 0.655, "EXT_SOURCE_3": 0.37,
    "INSTAL_AMT_PAYMENT_SUM": 88123.25, "INSTAL_DPD_MEAN": 0.4, "POS_CNT_INSTALMENT_FUTURE_MEAN": 6.5,
    "POS_SK_DPD_DEF_MEAN": 0.05, "PREV_CNT_PAYMENT_MEAN": 11.3, "PREV_DAYS_LAST_DUE_1ST_VERSION_MEAN": -341.5,
    "ACTIVE_DAYS_CREDIT_MAX": -77, "CC_CNT_DRAWINGS_ATM_CURRENT_MEAN": 1.25, "CC_CNT_DRAWINGS_CURRENT_VAR": 3.5,
}


def _body(**changes):
    b = dict(VALID)
    for k, v in changes.items():
        if v is ...:
            b.pop(k)
        else:
            b[k] = v
    return json.dumps(b)


CASES = [
    (_body(), []),
    (_body(PAYMENT_RATE=..., CODE_GENDER=None), ["CODE_GENDER:missing", "PAYMENT_RATE:missing"]),
    (_body(INSTAL_DPD_MEAN="two days"), ["INSTAL_DPD_MEAN:type"]),
    (_body(EXT_SOURCE_3=-0.01), ["EXT_SOURCE_3:range"]),
    (_body(DAYS_EMPLOYED="-915.0", EXT_SOURCE_1=None, OWN_CAR_AGE="12"), []),
    (_body(DAYS_EMPLOYED=-0.5, CODE_GENDER="female", note="žluťoučký"), ["CODE_GENDER:enum", "DAYS_EMPLOYED:type"]),
    (_body(AMT_GOODS_PRICE=0, POS_SK_DPD_DEF_MEAN=-2), ["AMT_GOODS_PRICE:range", "POS_SK_DPD_DEF_MEAN:range"]),
    (_body(NAME_EDUCATION_TYPE="incomplete higher"), ["NAME_EDUCATION_TYPE:enum"]),
    # spellings that Java reads as numbers and JSON doesn't
    (_body(AMT_ANNUITY="12d"), ["AMT_ANNUITY:type"]),
    (_body(AMT_ANNUITY="12f"), ["AMT_ANNUITY:type"]),
    (_body(AMT_ANNUITY="0x1p3"), ["AMT_ANNUITY:type"]),
    # bodies that are more or less than one JSON object
    (_body() + " xyz", ["body:json"]),
    (_body() + _body(), ["body:json"]),
    (_body().replace('"', "'"), ["body:json"]),
    (_body()[:-9], ["body:json"]),
    ("[{}]", ["body:json"]),
    ("17", ["body:json"]),
    ("", ["body:json"]),
    (None, ["body:json"]),
]


def test_validation_rules(spark):
    rows = [(f"r{i}", None, "test", b) for i, (b, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, SCHEMAS["score_requests"])
    got = {r["request_id"]: r for r in rq.validate_requests(df).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[f"r{i}"]["violations"] == expected, CASES[i][0]
        assert got[f"r{i}"]["valid"] == (not expected)


def test_encoding_uses_serving_maps(spark):
    df = spark.createDataFrame([("a", None, "t", _body())], SCHEMAS["score_requests"])
    enc = rq.encode_requests(rq.checked_requests(df)).first()
    assert enc["CODE_GENDER"] == rq.SERVING_GENDER_CODES["F"]
    assert enc["NAME_EDUCATION_TYPE"] == rq.SERVING_EDUCATION_CODES["Incomplete higher"] and enc["DAYS_BIRTH"] == -14873.0


@pytest.mark.parametrize("field, raw, value", [
    ("AMT_ANNUITY", " 12,5 ", 12.5), ("DAYS_BIRTH", "-12000.7", -12000.0), ("DAYS_EMPLOYED", "3.9", 3.0),
    ("AMT_ANNUITY", "", None), ("AMT_ANNUITY", "abc", None), ("AMT_ANNUITY", "NaN", None), ("AMT_ANNUITY", "12d", None),
])
def test_coerce_numeric(spark, field, raw, value):
    df = spark.createDataFrame([(field, raw)], "field string, raw string")
    assert rq.coerce_numeric(df).first()["value"] == value


def test_each_body_is_read_once_however_many_fields_are_checked(spark):
    requests = spark.createDataFrame([("r1", _body())], "request_id string, body string")
    encoded = rq.encode_requests(rq.checked_requests(requests))
    plan = encoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert encoded.first().EXT_SOURCE_2 == 0.655


def test_rejected_requests_are_read_once_too(spark):
    requests = spark.createDataFrame([("r1", _body()), ("r2", "17")], "request_id string, body string")
    rejected = rq.checked_requests(requests).where("not valid").select("request_id", "violations")
    assert rejected._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert [tuple(r) for r in rejected.collect()] == [("r2", ["body:json"])]
