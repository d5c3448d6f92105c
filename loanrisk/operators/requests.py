"""Validation, coercion and encoding of raw scoring requests.

Bodies are parsed once with a struct of 20 string fields, so numbers sent as
JSON numbers or as text arrive alike and every rule is a column expression.
Each request gets the sorted list of all its violations ('FIELD:rule'), which
splits the stream into typed valid rows and a quarantine table without any
per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.functions.columns import (
    EDUCATION_LEVELS, POS_INF, SERVING_EDUCATION_CODES, SERVING_GENDER_CODES, map_lookup,
)
from loanrisk.sources.tables import REQUEST_FIELDS

FIELD_NAMES = [n for n, _ in REQUEST_FIELDS]
TEXT_FIELDS = ["CODE_GENDER", "NAME_EDUCATION_TYPE"]
WHOLE_FIELDS = ["DAYS_BIRTH", "DAYS_EMPLOYED"]
NUMERIC_FIELDS = [n for n in FIELD_NAMES if n not in TEXT_FIELDS]

# Fields a request must carry (absent or null is 'missing').
REQUIRED_FIELDS = [
    "EXT_SOURCE_2", "AMT_ANNUITY", "AMT_GOODS_PRICE", "DAYS_BIRTH", "PAYMENT_RATE", "CODE_GENDER",
    "NAME_EDUCATION_TYPE", "INSTAL_DPD_MEAN", "INSTAL_AMT_PAYMENT_SUM", "POS_CNT_INSTALMENT_FUTURE_MEAN",
    "POS_SK_DPD_DEF_MEAN", "PREV_CNT_PAYMENT_MEAN", "PREV_DAYS_LAST_DUE_1ST_VERSION_MEAN",
]
# Range rules: EXT_SOURCE_* in [0, 1]; strictly positive amounts; non-negative history figures.
UNIT_INTERVAL = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
POSITIVE = ["AMT_ANNUITY", "AMT_GOODS_PRICE", "PAYMENT_RATE"]
NON_NEGATIVE = ["OWN_CAR_AGE", "INSTAL_DPD_MEAN", "INSTAL_AMT_PAYMENT_SUM", "POS_CNT_INSTALMENT_FUTURE_MEAN",
                "POS_SK_DPD_DEF_MEAN", "PREV_CNT_PAYMENT_MEAN", "CC_CNT_DRAWINGS_ATM_CURRENT_MEAN",
                "CC_CNT_DRAWINGS_CURRENT_VAR"]
GENDERS = ["M", "F"]

BODY_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in FIELD_NAMES])


# A decimal number as JSON writes it; text may also have a leading plus sign or no digit before the point.
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _json_values(body: Column) -> Column:
    """The JSON values of a body, each with its fields as text.

    Spark's parser stops at the end of the first value, so the body is read as
    the only element of an array: anything after it then breaks the array.
    """
    return F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(BODY_SCHEMA), {"allowSingleQuotes": "false"})


def _only(values: Column) -> Column:
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def parse_body(body: Column) -> Column:
    """The body's fields as text; NULL unless the whole body is one JSON value."""
    return _only(_json_values(body))


def _once(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are worked out once a row, however often later ones and filters use them.

    Spark would put their expressions in the place of each use otherwise, but not across a generator.
    """
    return rows.select("*", F.inline(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))


def _number(raw: Column) -> Column:
    return F.when(raw.rlike(NUMBER), raw.try_cast("double"))


def _finite(v: Column) -> Column:
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(POS_INF)), v)


def field_checks(raw: Column, num: Column, name: str) -> tuple[Column, Column]:
    """(typed value or NULL, array of this field's violations) of a field's text and the finite number in it."""
    missing = raw.isNull()
    checks: list[Column] = []
    if name in REQUIRED_FIELDS:
        checks.append(F.when(missing, F.lit(f"{name}:missing")))
    if name in TEXT_FIELDS:
        allowed = GENDERS if name == "CODE_GENDER" else EDUCATION_LEVELS
        bad = ~missing & ~raw.isin(*allowed)
        checks.append(F.when(bad, F.lit(f"{name}:enum")))
        return F.when(~missing & ~bad, raw), F.array(*checks)
    bad_type = ~missing & num.isNull()
    if name in WHOLE_FIELDS:
        bad_type = bad_type | (~missing & num.isNotNull() & ((num % F.lit(1.0)) != 0))
    checks.append(F.when(bad_type, F.lit(f"{name}:type")))
    ok = ~missing & ~bad_type
    out_of_range = None
    if name in UNIT_INTERVAL:
        out_of_range = (num < 0) | (num > 1)
    elif name in POSITIVE:
        out_of_range = num <= 0
    elif name in NON_NEGATIVE:
        out_of_range = num < 0
    if out_of_range is not None:
        checks.append(F.when(ok & out_of_range, F.lit(f"{name}:range")))
        ok = ok & ~out_of_range
    typed = num.try_cast("long") if name in WHOLE_FIELDS else num
    return F.when(ok, typed), F.array(*checks)


def checked_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Requests with `valid`, sorted distinct `violations` and the 20 typed fields (NULL if invalid)."""
    parsed = _once(requests, {"_values": _json_values(F.col(body)), "_keys": F.json_object_keys(F.col(body))})
    fields = _only(F.col("_values"))
    read = _once(parsed, {"_p": fields, "_obj": F.col("_keys").isNotNull() & fields.isNotNull()})
    read = _once(read, {f"_n_{n}": _number(F.col("_p")[n]) for n in NUMERIC_FIELDS})
    read = _once(read, {f"_f_{n}": _finite(F.col(f"_n_{n}")) for n in NUMERIC_FIELDS})
    typed, problems = {}, []
    for name in FIELD_NAMES:
        value, issues = field_checks(F.col("_p")[name], F.col(f"_f_{name}"), name)
        typed[name] = F.when(F.col("_obj"), value)
        problems.append(issues)
    violations = F.when(
        F.col("_obj"), F.array_sort(F.array_distinct(F.array_compact(F.concat(*problems))))
    ).otherwise(F.array(F.lit("body:json")))
    checked = _once(read, {"violations": violations} | typed)
    return checked.select(*requests.columns, (F.size("violations") == 0).alias("valid"), "violations", *FIELD_NAMES)


def validate_requests(requests: DataFrame) -> DataFrame:
    """request_id, received_at, valid, violations for every request."""
    return checked_requests(requests).select("request_id", "received_at", "valid", "violations")


def write_validated(checked: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Valid requests as typed rows; rejected ones with their violations to the quarantine."""
    checked.where("valid").select("request_id", "received_at", *FIELD_NAMES).write.mode("append").parquet(valid_path)
    checked.where("NOT valid").select("request_id", "received_at", "source", "body", "violations") \
        .write.mode("append").parquet(quarantine_path)


def encoded_fields(source: str = "") -> list[Column]:
    """The model's 20 numeric inputs under the fixed serving code maps; source: a struct column that holds the fields. Unknown labels are null."""
    codes = {"CODE_GENDER": SERVING_GENDER_CODES, "NAME_EDUCATION_TYPE": SERVING_EDUCATION_CODES}
    fields = [(name, F.col(f"{source}.{name}" if source else name)) for name in FIELD_NAMES]
    return [(map_lookup(codes[name], c) if name in codes else c).cast("double").alias(name) for name, c in fields]


def encode_requests(checked: DataFrame) -> DataFrame:
    """The model's 20 numeric inputs for valid requests, under the fixed serving code maps."""
    return checked.where("valid").select("request_id", *encoded_fields())


def coerce_numeric(values: DataFrame, field: str = "field", raw: str = "raw",
                   whole_fields: list[str] = WHOLE_FIELDS) -> DataFrame:
    """Adds `value`: trimmed text with ',' read as '.', NULL if unreadable, day counts truncated."""
    text = F.translate(F.trim(F.col(raw)), ",", ".")
    num = _finite(_number(F.when(text != "", text)))
    truncated = num - (num % F.lit(1.0))
    value = F.when(F.col(field).isin(*whole_fields), truncated).otherwise(num)
    return values.withColumn("value", value)
