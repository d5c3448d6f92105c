"""Declared schemas of the lending tables and the service logs, and their readers.

Every reader applies the declared schema's column order and turns NaN into
NULL, so that NULL is the only missing value downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _D, _S, _I, _B, _TS = (T.LongType(), T.DoubleType(), T.StringType(),
                          T.IntegerType(), T.BooleanType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_APPLICATION_FIELDS = [
    ("SK_ID_CURR", _L), ("TARGET", _I), ("NAME_CONTRACT_TYPE", _S), ("CODE_GENDER", _S),
    ("FLAG_OWN_CAR", _S), ("FLAG_OWN_REALTY", _S), ("CNT_CHILDREN", _L),
    ("AMT_INCOME_TOTAL", _D), ("AMT_CREDIT", _D), ("AMT_ANNUITY", _D), ("AMT_GOODS_PRICE", _D),
    ("NAME_INCOME_TYPE", _S), ("NAME_EDUCATION_TYPE", _S), ("NAME_FAMILY_STATUS", _S),
    ("OCCUPATION_TYPE", _S), ("ORGANIZATION_TYPE", _S), ("DAYS_BIRTH", _L), ("DAYS_EMPLOYED", _L),
    ("DAYS_REGISTRATION", _D), ("DAYS_ID_PUBLISH", _L), ("OWN_CAR_AGE", _D),
    ("CNT_FAM_MEMBERS", _D), ("REGION_RATING_CLIENT", _L),
    ("EXT_SOURCE_1", _D), ("EXT_SOURCE_2", _D), ("EXT_SOURCE_3", _D),
]

# The 20 request fields in the order the scoring service logs them.
REQUEST_FIELDS: list[tuple[str, T.DataType]] = [
    ("EXT_SOURCE_1", _D), ("EXT_SOURCE_2", _D), ("EXT_SOURCE_3", _D), ("AMT_ANNUITY", _D),
    ("AMT_GOODS_PRICE", _D), ("DAYS_BIRTH", _L), ("DAYS_EMPLOYED", _L), ("PAYMENT_RATE", _D),
    ("OWN_CAR_AGE", _D), ("CODE_GENDER", _S), ("NAME_EDUCATION_TYPE", _S),
    ("INSTAL_DPD_MEAN", _D), ("INSTAL_AMT_PAYMENT_SUM", _D), ("POS_CNT_INSTALMENT_FUTURE_MEAN", _D),
    ("POS_SK_DPD_DEF_MEAN", _D), ("PREV_CNT_PAYMENT_MEAN", _D),
    ("PREV_DAYS_LAST_DUE_1ST_VERSION_MEAN", _D), ("ACTIVE_DAYS_CREDIT_MAX", _D),
    ("CC_CNT_DRAWINGS_ATM_CURRENT_MEAN", _D), ("CC_CNT_DRAWINGS_CURRENT_VAR", _D),
]

SCHEMAS: dict[str, T.StructType] = {
    "application_train": _schema(*_APPLICATION_FIELDS),
    "application_test": _schema(*[f for f in _APPLICATION_FIELDS if f[0] != "TARGET"]),
    "bureau": _schema(
        ("SK_ID_CURR", _L), ("SK_ID_BUREAU", _L), ("CREDIT_ACTIVE", _S), ("CREDIT_CURRENCY", _S),
        ("DAYS_CREDIT", _L), ("CREDIT_DAY_OVERDUE", _L), ("DAYS_CREDIT_ENDDATE", _D),
        ("DAYS_ENDDATE_FACT", _D), ("AMT_CREDIT_MAX_OVERDUE", _D), ("CNT_CREDIT_PROLONG", _L),
        ("AMT_CREDIT_SUM", _D), ("AMT_CREDIT_SUM_DEBT", _D), ("AMT_CREDIT_SUM_LIMIT", _D),
        ("AMT_CREDIT_SUM_OVERDUE", _D), ("CREDIT_TYPE", _S), ("DAYS_CREDIT_UPDATE", _L),
        ("AMT_ANNUITY", _D)),
    "bureau_balance": _schema(("SK_ID_BUREAU", _L), ("MONTHS_BALANCE", _L), ("STATUS", _S)),
    "previous_application": _schema(
        ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("NAME_CONTRACT_TYPE", _S), ("AMT_ANNUITY", _D),
        ("AMT_APPLICATION", _D), ("AMT_CREDIT", _D), ("AMT_DOWN_PAYMENT", _D),
        ("AMT_GOODS_PRICE", _D), ("WEEKDAY_APPR_PROCESS_START", _S),
        ("HOUR_APPR_PROCESS_START", _L), ("RATE_DOWN_PAYMENT", _D), ("NAME_CASH_LOAN_PURPOSE", _S),
        ("NAME_CONTRACT_STATUS", _S), ("DAYS_DECISION", _L), ("NAME_PAYMENT_TYPE", _S),
        ("CODE_REJECT_REASON", _S), ("NAME_CLIENT_TYPE", _S), ("NAME_PRODUCT_TYPE", _S),
        ("CHANNEL_TYPE", _S), ("NAME_YIELD_GROUP", _S), ("CNT_PAYMENT", _D),
        ("DAYS_FIRST_DRAWING", _D), ("DAYS_FIRST_DUE", _D), ("DAYS_LAST_DUE_1ST_VERSION", _D),
        ("DAYS_LAST_DUE", _D), ("DAYS_TERMINATION", _D), ("NFLAG_INSURED_ON_APPROVAL", _D)),
    "pos_cash_balance": _schema(
        ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("MONTHS_BALANCE", _L), ("CNT_INSTALMENT", _D),
        ("CNT_INSTALMENT_FUTURE", _D), ("NAME_CONTRACT_STATUS", _S), ("SK_DPD", _L),
        ("SK_DPD_DEF", _L)),
    "installments_payments": _schema(
        ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("NUM_INSTALMENT_VERSION", _D),
        ("NUM_INSTALMENT_NUMBER", _L), ("DAYS_INSTALMENT", _D), ("DAYS_ENTRY_PAYMENT", _D),
        ("AMT_INSTALMENT", _D), ("AMT_PAYMENT", _D)),
    "credit_card_balance": _schema(
        ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("MONTHS_BALANCE", _L), ("AMT_BALANCE", _D),
        ("AMT_CREDIT_LIMIT_ACTUAL", _L), ("AMT_DRAWINGS_ATM_CURRENT", _D),
        ("AMT_DRAWINGS_CURRENT", _D), ("AMT_PAYMENT_CURRENT", _D), ("AMT_INST_MIN_REGULARITY", _D),
        ("CNT_DRAWINGS_ATM_CURRENT", _D), ("CNT_DRAWINGS_CURRENT", _L),
        ("CNT_INSTALMENT_MATURE_CUM", _D), ("NAME_CONTRACT_STATUS", _S), ("SK_DPD", _L),
        ("SK_DPD_DEF", _L)),
    "api_calls": _schema(
        ("event", _S), ("request_id", _S), ("timestamp", _TS), ("method", _S), ("path", _S),
        ("status_code", _I), ("latency_ms", _D), ("is_error", _B), ("client_host", _S)),
    "predictions": _schema(
        ("event", _S), ("request_id", _S), ("timestamp", _TS),
        ("inputs", _schema(*REQUEST_FIELDS)), ("probability", _D), ("prediction_label", _S),
        ("latency_ms", _D), ("inference_ms", _D), ("cpu_percent", _D), ("memory_mb", _D),
        ("memory_delta_mb", _D), ("model_version", _S), ("success", _B), ("error", _S)),
    "score_requests": _schema(
        ("request_id", _S), ("received_at", _TS), ("source", _S), ("body", _S)),
    "column_descriptions": _schema(
        ("Table", _S), ("Row", _S), ("Description", _S), ("Special", _S)),
}

LENDING_TABLES = [
    "application_train", "application_test", "bureau", "bureau_balance",
    "previous_application", "pos_cash_balance", "installments_payments", "credit_card_balance",
]

HISTORY_TABLES = LENDING_TABLES[2:]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every top-level double column, in one projection."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(f"`{f.name}`")
            cols.append(F.when(~F.isnan(c), c).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project a frame onto the declared schema of table `name` (order and types)."""
    schema = SCHEMAS[name]
    present = set(df.columns)
    cols = [
        (F.col(f"`{f.name}`").cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return nan_to_null(df.select(*cols))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as `{root}/{name}.parquet` under its declared schema."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return conform(df, name)


def read_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Read several tables; lazily, so unused columns are pruned from every scan."""
    return {n: read_table(spark, root, n) for n in (names or LENDING_TABLES)}
