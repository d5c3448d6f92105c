import math

import pytest
from pyspark.sql import functions as F

from helpers import assert_rows_equal
from loanrisk.plans import feature_jobs as fj
from loanrisk.plans import features as fx
from loanrisk.sources.tables import SCHEMAS, conform


@pytest.mark.parametrize("job, sql", [
    (fj.run_default_rate_by_education, fx.DEFAULT_RATE_BY_EDUCATION_SQL),
    (fj.run_installment_lateness, fx.INSTALLMENT_LATENESS_SQL),
    (fj.run_installments_rollup, fx.INSTALLMENTS_ROLLUP_SQL),
    (fj.run_bureau_rollup, fx.BUREAU_ROLLUP_SQL),
    (fj.run_bureau_active_closed, fx.BUREAU_ACTIVE_CLOSED_SQL),
    (fj.run_previous_application_rollup, fx.PREVIOUS_APPLICATION_ROLLUP_SQL),
    (fj.run_category_vocabulary, fx.CATEGORY_VOCABULARY_SQL),
    (fj.run_application_features, fx.APPLICATION_FEATURES_SQL),
    (fj.run_pos_cash_rollup, fx.POS_CASH_ROLLUP_SQL),
    (fj.run_credit_card_rollup, fx.CREDIT_CARD_ROLLUP_SQL),
    (fj.run_serving_populations, fx.SERVING_POPULATIONS_SQL),
])
def test_jobs_match_reference_sql(spark, sf01, duck, job, sql):
    assert_rows_equal(job(spark, sf01).collect(), duck.execute(sql).fetchall())


def _apps(spark, rows):
    cols = ["SK_ID_CURR", "TARGET", "CODE_GENDER", "NAME_EDUCATION_TYPE", "NAME_CONTRACT_TYPE",
            "DAYS_EMPLOYED", "DAYS_BIRTH", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "CNT_FAM_MEMBERS"]
    types = {"SK_ID_CURR": "long", "TARGET": "int", "CODE_GENDER": "string", "NAME_EDUCATION_TYPE": "string",
             "NAME_CONTRACT_TYPE": "string"}
    df = spark.createDataFrame(rows, ", ".join(f"{c} {types.get(c, 'double')}" for c in cols))
    return conform(df, "application_train")


def test_application_cleaning(spark):
    rows = [(i, i % 2, "XNA" if i == 3 else ("M" if i % 2 else "F"), "Higher education", "Cash loans",
             365243.0 if i < 5 else -100.0 * i, -10000.0 - i, 100000.0, 200000.0 if i != 7 else 0.0, 9000.0,
             float(1 + i % 4)) for i in range(10)]
    rows.append((10, 0, None, None, None, -50.0, -9000.0, 1.0, 2.0, 3.0, None))
    train = _apps(spark, rows)
    test = conform(train.drop("TARGET").limit(0), "application_test")
    out = {r["SK_ID_CURR"]: r for r in fx.application_features(train, test).collect()}
    assert 3 not in out and 10 in out and len(out) == 10
    assert all(out[i]["DAYS_EMPLOYED"] is None for i in (0, 1, 2, 4))
    assert out[8]["DAYS_EMPLOYED_PERC"] == pytest.approx(800.0 / 10008.0)
    assert out[7]["INCOME_CREDIT_PERC"] is None and out[7]["PAYMENT_RATE"] is None
    assert out[10]["INCOME_PER_PERSON"] is None and out[10]["NAME_EDUCATION_TYPE"] == 0.0
    assert out[0]["NAME_EDUCATION_TYPE"] == 4.0
    codes = {r["SK_ID_CURR"]: r["CODE_GENDER"] for r in out.values()}
    assert codes[0] == 0.0 and codes[1] == 1.0 and codes[10] == 2.0  # F < M < missing in code-point order
    for r in out.values():
        for v in r.asDict().values():
            assert not (isinstance(v, float) and math.isinf(v))


@pytest.mark.parametrize("raw, clean", [
    ("NAME_CONTRACT_STATUS_Cash loans", "NAME_CONTRACT_STATUS_Cash_loans"),
    ("A  B", "A_B"), ("  A B ", "A_B"), ("CHANNEL_TYPE_AP+ (Cash loan)", "CHANNEL_TYPE_AP+_(Cash_loan)"),
    ("X_Regional / Local", "X_Regional_Local"), ("a,b:c\\d-e", "a_b_c_d_e"),
])
def test_sanitize_names(spark, raw, clean):
    got = spark.createDataFrame([(raw,)], "n string").select(fx.sanitize_name(F.col("n"))).first()[0]
    assert got == clean


def test_infinite_ratio_clears_max_mean_var_but_not_min(spark):
    schema = SCHEMAS["previous_application"]
    rows = [{"SK_ID_PREV": i, "SK_ID_CURR": 1, "AMT_APPLICATION": 100.0, "AMT_CREDIT": c,
             "NAME_CONTRACT_STATUS": "Approved"} for i, c in enumerate([50.0, 0.0, 200.0])]
    rows.append({"SK_ID_PREV": 9, "SK_ID_CURR": 2, "AMT_APPLICATION": 0.0, "AMT_CREDIT": 0.0,
                 "NAME_CONTRACT_STATUS": "Refused"})
    df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    out = {r["SK_ID_CURR"]: r for r in fx.previous_application_rollup(df).collect()}
    assert out[1]["PREV_APP_CREDIT_PERC_MIN"] == 0.5
    assert out[1]["PREV_APP_CREDIT_PERC_MAX"] is None
    assert out[1]["PREV_APP_CREDIT_PERC_MEAN"] is None and out[1]["PREV_APP_CREDIT_PERC_VAR"] is None
    assert out[2]["PREV_APP_CREDIT_PERC_MIN"] is None
    seg = {r["SK_ID_CURR"]: r for r in fx.previous_approved_refused(df).collect()}
    assert seg[1]["REFUSED_AMT_CREDIT"] is None and seg[2]["APPROVED_CNT_PAYMENT"] is None
    assert seg[2]["REFUSED_CNT_PAYMENT"]["SUM"] == 0.0


def test_unpaid_instalment_is_neither_late_nor_early(spark):
    schema = SCHEMAS["installments_payments"]
    rows = [(1, 7, 1.0, 1, -10.0, None, 100.0, None), (1, 7, 1.0, 2, -10.0, -5.0, 100.0, 100.0),
            (1, 7, 1.0, 2, -10.0, -5.0, 100.0, 100.0), (1, 7, 2.0, 3, -10.0, -12.0, 0.0, 10.0)]
    df = spark.createDataFrame(rows, schema)
    lat = fx.installment_lateness(df).orderBy("NUM_INSTALMENT_NUMBER").collect()
    assert lat[0]["DPD"] is None and lat[0]["DBD"] is None and lat[0]["PAYMENT_DIFF"] is None
    assert lat[1]["DPD"] == 5.0 and lat[3]["DBD"] == 2.0 and lat[3]["PAYMENT_PERC"] == float("inf")
    r = fx.installments_rollup(df).first()
    assert r["INSTAL_COUNT"] == 4 and r["INSTAL_DPD_MEAN"] == pytest.approx(10 / 3)
    assert r["INSTAL_PAYMENT_PERC_MAX"] is None and r["INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE"] == 2
    assert r["INSTAL_AMT_PAYMENT_SUM"] == 210.0


def test_segments_distinguish_empty_from_all_null(spark):
    schema = SCHEMAS["bureau"]
    base = {f.name: None for f in schema.fields}
    rows = []
    for i, (client, status, limit) in enumerate([(1, "Active", None), (1, "Closed", 5.0), (2, "Closed", None)]):
        r = dict(base, SK_ID_CURR=client, SK_ID_BUREAU=i, CREDIT_ACTIVE=status, AMT_CREDIT_SUM_LIMIT=limit,
                 DAYS_CREDIT=-i, CNT_CREDIT_PROLONG=0)
        rows.append(tuple(r[f.name] for f in schema.fields))
    bureau = spark.createDataFrame(rows, schema)
    bb = spark.createDataFrame([(0, -1, "C"), (0, -2, "X"), (0, -2, "X"), (99, 0, "0")], SCHEMAS["bureau_balance"])
    out = {r["SK_ID_CURR"]: r for r in fx.bureau_active_closed(bureau, bb).collect()}
    assert out[1]["ACTIVE_AMT_CREDIT_SUM_LIMIT_SUM"] == 0.0
    assert out[2]["ACTIVE_AMT_CREDIT_SUM_LIMIT_SUM"] is None and out[2]["ACTIVE_DAYS_CREDIT_MIN"] is None
    assert out[1]["ACTIVE_MONTHS_BALANCE_SIZE_SUM"] == 3.0
    shares = {r["SK_ID_BUREAU"]: r["STATUS_SHARES"] for r in fx.bureau_balance_rollup(bb).collect()}
    assert shares[0] == {"C": pytest.approx(1 / 3), "X": pytest.approx(2 / 3)} and 99 in shares


def test_category_shares_sum_to_one(spark, sf01):
    df = fj.run_category_shares(spark, sf01)
    sums = df.groupBy("SK_ID_CURR", "source_table", "column_name").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_feature_table_reload(spark, sf01, tmp_path):
    path = str(tmp_path / "features")
    first = fj.run_client_feature_table(spark, sf01, path)
    again = fj.run_client_feature_table(spark, sf01, path, reuse=True)
    assert first.count() == again.count() == fj.run_application_features(spark, sf01).count()
    row = again.first()
    assert "INSTAL_COUNT" in row["FEATURES"] and "CC_COUNT" in row["FEATURES"]
