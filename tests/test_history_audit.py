"""Each fault on hand-made history rows."""

import json

from loanrisk.plans import history_audit as ha


def test_every_fault_is_counted_and_quarantined(spark, tmp_path):
    make = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    make("application_train", [(1,), (2,)], "SK_ID_CURR long")
    make("application_test", [(3,)], "SK_ID_CURR long")
    make("bureau", [(1, 10), (3, 11), (9, 12), (9, 13)], "SK_ID_CURR long, SK_ID_BUREAU long")
    make("bureau_balance", [(10, "C"), (10, "C"), (12, "0"), (77, None), (77, None), (77, "1"), (78, "1")], "SK_ID_BUREAU long, STATUS string")
    make("previous_application", [(1, 20), (2, 21)], "SK_ID_CURR long, SK_ID_PREV long")
    make("pos_cash_balance", [(1, 20), (2, 20), (2, 20), (5, 99)], "SK_ID_CURR long, SK_ID_PREV long")
    make("installments_payments", [(2, 21), (None, 21)], "SK_ID_CURR long, SK_ID_PREV long")
    make("credit_card_balance", [], "SK_ID_CURR long, SK_ID_PREV long")
    got = {r.table_name: tuple(r)[1:] for r in ha.run_history_audit(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert {t: v[:5] for t, v in got.items()} == {
        "bureau": (4, 0, 2, 1, None), "bureau_balance": (7, 2, 4, 2, None), "previous_application": (2, 0, 0, 0, None),
        "pos_cash_balance": (4, 1, 1, 1, 2), "installments_payments": (2, 0, 0, 0, 1), "credit_card_balance": (0, 0, 0, 0, 0)}
    faulty = [(r.table_name, r.fault, r.copies, json.loads(r.record)) for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()]
    assert ("pos_cash_balance", "wrong client", 2, {"SK_ID_CURR": 2, "SK_ID_PREV": 20}) in [(t, f, c, {k: r.get(k) for k in ("SK_ID_CURR", "SK_ID_PREV")}) for t, f, c, r in faulty if "SK_ID_PREV" in r]
    assert sum(c for *_, c, _ in faulty) == sum(v[2] + (v[4] or 0) for v in got.values())
