"""Populations kept up to date by arrivals equal populations built from everything."""

import os

import pytest
from helpers import assert_rows_equal
from pyspark.sql import functions as F

from loanrisk.plans import features as fx
from loanrisk.plans.population_store import HISTORY_FEATURES, PopulationStore
from loanrisk.sources.tables import read_tables

RECENT = {"bureau": "DAYS_CREDIT >= -400", "previous_application": "DAYS_DECISION >= -300", "pos_cash_balance": "MONTHS_BALANCE >= -2",
          "credit_card_balance": "MONTHS_BALANCE >= -1", "installments_payments": "DAYS_ENTRY_PAYMENT >= -60"}


@pytest.mark.parametrize("folder, clients", [("sf0.001", 20), ("odd", 200_000)])
def test_refreshed_store_equals_a_full_build(spark, data_root, tmp_path, monkeypatch, folder, clients):
    monkeypatch.setattr("loanrisk.plans.population_store.BUCKET_CLIENTS", clients)
    if not os.path.isdir(os.path.join(data_root, folder)):
        pytest.skip("no such table folder")
    tables = read_tables(spark, os.path.join(data_root, folder))
    new = {t: F.coalesce(F.expr(rule), F.lit(False)) for t, rule in RECENT.items()}
    store = PopulationStore(spark, str(tmp_path / "store"))
    store.build(tables | {t: tables[t].where(~rule) for t, rule in new.items()})
    before = {r.SK_ID_CURR: r for r in store.populations().collect()}
    arrivals = {t: tables[t].where(rule) for t, rule in new.items()}
    changes = store.refresh(arrivals).collect()
    after = {r.SK_ID_CURR: r for r in store.populations().collect()}
    assert_rows_equal(after.values(), fx.serving_populations(tables).collect())

    arrived = set().union(*({r[0] for r in rows.select("SK_ID_CURR").collect()} for rows in arrivals.values())) & set(before)
    want = [(c, f, before[c][f], after[c][f]) for c in arrived for f in HISTORY_FEATURES]
    assert_rows_equal(changes, want)
    assert arrived and all(before[c] == after[c] for c in set(before) - arrived)
    assert any(old != now for _, _, old, now in want)

    files = sorted(str(p) for p in (tmp_path / "store").rglob("*"))
    assert_rows_equal(store.refresh({t: rows.repartition(3) for t, rows in arrivals.items()}).collect(), changes)
    assert files == sorted(str(p) for p in (tmp_path / "store").rglob("*"))
