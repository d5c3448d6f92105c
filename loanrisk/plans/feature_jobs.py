"""Feature jobs over a folder of lending tables: each takes (spark, root) and returns a DataFrame.

`root` holds one Parquet file per table (`{root}/{table}.parquet`).  Jobs that
store results write them below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators import split as sp
from loanrisk.plans import features as fx
from loanrisk.session import shared_dir
from loanrisk.sources.tables import HISTORY_TABLES, LENDING_TABLES, read_table, read_tables


def run_default_rate_by_education(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["application_train", "installments_payments"])
    return fx.default_rate_by_education(t["application_train"], t["installments_payments"])


def run_application_features(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["application_train", "application_test"])
    return fx.application_features(t["application_train"], t["application_test"])


def run_category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["application_train", "application_test"])
    return fx.category_vocabulary(t["application_train"], t["application_test"])


def run_installment_lateness(spark: SparkSession, root: str) -> DataFrame:
    rows = fx.installment_lateness(read_table(spark, root, "installments_payments"))
    return rows.select("SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER",
                       "PAYMENT_PERC", "PAYMENT_DIFF", "DPD", "DBD")


def run_installments_rollup(spark: SparkSession, root: str) -> DataFrame:
    return fx.installments_rollup(read_table(spark, root, "installments_payments"))


def run_bureau_balance_rollup(spark: SparkSession, root: str) -> DataFrame:
    return fx.bureau_balance_rollup(read_table(spark, root, "bureau_balance"))


def run_bureau_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["bureau", "bureau_balance"])
    return fx.bureau_rollup(t["bureau"], t["bureau_balance"])


def run_bureau_active_closed(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["bureau", "bureau_balance"])
    return fx.bureau_active_closed(t["bureau"], t["bureau_balance"])


def run_previous_application_rollup(spark: SparkSession, root: str) -> DataFrame:
    return fx.previous_application_rollup(read_table(spark, root, "previous_application"))


def run_previous_approved_refused(spark: SparkSession, root: str) -> DataFrame:
    return fx.previous_approved_refused(read_table(spark, root, "previous_application"))


def run_pos_cash_rollup(spark: SparkSession, root: str) -> DataFrame:
    return fx.pos_cash_rollup(read_table(spark, root, "pos_cash_balance"))


def run_credit_card_rollup(spark: SparkSession, root: str) -> DataFrame:
    return fx.credit_card_rollup(read_table(spark, root, "credit_card_balance"))


def run_category_shares(spark: SparkSession, root: str) -> DataFrame:
    return fx.category_shares(read_tables(spark, root, HISTORY_TABLES))


def run_sanitize_columns(spark: SparkSession, root: str) -> DataFrame:
    return fx.sanitize_columns(read_tables(spark, root, HISTORY_TABLES))


def run_client_feature_table(spark: SparkSession, root: str, path: str | None = None,
                             reuse: bool = False) -> DataFrame:
    """Builds and stores the feature table (or reloads it with `reuse`)."""
    path = path or shared_dir(spark, "client_features")
    return fx.client_feature_table(spark, read_tables(spark, root), path, reuse)


def run_serving_populations(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Writes the reference and current populations and returns both, re-read."""
    folder = folder or shared_dir(spark, "serving_populations")
    frame = fx.serving_populations(read_tables(spark, root))
    ref, cur = f"{folder}/reference", f"{folder}/current"
    fx.write_serving_populations(frame, ref, cur)
    cols = [fx.KEY, "population"] + fx.SERVING_FEATURES
    return (spark.read.parquet(ref).withColumn("population", F.lit("reference"))
            .unionByName(spark.read.parquet(cur).withColumn("population", F.lit("current")))
            .select(*cols))


def history_rows(tables: dict[str, DataFrame], clients: DataFrame) -> DataFrame:
    """Per client, rows in the five client-keyed history tables plus their balance rows."""
    key = fx.KEY
    parts = [tables[t].join(clients, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
             for t in ["bureau", "previous_application", "pos_cash_balance",
                       "installments_payments", "credit_card_balance"]]
    credits = tables["bureau"].join(clients, key, "left_semi").select("SK_ID_BUREAU", key)
    parts.append(tables["bureau_balance"].join(credits, "SK_ID_BUREAU")
                 .groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    per = counts.groupBy(key).agg(F.sum("_n").alias("_n"))
    return (clients.join(per, key, "left")
            .select(key, F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("history_rows")))


def write_sample(tables: dict[str, DataFrame], clients: DataFrame, folder: str) -> None:
    """Write every source table restricted to the sampled clients (balances via their credits)."""
    key = fx.KEY
    for name in LENDING_TABLES:
        if name == "bureau_balance":
            credits = tables["bureau"].join(clients, key, "left_semi").select("SK_ID_BUREAU")
            rows = tables[name].join(credits, "SK_ID_BUREAU", "left_semi")
        else:
            rows = tables[name].join(clients, key, "left_semi")
        rows.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def run_sample_rows(spark: SparkSession, root: str, n: int = 1000, seed: int = 42,
                    folder: str | None = None) -> DataFrame:
    """Draws n applications by seeded hash, writes their history, returns their row counts."""
    tables = read_tables(spark, root)
    keys = (tables["application_train"].select(fx.KEY)
            .unionByName(tables["application_test"].select(fx.KEY)))
    folder = folder or shared_dir(spark, "sample")
    sample_path = f"{folder}/_clients.parquet"
    sp.sample_keys(keys, n, fx.KEY, seed).write.mode("overwrite").parquet(sample_path)
    clients = spark.read.parquet(sample_path)
    write_sample(tables, clients, folder)
    return history_rows(tables, clients)


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    train = read_table(spark, root, "application_train")
    return fx.kept_applications(train).select(fx.KEY, "TARGET")


def run_stratified_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return sp.stratified_split(_labelled(spark, root), seed=seed).select(fx.KEY, "TARGET", "split")


def run_stratified_kfold(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    return sp.stratified_kfold(_labelled(spark, root), k=k, seed=seed).select(fx.KEY, "TARGET", "fold")


def run_class_weights(spark: SparkSession, root: str) -> DataFrame:
    return sp.class_weights(_labelled(spark, root))
