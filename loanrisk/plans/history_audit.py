"""Audit of the history tables before features are built: repeated rows, rows without a parent, rows of another client."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.plans.features import KEY
from loanrisk.session import shared_dir
from loanrisk.sources.tables import read_tables

# history table -> the table its parents are in, and the key they share
PARENTS = {
    "bureau": ("applications", KEY), "previous_application": ("applications", KEY), "bureau_balance": ("bureau", "SK_ID_BUREAU"),
    "pos_cash_balance": ("previous_application", "SK_ID_PREV"), "installments_payments": ("previous_application", "SK_ID_PREV"),
    "credit_card_balance": ("previous_application", "SK_ID_PREV"),
}
FINE, ORPHAN, WRONG_CLIENT = "fine", "orphan", "wrong client"


def classed_rows(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """(table_name, fault, copies, parent_key, record) of every distinct row; record is the row as JSON where it has a fault.

    A row whose parent key is null has no parent.  Only rows whose parent names a client can be of a wrong one.
    """
    source, key = PARENTS[table]
    rows = tables[table]
    if source == "applications":
        parents = tables["application_train"].select(KEY).union(tables["application_test"].select(KEY))
    else:
        parents = tables[source].select(key, KEY)
    parents = parents.groupBy(F.col(key).alias("_parent")).agg(F.min(KEY).alias("_client"))
    distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    other = ~F.col(KEY).eqNullSafe(F.col("_client")) if source == "previous_application" else F.lit(False)
    fault = F.when(F.col("_parent").isNull(), ORPHAN).when(other, WRONG_CLIENT).otherwise(FINE)
    return distinct.join(parents, F.col(key) == F.col("_parent"), "left").select(
        F.lit(table).alias("table_name"), fault.alias("fault"), F.col("_copies").alias("copies"), F.col(key).cast("long").alias("parent_key"),
        F.when(fault != FINE, F.to_json(F.struct(*rows.columns))).alias("record"))


def history_audit(classed: DataFrame) -> DataFrame:
    """One row per history table with its numbers of rows, repeats and faults. A row of 0 copies stands for a table that may be empty."""
    copies = lambda fault: F.coalesce(F.sum(F.when(F.col("fault") == fault, F.col("copies"))), F.lit(0))
    # orphans are counted by key first, so that no task has to hold the keys of a whole table
    keyed = classed.groupBy("table_name", F.when(F.col("fault") == ORPHAN, F.col("parent_key")).alias("orphan_key")).agg(
        F.sum("copies").alias("rows"), F.sum(F.greatest(F.col("copies") - 1, F.lit(0))).alias("repeated"), copies(ORPHAN).alias("orphans"), copies(WRONG_CLIENT).alias("wrong"))
    compared = [t for t, (source, _) in PARENTS.items() if source == "previous_application"]
    return keyed.groupBy("table_name").agg(
        F.sum("rows").alias("row_count"), F.sum("repeated").alias("repeated_rows"), F.sum("orphans").alias("orphan_rows"), F.count("orphan_key").alias("orphan_keys"),
        F.sum("wrong").alias("_wrong")).select("table_name", "row_count", "repeated_rows", "orphan_rows", "orphan_keys",
                                               F.when(F.col("table_name").isin(*compared), F.col("_wrong")).alias("wrong_client_rows"))


def run_history_audit(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Audit all six history tables; rows with a fault go to the quarantine table with their source and fault."""
    tables, folder = read_tables(spark, root), folder or shared_dir(spark, "history_audit")
    reduce(DataFrame.unionByName, [classed_rows(tables, t) for t in PARENTS]).write.parquet(f"{folder}/classed")
    classed = spark.read.parquet(f"{folder}/classed")
    classed.where(F.col("fault") != FINE).write.parquet(f"{folder}/quarantine")
    return history_audit(classed.unionByName(spark.createDataFrame([(t, 0) for t in PARENTS], "table_name string, copies long"), allowMissingColumns=True))
