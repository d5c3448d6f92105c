"""Serving populations that are kept up to date from arriving history rows alone.

For every client the store holds the application's features and, for each history
feature, a small state that two sets of rows can merge: their number, sum, sum of
squares and maximum.  Arrivals are rolled up to the same states and merged in; the
history itself is not read again.

Rows lie in buckets of clients.  A refresh writes new versions of the buckets that
it touches and then lists them in the manifest, in one step: readers see all of a
refresh or nothing.  The manifest also knows which arrivals went in, so the same
ones are not counted twice.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.functions.columns import finite_or_null
from loanrisk.plans import features as fx

KEY = fx.KEY
#: Clients of a bucket, about: what one task rewrites.
BUCKET_CLIENTS = 200_000

# feature -> history table, column, statistic
HISTORY_FEATURES = {
    "INSTAL_DPD_MEAN": ("installments_payments", "DPD", "MEAN"),
    "INSTAL_AMT_PAYMENT_SUM": ("installments_payments", "AMT_PAYMENT", "SUM"),
    "POS_CNT_INSTALMENT_FUTURE_MEAN": ("pos_cash_balance", "CNT_INSTALMENT_FUTURE", "MEAN"),
    "POS_SK_DPD_DEF_MEAN": ("pos_cash_balance", "SK_DPD_DEF", "MEAN"),
    "PREV_CNT_PAYMENT_MEAN": ("previous_application", "CNT_PAYMENT", "MEAN"),
    "PREV_DAYS_LAST_DUE_1ST_VERSION_MEAN": ("previous_application", "DAYS_LAST_DUE_1ST_VERSION", "MEAN"),
    "ACTIVE_DAYS_CREDIT_MAX": ("bureau", "DAYS_CREDIT", "MAX"),
    "CC_CNT_DRAWINGS_ATM_CURRENT_MEAN": ("credit_card_balance", "CNT_DRAWINGS_ATM_CURRENT", "MEAN"),
    "CC_CNT_DRAWINGS_CURRENT_VAR": ("credit_card_balance", "CNT_DRAWINGS_CURRENT", "VAR"),
}
_CLEANED = {
    "installments_payments": fx.installment_lateness,
    "previous_application": fx.previous_cleaned,
    "bureau": lambda rows: rows.where(F.col("CREDIT_ACTIVE") == "Active"),
}
_APPLICATION = [f for f in fx.SERVING_FEATURES if f not in HISTORY_FEATURES]
_MANIFEST = "number long, bucket int, buckets int, folder string, arrivals string"


def _state(column: str, stat: str) -> Column:
    v = F.col(column).cast("double")
    n = F.count(F.lit(1)) if stat == "SUM" else F.count(v)  # a sum is 0 where all values are missing
    return F.struct(n.alias("n"), F.coalesce(F.sum(v), F.lit(0.0)).alias("total"), F.coalesce(F.sum(v * v), F.lit(0.0)).alias("squares"), F.max(v).alias("top"))


def _merged(a: Column, b: Column) -> Column:
    both = F.struct((a.n + b.n).alias("n"), (a.total + b.total).alias("total"), (a.squares + b.squares).alias("squares"), F.greatest(a.top, b.top).alias("top"))
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(both)


def _value(state: Column, stat: str) -> Column:
    n = state.n
    found = {"MEAN": F.when(n > 0, state.total / n), "SUM": F.when(n > 0, state.total), "MAX": state.top,
             "VAR": F.when(n > 1, (n * state.squares - state.total * state.total) / (n * (n - 1)))}[stat]
    return finite_or_null(found)


def history_states(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per client with any row in the given history tables, and a state for each history feature (null without rows)."""
    parts = []
    for table in sorted({t for t, *_ in HISTORY_FEATURES.values()} & set(tables)):
        rows = _CLEANED.get(table, lambda r: r)(tables[table])
        states = rows.groupBy(KEY).agg(*[_state(c, s).alias(f) for f, (t, c, s) in HISTORY_FEATURES.items() if t == table])
        if table == "bureau":  # inactive credits add nothing, but their clients have history all the same
            states = tables[table].select(KEY).distinct().join(states, KEY, "left")
        parts.append(states)
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy(KEY).agg(*[F.first(f, ignorenulls=True).alias(f) for f in HISTORY_FEATURES if f in together.columns])


class PopulationStore:
    """The stored populations under one folder of the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _manifest(self) -> DataFrame:
        return self.spark.read.schema(_MANIFEST).parquet(f"{self.path}/manifest")

    def _rows(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows of all or some buckets."""
        latest = self._manifest().withColumn("place", F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("number")))).where("place = 1")
        # one row a bucket
        folders = [f"{r.folder}/bucket={r.bucket}" for r in latest.collect() if buckets is None or r.bucket in buckets]
        return self.spark.read.parquet(*folders)

    def _write(self, rows: DataFrame, number: int, buckets: int, arrivals: str) -> str:
        folder = f"{self.path}/{uuid.uuid4().hex}"
        rows.withColumn("bucket", self._bucket(buckets)).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        written = [r.bucket for r in self.spark.read.parquet(folder).select("bucket").distinct().collect()]
        entries = self.spark.createDataFrame([(number, b, buckets, folder, arrivals) for b in written], _MANIFEST)
        entries.coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")  # one file: it appears in one step
        return folder

    @staticmethod
    def _bucket(buckets: int) -> Column:
        return F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int")

    def build(self, tables: dict[str, DataFrame]) -> None:
        """Store the populations of complete tables."""
        apps = fx.application_features(tables["application_train"], tables["application_test"])
        population = F.when(F.col("TARGET").isNotNull(), "reference").otherwise("current").alias("population")
        rows = apps.select(KEY, population, *[finite_or_null(F.col(f).cast("double")).alias(f) for f in _APPLICATION]).join(history_states(tables), KEY, "left")
        buckets = (tables["application_train"].count() + tables["application_test"].count()) // BUCKET_CLIENTS + 1
        self._write(rows.withColumn("before", F.lit(None).cast("array<double>")), 0, buckets, "")

    def populations(self) -> DataFrame:
        """Key, population and the 20 model features."""
        values = {f: _value(F.col(f), s).alias(f) for f, (_, _, s) in HISTORY_FEATURES.items()}
        return self._rows().select(KEY, "population", *[values.get(f, F.col(f)) for f in fx.SERVING_FEATURES])

    def refresh(self, arrivals: dict[str, DataFrame]) -> DataFrame:
        """Merge arriving rows of any history tables; (SK_ID_CURR, feature, old_value, new_value) of the stored clients they belong to.

        The same arrivals, in whatever order, go in once: a second call changes
        nothing and returns the same rows.  Repeated rows count each time.
        Arrivals of clients without a stored application are passed over.
        """
        digest = ",".join(f"{t}:{n}:{h}" for t, (n, h) in sorted((t, tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)"))).first()))
                                                                    for t, rows in arrivals.items()))
        manifest = self._manifest()
        known = manifest.where(F.col("arrivals") == digest).first()
        if known:
            return self._changes(known.folder)
        number, buckets = manifest.agg(F.max("number"), F.max("buckets")).first()
        new = history_states(arrivals)
        touched = [r.bucket for r in new.select(self._bucket(buckets).alias("bucket")).distinct().collect()]
        if not touched:
            return self.spark.createDataFrame([], f"{KEY} long, feature string, old_value double, new_value double")
        old = self._rows(touched).drop("before", "bucket")
        have = [f for f in HISTORY_FEATURES if f in new.columns]
        joined = old.join(new.select(F.col(KEY).alias("_client"), *[F.col(f).alias(f"_new_{f}") for f in have]), F.col(KEY) == F.col("_client"), "left")
        before = F.when(F.col("_client").isNotNull(), F.array(*[_value(F.col(f), s) for f, (_, _, s) in HISTORY_FEATURES.items()]))
        merged = joined.select(KEY, "population", *_APPLICATION, *[(_merged(F.col(f), F.col(f"_new_{f}")) if f in have else F.col(f)).alias(f) for f in HISTORY_FEATURES],
                               before.alias("before"))
        return self._changes(self._write(merged, number + 1, buckets, digest))

    def _changes(self, folder: str) -> DataFrame:
        names = list(HISTORY_FEATURES)
        values = F.array(*[F.struct(F.lit(f).alias("feature"), F.get("before", F.lit(i)).alias("old_value"), _value(F.col(f), HISTORY_FEATURES[f][2]).alias("new_value"))
                           for i, f in enumerate(names)])
        return self.spark.read.parquet(folder).where("before is not null").select(KEY, F.inline(values))
