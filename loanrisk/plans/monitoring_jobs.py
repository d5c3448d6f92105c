"""Monitoring jobs: service logs, population profiles and drift; each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.columns import UNKNOWN_LABEL, utc_day
from loanrisk.operators import drift as dr
from loanrisk.operators import logs as lg
from loanrisk.operators import period_drift as pd
from loanrisk.operators import profile as pf
from loanrisk.operators.latency_store import LatencyStore
from loanrisk.operators.ordered import exact_quantiles
from loanrisk.operators.training import LIKELY
from loanrisk.plans import features as fx
from loanrisk.plans.feature_jobs import run_serving_populations
from loanrisk.session import shared_dir
from loanrisk.sources.tables import read_table, read_tables


# ---------------------------------------------------------------- logs

def run_normalize_routes(spark: SparkSession, root: str) -> DataFrame:
    return lg.normalize_routes(read_table(spark, root, "api_calls"))


def run_route_summary(spark: SparkSession, root: str) -> DataFrame:
    return lg.route_summary(read_table(spark, root, "api_calls"))


def run_route_latency_series(spark: SparkSession, root: str) -> DataFrame:
    return lg.route_latency_series(read_table(spark, root, "api_calls"))


def run_prediction_runtime_series(spark: SparkSession, root: str) -> DataFrame:
    return lg.prediction_runtime_series(read_table(spark, root, "predictions"))


def run_latency_percentiles(spark: SparkSession, root: str, baseline: str = "model_v1") -> DataFrame:
    return lg.latency_percentiles(read_table(spark, root, "predictions"), baseline)


def run_approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return lg.approx_latency_percentiles(read_table(spark, root, "predictions"))


def run_runtime_moving_average(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return lg.runtime_moving_average(read_table(spark, root, "predictions"), n)


def run_request_correlation(spark: SparkSession, root: str) -> DataFrame:
    return lg.request_correlation(read_table(spark, root, "api_calls"), read_table(spark, root, "predictions"))


# ---------------------------------------------------------------- profiles

def run_data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ["application_train", "application_test", "column_descriptions"])
    apps = fx.stack_applications(t["application_train"], t["application_test"])
    return pf.data_quality_profile(apps, t["column_descriptions"])


def populations(spark: SparkSession, root: str) -> DataFrame:
    """The stored reference and current populations, written once and re-read by every branch."""
    return run_serving_populations(spark, root)


def run_data_summary_report(spark: SparkSession, root: str) -> DataFrame:
    return pf.data_summary_report(populations(spark, root), fx.SERVING_FEATURES)


def run_feature_density(spark: SparkSession, root: str) -> DataFrame:
    return pf.feature_density(populations(spark, root), fx.NUMERIC_SERVING)


def run_approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return pf.approx_quantiles(populations(spark, root), fx.NUMERIC_SERVING)


def decoded_populations(spark: SparkSession, root: str) -> DataFrame:
    """Serving populations with the two category codes turned back into labels."""
    tables = read_tables(spark, root, ["application_train", "application_test"])
    labels = pf.gender_labels(fx.category_vocabulary(tables["application_train"], tables["application_test"]))
    frame = run_serving_populations(spark, root)
    return frame.select(
        fx.KEY, "population",
        pf.decode_gender(F.col("CODE_GENDER"), labels).alias("CODE_GENDER"),
        pf.decode_education(F.col("NAME_EDUCATION_TYPE")).alias("NAME_EDUCATION_TYPE"),
        *fx.NUMERIC_SERVING)


def run_decode_categories(spark: SparkSession, root: str) -> DataFrame:
    return decoded_populations(spark, root).select(
        fx.KEY, "population", "CODE_GENDER", "NAME_EDUCATION_TYPE")


def run_category_distribution(spark: SparkSession, root: str) -> DataFrame:
    return pf.category_distribution(decoded_populations(spark, root), fx.CATEGORICAL_SERVING)


# ---------------------------------------------------------------- drift

def run_wasserstein_drift(spark: SparkSession, root: str) -> DataFrame:
    return dr.wasserstein_drift(populations(spark, root), fx.NUMERIC_SERVING)


def run_psi_drift(spark: SparkSession, root: str) -> DataFrame:
    return dr.psi_drift(populations(spark, root), fx.CATEGORICAL_SERVING)


def run_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return dr.drift_report(populations(spark, root), fx.NUMERIC_SERVING, fx.CATEGORICAL_SERVING)


def logged_inputs(predictions: DataFrame) -> DataFrame:
    """The inputs of successful predictions, exact repeated log rows counted once."""
    rows = lg.successful(predictions).distinct()
    return rows.select(F.lit(dr.CURRENT).alias("population"), "inputs.*")


def labelled_reference(spark: SparkSession, root: str) -> DataFrame:
    """The reference population as requests spell it: categories as labels, unknown ones null."""
    ref = decoded_populations(spark, root).where(F.col("population") == dr.REFERENCE)
    return ref.withColumns({c: F.when(F.col(c) != UNKNOWN_LABEL, F.col(c)) for c in fx.CATEGORICAL_SERVING})


def run_logged_input_drift(spark: SparkSession, root: str) -> DataFrame:
    ref = labelled_reference(spark, root)
    cur = logged_inputs(read_table(spark, root, "predictions"))
    cols = ["population"] + fx.SERVING_FEATURES
    both = ref.select(*cols).unionByName(
        cur.select("population", *[F.col(c).cast("string" if c in fx.CATEGORICAL_SERVING else "double").alias(c)
                                   for c in fx.SERVING_FEATURES]))
    return dr.drift_report(both, fx.NUMERIC_SERVING, fx.CATEGORICAL_SERVING)


def input_drift_by_week(predictions: DataFrame, reference: DataFrame) -> DataFrame:
    """(week, feature, drifted) of the inputs logged each week, against the reference population."""
    spark = reference.sparkSession
    folder = shared_dir(spark, "reference")
    pd.store_reference(reference, fx.NUMERIC_SERVING, fx.CATEGORICAL_SERVING, folder)
    inputs = predictions.select("week", "inputs.*")
    return (pd.wasserstein_by_period(inputs, "week", fx.NUMERIC_SERVING, folder).select("week", "feature", "drifted")
            .unionByName(pd.psi_by_period(inputs, "week", fx.CATEGORICAL_SERVING, folder).select("week", "feature", "drifted")))


def weekly_monitoring(calls: DataFrame, predictions: DataFrame, reference: DataFrame) -> DataFrame:
    """Per week with any monitored call or successful prediction: response, cost of inference and drift of the inputs.

    Exact repeated log rows count once, rows without a timestamp not at all.
    Weeks begin on Monday, in UTC.
    """
    week = F.trunc(utc_day(F.col("timestamp")), "week").alias("week")
    calls = lg.monitored_calls(calls.distinct()).select(week, "status_code", "latency_ms").where("week is not null")
    predictions = lg.successful(predictions).distinct().select(
        week, "prediction_label", "inference_ms", "inputs").where("week is not null")
    served = calls.groupBy("week").agg(
        F.count(F.lit(1)).alias("calls"), F.avg((F.col("status_code") >= 400).cast("double")).alias("error_rate"))
    slow = exact_quantiles(calls, ["week"], "latency_ms", {"p95_latency_ms": 0.95}).drop("n")
    scored = predictions.groupBy("week").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg((F.col("prediction_label") == LIKELY).cast("double")).alias("refused_rate"),
        F.avg("inference_ms").alias("mean_inference_ms"))
    drift = input_drift_by_week(predictions, reference).groupBy("week").agg(F.count_if("drifted").alias("drifted"))
    drifted = F.coalesce("drifted", F.lit(0)).cast("int")
    return served.join(slow, "week", "left").join(scored, "week", "full").join(drift, "week", "left").select(
        "week", F.coalesce("calls", F.lit(0)).alias("calls"), "error_rate", "p95_latency_ms",
        F.coalesce("predictions", F.lit(0)).alias("predictions"), "refused_rate", "mean_inference_ms",
        drifted.alias("drifted_features"),
        (drifted >= dr.DATASET_THRESHOLD * len(fx.SERVING_FEATURES)).alias("dataset_drifted"))


def run_weekly_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """Per week of the service logs: does the service respond, what does inference cost, have the inputs drifted?"""
    return weekly_monitoring(read_table(spark, root, "api_calls"), read_table(spark, root, "predictions"),
                             labelled_reference(spark, root))


def run_latency_history(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles of any period from one small summary per day, into which the logs are folded once."""
    store = LatencyStore(spark, shared_dir(spark, "latency-history"))
    store.fold(read_table(spark, root, "api_calls"), read_table(spark, root, "predictions"), "all logs")
    return store.percentiles()


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what some monitoring jobs return; the tests compare with them.

_ROUTE_SQL = """CASE WHEN (CASE WHEN rtrim(path, '/') = '' THEN '/' ELSE rtrim(path, '/') END) LIKE '/lookup/%'
              THEN '/lookup/{sk_id}'
              ELSE (CASE WHEN rtrim(path, '/') = '' THEN '/' ELSE rtrim(path, '/') END) END"""

NORMALIZE_ROUTES_SQL = f"""
SELECT request_id, path, {_ROUTE_SQL} AS route,
       {_ROUTE_SQL} IN ('/lookup/{{sk_id}}', '/model-info', '/predict', '/reference') AS monitored
FROM api_calls
"""

ROUTE_SUMMARY_SQL = f"""
SELECT route, AVG(latency_ms) AS mean_latency_ms,
       CAST(COUNT(*) FILTER (WHERE status_code >= 400) AS BIGINT) AS errors,
       CAST(COUNT(request_id) AS BIGINT) AS volume
FROM (SELECT *, {_ROUTE_SQL} AS route FROM api_calls)
WHERE route IN ('/lookup/{{sk_id}}', '/model-info', '/predict', '/reference')
GROUP BY route
"""

LATENCY_PERCENTILES_SQL = """
WITH t AS (SELECT model_version, inference_ms FROM predictions
           WHERE success IS TRUE AND inference_ms IS NOT NULL),
s AS (SELECT model_version, CAST(COUNT(*) AS BIGINT) AS n, AVG(inference_ms) AS mean_ms,
             quantile_cont(inference_ms, 0.95) AS p95_ms, quantile_cont(inference_ms, 0.99) AS p99_ms
      FROM t GROUP BY model_version)
SELECT model_version, n, mean_ms, p95_ms, p99_ms, 1000.0 / mean_ms AS per_second,
       (SELECT mean_ms FROM s WHERE model_version = 'model_v1') / mean_ms AS speedup
FROM s
"""

REQUEST_CORRELATION_SQL = """
WITH c AS (SELECT DISTINCT * FROM api_calls), p AS (SELECT DISTINCT * FROM predictions)
SELECT c.request_id, c.timestamp, c.path, c.status_code, c.latency_ms, p.timestamp AS prediction_timestamp,
       p.success, p.probability, p.model_version, p.request_id IS NOT NULL AS matched
FROM c LEFT JOIN p ON c.request_id = p.request_id
"""

RUNTIME_MOVING_AVERAGE_SQL = """
WITH t AS (SELECT model_version, timestamp, request_id, inference_ms FROM predictions
           WHERE success IS TRUE AND inference_ms IS NOT NULL),
s AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY model_version ORDER BY timestamp, request_id) AS seq FROM t)
SELECT model_version, CAST(seq AS BIGINT) AS seq, timestamp, request_id, inference_ms,
       AVG(inference_ms) OVER (PARTITION BY model_version ORDER BY seq ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
       AS moving_avg_ms
FROM s
"""

_LONG_POPULATIONS_SQL = " UNION ALL ".join(
    f"SELECT population, '{f}' AS feature, {f} AS x FROM sp" for f in fx.SERVING_FEATURES)

DATA_SUMMARY_REPORT_SQL = f"""
WITH sp AS ({fx.SERVING_POPULATIONS_SQL}),
long AS ({_LONG_POPULATIONS_SQL}),
stats AS (SELECT population, feature, CAST(COUNT(x) AS BIGINT) AS count,
                 CAST(COUNT(*) - COUNT(x) AS BIGINT) AS missing, MIN(x) AS min, MAX(x) AS max, AVG(x) AS mean,
                 STDDEV_SAMP(x) AS std, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median,
                 quantile_cont(x, 0.75) AS q75, CAST(COUNT(DISTINCT x) AS BIGINT) AS distinct_values
          FROM long GROUP BY population, feature),
modes AS (SELECT population, feature, x AS mode FROM (
            SELECT population, feature, x, ROW_NUMBER() OVER (PARTITION BY population, feature
                                                                ORDER BY COUNT(*) DESC, x ASC) AS rn
            FROM long WHERE x IS NOT NULL GROUP BY population, feature, x) WHERE rn = 1),
ds AS (SELECT population, CAST(SUM(missing) AS BIGINT) AS dataset_missing_cells,
              CAST(COUNT(*) FILTER (WHERE distinct_values = 1) AS BIGINT) AS constant_columns,
              CAST(COUNT(*) FILTER (WHERE count = 0) AS BIGINT) AS empty_columns
       FROM stats GROUP BY population),
n AS (SELECT population, CAST(COUNT(*) AS BIGINT) AS dataset_rows FROM sp GROUP BY population),
u AS (SELECT population, COUNT(*) AS uniq FROM (SELECT DISTINCT population, {', '.join(fx.SERVING_FEATURES)} FROM sp)
      GROUP BY population)
SELECT s.population, s.feature, s.count, s.missing, s.min, s.max, s.mean, s.std, s.q25, s.median, s.q75,
       s.distinct_values AS "distinct", m.mode, n.dataset_rows, ds.dataset_missing_cells,
       CAST(n.dataset_rows - u.uniq AS BIGINT) AS dataset_duplicate_rows, ds.constant_columns, ds.empty_columns
FROM stats s LEFT JOIN modes m USING (population, feature) JOIN ds USING (population)
     JOIN n USING (population) JOIN u USING (population)
"""


def run_feature_table_drift(spark: SparkSession, root: str) -> DataFrame:
    """Wasserstein drift of every numeric feature of the wide table, labelled against unlabelled clients.

    The serving populations cover 20 features; this measures all of them, so a
    shift in any history rollup shows before it reaches a model.  Values are
    counted once, and the counts stored.
    """
    from loanrisk.plans.feature_jobs import run_client_feature_table
    from loanrisk.plans.selection_jobs import feature_counts, feature_names

    table = run_client_feature_table(spark, root)
    names = feature_names(table)
    path = shared_dir(spark, "feature_counts")
    feature_counts(table, names).write.parquet(path)
    return dr.counted_drift(spark.read.parquet(path), names)
