"""Data-quality profiles and population summaries.

Columns are unpivoted into (group, feature, value) rows and reduced with
grouped aggregates; exact quartiles and "smallest values" come from the
bucketed order helpers, so a feature with many distinct values is still
handled by many tasks.  Only per-feature summaries are ever joined back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.columns import EDUCATION_LEVELS, UNKNOWN_LABEL, col
from loanrisk.operators.ordered import exact_quantiles, positions, value_counts

INTEGRAL = {"bigint", "int", "smallint", "tinyint"}
NUMERIC = INTEGRAL | {"double", "float"}
MAX_CATEGORICAL_DISTINCT = 10
APPLICATION_DICTIONARY_TABLE = "application_{train|test}.csv"


def unpivot(df: DataFrame, keep: Sequence[str], features: Sequence[str], cast: str = "double",
            feature_col: str = "feature", value_col: str = "x") -> DataFrame:
    """(keep..., feature, value) rows, one per input row and feature; NULL values kept."""
    kv = F.explode(F.array(*[F.struct(F.lit(f).alias(feature_col), col(f).cast(cast).alias(value_col))
                             for f in features])).alias("_kv")
    return df.select(*keep, kv).select(*keep, f"_kv.{feature_col}", f"_kv.{value_col}")


def _smallest_values(vc: DataFrame, group_cols: list[str], value_col: str, k: int, out: str) -> DataFrame:
    """Per group, the k smallest distinct values in ascending order."""
    ranked = positions(vc.select(*group_cols, value_col), group_cols, [value_col], name="_pos")
    return (ranked.where(F.col("_pos") <= k).groupBy(*group_cols)
            .agg(F.array_sort(F.collect_list(F.struct("_pos", value_col))).alias("_s"))
            .select(*group_cols, F.transform("_s", lambda s: s[value_col]).alias(out)))


def data_quality_profile(df: DataFrame, descriptions: DataFrame | None = None,
                         dictionary_table: str = APPLICATION_DICTIONARY_TABLE) -> DataFrame:
    """Per column: type, missing share, and cardinality with examples or zero and outlier shares."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    numeric = [c for c, t in types.items() if t in NUMERIC]
    strings = [c for c, t in types.items() if t == "string"]
    rows = df.count()

    num_long = unpivot(df, [], numeric)
    num_vc = value_counts(num_long, ["feature"], "x")
    str_long = unpivot(df, [], strings, cast="string")
    str_vc = value_counts(str_long, ["feature"], "x")

    def base(vc: DataFrame) -> DataFrame:
        return vc.groupBy("feature").agg(F.count(F.lit(1)).alias("cardinality"), F.sum("_n").alias("_present"))

    num_base = base(num_vc)
    str_base = base(str_vc)
    # Examples matter only for numeric columns with few distinct values; rank just those.
    few = num_base.where(F.col("cardinality") <= MAX_CATEGORICAL_DISTINCT).select("feature")
    num_examples = _smallest_values(num_vc.join(few, "feature", "left_semi"), ["feature"], "x", 5, "_ex")
    str_examples = _smallest_values(str_vc, ["feature"], "x", 5, "examples")

    quart = exact_quantiles(num_long, ["feature"], "x", {"q1": 0.25, "q3": 0.75})
    fences = quart.select("feature", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    shares = (num_long.join(F.broadcast(fences), "feature")
              .groupBy("feature").agg(F.count_if(F.col("x") == 0).alias("_zeros"),
                                      F.count_if((F.col("x") < F.col("_lo")) | (F.col("x") > F.col("_hi")))
                                      .alias("_outliers")))
    integral = F.array(*[F.lit(c) for c in numeric if types[c] in INTEGRAL] or [F.lit(None).cast("string")])
    num = (num_base.join(num_examples, "feature", "left").join(shares, "feature", "left")
           .withColumn("examples", F.when(F.array_contains(integral, F.col("feature")),
                                          F.transform("_ex", lambda v: v.cast("bigint").cast("string")))
                       .otherwise(F.transform("_ex", lambda v: v.cast("string")))))
    all_features = df.sparkSession.createDataFrame(
        [(c, types[c], i) for i, c in enumerate(types)],
        "feature string, dtype string, _order int")
    out = (all_features.join(num.unionByName(str_base.join(str_examples, "feature", "left"),
                                             allowMissingColumns=True), "feature", "left")
           .withColumn("_rows", F.lit(rows)))
    is_cat = ((F.col("dtype") == "string")
              | (F.col("dtype").isin(*NUMERIC) & (F.coalesce(F.col("cardinality"), F.lit(0))
                                                  <= MAX_CATEGORICAL_DISTINCT)))
    is_cat = F.when(F.col("dtype") == "boolean", F.lit(None).cast("boolean")).otherwise(is_cat)

    def pct(c: Column) -> Column:
        return F.lit(100.0) * c / F.col("_rows")

    result = out.select(
        "feature", "dtype", is_cat.alias("is_categorical"),
        pct(F.col("_rows") - F.coalesce(F.col("_present"), F.lit(0))).alias("pct_missing"),
        F.when(is_cat, F.coalesce(F.col("cardinality"), F.lit(0))).cast("long").alias("cardinality"),
        F.when(is_cat, F.coalesce(F.col("examples"), F.array().cast("array<string>"))).alias("examples"),
        F.when(~is_cat, pct(F.coalesce(F.col("_zeros"), F.lit(0)))).alias("pct_zeros"),
        F.when(~is_cat, pct(F.coalesce(F.col("_outliers"), F.lit(0)))).alias("pct_outliers"),
        "_order")
    if descriptions is not None:
        desc = (descriptions.where(F.col("Table") == dictionary_table)
                .groupBy(F.col("Row").alias("feature")).agg(F.min("Description").alias("description")))
        result = result.join(F.broadcast(desc), "feature", "left")
    else:
        result = result.withColumn("description", F.lit(None).cast("string"))
    return result.orderBy("_order").drop("_order")


def data_summary_report(df: DataFrame, features: Sequence[str], group: str = "population") -> DataFrame:
    """Per (population, feature) statistics plus the population's dataset-level figures."""
    long = unpivot(df, [group], features)
    stats = long.groupBy(group, "feature").agg(
        F.count("x").alias("count"), F.count_if(F.col("x").isNull()).alias("missing"),
        F.min("x").alias("min"), F.max("x").alias("max"), F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"))
    vc = value_counts(long, [group, "feature"], "x")
    modes = vc.groupBy(group, "feature").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.max(F.struct(F.col("_n"), (-F.col("x")).alias("_negx"))).alias("_m"))
    quart = exact_quantiles(long, [group, "feature"], "x", {"q25": 0.25, "median": 0.5, "q75": 0.75}).drop("n")
    per = (stats.join(modes, [group, "feature"], "left").join(quart, [group, "feature"], "left")
           .withColumn("distinct", F.coalesce(F.col("distinct"), F.lit(0)))
           .withColumn("mode", -F.col("_m._negx")).drop("_m"))
    dataset = (per.groupBy(group).agg(
        F.sum("missing").alias("dataset_missing_cells"),
        F.count_if(F.col("distinct") == 1).alias("constant_columns"),
        F.count_if(F.col("count") == 0).alias("empty_columns")))
    rows = df.groupBy(group).agg(F.count(F.lit(1)).alias("dataset_rows"))
    uniq = (df.select(group, *features).distinct().groupBy(group)
            .agg(F.count(F.lit(1)).alias("_unique")))
    figures = (dataset.join(rows, group).join(uniq, group)
               .withColumn("dataset_duplicate_rows", F.col("dataset_rows") - F.col("_unique")).drop("_unique"))
    return per.join(figures, group).select(
        group, "feature", F.col("count").cast("long"), F.col("missing").cast("long"), "min", "max", "mean",
        "std", "q25", "median", "q75", F.col("distinct").cast("long"), "mode",
        F.col("dataset_rows").cast("long"), F.col("dataset_missing_cells").cast("long"),
        F.col("dataset_duplicate_rows").cast("long"), F.col("constant_columns").cast("long"),
        F.col("empty_columns").cast("long"))


def feature_density(df: DataFrame, features: Sequence[str], group: str = "population",
                    points: int = 200, min_rows: int = 10) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid from min to max, per (population, feature).

    Bandwidth is the sample standard deviation times n^(-1/5).  Rows are
    reduced to value counts first; each distinct value then contributes to
    all grid points through one `explode`.
    """
    long = unpivot(df, [group], features).where(F.col("x").isNotNull())
    stats = long.groupBy(group, "feature").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("x").alias("_min"), F.max("x").alias("_max"),
        F.stddev_samp("x").alias("_sd"))
    stats = (stats.where((F.col("_rows") >= min_rows) & (F.col("_max") > F.col("_min")))
             .withColumn("_h", F.col("_sd") * F.pow(F.col("_rows").cast("double"), F.lit(-0.2))))
    vc = value_counts(long, [group, "feature"], "x")
    step = (F.col("_max") - F.col("_min")) / F.lit(float(points - 1))
    expanded = vc.join(stats, [group, "feature"]).withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    grid = F.col("_min") + F.col("_j") * step
    z = (grid - F.col("x")) / F.col("_h")
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    terms = expanded.select(group, "feature", F.col("_j").cast("int").alias("point_index"),
                            "_rows", "_h", grid.alias("_g"),
                            (F.lit(norm) * F.exp(F.lit(-0.5) * z * z) * F.col("_n")).alias("_k"))
    return (terms.groupBy(group, "feature", "point_index")
            .agg(F.first("_g").alias("x"), F.sum("_k").alias("_s"), F.first("_rows").alias("_rows"),
                 F.first("_h").alias("_h"))
            .select(group, "feature", "point_index", "x",
                    (F.col("_s") / (F.col("_rows") * F.col("_h"))).alias("density")))


def gender_labels(vocabulary: DataFrame) -> dict[float, str]:
    """Code -> gender label from a fitted application vocabulary (bounded, collected)."""
    rows = vocabulary.where(F.col("column_name") == "CODE_GENDER").collect()
    return {float(r["code"]): r["value"] for r in rows}


def decode_gender(code: Column, labels: dict[float, str], missing_token: str = "missing") -> Column:
    """Gender label for a learned code; the 'missing' category and unmapped codes are unknown."""
    items: list[Column] = []
    for k, v in labels.items():
        items += [F.lit(k), F.lit(UNKNOWN_LABEL if v == missing_token else v)]
    found = F.try_element_at(F.create_map(*items), code.cast("double")) if items else F.lit(None)
    return F.when(code.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(found, F.lit(UNKNOWN_LABEL)))


def decode_education(code: Column) -> Column:
    """Education label for the training codes 1..5; other codes are unknown."""
    items: list[Column] = []
    for i, level in enumerate(EDUCATION_LEVELS):
        items += [F.lit(float(i + 1)), F.lit(level)]
    found = F.try_element_at(F.create_map(*items), code.cast("double"))
    return F.when(code.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(found, F.lit(UNKNOWN_LABEL)))


def category_distribution(decoded: DataFrame, features: Sequence[str], group: str = "population") -> DataFrame:
    """Counts per (population, feature, label), NULL and unknown labels left out."""
    long = unpivot(decoded, [group], features, cast="string", value_col="label")
    return (long.where(F.col("label").isNotNull() & (F.col("label") != UNKNOWN_LABEL))
            .groupBy(group, "feature", "label").agg(F.count(F.lit(1)).alias("count")))


def approx_quantiles(df: DataFrame, features: Sequence[str], group: str = "population",
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 1.5-IQR fences per (population, feature), rank error n/accuracy."""
    long = unpivot(df, [group], features).where(F.col("x").isNotNull())
    q = long.groupBy(group, "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    iqr = F.col("_q")[2] - F.col("_q")[0]
    return q.select(group, "feature", F.col("n").cast("long"), F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"),
                    (F.col("_q")[0] - 1.5 * iqr).alias("lower_fence"),
                    (F.col("_q")[2] + 1.5 * iqr).alias("upper_fence"))

