"""Scoring of validated requests and the per-attempt audit record.

Scoring is a narrow projection: requests are validated, their category
labels coded with the dictionaries the model was trained with, the model
appends its probability, and the audit record is assembled — one stage with
no shuffle, so the same plan serves batch tables and streams.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.columns import EDUCATION_LEVELS, map_lookup
from loanrisk.operators.requests import FIELD_NAMES, checked_requests
from loanrisk.operators.training import ModelBundle, matrix_columns, with_vector

TRAINING_EDUCATION_CODES = {level: i + 1 for i, level in enumerate(EDUCATION_LEVELS)}
SCORING_FAILED = "scoring failed: the model returned no probability"


def with_probability(bundle: ModelBundle, frame: DataFrame, out: str = "_p") -> DataFrame:
    """All columns of `frame` plus the bundle's unrounded probability of default."""
    values, missing = matrix_columns(bundle.features, bundle.fills)
    staged = with_vector(frame.withColumns({"features": values, "missing": missing}), bundle.use_flags)
    scored = bundle.model.transform(staged)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*frame.columns, F.when(~F.isnan(p), p).alias(out))


def model_inputs(bundle: ModelBundle) -> list[Column]:
    """The request fields as the model's numeric inputs, coded with the bundle's dictionaries."""
    gender_codes = bundle.extra.get("gender_codes", {})
    cols = []
    for name in FIELD_NAMES:
        if name == "CODE_GENDER":
            cols.append(map_lookup(gender_codes, F.col(name), -1).cast("double").alias(name))
        elif name == "NAME_EDUCATION_TYPE":
            cols.append(map_lookup(TRAINING_EDUCATION_CODES, F.col(name), -1).cast("double").alias(name))
        else:
            cols.append(F.col(name).cast("double").alias(name))
    return cols


def audit_records(requests: DataFrame, bundle: ModelBundle) -> DataFrame:
    """One audit record per request: typed inputs, probability, label, version, success and error."""
    checked = checked_requests(requests)
    inputs = checked.select("request_id", "received_at", "valid", "violations",
                            *[F.col(n).alias(f"_in_{n}") for n in FIELD_NAMES],
                            *model_inputs(bundle))
    scored = with_probability(bundle, inputs)
    p = F.when(F.col("valid"), F.col("_p"))
    ok = F.col("valid") & F.col("_p").isNotNull()
    error = (F.when(~F.col("valid"), F.array_join("violations", "; "))
             .when(F.col("_p").isNull(), F.lit(SCORING_FAILED)))
    return scored.select(
        "request_id", F.col("received_at").alias("timestamp"), F.lit("prediction").alias("event"),
        *[F.col(f"_in_{n}").alias(n) for n in FIELD_NAMES],
        F.when(ok, F.round(p, 4)).alias("probability"),
        F.when(ok, bundle.decide(p)).alias("prediction_label"),
        F.lit(bundle.version).alias("model_version"), ok.alias("success"), error.alias("error"))
