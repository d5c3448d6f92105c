"""Category encoders fitted as vocabularies.

A vocabulary is learned in one job over all string columns at once (an
unpivot followed by `distinct`), ranked in code-point order, and brought to
the Spark driver only after its size is checked.  Applying it is a constant map
lookup per column inside one projection, so no join or Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.columns import col, map_lookup

MISSING_TOKEN = "missing"
UNSEEN_CODE = -1

# Largest vocabulary accepted for one column; a bigger one is not categorical.
MAX_VOCABULARY = 50_000


def _unpivot_strings(df: DataFrame, columns: Sequence[str], null_as: str | None) -> DataFrame:
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.coalesce(col(c), F.lit(null_as)) if null_as is not None else col(c)).alias("value"))
        for c in columns
    ])).alias("_kv")
    return df.select(stacked).select("_kv.column_name", "_kv.value")


def fit_vocabulary(df: DataFrame, columns: Sequence[str], null_as: str | None = MISSING_TOKEN) -> DataFrame:
    """(column_name, value, code): code is the 0-based rank of the value in its column.

    Ranking runs over the distinct values only, partitioned by column, so a
    task holds one column's vocabulary and never the rows behind it.
    """
    values = _unpivot_strings(df, columns, null_as).where(F.col("value").isNotNull()).distinct()
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1
    return values.select("column_name", "value", rank.cast("int").alias("code"))


def collect_vocabulary(vocab: DataFrame, max_size: int = MAX_VOCABULARY) -> dict[str, dict[str, int]]:
    """Bring a fitted vocabulary to the Spark driver after checking its size per column."""
    sizes = vocab.groupBy("column_name").count().collect()
    too_big = [r["column_name"] for r in sizes if r["count"] > max_size]
    if too_big:
        raise ValueError(f"columns {too_big} exceed {max_size} distinct values; not categorical")
    out: dict[str, dict[str, int]] = {}
    for r in vocab.collect():
        out.setdefault(r["column_name"], {})[r["value"]] = r["code"]
    return out


def ordinal_columns(mapping: dict[str, dict[str, int]], columns: Sequence[str],
                    null_as: str = MISSING_TOKEN) -> list[Column]:
    """Code each column by its vocabulary; unseen values get -1."""
    return [
        map_lookup(mapping.get(c, {}), F.coalesce(col(c), F.lit(null_as)), UNSEEN_CODE)
        .cast("double").alias(c)
        for c in columns
    ]



def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
