"""Per-entity rollups: statistics of child rows grouped on a key.

A rollup is one hash aggregate, so Spark runs a partial aggregate in every
map task before the shuffle; a key holding a third of all rows costs one
partial row per task, not a third of the data in one task.  Conditional
segments (for example "active credits only") are extra aggregate expressions
in the same `agg`, so a segmented table is scanned and shuffled once.

Statistic semantics (missing values are NULL):

* MIN, MAX, MEAN ignore NULLs and are NULL when every value is NULL;
* SUM ignores NULLs and is 0 when every value is NULL (NULL for an empty segment);
* VAR is the sample variance, NULL below two values;
* SIZE counts rows (NULLs included), NUNIQUE counts distinct non-NULL values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.columns import col, finite_or_null

Spec = Sequence[tuple[str, Sequence[str]]]

DOUBLE_STATS = {"MIN", "MAX", "MEAN", "SUM", "VAR"}


def stat_expr(c: Column, stat: str, cond: Column | None = None) -> Column:
    """Aggregate expression of one statistic, optionally restricted to rows where `cond`."""
    v = c.cast("double")
    if cond is not None:
        v = F.when(cond, v)
    if stat == "MIN":
        return F.min(v)
    if stat == "MAX":
        return F.max(v)
    if stat == "MEAN":
        return F.avg(v)
    if stat == "VAR":
        return F.var_samp(v)
    if stat == "SUM":
        total = F.coalesce(F.sum(v), F.lit(0.0))
        if cond is None:
            return total
        return F.when(F.count_if(cond) > 0, total)
    if stat == "SIZE":
        return F.count(F.lit(1)) if cond is None else F.count_if(cond)
    if stat == "NUNIQUE":
        return F.count_distinct(c if cond is None else F.when(cond, c))
    raise ValueError(f"unknown statistic {stat!r}")


def rollup_columns(spec: Spec, prefix: str = "", cond: Column | None = None,
                   clear_nonfinite: bool = False) -> list[Column]:
    """Named aggregate columns `{prefix}{column}_{STAT}` for a column-to-statistics spec."""
    out = []
    for name, stats in spec:
        for stat in stats:
            e = stat_expr(col(name), stat, cond)
            if clear_nonfinite and stat in DOUBLE_STATS:
                e = finite_or_null(e)
            out.append(e.alias(f"{prefix}{name}_{stat}"))
    return out


def rollup(df: DataFrame, key: str, spec: Spec, prefix: str = "",
           extra: Sequence[Column] = (), clear_nonfinite: bool = False) -> DataFrame:
    """Group `df` by `key` and compute the spec's statistics (plus any extra aggregates)."""
    aggs = rollup_columns(spec, prefix, clear_nonfinite=clear_nonfinite) + list(extra)
    return df.groupBy(key).agg(*aggs)


def segment_columns(spec: Spec, segments: dict[str, Column],
                    clear_nonfinite: bool = False) -> list[Column]:
    """The spec repeated for each named segment condition, as `{SEGMENT}_{column}_{STAT}`."""
    out: list[Column] = []
    for seg, cond in segments.items():
        out += rollup_columns(spec, f"{seg}_", cond, clear_nonfinite)
    return out




def null_label(c: Column, label: str = "nan") -> Column:
    """Category value with NULL shown as `label`."""
    return F.coalesce(c, F.lit(label))


def value_shares(df: DataFrame, key: str, value: str, out: str, null_as: str = "nan") -> DataFrame:
    """Per key, a map from each value present to its share of the key's rows.

    Two aggregates: counts per (key, value), which Spark combines map-side,
    then one small map per key whose size is bounded by the column's
    vocabulary, never by the key's row count.
    """
    counts = (df.groupBy(col(key).alias(key), null_label(col(value), null_as).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_n")))
    per_key = counts.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("_v", "_n"))).alias("_m"),
        F.sum("_n").alias("_total"))
    return per_key.select(
        key, F.transform_values("_m", lambda k, v: v / F.col("_total")).alias(out))
