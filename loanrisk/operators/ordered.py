"""Exact order statistics that never put a whole group in one task.

A window partitioned only by a label or a feature sends all of that group's
rows to a single task.  These helpers first collapse rows to value counts,
cut each group's value range into buckets at approximate quantile edges
(bounded memory per group), run the window inside each (group, bucket), and
add per-bucket offsets computed on the small table of bucket totals.  The
results are exact; the approximation only decides where buckets split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per group follow the session's shuffle parallelism: on a large
# cluster each (group, bucket) window stays small; on a laptop there are few.
DEFAULT_BUCKETS: int | None = None
MAX_BUCKETS = 4096
# Values of a per-group table that are broadcast: 8 MB of numbers.
SMALL_VALUES = 1_000_000
_ONE_GROUP = "_all"


def bucket_count(df: DataFrame, n_buckets: int | None) -> int:
    if n_buckets is not None:
        return n_buckets
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(parts, MAX_BUCKETS))


def _groups(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_ONE_GROUP, F.lit(0)), [_ONE_GROUP]


def join_small(df: DataFrame, small: DataFrame, keys: Sequence[str], values_per_row: int = 1) -> DataFrame:
    """Every row with its group's row of `small`; NULL keys find none.

    Up to SMALL_VALUES values are broadcast, so that rows stay where they are
    however large their group is.  A larger table is joined by its keys.
    """
    most = max(1, SMALL_VALUES // values_per_row)
    found = small.limit(most + 1).collect()
    if len(found) <= most:
        small = F.broadcast(df.sparkSession.createDataFrame(found, small.schema))
    return df.join(small, list(keys), "left")


def with_group_totals(df: DataFrame, group_cols: Sequence[str], totals: dict[str, str],
                      source: DataFrame | None = None) -> DataFrame:
    """Adds per-group sums {name: column}; rows without a group are dropped.

    `source` may name a simpler table with the same groups and sums.  With a
    single group the sums are one row and travel as literals.
    """
    source = df if source is None else source
    sums = [F.sum(c).alias(n) for n, c in totals.items()]
    if list(group_cols) == [_ONE_GROUP]:
        row = source.agg(*sums).first()
        return df.withColumns({n: F.lit(row[n]) for n in totals})
    known = df.dropna(subset=list(group_cols))
    return join_small(known, source.groupBy(*group_cols).agg(*sums), group_cols, len(totals))


def _numeric(c: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.unix_micros(c).cast("double")
    return c.cast("double")


def bucketize(df: DataFrame, group_cols: Sequence[str], order_col: str,
              n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Adds `_bucket`, non-decreasing in `order_col` within each group."""
    n_buckets = bucket_count(df, n_buckets)
    if n_buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    dtype = df.schema[order_col].dataType.simpleString()
    if dtype == "string":
        # Spark orders strings by code point, so the first code point is a monotone bucket.
        return df.withColumn("_bucket", F.coalesce(F.ascii(F.col(order_col)), F.lit(0)))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    num = _numeric(F.col(order_col), dtype)
    # Edges come in blocks: a value passes whole blocks by their last edges, then the edges of one block.
    block = math.isqrt(n_buckets - 1) + 1
    if list(group_cols) == [_ONE_GROUP]:
        # One group: its n_buckets - 1 edges travel as a literal array.
        found = df.agg(F.percentile_approx(num, probs, 10_000)).first()[0] or []
        joined = df.withColumns({
            "_edges": F.array(*[F.lit(float(e)) for e in found]).cast("array<double>"),
            "_lasts": F.array(*[F.lit(float(e)) for e in found[block - 1::block]]).cast("array<double>")})
    else:
        edges = df.groupBy(*group_cols).agg(F.percentile_approx(num, probs, 10_000).alias("_edges"))
        lasts = F.filter("_edges", lambda e, i: i % block == block - 1).alias("_lasts")
        joined = join_small(df, edges.select(*group_cols, "_edges", lasts), group_cols, n_buckets)
    passed = F.size(F.filter("_lasts", lambda e: e < num)) * block
    rest = F.size(F.filter(F.slice("_edges", passed + 1, F.lit(block)), lambda e: e < num))
    return joined.withColumn("_bucket", F.coalesce(passed + rest, F.lit(0))).drop("_edges", "_lasts")


def running_sums(df: DataFrame, group_cols: Sequence[str], order_col: str,
                 sum_cols: Sequence[str], n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Inclusive running sums `cum_{c}` in ascending `order_col`, and `next_value`.

    `order_col` must be unique within each group (value counts, for example).
    `next_value` is the next larger order value in the group, NULL for the last.
    """
    src, g = _groups(df, group_cols)
    b = bucketize(src, g, order_col, n_buckets)
    totals = b.groupBy(*g, "_bucket").agg(
        *[F.sum(c).alias(f"_bt_{c}") for c in sum_cols], F.min(order_col).alias("_bmin"))
    wb = Window.partitionBy(*g).orderBy("_bucket")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *g, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        F.lead("_bmin").over(wb).alias("_next_bmin"))
    j = b.join(offsets, g + ["_bucket"])
    wi = Window.partitionBy(*g, "_bucket").orderBy(order_col)
    upto = wi.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = j.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.sum(c).over(upto)).alias(f"cum_{c}") for c in sum_cols],
        F.coalesce(F.lead(order_col).over(wi), F.col("_next_bmin")).alias("next_value"))
    return out


def last_known(queries: DataFrame, known: DataFrame, group_cols: Sequence[str], key: str, values: Sequence[str],
               n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Every query row with the `values` of its group's last known row whose `key` is not larger; NULL before the first.

    Keys are never NULL, and known keys are unique within a group.  Both tables
    are merged in key order, bucket by bucket, so no pairs are formed.
    """
    g = list(group_cols)
    hit, asked = F.struct(*values), F.struct(*queries.columns)
    both = known.select(*g, key, hit.alias("_hit")).unionByName(
        queries.select(*g, key, asked.alias("_asked")), allowMissingColumns=True)
    b = bucketize(both, g, key, n_buckets)
    ends = b.groupBy(*g, "_bucket").agg(F.max_by("_hit", F.when(F.col("_hit").isNotNull(), F.col(key))).alias("_end"))
    earlier = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*g, "_bucket", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    inside = (Window.partitionBy(*g, "_bucket").orderBy(key, F.col("_hit").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = F.coalesce(F.last("_hit", ignorenulls=True).over(inside), F.col("_carried"))
    return (b.join(carried, g + ["_bucket"]).select("_asked", found.alias("_found")).where(F.col("_asked").isNotNull())
            .select("_asked.*", *[F.col("_found")[v].alias(v) for v in values]))


def positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
              name: str = "seq", n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """1-based position of every row within its group in the given order.

    Buckets split on the first order column, so ties there share a bucket and
    the later order columns break them inside one window.
    """
    src, g = _groups(df, group_cols)
    b = bucketize(src, g, order_cols[0], n_buckets)
    counts = b.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    wb = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*g, "_bucket", F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_off"))
    j = b.join(offsets, g + ["_bucket"])
    wi = Window.partitionBy(*g, "_bucket").orderBy(*order_cols)
    return j.select(*df.columns, (F.col("_off") + F.row_number().over(wi)).cast("long").alias(name))


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 count_name: str = "_n") -> DataFrame:
    """Non-NULL value counts per group; the map-side combine absorbs hot values."""
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias(count_name)))


def _lerp(lo: Column, hi: Column, t: Column) -> Column:
    """NumPy's linear interpolation, including its form for t >= 0.5."""
    diff = hi - lo
    return F.when(t >= 0.5, hi - diff * (F.lit(1.0) - t)).otherwise(lo + diff * t)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: dict[str, float], n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Exact quantiles with linear interpolation (position (n-1)*q over sorted values).

    Returns one row per group with `n` (non-NULL values) and one column per
    named probability.
    """
    src, g = _groups(df, group_cols)
    vc = value_counts(src, g, value_col)
    rs = with_group_totals(running_sums(vc, g, value_col, ["_n"], n_buckets), g, {"_total": "_n"}, vc)
    aggs = [F.first("_total").alias("n")]
    for name, q in probs.items():
        pos = (F.col("_total") - 1) * F.lit(float(q))
        lo, hi = F.floor(pos), F.ceil(pos)
        first_rank = F.col("cum__n") - F.col("_n")
        last_rank = F.col("cum__n") - 1
        aggs += [
            F.max(F.when((first_rank <= lo) & (lo <= last_rank), F.col(value_col))).alias(f"_{name}_lo"),
            F.max(F.when((first_rank <= hi) & (hi <= last_rank), F.col(value_col))).alias(f"_{name}_hi"),
            F.first(pos - lo).alias(f"_{name}_t"),
        ]
    res = rs.groupBy(*g).agg(*aggs)
    cols = [F.col(c) for c in group_cols] + [F.col("n")]
    for name in probs:
        cols.append(_lerp(F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double"),
                          F.col(f"_{name}_t")).alias(name))
    return res.select(*cols)


def label_counts(scores: DataFrame, label: str = "label", score: str = "probability", by: Sequence[str] = ()) -> DataFrame:
    """Per distinct score (of each group): positives and negatives."""
    return scores.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"))


def roc_auc(scores: DataFrame, label: str = "label", score: str = "probability",
            n_buckets: int | None = DEFAULT_BUCKETS, by: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve, tied scores counting one half.

    One row, or one for each group of `by`: n_pos, n_neg, roc_auc (NULL when a class is empty).
    """
    rs = running_sums(label_counts(scores, label, score, by), by, "score", ["_neg"], n_buckets)
    agg = rs.groupBy(*by).agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"),
                 F.sum(F.col("_pos") * (F.col("cum__neg") - F.col("_neg") / 2.0)).alias("_u"))
    return agg.select(
        *by, F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_u") / (F.col("n_pos") * F.col("n_neg"))).alias("roc_auc"))


def roc_curve(scores: DataFrame, label: str = "label", score: str = "probability",
              n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """(threshold, fpr, tpr) for every distinct score, plus the (+inf, 0, 0) start."""
    counts = label_counts(scores, label, score).withColumn(_ONE_GROUP, F.lit(0))
    rs = running_sums(counts, [_ONE_GROUP], "score", ["_pos", "_neg"], n_buckets)
    pts = with_group_totals(rs, [_ONE_GROUP], {"P": "_pos", "N": "_neg"}, counts)
    ge_pos = F.col("P") - (F.col("cum__pos") - F.col("_pos"))
    ge_neg = F.col("N") - (F.col("cum__neg") - F.col("_neg"))
    curve = pts.select(F.col("score").cast("double").alias("threshold"),
                       F.when(F.col("N") > 0, ge_neg / F.col("N")).alias("fpr"),
                       F.when(F.col("P") > 0, ge_pos / F.col("P")).alias("tpr"))
    totals = counts.agg(F.sum("_pos").alias("P"), F.sum("_neg").alias("N"))
    start = totals.select(F.lit(float("inf")).alias("threshold"),
                          F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                          F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return start.unionByName(curve)


def wasserstein_1(values: DataFrame, group_cols: Sequence[str], side_col: str, value_col: str,
                  reference: str, current: str, n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """First Wasserstein distance between two empirical distributions per group.

    `values` holds rows (group..., side, value); NULL values are dropped.
    Returns group columns plus n_ref, n_cur and w1 (NULL when a side is empty).
    """
    src, g = _groups(values, group_cols)
    vc = (src.where(F.col(value_col).isNotNull())
          .groupBy(*g, F.col(value_col).cast("double").alias("x"))
          .agg(F.count_if(F.col(side_col) == reference).alias("_r"),
               F.count_if(F.col(side_col) == current).alias("_c")))
    return counted_wasserstein(vc, g, n_buckets).select(*[F.col(c) for c in group_cols], "n_ref", "n_cur", "w1")


def counted_wasserstein(counts: DataFrame, group_cols: Sequence[str], n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """First Wasserstein distance per group, from counts of its distinct values.

    `counts` holds rows (group..., x, _r, _c): how often x occurs on the reference and on the current side.
    Returns group columns plus n_ref, n_cur, w1 (NULL when a side is empty) and ref_std, the reference side's standard deviation.
    """
    g = list(group_cols)
    totals = counts.withColumn("_rx", F.when(F.col("_r") > 0, F.col("x") * F.col("_r")))
    rs = with_group_totals(running_sums(counts, g, "x", ["_r", "_c"], n_buckets), g,
                           {"_nr": "_r", "_nc": "_c", "_sum": "_rx"}, totals)
    off = F.col("x") - F.col("_sum") / F.nullif(F.col("_nr"), F.lit(0))
    gap = F.coalesce(F.col("next_value") - F.col("x"), F.lit(0.0))
    cdf_r = F.when(F.col("_nr") > 0, F.col("cum__r") / F.col("_nr"))
    cdf_c = F.when(F.col("_nc") > 0, F.col("cum__c") / F.col("_nc"))
    term = F.abs(cdf_r - cdf_c) * gap
    res = rs.groupBy(*g).agg(F.first("_nr").alias("n_ref"), F.first("_nc").alias("n_cur"),
                             F.sum(term).alias("_w"), F.sum(F.when(F.col("_r") > 0, F.col("_r") * off * off)).alias("_squares"))
    return res.select(*g, "n_ref", "n_cur", F.when((F.col("n_ref") > 0) & (F.col("n_cur") > 0), F.col("_w")).alias("w1"),
                      F.when(F.col("n_ref") > 0, F.sqrt(F.col("_squares") / F.col("n_ref"))).alias("ref_std"))
