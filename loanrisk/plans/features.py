"""Feature engineering of the lending tables: one numeric row per application.

Each history table is rolled up to one row per client with a single hash
aggregate (map-side partial aggregation absorbs hot clients), and the
rollups are left-joined to the applications on `SK_ID_CURR`.  All rollups are
hash-partitioned on that key, so the join chain reuses one partitioning.
Selecting a few features prunes every unused aggregate and every unused
rollup from the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.columns import (
    EDUCATION_LEVELS, col, education_code, finite_or_null, floor_at_zero, not_equal_null_safe,
    ratio_or_null, ratio_with_infinity, sanitize_name, sentinel_to_null,
)
from loanrisk.operators.encode import (
    MISSING_TOKEN, collect_vocabulary, fit_vocabulary, ordinal_columns, string_columns,
)
from loanrisk.operators.rollup import (
    null_label, rollup_columns, segment_columns, stat_expr, value_shares,
)

KEY = "SK_ID_CURR"

# ---------------------------------------------------------------- applications

RATIO_FEATURES = ["DAYS_EMPLOYED_PERC", "INCOME_CREDIT_PERC", "INCOME_PER_PERSON",
                  "ANNUITY_INCOME_PERC", "PAYMENT_RATE"]


def stack_applications(train: DataFrame, test: DataFrame) -> DataFrame:
    """Labelled and unlabelled applications stacked by name; test rows get TARGET NULL."""
    return train.unionByName(test, allowMissingColumns=True)


def kept_applications(apps: DataFrame) -> DataFrame:
    """Drops the placeholder gender 'XNA'; rows with a NULL gender stay."""
    return apps.where(not_equal_null_safe(F.col("CODE_GENDER"), "XNA"))


def application_vocabulary(kept: DataFrame) -> DataFrame:
    """Codes of every application string column except education, learned over kept rows."""
    cols = [c for c in string_columns(kept) if c != "NAME_EDUCATION_TYPE"]
    return fit_vocabulary(kept, cols, MISSING_TOKEN)


def application_features(train: DataFrame, test: DataFrame,
                         vocabulary: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """Clean and encode stacked applications into one numeric row per kept application.

    Placeholder gender rows are dropped, the employment sentinel becomes NULL,
    education gets its ordered code, every other string column its learned
    code (unseen -1), numbers pass through as doubles, and five ratios are added.
    """
    kept = kept_applications(stack_applications(train, test))
    strings = [c for c in string_columns(kept) if c != "NAME_EDUCATION_TYPE"]
    if vocabulary is None:
        vocabulary = collect_vocabulary(fit_vocabulary(kept, strings, MISSING_TOKEN))
    out: list[Column] = [F.col(KEY).cast("long").alias(KEY), F.col("TARGET").cast("double").alias("TARGET")]
    string_set = set(strings)
    codes = {c: e for c, e in zip(strings, ordinal_columns(vocabulary, strings))}
    # String columns come first, then numeric ones, each in source order.
    fields = [f for f in kept.schema.fields if f.dataType.simpleString() == "string"]
    fields += [f for f in kept.schema.fields if f.dataType.simpleString() != "string"]
    for f in fields:
        n = f.name
        if n in (KEY, "TARGET"):
            continue
        if n == "NAME_EDUCATION_TYPE":
            out.append(education_code(F.col(n)).cast("double").alias(n))
        elif n in string_set:
            out.append(codes[n])
        elif n == "DAYS_EMPLOYED":
            out.append(sentinel_to_null(F.col(n)).cast("double").alias(n))
        else:
            out.append(col(n).cast("double").alias(n))
    encoded = kept.select(*out)
    return encoded.withColumns({
        "DAYS_EMPLOYED_PERC": ratio_or_null(F.col("DAYS_EMPLOYED"), F.col("DAYS_BIRTH")),
        "INCOME_CREDIT_PERC": ratio_or_null(F.col("AMT_INCOME_TOTAL"), F.col("AMT_CREDIT")),
        "INCOME_PER_PERSON": ratio_or_null(F.col("AMT_INCOME_TOTAL"), F.col("CNT_FAM_MEMBERS")),
        "ANNUITY_INCOME_PERC": ratio_or_null(F.col("AMT_ANNUITY"), F.col("AMT_INCOME_TOTAL")),
        "PAYMENT_RATE": ratio_or_null(F.col("AMT_ANNUITY"), F.col("AMT_CREDIT")),
    })


def category_vocabulary(train: DataFrame, test: DataFrame) -> DataFrame:
    """(column_name, value, code) learned by the application encoder."""
    return application_vocabulary(kept_applications(stack_applications(train, test)))


def default_rate_by_education(train: DataFrame, installments: DataFrame) -> DataFrame:
    """Default rate and mean payment delay at each education level of labelled applicants."""
    apps = kept_applications(train).select(
        KEY, "TARGET", education_code(F.col("NAME_EDUCATION_TYPE")).alias("education_code"))
    dpd = floor_at_zero(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT"))
    per_client = installments.groupBy(KEY).agg(F.avg(dpd).alias("INSTAL_DPD_MEAN"))
    joined = apps.join(per_client, KEY, "left")
    return (joined.groupBy("education_code")
            .agg(F.count(F.lit(1)).alias("clients"),
                 F.avg(F.col("TARGET").cast("double")).alias("default_rate"),
                 F.count("INSTAL_DPD_MEAN").alias("clients_with_instalments"),
                 F.avg("INSTAL_DPD_MEAN").alias("mean_dpd"))
            .select(F.col("education_code").cast("int"), "clients", "default_rate",
                    "clients_with_instalments", "mean_dpd"))


# ---------------------------------------------------------------- instalments

INSTALLMENT_SPEC = [
    ("NUM_INSTALMENT_VERSION", ["NUNIQUE"]),
    ("DPD", ["MAX", "MEAN", "SUM"]),
    ("DBD", ["MAX", "MEAN", "SUM"]),
    ("PAYMENT_PERC", ["MAX", "MEAN", "SUM", "VAR"]),
    ("PAYMENT_DIFF", ["MAX", "MEAN", "SUM", "VAR"]),
    ("AMT_INSTALMENT", ["MAX", "MEAN", "SUM"]),
    ("AMT_PAYMENT", ["MIN", "MAX", "MEAN", "SUM"]),
    ("DAYS_ENTRY_PAYMENT", ["MAX", "MEAN", "SUM"]),
    ("NUM_INSTALMENT_NUMBER", ["MEAN"]),
    ("DAYS_INSTALMENT", ["MEAN"]),
]


def installment_lateness(installments: DataFrame) -> DataFrame:
    """Per payment row: share paid, shortfall, and days paid late (DPD) or early (DBD).

    The share is ±inf when only the amount due is 0, so that a rollup can
    clear the affected statistics afterwards; an unpaid instalment is neither
    late nor early.
    """
    paid_day, due_day = F.col("DAYS_ENTRY_PAYMENT"), F.col("DAYS_INSTALMENT")
    return installments.withColumns({
        "PAYMENT_PERC": ratio_with_infinity(F.col("AMT_PAYMENT"), F.col("AMT_INSTALMENT")),
        "PAYMENT_DIFF": F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT"),
        "DPD": floor_at_zero(paid_day - due_day),
        "DBD": floor_at_zero(due_day - paid_day),
    })


def installments_rollup(installments: DataFrame) -> DataFrame:
    """Per client, lateness and payment statistics over all instalment payments."""
    rows = installment_lateness(installments)
    return rows.groupBy(KEY).agg(
        *rollup_columns(INSTALLMENT_SPEC, "INSTAL_", clear_nonfinite=True),
        F.count(F.lit(1)).alias("INSTAL_COUNT"))


# ---------------------------------------------------------------- bureau

BUREAU_SEGMENT_SPEC = [
    ("DAYS_CREDIT", ["MIN", "MAX", "MEAN", "VAR"]),
    ("DAYS_CREDIT_ENDDATE", ["MIN", "MAX", "MEAN"]),
    ("DAYS_CREDIT_UPDATE", ["MEAN"]),
    ("CREDIT_DAY_OVERDUE", ["MAX", "MEAN"]),
    ("AMT_CREDIT_MAX_OVERDUE", ["MEAN"]),
    ("AMT_CREDIT_SUM", ["MAX", "MEAN", "SUM"]),
    ("AMT_CREDIT_SUM_DEBT", ["MAX", "MEAN", "SUM"]),
    ("AMT_CREDIT_SUM_OVERDUE", ["MEAN"]),
    ("AMT_CREDIT_SUM_LIMIT", ["MEAN", "SUM"]),
    ("AMT_ANNUITY", ["MAX", "MEAN"]),
    ("CNT_CREDIT_PROLONG", ["SUM"]),
    ("MONTHS_BALANCE_MIN", ["MIN"]),
    ("MONTHS_BALANCE_MAX", ["MAX"]),
    ("MONTHS_BALANCE_SIZE", ["MEAN", "SUM"]),
]
BUREAU_SPEC = BUREAU_SEGMENT_SPEC + [("DAYS_ENDDATE_FACT", ["MEAN"])]

BUREAU_SEGMENTS = {"ACTIVE": "Active", "CLOSED": "Closed"}
BUREAU_CATEGORY_COLUMNS = ["CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE"]


def bureau_balance_rollup(bureau_balance: DataFrame) -> DataFrame:
    """Per bureau credit: span and count of its monthly balance rows, and status shares."""
    stats = bureau_balance.groupBy("SK_ID_BUREAU").agg(
        F.min("MONTHS_BALANCE").cast("double").alias("MONTHS_BALANCE_MIN"),
        F.max("MONTHS_BALANCE").cast("double").alias("MONTHS_BALANCE_MAX"),
        F.count(F.lit(1)).alias("MONTHS_BALANCE_SIZE"))
    shares = value_shares(bureau_balance, "SK_ID_BUREAU", "STATUS", "STATUS_SHARES")
    return stats.join(shares, "SK_ID_BUREAU", "left")


def bureau_with_balance(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Each bureau credit with its balance span and count (NULL without balance rows)."""
    spans = bureau_balance.groupBy("SK_ID_BUREAU").agg(
        F.min("MONTHS_BALANCE").cast("double").alias("MONTHS_BALANCE_MIN"),
        F.max("MONTHS_BALANCE").cast("double").alias("MONTHS_BALANCE_MAX"),
        F.count(F.lit(1)).cast("double").alias("MONTHS_BALANCE_SIZE"))
    return bureau.join(spans, "SK_ID_BUREAU", "left")


def _bureau_segments() -> dict[str, Column]:
    return {seg: F.col("CREDIT_ACTIVE") == value for seg, value in BUREAU_SEGMENTS.items()}


def bureau_rollup(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Per client, the listed statistics of their bureau credits (`BURO_` prefix)."""
    rows = bureau_with_balance(bureau, bureau_balance)
    return rows.groupBy(KEY).agg(*rollup_columns(BUREAU_SPEC, "BURO_", clear_nonfinite=True))


def bureau_active_closed(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """The bureau statistics again over active and over closed credits only."""
    rows = bureau_with_balance(bureau, bureau_balance)
    return rows.groupBy(KEY).agg(
        *segment_columns(BUREAU_SEGMENT_SPEC, _bureau_segments(), clear_nonfinite=True))


def bureau_features(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """`bureau_rollup` and `bureau_active_closed` from one scan and one shuffle."""
    rows = bureau_with_balance(bureau, bureau_balance)
    return rows.groupBy(KEY).agg(
        *rollup_columns(BUREAU_SPEC, "BURO_", clear_nonfinite=True),
        *segment_columns(BUREAU_SEGMENT_SPEC, _bureau_segments(), clear_nonfinite=True))


# ---------------------------------------------------------------- previous applications

PREVIOUS_DAY_COLUMNS = ["DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
                        "DAYS_LAST_DUE", "DAYS_TERMINATION"]
_PREV_MIN_MAX_MEAN = ["AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_DOWN_PAYMENT",
                      "AMT_GOODS_PRICE", "HOUR_APPR_PROCESS_START", "RATE_DOWN_PAYMENT",
                      "DAYS_DECISION"]
PREVIOUS_SPEC = ([(c, ["MIN", "MAX", "MEAN"]) for c in _PREV_MIN_MAX_MEAN]
                 + [("APP_CREDIT_PERC", ["MIN", "MAX", "MEAN", "VAR"]), ("CNT_PAYMENT", ["MEAN", "SUM"])]
                 + [(c, ["MEAN"]) for c in PREVIOUS_DAY_COLUMNS + ["NFLAG_INSURED_ON_APPROVAL"]])
PREVIOUS_SEGMENT_SPEC = (
    [(c, ["MIN", "MAX", "MEAN"]) for c in ["AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT"]]
    + [("APP_CREDIT_PERC", ["MIN", "MAX", "MEAN", "VAR"])]
    + [(c, ["MIN", "MAX", "MEAN"]) for c in ["AMT_DOWN_PAYMENT", "AMT_GOODS_PRICE",
                                              "HOUR_APPR_PROCESS_START", "RATE_DOWN_PAYMENT",
                                              "DAYS_DECISION"]]
    + [("CNT_PAYMENT", ["MEAN", "SUM"])])
PREVIOUS_SEGMENTS = {"APPROVED": "Approved", "REFUSED": "Refused"}


def previous_cleaned(previous: DataFrame) -> DataFrame:
    """Sentinel dates cleared and the asked-to-granted ratio added (±inf on a zero grant)."""
    return previous.withColumns(
        {c: sentinel_to_null(F.col(c)) for c in PREVIOUS_DAY_COLUMNS}
        | {"APP_CREDIT_PERC": ratio_with_infinity(F.col("AMT_APPLICATION"), F.col("AMT_CREDIT"))})


def previous_application_rollup(previous: DataFrame) -> DataFrame:
    """Per client, statistics of their earlier applications (`PREV_` prefix)."""
    return previous_cleaned(previous).groupBy(KEY).agg(
        *rollup_columns(PREVIOUS_SPEC, "PREV_", clear_nonfinite=True))


def _segment_flat(spec, segments: dict[str, Column]) -> list[Column]:
    out = [F.count_if(cond).alias(f"_{seg}_ROWS") for seg, cond in segments.items()]
    return out + segment_columns(spec, segments, clear_nonfinite=True)


def _segment_structs(spec, segments: Sequence[str]) -> list[Column]:
    out = []
    for seg in segments:
        for name, stats in spec:
            fields = [F.col(f"{seg}_{name}_{s}").alias(s) for s in stats]
            out.append(F.when(F.col(f"_{seg}_ROWS") > 0, F.struct(*fields)).alias(f"{seg}_{name}"))
    return out


def _previous_segments() -> dict[str, Column]:
    return {seg: F.col("NAME_CONTRACT_STATUS") == v for seg, v in PREVIOUS_SEGMENTS.items()}


def previous_approved_refused(previous: DataFrame) -> DataFrame:
    """Per client, structs of the statistics over approved and over refused applications."""
    segments = _previous_segments()
    flat = previous_cleaned(previous).groupBy(KEY).agg(*_segment_flat(PREVIOUS_SEGMENT_SPEC, segments))
    return flat.select(KEY, *_segment_structs(PREVIOUS_SEGMENT_SPEC, list(segments)))


def previous_features(previous: DataFrame) -> DataFrame:
    """`previous_application_rollup` and `previous_approved_refused` from one scan and one shuffle."""
    segments = _previous_segments()
    flat = previous_cleaned(previous).groupBy(KEY).agg(
        *rollup_columns(PREVIOUS_SPEC, "PREV_", clear_nonfinite=True),
        *_segment_flat(PREVIOUS_SEGMENT_SPEC, segments))
    rollup_names = [f"PREV_{c}_{s}" for c, stats in PREVIOUS_SPEC for s in stats]
    return flat.select(KEY, *rollup_names, *_segment_structs(PREVIOUS_SEGMENT_SPEC, list(segments)))


# ---------------------------------------------------------------- POS cash and cards

POS_SPEC = [
    ("MONTHS_BALANCE", ["MAX", "MEAN", "SIZE"]),
    ("SK_DPD", ["MAX", "MEAN"]),
    ("SK_DPD_DEF", ["MAX", "MEAN"]),
    ("CNT_INSTALMENT", ["MEAN"]),
    ("CNT_INSTALMENT_FUTURE", ["MEAN"]),
]

CARD_COLUMNS = ["MONTHS_BALANCE", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL",
                "AMT_DRAWINGS_ATM_CURRENT", "AMT_DRAWINGS_CURRENT", "AMT_PAYMENT_CURRENT",
                "AMT_INST_MIN_REGULARITY", "CNT_DRAWINGS_ATM_CURRENT", "CNT_DRAWINGS_CURRENT",
                "CNT_INSTALMENT_MATURE_CUM", "SK_DPD", "SK_DPD_DEF"]
CARD_STATS = ["MIN", "MAX", "MEAN", "SUM", "VAR"]


def pos_cash_rollup(pos: DataFrame) -> DataFrame:
    """Per client, statistics of the monthly snapshots of earlier cash and consumer loans."""
    stats = pos.groupBy(KEY).agg(*rollup_columns(POS_SPEC, "POS_"),
                                 F.count(F.lit(1)).alias("POS_COUNT"))
    shares = value_shares(pos, KEY, "NAME_CONTRACT_STATUS", "POS_STATUS_SHARES")
    return stats.join(shares, KEY, "left")


def credit_card_rollup(cards: DataFrame) -> DataFrame:
    """Per client, MIN/MAX/MEAN/SUM/VAR structs of every numeric card column, shares and count."""
    flat = cards.groupBy(KEY).agg(
        *rollup_columns([(c, CARD_STATS) for c in CARD_COLUMNS], "CC_"),
        F.count(F.lit(1)).alias("CC_COUNT"))
    structs = [F.struct(*[F.col(f"CC_{c}_{s}").alias(s) for s in CARD_STATS]).alias(f"CC_{c}")
               for c in CARD_COLUMNS]
    shares = value_shares(cards, KEY, "NAME_CONTRACT_STATUS", "CC_STATUS_SHARES")
    return flat.select(KEY, *structs, "CC_COUNT").join(shares, KEY, "left")


# ---------------------------------------------------------------- categories

def category_sources(tables: dict[str, DataFrame]) -> dict[str, list[str]]:
    """The categorical columns of each history table."""
    return {
        "bureau": BUREAU_CATEGORY_COLUMNS,
        "bureau_balance": ["STATUS"],
        "previous_application": string_columns(tables["previous_application"]),
        "pos_cash_balance": ["NAME_CONTRACT_STATUS"],
        "credit_card_balance": ["NAME_CONTRACT_STATUS"],
    }


def _long_values(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                      null_label(col(c)).alias("value")) for c in columns]))
    return df.select(*keys, kv.alias("_kv")).select(*keys, "_kv.column_name", "_kv.value")


def history_vocabulary(tables: dict[str, DataFrame]) -> DataFrame:
    """(source_table, column_name, value) for every categorical history value, NULL as 'nan'."""
    parts = []
    for table, cols in category_sources(tables).items():
        parts.append(_long_values(tables[table], [], cols)
                     .distinct().withColumn("source_table", F.lit(table)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source_table", "column_name", "value")


def sanitize_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Safe column name for every one-hot feature name, with case-insensitive collisions flagged."""
    vocab = history_vocabulary(tables)
    names = vocab.select("source_table",
                         F.concat_ws("_", "column_name", "value").alias("raw_name")).distinct()
    names = (names.withColumn("clean_name", sanitize_name(F.col("raw_name")))
             .withColumn("_lc", F.lower("clean_name")))
    groups = names.groupBy("source_table", "_lc").agg(F.count(F.lit(1)).alias("_n"))
    return (names.join(groups, ["source_table", "_lc"], "left")
            .select("source_table", "raw_name", "clean_name", (F.col("_n") > 1).alias("collides")))


def _vocabulary_arrays(vocab: DataFrame, max_size: int = 50_000) -> dict[tuple[str, str], list[str]]:
    rows = vocab.collect() if vocab.count() <= max_size else None
    if rows is None:
        raise ValueError(f"history vocabulary exceeds {max_size} values; not categorical")
    out: dict[tuple[str, str], list[str]] = {}
    for r in rows:
        out.setdefault((r["source_table"], r["column_name"]), []).append(r["value"])
    return {k: sorted(v) for k, v in out.items()}


def _client_value_counts(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per (keys..., column): map value -> rows and the row total."""
    counts = (_long_values(df, keys, columns)
              .groupBy(*keys, "column_name", "value").agg(F.count(F.lit(1)).alias("_n")))
    return counts.groupBy(*keys, "column_name").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "_n"))).alias("_counts"),
        F.sum("_n").alias("_rows"))


def _vocab_map(vocab: dict[tuple[str, str], list[str]], table: str) -> Column:
    items: list[Column] = []
    for (t, c), values in vocab.items():
        if t == table:
            items += [F.lit(c), F.array(*[F.lit(v) for v in values])]
    return F.create_map(*items)


def category_shares(tables: dict[str, DataFrame]) -> DataFrame:
    """Per client, table, categorical column and seen value: the share of the client's rows.

    Values a client lacks get share 0.  The column vocabularies are small and
    size-checked, so they travel as constants and each client's zero rows are
    generated by `explode`, never by a join against all clients.
    """
    vocab = _vocabulary_arrays(history_vocabulary(tables))
    parts = []
    for table, cols in category_sources(tables).items():
        if table == "bureau_balance":
            continue
        per = _client_value_counts(tables[table], [KEY], cols)
        rows = per.select(KEY, "column_name", "_counts", "_rows",
                          F.explode(F.element_at(_vocab_map(vocab, table), F.col("column_name"))).alias("value"))
        parts.append(rows.select(
            KEY, F.lit(table).alias("source_table"), "column_name", "value",
            (F.coalesce(F.try_element_at("_counts", F.col("value")), F.lit(0)) / F.col("_rows"))
            .alias("share")))
    # Balance statuses reach the client through the credit: the mean over the
    # client's credits with balance rows of each credit's status fraction.
    per_credit = _client_value_counts(tables["bureau_balance"], ["SK_ID_BUREAU"], ["STATUS"])
    credits = tables["bureau"].select("SK_ID_BUREAU", KEY)
    credit_rows = per_credit.join(credits, "SK_ID_BUREAU").select(
        KEY, "_counts", "_rows",
        F.explode(F.element_at(_vocab_map(vocab, "bureau_balance"), F.lit("STATUS"))).alias("value"))
    status = (credit_rows.groupBy(KEY, "value").agg(F.avg(
        F.coalesce(F.try_element_at("_counts", F.col("value")), F.lit(0)) / F.col("_rows")).alias("share"))
        .select(KEY, F.lit("bureau_balance").alias("source_table"), F.lit("STATUS").alias("column_name"),
                "value", "share"))
    out = status
    for p in parts:
        out = out.unionByName(p)
    return out.select(KEY, "source_table", "column_name", "value", "share")


def _nonzero_share_map(df: DataFrame, columns: Sequence[str], out: str) -> DataFrame:
    """Per client, sanitized '{COLUMN}_{value}' -> share for the values present."""
    per = _client_value_counts(df, [KEY], columns)
    entries = per.select(KEY, F.explode("_counts").alias("value", "_n"), "_rows", "column_name")
    return entries.groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct(
        sanitize_name(F.concat_ws("_", "column_name", "value")),
        F.col("_n") / F.col("_rows")))).alias(out))


def _balance_status_map(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    per_credit = _client_value_counts(bureau_balance, ["SK_ID_BUREAU"], ["STATUS"])
    credits = bureau.select("SK_ID_BUREAU", KEY)
    rows = per_credit.join(credits, "SK_ID_BUREAU")
    n_credits = rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("_credits"))
    sums = (rows.select(KEY, F.explode("_counts").alias("value", "_n"), "_rows")
            .groupBy(KEY, "value").agg(F.sum(F.col("_n") / F.col("_rows")).alias("_s")))
    return (sums.join(n_credits, KEY)
            .groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct(
                sanitize_name(F.concat_ws("_", F.lit("STATUS"), "value")),
                F.col("_s") / F.col("_credits")))).alias("BURO_STATUS_SHARES")))


def assert_no_name_collisions(tables: dict[str, DataFrame]) -> None:
    """Fail when two one-hot names of a table sanitize to the same name ignoring case."""
    clashes = sanitize_columns(tables).where("collides").limit(20).collect()
    if clashes:
        names = sorted({(r["source_table"], r["raw_name"]) for r in clashes})
        raise ValueError(f"feature names collide after sanitizing: {names}")


# ---------------------------------------------------------------- feature table

def _flatten_numeric(df: DataFrame, exclude: Sequence[str] = (KEY,)) -> list[tuple[str, Column]]:
    """(name, double column) for every numeric column and every struct field."""
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        t = f.dataType.typeName()
        if t == "struct":
            for sub in f.dataType.fields:
                out.append((f"{f.name}_{sub.name}", F.col(f.name)[sub.name].cast("double")))
        elif t in ("double", "long", "integer", "float", "short"):
            out.append((f.name, F.col(f.name).cast("double")))
    return out


def client_feature_frame(tables: dict[str, DataFrame], check_names: bool = True) -> DataFrame:
    """One row per kept application with FEATURES and the share maps (not yet stored)."""
    if check_names:
        assert_no_name_collisions(tables)
    apps = application_features(tables["application_train"], tables["application_test"])
    rollups = [
        bureau_features(tables["bureau"], tables["bureau_balance"]),
        previous_features(tables["previous_application"]),
        pos_cash_rollup(tables["pos_cash_balance"]),
        installments_rollup(tables["installments_payments"]),
        credit_card_rollup(tables["credit_card_balance"]),
    ]
    named = _flatten_numeric(apps, (KEY, "TARGET"))
    for r in rollups:
        named += _flatten_numeric(r)
    joined = apps
    for r in rollups:
        joined = joined.join(r, KEY, "left")
    for m in [
        _nonzero_share_map(tables["bureau"], BUREAU_CATEGORY_COLUMNS, "BURO_CATEGORY_SHARES"),
        _balance_status_map(tables["bureau"], tables["bureau_balance"]),
        _nonzero_share_map(tables["previous_application"],
                           string_columns(tables["previous_application"]), "PREV_CATEGORY_SHARES"),
    ]:
        joined = joined.join(m, KEY, "left")
    entries: list[Column] = []
    for name, c in named:
        entries += [F.lit(name), finite_or_null(c)]
    clean = lambda shares: F.transform_keys(shares, lambda name, _: sanitize_name(name)).alias(shares)
    return joined.select(
        F.col(KEY), F.col("TARGET"), F.create_map(*entries).alias("FEATURES"),
        clean("POS_STATUS_SHARES"), clean("CC_STATUS_SHARES"),
        "BURO_CATEGORY_SHARES", "BURO_STATUS_SHARES", "PREV_CATEGORY_SHARES")


def client_feature_table(spark: SparkSession, tables: dict[str, DataFrame], path: str,
                         reuse: bool = False) -> DataFrame:
    """Build the feature table, store it as Parquet at `path` and return the stored table.

    With `reuse=True` an existing table at `path` is read instead of rebuilt.
    Returning the re-read Parquet cuts the lineage of the wide build.
    """
    if reuse and _exists(spark, path):
        return spark.read.parquet(path)
    client_feature_frame(tables).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


# ---------------------------------------------------------------- serving populations

# The 20 model features in the model's input order.
SERVING_FEATURES = [
    "EXT_SOURCE_2", "EXT_SOURCE_3", "EXT_SOURCE_1", "PAYMENT_RATE", "INSTAL_DPD_MEAN",
    "DAYS_EMPLOYED", "INSTAL_AMT_PAYMENT_SUM", "AMT_ANNUITY", "POS_CNT_INSTALMENT_FUTURE_MEAN",
    "CODE_GENDER", "OWN_CAR_AGE", "NAME_EDUCATION_TYPE", "DAYS_BIRTH", "PREV_CNT_PAYMENT_MEAN",
    "CC_CNT_DRAWINGS_ATM_CURRENT_MEAN", "ACTIVE_DAYS_CREDIT_MAX", "AMT_GOODS_PRICE",
    "PREV_DAYS_LAST_DUE_1ST_VERSION_MEAN", "POS_SK_DPD_DEF_MEAN", "CC_CNT_DRAWINGS_CURRENT_VAR",
]
CATEGORICAL_SERVING = ["CODE_GENDER", "NAME_EDUCATION_TYPE"]
NUMERIC_SERVING = [f for f in SERVING_FEATURES if f not in CATEGORICAL_SERVING]


def serving_frame(tables: dict[str, DataFrame]) -> DataFrame:
    """Key, TARGET, population and the 20 model features of every kept application."""
    apps = application_features(tables["application_train"], tables["application_test"])
    inst = installments_rollup(tables["installments_payments"]).select(
        KEY, "INSTAL_DPD_MEAN", "INSTAL_AMT_PAYMENT_SUM")
    pos = tables["pos_cash_balance"].groupBy(KEY).agg(
        F.avg("CNT_INSTALMENT_FUTURE").alias("POS_CNT_INSTALMENT_FUTURE_MEAN"),
        F.avg("SK_DPD_DEF").alias("POS_SK_DPD_DEF_MEAN"))
    prev = previous_cleaned(tables["previous_application"]).groupBy(KEY).agg(
        F.avg("CNT_PAYMENT").alias("PREV_CNT_PAYMENT_MEAN"),
        F.avg("DAYS_LAST_DUE_1ST_VERSION").alias("PREV_DAYS_LAST_DUE_1ST_VERSION_MEAN"))
    active = tables["bureau"].groupBy(KEY).agg(
        stat_expr(F.col("DAYS_CREDIT"), "MAX", F.col("CREDIT_ACTIVE") == "Active")
        .alias("ACTIVE_DAYS_CREDIT_MAX"))
    cards = tables["credit_card_balance"].groupBy(KEY).agg(
        F.avg("CNT_DRAWINGS_ATM_CURRENT").alias("CC_CNT_DRAWINGS_ATM_CURRENT_MEAN"),
        F.var_samp(F.col("CNT_DRAWINGS_CURRENT").cast("double")).alias("CC_CNT_DRAWINGS_CURRENT_VAR"))
    joined = apps.select(KEY, "TARGET", *[c for c in SERVING_FEATURES if c in apps.columns])
    for r in [inst, pos, prev, active, cards]:
        joined = joined.join(r, KEY, "left")
    population = F.when(F.col("TARGET").isNotNull(), "reference").otherwise("current")
    return joined.select(KEY, "TARGET", population.alias("population"),
                         *[finite_or_null(F.col(c).cast("double")).alias(c) for c in SERVING_FEATURES])


def serving_populations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key, population and the 20 model features (no label)."""
    return serving_frame(tables).drop("TARGET")


def write_serving_populations(frame: DataFrame, reference_path: str, current_path: str) -> None:
    """Store the labelled clients as the reference population and the others as current."""
    cols = [KEY] + SERVING_FEATURES
    frame.where(F.col("population") == "reference").select(*cols).write.mode("overwrite").parquet(reference_path)
    frame.where(F.col("population") == "current").select(*cols).write.mode("overwrite").parquet(current_path)


EDUCATION_LABELS = {i + 1: level for i, level in enumerate(EDUCATION_LEVELS)}


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what some feature jobs return, over views named
# after the tables; the tests compare the jobs with them.

_EDUCATION_CASE = """CASE WHEN NAME_EDUCATION_TYPE IS NULL THEN 0
         WHEN NAME_EDUCATION_TYPE = 'Lower secondary' THEN 1
         WHEN NAME_EDUCATION_TYPE = 'Secondary / secondary special' THEN 2
         WHEN NAME_EDUCATION_TYPE = 'Incomplete higher' THEN 3
         WHEN NAME_EDUCATION_TYPE = 'Higher education' THEN 4
         WHEN NAME_EDUCATION_TYPE = 'Academic degree' THEN 5
         ELSE -1 END"""

DEFAULT_RATE_BY_EDUCATION_SQL = f"""
WITH apps AS (
  SELECT SK_ID_CURR, TARGET, {_EDUCATION_CASE} AS education_code
  FROM application_train WHERE CODE_GENDER IS DISTINCT FROM 'XNA'),
dpd AS (
  SELECT SK_ID_CURR,
         AVG(CASE WHEN DAYS_ENTRY_PAYMENT IS NOT NULL
                  THEN GREATEST(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0) END) AS m
  FROM installments_payments GROUP BY SK_ID_CURR)
SELECT CAST(education_code AS INTEGER) AS education_code, CAST(COUNT(*) AS BIGINT) AS clients,
       AVG(CAST(TARGET AS DOUBLE)) AS default_rate, CAST(COUNT(m) AS BIGINT) AS clients_with_instalments,
       AVG(m) AS mean_dpd
FROM apps LEFT JOIN dpd USING (SK_ID_CURR)
GROUP BY education_code
"""

_LATENESS_SELECT = """
  SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, NUM_INSTALMENT_VERSION,
         DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT, AMT_INSTALMENT, AMT_PAYMENT,
         CASE WHEN AMT_INSTALMENT <> 0 THEN AMT_PAYMENT / AMT_INSTALMENT
              WHEN AMT_INSTALMENT = 0 AND AMT_PAYMENT > 0 THEN CAST('inf' AS DOUBLE)
              WHEN AMT_INSTALMENT = 0 AND AMT_PAYMENT < 0 THEN CAST('-inf' AS DOUBLE) END AS PAYMENT_PERC,
         AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFF,
         CASE WHEN DAYS_ENTRY_PAYMENT IS NOT NULL
              THEN GREATEST(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0) END AS DPD,
         CASE WHEN DAYS_ENTRY_PAYMENT IS NOT NULL
              THEN GREATEST(DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT, 0) END AS DBD
  FROM installments_payments"""

INSTALLMENT_LATENESS_SQL = f"""
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, PAYMENT_PERC, PAYMENT_DIFF,
       CAST(DPD AS DOUBLE) AS DPD, CAST(DBD AS DOUBLE) AS DBD
FROM ({_LATENESS_SELECT})
"""


def _fin(e: str) -> str:
    return f"CASE WHEN isnan({e}) OR isinf({e}) THEN NULL ELSE {e} END"


def _sql_stat(c: str, s: str) -> str:
    return {"MIN": f"MIN({c})", "MAX": f"MAX({c})", "MEAN": f"AVG({c})",
            "SUM": f"COALESCE(SUM({c}), 0)", "VAR": f"VAR_SAMP({c})"}[s]


INSTALLMENTS_ROLLUP_SQL = (
    "SELECT SK_ID_CURR, CAST(COUNT(DISTINCT NUM_INSTALMENT_VERSION) AS BIGINT) AS "
    "INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE, "
    + ", ".join(f"{_fin(_sql_stat(c, s))} AS INSTAL_{c}_{s}"
                for c, stats in INSTALLMENT_SPEC[1:] for s in stats)
    + f", CAST(COUNT(*) AS BIGINT) AS INSTAL_COUNT FROM ({_LATENESS_SELECT}) GROUP BY SK_ID_CURR")

BUREAU_ROLLUP_SQL = (
    "WITH bb AS (SELECT SK_ID_BUREAU, CAST(MIN(MONTHS_BALANCE) AS DOUBLE) AS MONTHS_BALANCE_MIN, "
    "CAST(MAX(MONTHS_BALANCE) AS DOUBLE) AS MONTHS_BALANCE_MAX, CAST(COUNT(*) AS DOUBLE) AS MONTHS_BALANCE_SIZE "
    "FROM bureau_balance GROUP BY SK_ID_BUREAU), "
    "b AS (SELECT * FROM bureau LEFT JOIN bb USING (SK_ID_BUREAU)) "
    "SELECT SK_ID_CURR, "
    + ", ".join(f"CAST({_sql_stat(c, s)} AS DOUBLE) AS BURO_{c}_{s}" for c, stats in BUREAU_SPEC for s in stats)
    + " FROM b GROUP BY SK_ID_CURR")

_PREVIOUS_CLEANED_SQL = (
    "SELECT *, "
    + ", ".join(f"CASE WHEN {c} <> 365243 THEN {c} END AS {c}_C" for c in PREVIOUS_DAY_COLUMNS)
    + ", CASE WHEN AMT_CREDIT <> 0 THEN AMT_APPLICATION / AMT_CREDIT "
      "WHEN AMT_CREDIT = 0 AND AMT_APPLICATION > 0 THEN CAST('inf' AS DOUBLE) "
      "WHEN AMT_CREDIT = 0 AND AMT_APPLICATION < 0 THEN CAST('-inf' AS DOUBLE) END AS APP_CREDIT_PERC "
      "FROM previous_application")


def _prev_col(c: str) -> str:
    return f"{c}_C" if c in PREVIOUS_DAY_COLUMNS else c


PREVIOUS_APPLICATION_ROLLUP_SQL = (
    "SELECT SK_ID_CURR, "
    + ", ".join(f"{_fin('CAST(' + _sql_stat(_prev_col(c), s) + ' AS DOUBLE)')} AS PREV_{c}_{s}"
                for c, stats in PREVIOUS_SPEC for s in stats)
    + f" FROM ({_PREVIOUS_CLEANED_SQL}) GROUP BY SK_ID_CURR")


def _sql_segment_stat(c: str, s: str, cond: str) -> str:
    f = f"FILTER (WHERE {cond})"
    if s == "SUM":
        return f"CASE WHEN COUNT(*) {f} > 0 THEN COALESCE(SUM({c}) {f}, 0) END"
    fn = {"MIN": "MIN", "MAX": "MAX", "MEAN": "AVG", "VAR": "VAR_SAMP"}[s]
    return f"{fn}({c}) {f}"


BUREAU_ACTIVE_CLOSED_SQL = (
    "WITH bb AS (SELECT SK_ID_BUREAU, CAST(MIN(MONTHS_BALANCE) AS DOUBLE) AS MONTHS_BALANCE_MIN, "
    "CAST(MAX(MONTHS_BALANCE) AS DOUBLE) AS MONTHS_BALANCE_MAX, CAST(COUNT(*) AS DOUBLE) AS MONTHS_BALANCE_SIZE "
    "FROM bureau_balance GROUP BY SK_ID_BUREAU), "
    "b AS (SELECT * FROM bureau LEFT JOIN bb USING (SK_ID_BUREAU)) "
    "SELECT SK_ID_CURR, "
    + ", ".join(f"CAST({_sql_segment_stat(c, s, f'CREDIT_ACTIVE = {chr(39)}{v}{chr(39)}')} AS DOUBLE) "
                f"AS {seg}_{c}_{s}"
                for seg, v in BUREAU_SEGMENTS.items() for c, stats in BUREAU_SEGMENT_SPEC for s in stats)
    + " FROM b GROUP BY SK_ID_CURR")

_APPLICATION_STRING_COLUMNS = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY",
                               "NAME_INCOME_TYPE", "NAME_FAMILY_STATUS", "OCCUPATION_TYPE", "ORGANIZATION_TYPE"]

CATEGORY_VOCABULARY_SQL = (
    "WITH kept AS (SELECT * FROM (SELECT " + ", ".join(_APPLICATION_STRING_COLUMNS) + " FROM application_train "
    "UNION ALL SELECT " + ", ".join(_APPLICATION_STRING_COLUMNS) + " FROM application_test) "
    "WHERE CODE_GENDER IS DISTINCT FROM 'XNA'), vals AS ("
    + " UNION ".join(f"SELECT '{c}' AS column_name, COALESCE({c}, 'missing') AS value FROM kept"
                     for c in _APPLICATION_STRING_COLUMNS)
    + ") SELECT column_name, value, CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER)"
      " AS code FROM vals")

_NUMERIC_APPLICATION_COLUMNS = ["CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
                                "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH", "OWN_CAR_AGE",
                                "CNT_FAM_MEMBERS", "REGION_RATING_CLIENT", "EXT_SOURCE_1", "EXT_SOURCE_2",
                                "EXT_SOURCE_3"]


def _sql_ratio(a: str, b: str) -> str:
    return f"CASE WHEN {b} <> 0 THEN {a} / {b} END"


APPLICATION_FEATURES_SQL = (
    f"WITH vocab AS ({CATEGORY_VOCABULARY_SQL}), "
    "apps AS (SELECT * FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test) "
    "WHERE CODE_GENDER IS DISTINCT FROM 'XNA'), "
    "clean AS (SELECT *, CASE WHEN DAYS_EMPLOYED <> 365243 THEN DAYS_EMPLOYED END AS DAYS_EMPLOYED_C FROM apps) "
    "SELECT SK_ID_CURR, CAST(TARGET AS DOUBLE) AS TARGET, "
    + ", ".join(
        f"CAST(COALESCE((SELECT code FROM vocab v WHERE v.column_name = '{c}' "
        f"AND v.value = COALESCE(clean.{c}, 'missing')), -1) AS DOUBLE) AS {c}"
        if c != "NAME_EDUCATION_TYPE" else f"CAST({_EDUCATION_CASE} AS DOUBLE) AS NAME_EDUCATION_TYPE"
        for c in ["NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_INCOME_TYPE",
                  "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "OCCUPATION_TYPE", "ORGANIZATION_TYPE"])
    + ", "
    + ", ".join(f"CAST({'DAYS_EMPLOYED_C' if c == 'DAYS_EMPLOYED' else c} AS DOUBLE) AS {c}"
                for c in _NUMERIC_APPLICATION_COLUMNS)
    + ", " + _sql_ratio("CAST(DAYS_EMPLOYED_C AS DOUBLE)", "DAYS_BIRTH") + " AS DAYS_EMPLOYED_PERC"
    + ", " + _sql_ratio("AMT_INCOME_TOTAL", "AMT_CREDIT") + " AS INCOME_CREDIT_PERC"
    + ", " + _sql_ratio("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS") + " AS INCOME_PER_PERSON"
    + ", " + _sql_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL") + " AS ANNUITY_INCOME_PERC"
    + ", " + _sql_ratio("AMT_ANNUITY", "AMT_CREDIT") + " AS PAYMENT_RATE"
    + " FROM clean")


def _share_map_sql(table: str, key: str, out: str) -> str:
    return (f"SELECT {key}, map_from_entries(list(struct_pack(k := v, v := n * 1.0 / t))) AS {out} FROM ("
            f"SELECT {key}, COALESCE(NAME_CONTRACT_STATUS, 'nan') AS v, COUNT(*) AS n, "
            f"SUM(COUNT(*)) OVER (PARTITION BY {key}) AS t FROM {table} GROUP BY {key}, v) GROUP BY {key}")


POS_CASH_ROLLUP_SQL = (
    "WITH s AS (SELECT SK_ID_CURR, "
    + ", ".join(f"CAST(COUNT(*) AS BIGINT) AS POS_{c}_{st}" if st == "SIZE"
                else f"CAST({_sql_stat(c, st)} AS DOUBLE) AS POS_{c}_{st}"
                for c, stats in POS_SPEC for st in stats)
    + ", CAST(COUNT(*) AS BIGINT) AS POS_COUNT FROM pos_cash_balance GROUP BY SK_ID_CURR), "
    f"m AS ({_share_map_sql('pos_cash_balance', 'SK_ID_CURR', 'POS_STATUS_SHARES')}) "
    "SELECT s.*, m.POS_STATUS_SHARES FROM s LEFT JOIN m USING (SK_ID_CURR)")

CREDIT_CARD_ROLLUP_SQL = (
    "WITH s AS (SELECT SK_ID_CURR, "
    + ", ".join("struct_pack(" + ", ".join(f"{st} := CAST({_sql_stat(c, st)} AS DOUBLE)" for st in CARD_STATS)
                + f") AS CC_{c}" for c in CARD_COLUMNS)
    + ", CAST(COUNT(*) AS BIGINT) AS CC_COUNT FROM credit_card_balance GROUP BY SK_ID_CURR), "
    f"m AS ({_share_map_sql('credit_card_balance', 'SK_ID_CURR', 'CC_STATUS_SHARES')}) "
    "SELECT s.*, m.CC_STATUS_SHARES FROM s LEFT JOIN m USING (SK_ID_CURR)")

SERVING_POPULATIONS_SQL = f"""
WITH vocab AS ({CATEGORY_VOCABULARY_SQL}),
apps AS (SELECT * FROM (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)
         WHERE CODE_GENDER IS DISTINCT FROM 'XNA'),
inst AS (SELECT SK_ID_CURR,
                AVG(CASE WHEN DAYS_ENTRY_PAYMENT IS NOT NULL
                         THEN GREATEST(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0) END) AS INSTAL_DPD_MEAN,
                COALESCE(SUM(AMT_PAYMENT), 0) AS INSTAL_AMT_PAYMENT_SUM
         FROM installments_payments GROUP BY SK_ID_CURR),
pos AS (SELECT SK_ID_CURR, AVG(CNT_INSTALMENT_FUTURE) AS POS_CNT_INSTALMENT_FUTURE_MEAN,
               AVG(SK_DPD_DEF) AS POS_SK_DPD_DEF_MEAN FROM pos_cash_balance GROUP BY SK_ID_CURR),
prev AS (SELECT SK_ID_CURR, AVG(CNT_PAYMENT) AS PREV_CNT_PAYMENT_MEAN,
                AVG(CASE WHEN DAYS_LAST_DUE_1ST_VERSION <> 365243 THEN DAYS_LAST_DUE_1ST_VERSION END)
                AS PREV_DAYS_LAST_DUE_1ST_VERSION_MEAN
         FROM previous_application GROUP BY SK_ID_CURR),
bur AS (SELECT SK_ID_CURR, MAX(DAYS_CREDIT) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS ACTIVE_DAYS_CREDIT_MAX
        FROM bureau GROUP BY SK_ID_CURR),
cc AS (SELECT SK_ID_CURR, AVG(CNT_DRAWINGS_ATM_CURRENT) AS CC_CNT_DRAWINGS_ATM_CURRENT_MEAN,
              VAR_SAMP(CNT_DRAWINGS_CURRENT) AS CC_CNT_DRAWINGS_CURRENT_VAR
       FROM credit_card_balance GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, CASE WHEN a.TARGET IS NOT NULL THEN 'reference' ELSE 'current' END AS population,
       CAST(a.EXT_SOURCE_2 AS DOUBLE) AS EXT_SOURCE_2, CAST(a.EXT_SOURCE_3 AS DOUBLE) AS EXT_SOURCE_3,
       CAST(a.EXT_SOURCE_1 AS DOUBLE) AS EXT_SOURCE_1,
       CASE WHEN a.AMT_CREDIT <> 0 THEN a.AMT_ANNUITY / a.AMT_CREDIT END AS PAYMENT_RATE,
       CAST(i.INSTAL_DPD_MEAN AS DOUBLE) AS INSTAL_DPD_MEAN,
       CAST(CASE WHEN a.DAYS_EMPLOYED <> 365243 THEN a.DAYS_EMPLOYED END AS DOUBLE) AS DAYS_EMPLOYED,
       CAST(i.INSTAL_AMT_PAYMENT_SUM AS DOUBLE) AS INSTAL_AMT_PAYMENT_SUM,
       CAST(a.AMT_ANNUITY AS DOUBLE) AS AMT_ANNUITY,
       CAST(p.POS_CNT_INSTALMENT_FUTURE_MEAN AS DOUBLE) AS POS_CNT_INSTALMENT_FUTURE_MEAN,
       CAST(COALESCE((SELECT code FROM vocab v WHERE v.column_name = 'CODE_GENDER'
                      AND v.value = COALESCE(a.CODE_GENDER, 'missing')), -1) AS DOUBLE) AS CODE_GENDER,
       CAST(a.OWN_CAR_AGE AS DOUBLE) AS OWN_CAR_AGE,
       CAST({_EDUCATION_CASE} AS DOUBLE) AS NAME_EDUCATION_TYPE,
       CAST(a.DAYS_BIRTH AS DOUBLE) AS DAYS_BIRTH,
       CAST(r.PREV_CNT_PAYMENT_MEAN AS DOUBLE) AS PREV_CNT_PAYMENT_MEAN,
       CAST(c.CC_CNT_DRAWINGS_ATM_CURRENT_MEAN AS DOUBLE) AS CC_CNT_DRAWINGS_ATM_CURRENT_MEAN,
       CAST(b.ACTIVE_DAYS_CREDIT_MAX AS DOUBLE) AS ACTIVE_DAYS_CREDIT_MAX,
       CAST(a.AMT_GOODS_PRICE AS DOUBLE) AS AMT_GOODS_PRICE,
       CAST(r.PREV_DAYS_LAST_DUE_1ST_VERSION_MEAN AS DOUBLE) AS PREV_DAYS_LAST_DUE_1ST_VERSION_MEAN,
       CAST(p.POS_SK_DPD_DEF_MEAN AS DOUBLE) AS POS_SK_DPD_DEF_MEAN,
       CAST(c.CC_CNT_DRAWINGS_CURRENT_VAR AS DOUBLE) AS CC_CNT_DRAWINGS_CURRENT_VAR
FROM apps a LEFT JOIN inst i USING (SK_ID_CURR) LEFT JOIN pos p USING (SK_ID_CURR)
     LEFT JOIN prev r USING (SK_ID_CURR) LEFT JOIN bur b USING (SK_ID_CURR) LEFT JOIN cc c USING (SK_ID_CURR)
"""
