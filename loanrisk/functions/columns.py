"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and work with ANSI mode on (no expression here can raise on bad data).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-count placeholder the lender writes for "no date" / "not employed".
DAY_SENTINEL = 365243

# Education levels in their natural order; training codes them 1..5.
EDUCATION_LEVELS = [
    "Lower secondary",
    "Secondary / secondary special",
    "Incomplete higher",
    "Higher education",
    "Academic degree",
]

# Fixed code maps of the scoring service.
SERVING_GENDER_CODES = {"F": 0, "M": 1}
SERVING_EDUCATION_CODES = {level: i for i, level in enumerate(EDUCATION_LEVELS)}

# Label shown for a code that no dictionary maps.
UNKNOWN_LABEL = "Inconnu"

POS_INF = float("inf")
NEG_INF = float("-inf")


def col(name: str) -> Column:
    """A column reference that tolerates dots and spaces in the name."""
    return F.col(f"`{name}`")


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den, NULL when either side is NULL or the divisor is 0."""
    return F.when(den != 0, num / den)


def ratio_with_infinity(num: Column, den: Column) -> Column:
    """num / den with IEEE semantics: ±inf when only the divisor is 0, NULL for 0/0."""
    return (F.when(den != 0, num / den)
            .when((den == 0) & (num > 0), F.lit(POS_INF))
            .when((den == 0) & (num < 0), F.lit(NEG_INF)))


def finite_or_null(c: Column) -> Column:
    """NULL for NaN, +inf and -inf; the value otherwise."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(POS_INF)), c)


def floor_at_zero(c: Column) -> Column:
    """max(c, 0), keeping NULL as NULL (greatest() alone would turn NULL into 0)."""
    return F.when(c.isNotNull(), F.greatest(c, F.lit(0.0)))


def sentinel_to_null(c: Column, sentinel: int = DAY_SENTINEL) -> Column:
    """NULL where the column holds the placeholder value."""
    return F.when(c != sentinel, c)


def not_equal_null_safe(c: Column, value: str) -> Column:
    """True unless the column equals `value`; NULL rows are kept."""
    return ~c.eqNullSafe(F.lit(value))


def education_code(c: Column) -> Column:
    """Ordered education code: NULL 0, the five levels 1..5, any other text -1."""
    pos = F.array_position(F.array(*[F.lit(v) for v in EDUCATION_LEVELS]), c)
    return (F.when(c.isNull(), F.lit(0))
            .when(pos > 0, pos)
            .otherwise(F.lit(-1))
            .cast("int"))


def literal_map(mapping: dict) -> Column:
    """A constant map column built from a small Python dict."""
    items: list[Column] = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def map_lookup(mapping: dict, c: Column, default=None) -> Column:
    """Look `c` up in a constant dict; `default` (NULL by default) when absent."""
    found = F.try_element_at(literal_map(mapping), c) if mapping else F.lit(None)
    return found if default is None else F.coalesce(found, F.lit(default))


# Characters the feature-name sanitiser folds into '_': any Unicode white space
# (including the information separators U+001C..U+001F), comma, colon, slash,
# backslash and hyphen.
_NAME_SEPARATORS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000},:/\\-]+"


def sanitize_name(c: Column) -> Column:
    """Safe feature name: separator runs become '_', '_' runs collapse, edges trimmed."""
    s = F.regexp_replace(c, _NAME_SEPARATORS, "_")
    s = F.regexp_replace(s, "_+", "_")
    return F.regexp_replace(s, "^_|_$", "")



def normalize_route(path: Column) -> Column:
    """Route template of a raw request path.

    Trailing slashes are removed (a path of only slashes becomes '/'), and any
    '/lookup/<anything>' becomes '/lookup/{sk_id}'.
    """
    stripped = F.regexp_replace(path, "/+$", "")
    stripped = F.when((stripped == "") & path.isNotNull(), F.lit("/")).otherwise(stripped)
    return F.when(stripped.startswith("/lookup/"), F.lit("/lookup/{sk_id}")).otherwise(stripped)


# Routes the monitoring pages follow.
MONITORED_ROUTES = ["/lookup/{sk_id}", "/model-info", "/predict", "/reference"]


def is_monitored(route: Column) -> Column:
    return F.coalesce(route.isin(*MONITORED_ROUTES), F.lit(False))


def utc_day(timestamp: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / F.lit(86_400)).cast("int"))
