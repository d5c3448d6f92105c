import datetime
import math


def norm(v):
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, f"{x:.3g}" if isinstance(x, float) else str(x)) for x in row)


def same(x, y, tol=1e-9):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(same(a, b, tol) for a, b in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    return x == y


def assert_rows_equal(spark_rows, other_rows, tol=1e-9):
    a = sorted((norm(tuple(r)) for r in spark_rows), key=_key)
    b = sorted((norm(tuple(r)) for r in other_rows), key=_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert same(x, y, tol), f"{x} != {y}"
