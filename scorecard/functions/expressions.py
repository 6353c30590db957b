"""Scalar rules as native Spark expressions (no Python UDFs: all stay in whole-stage codegen)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_or_number(c: Column | str) -> Column:
    """Submitted value as a double: exactly ``Y`` is 1, exactly ``N`` is 0, a decimal number
    (spaces trimmed) is its value, anything else (blank, ``n/k``, ``1,204``, NULL) is NULL."""
    c = _col(c)
    t = F.trim(c)
    return (
        F.when(c == "Y", F.lit(1.0))
        .when(c == "N", F.lit(0.0))
        .when(t.rlike(DECIMAL_PATTERN), t.cast("double"))
    )


def null_token(c: Column | str, tokens: Sequence[str] = ("", "NULL", "n/a")) -> Column:
    """NULL where the text is one of the null tokens (after trimming), else the text."""
    c = _col(c)
    return F.when(F.trim(c).isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def parse_formatted(c: Column | str) -> Column:
    """A padded, comma-grouped count such as `` 1,234 `` as a long; no digits gives NULL."""
    digits = F.regexp_replace(_col(c), r"[\s,]", "")
    return F.when(digits.rlike(r"^[0-9]+$"), digits.cast("long"))


def cap(c: Column | str, upper: float = 1.0) -> Column:
    """Upper bound that keeps NULL (``least`` would turn NULL into the bound)."""
    c = _col(c)
    return F.when(c > upper, F.lit(upper)).otherwise(c)


def ratio(a: Column | str, b: Column | str) -> Column:
    """a / b, NULL when either side is NULL or b is 0."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def positive_ratio(a: Column | str, b: Column | str, default: Column | float | None) -> Column:
    """a / b when both are above 0, else ``default``."""
    a, b = _col(a), _col(b)
    d = default if isinstance(default, Column) else F.lit(default)
    return F.when((a > 0) & (b > 0), a.cast("double") / b.cast("double")).otherwise(d)


def row_mean(*cols: Column | str) -> Column:
    """Mean of the non-NULL arguments; NULL when all are NULL."""
    cs = [_col(c).cast("double") for c in cols]
    total = None
    count = None
    for c in cs:
        term = F.coalesce(c, F.lit(0.0))
        hit = F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0))
        total = term if total is None else total + term
        count = hit if count is None else count + hit
    return F.when(count > 0, total / count)


def achievement_rate(num: Column | str, den: Column | str) -> Column:
    """NULL without a den; 0 when den is 0 whatever num is; else num/den capped at 1
    (NULL when num is NULL)."""
    num, den = _col(num), _col(den)
    return F.when(den.isNull(), F.lit(None).cast("double")).when(den == 0, F.lit(0.0)).otherwise(
        cap(num / den)
    )


def threshold_score(x: Column | str, lower: Column | str, upper: Column | str) -> Column:
    """Share of points: 1 at or above upper, 0 at or below lower, linear between; NULL stays NULL.
    The branch order keeps equal thresholds from dividing by zero."""
    x, lo, up = _col(x), _col(lower), _col(upper)
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(x >= up, F.lit(1.0))
        .when(x <= lo, F.lit(0.0))
        .otherwise((x - lo) / (up - lo))
    )


# Upper edges of score bands 1..9; a score of 0.9 or more is band 10.
BAND_EDGES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def score_band(score: Column | str) -> Column:
    """-1 for NULL, 0 for exactly 0, 1 below 0.1, 2 below 0.2, ..., 9 below 0.9, 10 otherwise."""
    s = _col(score)
    expr = F.when(s.isNull(), F.lit(-1)).when(s == 0, F.lit(0))
    for band, edge in enumerate(BAND_EDGES, start=1):
        expr = expr.when(s < edge, F.lit(band))
    return expr.otherwise(F.lit(10))
