"""Scheme parameters that the report would otherwise hard-code."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def month_ends(first: int, last: int) -> tuple[int, ...]:
    """Every calendar month end from ``first`` to ``last`` (``yyyymmdd`` integers), inclusive.

    Derived from the calendar, so leap years give the 29th of February.
    """
    y, m = divmod(first // 100, 100)
    out = []
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        value = end.year * 10000 + end.month * 100 + end.day
        if value > last:
            break
        out.append(value)
        y, m = nxt.year, nxt.month
    return tuple(out)


def fiscal_year_start(period: int, start_month: int = 4) -> int:
    """First day (``yyyymmdd``) of the fiscal year that contains ``period``."""
    y, m = divmod(period // 100, 100)
    first = y if m >= start_month else y - 1
    return first * 10000 + start_month * 100 + 1


def previous_fiscal_year(period: int, start_month: int = 4) -> tuple[int, int]:
    """(first day, last month end) of the fiscal year before the one containing ``period``."""
    this_start = fiscal_year_start(period, start_month)
    y, m = divmod(this_start // 100, 100)
    end_y, end_m = (y, m - 1) if m > 1 else (y - 1, 12)
    last = month_ends(end_y * 10000 + end_m * 100 + 1, end_y * 10000 + end_m * 100 + 31)[0]
    return fiscal_year_start(last, start_month), last


@dataclass(frozen=True)
class SchemeConfig:
    """What one scheme year needs besides its data.

    The defaults describe the scored scheme of the shipped tables: seven source codes are
    accepted at ingest, two retired codes are folded into their successors up to the end of
    the first fiscal year, and five codes are scored.
    """

    # Source codes accepted at ingest: the five scored codes and two retired predecessors.
    ingest_codes: tuple[str, ...] = ("QX101", "QX102", "QX103", "QX104", "QX105", "QX091", "QX092")
    # Periods accepted at ingest: the 24 month ends of April 2022 to March 2024.
    ingest_periods: tuple[int, ...] = field(default_factory=lambda: month_ends(20220430, 20240331))
    # Retired code -> successor, applied to periods on or before ``recode_until``.
    recodes: tuple[tuple[str, str], ...] = (("QX091", "QX104"), ("QX092", "QX105"))
    recode_until: int = 20230331
    # Source codes kept after recoding.
    scored_codes: tuple[str, ...] = ("QX101", "QX102", "QX103", "QX104", "QX105")
    # Loader whose rows are accepted even when not flagged as the last submission.
    trusted_users: tuple[str, ...] = ("svc-central-loader",)
    # Measure types that carry counts, and the output column of each.
    measure_columns: tuple[tuple[str, str], ...] = (("NUM", "num"), ("DEN", "den"), ("PCA", "pca"))
    # A known-bad denominator label (it lacks one hyphen of the valid one); dropped exactly.
    excluded_labels: tuple[str, ...] = (
        "Number of a by a clinician within booking days who in - category A category B.",
    )
    fiscal_start_month: int = 4
    # Trend projection: weights of the last three month-on-month changes, newest first.
    trend_weights: tuple[float, ...] = (3.0, 2.0, 1.0)
    # Number of periods used by the projection and by the quality report.
    projection_lookback: int = 4
    quality_lookback: int = 2
    budget_share: float = 0.9
    # Rule names in the projection lookup.
    growth_rule: str = "C_GROWTH"
    trend_rule: str = "W_GROWTH"
    # Text that stands for a missing value in lookup files.
    null_tokens: tuple[str, ...] = ("", "NULL", "n/a")

    @property
    def lags(self) -> int:
        return self.projection_lookback
