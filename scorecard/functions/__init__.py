"""Column expressions: value parsing, calendar labels and scoring rules."""

from scorecard.functions.calendar import (
    fiscal_month,
    fiscal_year,
    fiscal_year_end,
    int_to_date,
    month_label,
    months_to_year_end,
    year_month,
    year_month_label,
)
from scorecard.functions.expressions import (
    achievement_rate,
    cap,
    flag_or_number,
    null_token,
    parse_formatted,
    positive_ratio,
    ratio,
    row_mean,
    score_band,
    threshold_score,
)

__all__ = [
    "achievement_rate",
    "cap",
    "fiscal_month",
    "fiscal_year",
    "fiscal_year_end",
    "flag_or_number",
    "int_to_date",
    "month_label",
    "months_to_year_end",
    "null_token",
    "parse_formatted",
    "positive_ratio",
    "ratio",
    "row_mean",
    "score_band",
    "threshold_score",
    "year_month",
    "year_month_label",
]
