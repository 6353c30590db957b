"""Scorecard: a Spark engine for indicator scorecards and performance-based payments.

Practices submit monthly counts per indicator. The library cleans and pivots them,
rolls them up to networks over a dense period x network x indicator grid, projects
rates to fiscal year end, turns rates into threshold scores and size- and
prevalence-adjusted payouts, flags missing or odd submissions, and publishes the
results as a star schema. Every step is a DataFrame transformation planned by
Catalyst; see README.md for the module map.
"""

from scorecard.config import SchemeConfig
from scorecard.pipeline import Scorecard

__all__ = ["SchemeConfig", "Scorecard"]
