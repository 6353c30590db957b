"""Dense panels: every (period, entity, indicator) cell that should exist, with its counts.

A missing submission must be a row, so the panel is a grid left-joined to the facts. The grid
is built by expanding each entity with the small, configuration-bounded set of
(period, indicator) pairs -- a narrow ``explode`` on the entity side, with no product join and
no shuffle of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecard.operators.organisation import hierarchy_lookup
from scorecard.runtime import bounded_broadcast

PANEL_KEYS = ("ach_date", "network_cd", "ind_code")


def _sql_literal(value, type_name: str) -> str:
    if value is None:
        return f"CAST(NULL AS {type_name})"
    if type_name == "string":
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"CAST({int(value)} AS {type_name})"


def expand_axis(
    entities: DataFrame,
    axis: Sequence[tuple],
    fields: Sequence[tuple[str, str]],
    keep: str | None = None,
) -> DataFrame:
    """Each entity row once per axis tuple. ``fields`` names and types the tuple members.

    The axis becomes one literal array expression, exploded next to each entity row.
    ``keep`` is an optional SQL condition on the tuple ``c`` and the entity's columns (for
    example ``c.ach_date <= as_of``); tuples failing it are dropped before the explode.
    """
    if not axis:
        return entities.where(F.lit(False)).select(
            "*", *[F.lit(None).cast(t).alias(n) for n, t in fields]
        )
    structs = ", ".join(
        "named_struct(" + ", ".join(f"'{n}', {_sql_literal(v, t)}" for v, (n, t) in zip(row, fields)) + ")"
        for row in axis
    )
    cells = f"array({structs})" if keep is None else f"filter(array({structs}), c -> {keep})"
    return (
        entities.select("*", F.explode(F.expr(cells)).alias("_cell"))
        .select("*", *[F.col(f"_cell.{n}").alias(n) for n, _ in fields])
        .drop("_cell")
    )


def members_as_of(networks: DataFrame, memberships: DataFrame, dates: Sequence[int]) -> DataFrame:
    """For every report date ``as_of``: the networks active on it, each with the membership rows
    valid on it (a network without members keeps one row with a NULL practice).

    Each row is expanded only over the dates it is valid on, so the expansion never produces
    rows that are filtered away afterwards.
    """
    axis = [(d,) for d in dates]
    nets = expand_axis(
        networks.select("network_cd", "sub_area_cd", "close_date"),
        axis,
        [("as_of", "int")],
        keep="close_date IS NULL OR close_date >= c.as_of",
    ).drop("close_date")
    mems = expand_axis(
        memberships.select("network_cd", "practice_cd", "start_rel", "end_rel"),
        axis,
        [("as_of", "int")],
        keep="start_rel <= c.as_of AND (end_rel IS NULL OR end_rel >= c.as_of)",
    ).drop("start_rel", "end_rel")
    return nets.join(mems, ["as_of", "network_cd"], "left").select("as_of", "sub_area_cd", "network_cd", "practice_cd")


def organisation_rows(members: DataFrame, org_lookup: DataFrame) -> DataFrame:
    """Members once per organisation row: a sub-area listed several ways in the hierarchy
    lookup repeats its members, as the organisation table does."""
    hier = bounded_broadcast(hierarchy_lookup(org_lookup).select("sub_area_cd"), org_lookup)
    return members.join(hier, "sub_area_cd", "left").select("as_of", "network_cd", "practice_cd")


def facts_as_of(cells: DataFrame, scheme: DataFrame, org_rows: DataFrame) -> DataFrame:
    """Clean practice cells with their indicator and network for each report date on or after
    the cell's period, once per organisation row of the practice on that date."""
    codes = bounded_broadcast(indicator_codes(scheme), scheme)
    members = org_rows.where(F.col("practice_cd").isNotNull())
    labelled = cells.join(codes, "src_code", "left")
    return labelled.join(
        members,
        (labelled["org_code"] == members["practice_cd"]) & (labelled["ach_date"] <= members["as_of"]),
        "inner",
    ).select("as_of", "ach_date", "network_cd", "ind_code", "num", "den", "pca")


def group_panel_as_of(
    facts: DataFrame, org_rows: DataFrame, periods: Sequence[int], indicators: Sequence[str]
) -> DataFrame:
    """Network grid per report date (its periods x its networks x indicators) with the
    rolled-up counts; submitted when den is not NULL."""
    axis = [(p, i) for p in periods for i in indicators]
    grid = expand_axis(
        org_rows.select("as_of", "network_cd").distinct(),
        axis,
        [("ach_date", "int"), ("ind_code", "string")],
        keep="c.ach_date <= as_of",
    )
    keys = ["as_of", *PANEL_KEYS]
    return grid.join(roll_up(facts, keys), keys, "left").select(
        *keys, "num", "den", "pca", F.col("den").isNotNull().alias("submit_status")
    )


def indicator_codes(scheme: DataFrame) -> DataFrame:
    """source code -> report indicator code."""
    return scheme.select("src_code", "ind_code").distinct()


def labelled_facts(cells: DataFrame, scheme: DataFrame, org: DataFrame, *more: str) -> DataFrame:
    """Clean practice cells with their indicator code and network, once per organisation row
    of the practice (a practice in two networks counts in both). Practices with no
    organisation row drop out: they belong to no grid. ``more`` names further columns to keep."""
    codes = bounded_broadcast(indicator_codes(scheme), scheme)
    members = org.where(F.col("practice_cd").isNotNull()).select("practice_cd", "network_cd")
    return (
        cells.join(codes, "src_code", "left")
        .join(members, F.col("org_code") == F.col("practice_cd"), "inner")
        .select("ach_date", "practice_cd", "network_cd", "ind_code", "num", "den", "pca", *more)
    )


def unit_facts(facts: DataFrame, org: DataFrame, periods: Sequence[int], indicators: Sequence[str]) -> DataFrame:
    """Practice grid (periods x distinct practices x indicators) with the matching facts.
    A practice in two networks repeats; a grid cell with no fact keeps NULL counts."""
    axis = [(p, i) for p in periods for i in indicators]
    grid = expand_axis(
        org.select("practice_cd").distinct(), axis, [("ach_date", "int"), ("ind_code", "string")]
    )
    return grid.join(
        facts.select("ach_date", "practice_cd", "ind_code", "num", "den", "pca"),
        ["ach_date", "practice_cd", "ind_code"],
        "left",
    ).select(
        "ach_date",
        "practice_cd",
        "ind_code",
        "num",
        "den",
        "pca",
        F.col("den").isNotNull().alias("submit_status"),
    )


def roll_up(facts: DataFrame, keys=PANEL_KEYS) -> DataFrame:
    """Sums the counts per cell, each skipping NULLs; all NULL stays NULL."""
    return facts.groupBy(*keys).agg(F.sum("num").alias("num"), F.sum("den").alias("den"), F.sum("pca").alias("pca"))
