"""Checks on the feeds: problems that would silently change counts or money."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecard.config import SchemeConfig
from scorecard.operators.organisation import active_memberships, active_networks
from scorecard.operators.submissions import exclude_labels, is_accepted, measure_lookup
from scorecard.runtime import bounded_broadcast


def membership_overlaps(memberships: DataFrame, as_of: int) -> DataFrame:
    """Practices active in more than one distinct network on ``as_of``."""
    return (
        active_memberships(memberships, as_of)
        .groupBy("practice_cd")
        .agg(F.count_distinct("network_cd").alias("networks"))
        .where(F.col("networks") > 1)
    )


def duplicate_list_sizes(list_sizes: DataFrame) -> DataFrame:
    """Practices with more than one list size row, and the total they would add up to."""
    return (
        list_sizes.groupBy("practice_cd")
        .agg(F.count(F.lit(1)).alias("size_rows"), F.sum("patients").cast("long").alias("total_patients"))
        .where(F.col("size_rows") > 1)
    )


def unmapped_submitters(cells: DataFrame, org: DataFrame, list_sizes: DataFrame) -> DataFrame:
    """Practices with clean cells but no active network or no list size."""
    per_code = cells.where(F.col("org_code").isNotNull()).groupBy("org_code").agg(F.count(F.lit(1)).alias("cells"))
    mapped = org.where(F.col("practice_cd").isNotNull()).select(
        F.col("practice_cd").alias("org_code"), F.lit(True).alias("_mapped")
    ).distinct()
    sized = list_sizes.select(F.col("practice_cd").alias("org_code"), F.lit(True).alias("_sized")).distinct()
    return (
        per_code.join(mapped, "org_code", "left")
        .join(sized, "org_code", "left")
        .select(
            "org_code",
            F.col("_mapped").isNull().alias("no_network"),
            F.col("_sized").isNull().alias("no_size"),
            "cells",
        )
        .where(F.col("no_network") | F.col("no_size"))
    )


def scheme_validation(scheme: DataFrame, direction: str = "UP") -> DataFrame:
    """Scheme rows that scoring cannot use, with the first failed check."""
    lo, up = F.col("lower"), F.col("upper")
    pts, val = F.col("points"), F.col("point_value")
    problem = (
        F.when(~F.col("direction").eqNullSafe(direction), F.lit("direction"))
        .when(lo.isNull() | up.isNull() | (lo >= up), F.lit("thresholds"))
        .when(pts.isNull() | val.isNull() | (pts < 0) | (val < 0), F.lit("points"))
    )
    return scheme.select("ind_code", problem.alias("problem")).where(F.col("problem").isNotNull())


def hierarchy_gaps(networks: DataFrame, org_lookup: DataFrame, as_of: int) -> DataFrame:
    """Active networks whose sub-area is missing from the lookup or named differently there
    (exact text: case and spaces count)."""
    names = org_lookup.select("sub_area_cd", F.col("sub_area_nm").alias("_nm")).distinct()
    codes = names.select("sub_area_cd", F.lit(True).alias("_known")).distinct()
    same = names.select("sub_area_cd", F.col("_nm").alias("sub_area_nm"), F.lit(True).alias("_same"))
    nets = active_networks(networks, as_of).select("network_cd", "sub_area_cd", "sub_area_nm")
    out = (
        nets.join(bounded_broadcast(codes, org_lookup), "sub_area_cd", "left")
        .join(bounded_broadcast(same, org_lookup), ["sub_area_cd", "sub_area_nm"], "left")
        .select(
            "network_cd",
            "sub_area_cd",
            "sub_area_nm",
            F.when(F.col("_known").isNull(), F.lit("missing"))
            .when(F.col("_same").isNull(), F.lit("name"))
            .alias("problem"),
        )
    )
    return out.where(F.col("problem").isNotNull())


def dictionary_audit(dictionary: DataFrame, unknown: str = "UKN") -> DataFrame:
    """Dictionary rows still unknown after applying the manual corrections in ``fix``."""
    effective = F.coalesce(F.col("fix"), F.col("measure_type"))
    return dictionary.where(effective == unknown).select("ind_code", "src_code", "measure", "measure_type")


def unknown_field_labels(scoped: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Submitted (code, label) pairs that the dictionary does not list; NULL labels included."""
    known = dictionary.select("src_code", F.col("measure").alias("field_name")).distinct()
    counts = scoped.groupBy("src_code", "field_name").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(bounded_broadcast(known, dictionary), ["src_code", "field_name"], "left_anti")


def accepted_revisions(scoped: DataFrame, dictionary: DataFrame, cfg: SchemeConfig) -> DataFrame:
    """Counted-label cells where several accepted rows are summed or rows were set aside. Known-bad
    labels are left out, as their rows are never summed."""
    types = tuple(t for t, _ in cfg.measure_columns)
    labels = bounded_broadcast(measure_lookup(dictionary, types).select("src_code", "field_name").distinct(), dictionary)
    keys = ["ach_date", "org_code", "src_code", "field_name"]
    ok = is_accepted(cfg)
    return (
        exclude_labels(scoped, cfg.excluded_labels)
        .join(labels, ["src_code", "field_name"], "inner")
        .groupBy(*keys)
        .agg(
            F.count(F.when(ok, F.lit(1))).alias("accepted"),
            F.count(F.when(~ok, F.lit(1))).alias("superseded"),
        )
        .where((F.col("accepted") > 1) | (F.col("superseded") > 0))
    )


def retired_code_usage(scoped: DataFrame, cfg: SchemeConfig) -> DataFrame:
    """Rows still sent under a retired code after its cutoff; scoring drops them."""
    retired = [old for old, _ in cfg.recodes]
    return (
        scoped.where(F.col("src_code").isin(*retired) & (F.col("ach_date") > cfg.recode_until))
        .groupBy("src_code", "ach_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def projection_rule_coverage(scheme: DataFrame, rules: DataFrame, fiscal_month: int, cfg: SchemeConfig) -> DataFrame:
    """Scheme indicators without a usable projection rule in ``fiscal_month``."""
    from scorecard.operators.achievement import typed_rules

    r = typed_rules(rules, cfg).where(F.col("fiscal_month") == fiscal_month)
    usable = (F.col("rule") == cfg.trend_rule) | ((F.col("rule") == cfg.growth_rule) & F.col("growth").isNotNull())
    per_ind = r.groupBy("ind_code").agg(
        F.max(usable.cast("int")).alias("_usable"),
        F.max((F.col("rule") == cfg.growth_rule).cast("int")).alias("_growth"),
    )
    return (
        scheme.select("ind_code")
        .distinct()
        .join(bounded_broadcast(per_ind, rules), "ind_code", "left")
        .where(F.coalesce(F.col("_usable"), F.lit(0)) == 0)
        .select(
            "ind_code",
            F.lit(fiscal_month).cast("int").alias("fiscal_month"),
            F.when(F.col("_growth") == 1, F.lit("no factor")).otherwise(F.lit("no rule")).alias("problem"),
        )
    )
