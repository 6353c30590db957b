"""The report as one object: each intermediate table is built once, on first use.

``Scorecard`` binds the input tables and a :class:`SchemeConfig` and exposes every stage of
the monthly report as a property. Properties are lazy DataFrames except for a few single
values (the report date, and the date stamps of the organisation and list tables) and the
small period and indicator axes of the dense grids, which are read once as plain Python
values. The network-level stages are keyed by report date (``as_of``), so one object can
hold the current report or any number of past ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecard.config import SchemeConfig, fiscal_year_start, previous_fiscal_year
from scorecard.functions import fiscal_year
from scorecard.operators import achievement, analysis, audits, organisation, panel, payment, periods, quality
from scorecard.operators import submissions as subs
from scorecard.operators.panel import PANEL_KEYS
from scorecard.runtime import cut_lineage
from scorecard.sources.tables import read_tables

PERFORMANCE_COLUMNS = (
    "ach_date",
    "network_cd",
    "ind_code",
    "num",
    "den",
    "pca",
    "rate",
    "proj",
    "num_proj",
    "den_proj",
    "fiscal_year",
    "lt",
    "ut",
    "score",
    "score_proj",
    "network_list",
    "mean_list",
    "network_prev",
    "national_prev",
    "list_adj",
    "prev_adj",
    "payout",
    "budget",
    "payout_proj",
    "band",
)


class Scorecard:
    """All stages of the monthly indicator report over one set of input tables.

    The clean practice cells and the network panel feed most other stages. With
    ``materialize=True`` they are checkpointed into the shared checkpoint folder, so a lost
    executor recomputes from them instead of from the raw extract; otherwise they are persisted
    (memory, then disk) so that the several branches of one query read them once.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: dict[str, DataFrame],
        cfg: SchemeConfig | None = None,
        materialize: bool = False,
        report_dates: Sequence[int] | None = None,
        every_period: bool = False,
    ):
        """``report_dates`` lists past report dates to compute the network-level report for,
        all in one plan keyed by ``as_of``; with ``every_period`` they are all periods that have
        clean cells. By default there is one, the current report date."""
        self.spark = spark
        self.tables = tables
        self.cfg = cfg or SchemeConfig()
        self.materialize = materialize
        self.every_period = every_period
        self._report_dates = None if report_dates is None else sorted(int(d) for d in report_dates)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, cfg: SchemeConfig | None = None, **kw) -> "Scorecard":
        return cls(spark, read_tables(spark, folder), cfg, **kw)

    def _keep(self, df: DataFrame) -> DataFrame:
        """Checkpoints a shared intermediate in build mode; otherwise keeps it in executor
        memory (spilling to disk), since several jobs of one query read it."""
        if self.materialize:
            return cut_lineage(df)
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        """Drops the persisted clean cells and panel of this report, for long sessions that run
        many reports. DataFrames built from them stay valid and recompute when used again."""
        if self.materialize:
            return
        for name in ("cells", "panel_by_date"):
            df = self.__dict__.get(name)
            if df is not None:
                df.unpersist()

    # ---- submissions -------------------------------------------------------------------
    @cached_property
    def scoped(self) -> DataFrame:
        """Typed, scoped submission history."""
        return subs.scope_submissions(self.tables["submissions"], self.cfg)

    @cached_property
    def report_date(self) -> int | None:
        """The latest period of the scoped history; None if it has no rows."""
        return subs.report_date_value(self.scoped)

    @cached_property
    def report_dates(self) -> list[int]:
        """Report dates of the network-level report (oldest first)."""
        if self._report_dates is not None:
            return self._report_dates
        if self.every_period:
            return sorted(self.periods)
        return [] if self.report_date is None else [self.report_date]

    @cached_property
    def counted(self) -> DataFrame:
        return subs.counted_rows(self.scoped, self.tables["measure_dictionary"], self.cfg)

    @cached_property
    def cells(self) -> DataFrame:
        """Clean practice cells: (ach_date, org_code, src_code) -> num, den, pca."""
        return self._keep(subs.pivot_measures(self.counted, self.cfg))

    def period_cells(self, period: int | None) -> DataFrame:
        """The clean cells of one period (all, without one): only its rows are read."""
        scoped = subs.filter_period(self.scoped, period)
        return subs.clean_measures(scoped, self.tables["measure_dictionary"], self.cfg)

    @cached_property
    def periods(self) -> list[int]:
        """Distinct periods with clean cells, newest first (bounded by the ingest allow-list)."""
        return sorted((r[0] for r in self.cells.select("ach_date").distinct().collect()), reverse=True)

    @cached_property
    def indicators(self) -> list[str]:
        """Scored indicator codes of the scheme."""
        return sorted(r[0] for r in self.tables["scheme_rules"].select("ind_code").distinct().collect())

    # ---- organisation ------------------------------------------------------------------
    @cached_property
    def organisation(self) -> DataFrame:
        t = self.tables
        return organisation.build_organisation(t["networks"], t["memberships"], t["org_lookup"], self.report_date)

    @cached_property
    def list_rows(self) -> DataFrame:
        t = self.tables
        return organisation.build_list(t["networks"], t["memberships"], t["list_sizes"], self.report_date)

    # ---- panels ------------------------------------------------------------------------
    @cached_property
    def member_rows(self) -> DataFrame:
        """(network_cd, practice_cd) once per organisation row on the report date: what the
        practice-level products need, without the organisation's names and date stamp."""
        t = self.tables
        members = panel.members_as_of(t["networks"], t["memberships"], [self.report_date])
        return panel.organisation_rows(members, t["org_lookup"]).drop("as_of")

    @cached_property
    def facts(self) -> DataFrame:
        return panel.labelled_facts(self.cells, self.tables["scheme_rules"], self.member_rows)

    @cached_property
    def unit_facts(self) -> DataFrame:
        return panel.unit_facts(self.facts, self.member_rows, self.periods, self.indicators)

    # ---- network-level report, keyed by report date ------------------------------------
    @cached_property
    def members(self) -> DataFrame:
        """(as_of, sub_area_cd, network_cd, practice_cd): the organisation on each report date."""
        t = self.tables
        return panel.members_as_of(t["networks"], t["memberships"], self.report_dates)

    @cached_property
    def panel_by_date(self) -> DataFrame:
        """Dense network panel of each report date over the periods up to it."""
        rows = panel.organisation_rows(self.members, self.tables["org_lookup"])
        facts = panel.facts_as_of(self.cells, self.tables["scheme_rules"], rows)
        return self._keep(panel.group_panel_as_of(facts, rows, self.periods, self.indicators))

    @cached_property
    def calendar_by_date(self) -> DataFrame:
        return periods.calendar_as_of(self.spark, self.report_dates, self.periods, self.cfg.fiscal_start_month)

    @property
    def _calendar_rows(self) -> int:
        return len(self.report_dates) * max(len(self.periods), 1)

    @cached_property
    def projected(self) -> DataFrame:
        """Panel cells with rates, lags, imputation and year-end projections."""
        return achievement.project_panel(
            self.panel_by_date,
            self.calendar_by_date,
            self.tables["projection_rules"],
            self.cfg,
            self._calendar_rows,
            len(self.report_dates) * max(len(self.indicators), 1),
        )

    @cached_property
    def scored_by_date(self) -> DataFrame:
        df = self.projected.withColumn("fiscal_year", fiscal_year("ach_date", self.cfg.fiscal_start_month))
        return achievement.with_scores(df, self.tables["scheme_rules"])

    @cached_property
    def sizes_by_date(self) -> DataFrame:
        return payment.group_sizes(self.members, self.tables["list_sizes"], len(self.report_dates))

    @cached_property
    def prevalence_by_date(self) -> DataFrame:
        return payment.national_prevalence(self.panel_by_date, self.sizes_by_date)

    @cached_property
    def priced_by_date(self) -> DataFrame:
        """Scored cells with adjustments and money, also what a full score would earn (``base``)."""
        adjusted = payment.with_adjustments(
            self.scored_by_date,
            self.sizes_by_date,
            self.prevalence_by_date,
            self._calendar_rows * max(len(self.indicators), 1),
        )
        return payment.with_payouts(adjusted, self.tables["scheme_rules"], self.cfg)

    @cached_property
    def performance_by_date(self) -> DataFrame:
        """The flagship fact table for every report date, with its ``as_of``."""
        return self.priced_by_date.select("as_of", *PERFORMANCE_COLUMNS)

    # ---- products of the current report (one report date) ------------------------------
    @cached_property
    def group_panel(self) -> DataFrame:
        return self.panel_by_date.drop("as_of")

    @cached_property
    def date_dimension(self) -> DataFrame:
        """Calendar of the periods present in the network panel."""
        return periods.calendar(self.group_panel.select("ach_date"), self.cfg.fiscal_start_month)

    @cached_property
    def group_achievement(self) -> DataFrame:
        return achievement.group_achievement(self.group_panel)

    @cached_property
    def national_rates(self) -> DataFrame:
        return achievement.national_rates(
            self.panel_by_date, self.calendar_by_date, self.cfg.lags, self._calendar_rows
        ).drop("as_of")

    @cached_property
    def national_rate_trend(self) -> DataFrame:
        return achievement.pooled_rates(self.group_panel)

    @cached_property
    def _latest(self) -> DataFrame:
        return self.projected.where(F.col("offset") == 0)

    @cached_property
    def imputation_audit(self) -> DataFrame:
        n = self.cfg.lags
        return self._latest.select(
            "network_cd", "ind_code", *[f"{p}{i}" for p in ("m", "n", "f") for i in range(n)]
        )

    @cached_property
    def projection_audit(self) -> DataFrame:
        return self._latest.select("network_cd", "ind_code", *achievement.AUDIT_PROJECTION_COLUMNS)

    @cached_property
    def year_end_projection(self) -> DataFrame:
        return self.projected.select(*PANEL_KEYS, "proj", "proj_uncapped", "num_proj", "den_proj")

    @cached_property
    def threshold_scores(self) -> DataFrame:
        return self.scored_by_date.select(*PANEL_KEYS, "fiscal_year", "lt", "ut", "score", "score_proj")

    @cached_property
    def group_sizes(self) -> DataFrame:
        return self.sizes_by_date.drop("as_of")

    @cached_property
    def national_prevalence(self) -> DataFrame:
        return self.prevalence_by_date.drop("as_of")

    @cached_property
    def list_adjustment(self) -> DataFrame:
        return payment.list_adjustment(self.group_sizes)

    @cached_property
    def prevalence_adjustment(self) -> DataFrame:
        return self.performance_by_date.select(*PANEL_KEYS, "network_prev", "national_prev", "prev_adj")

    @cached_property
    def performance(self) -> DataFrame:
        """The flagship fact table: every column of the network cell's scorecard."""
        return self.performance_by_date.select(*PERFORMANCE_COLUMNS)

    @cached_property
    def payouts(self) -> DataFrame:
        return self.performance.select(*payment.PAYOUT_COLUMNS)

    # ---- quality -----------------------------------------------------------------------
    @cached_property
    def quality_facts(self) -> DataFrame:
        n = self.cfg.quality_lookback
        recent = [(p, -i) for i, p in enumerate(self.periods[:n])]
        rows = (
            self.cells.where(F.col("ach_date").isin(*[p for p, _ in recent]))
            .select("src_code")
            .distinct()
            .join(panel.indicator_codes(self.tables["scheme_rules"]), "src_code", "left")
            .collect()
        )
        codes = sorted((r["src_code"], r["ind_code"]) for r in rows)
        return quality.quality_facts(self.cells, self.organisation, recent, codes)

    @cached_property
    def quality_summary(self) -> DataFrame:
        return quality.quality_summary(self.quality_facts)

    @cached_property
    def missing_submissions(self) -> DataFrame:
        return quality.missing_submissions(self.unit_facts, self.member_rows)

    # ---- dimensions --------------------------------------------------------------------
    @cached_property
    def organisation_dimension(self) -> DataFrame:
        return organisation.organisation_dimension(self.organisation)

    @cached_property
    def practice_mapping_dimension(self) -> DataFrame:
        return organisation.practice_mapping_dimension(self.organisation)

    @cached_property
    def scheme_dimension(self) -> DataFrame:
        return self.tables["scheme_rules"].select(
            "ind_code",
            "src_code",
            "ind_area",
            "ind_desc",
            "ind_type",
            F.col("lower").cast("double").alias("lt"),
            F.col("upper").cast("double").alias("ut"),
            F.col("points").cast("int").alias("points"),
            F.col("point_value").cast("int").alias("point_value"),
            "budget",
        )

    @cached_property
    def system_suppliers_dimension(self) -> DataFrame:
        return self.tables["system_suppliers"]

    # ---- analyses ----------------------------------------------------------------------
    @cached_property
    def achievement_by_area(self) -> DataFrame:
        return analysis.achievement_by_level(self.group_panel, self.organisation_dimension, "area_cd").select(
            "ach_date", "area_cd", "ind_code", "num", "den", "rate"
        )

    @cached_property
    def payout_by_region(self) -> DataFrame:
        return analysis.payout_by_level(self.payouts, self.organisation_dimension, "region_cd").select(
            "ach_date", "region_cd", "ind_code", "networks", "payout", "payout_proj", "budget"
        )

    @cached_property
    def score_band_histogram(self) -> DataFrame:
        return analysis.score_band_histogram(self.payouts)

    @cached_property
    def practice_exception_rates(self) -> DataFrame:
        return analysis.practice_exception_rates(self.cells, self.tables["scheme_rules"]).select(
            "ind_code", "ach_date", "num", "den", "pca", "ach", "ach_prepca", "p_pca"
        )

    def growth_factor_calibration(self, year_end: int | None = None) -> DataFrame:
        """Factors implied by the fiscal year before the report date's (or the year ending
        ``year_end``): its closing national rate over the rate in each month."""
        start = self.cfg.fiscal_start_month
        if year_end is None:
            year_end = previous_fiscal_year(self.report_date, start)[1]
        year_start = fiscal_year_start(year_end, start)
        return analysis.growth_factor_calibration(
            self.national_rate_trend, year_start, year_end, start_month=start
        )

    # ---- audits ------------------------------------------------------------------------
    @cached_property
    def membership_overlaps(self) -> DataFrame:
        return audits.membership_overlaps(self.tables["memberships"], self.report_date)

    @cached_property
    def unmapped_submitters(self) -> DataFrame:
        return audits.unmapped_submitters(self.cells, self.organisation, self.tables["list_sizes"])

    @cached_property
    def hierarchy_gaps(self) -> DataFrame:
        return audits.hierarchy_gaps(self.tables["networks"], self.tables["org_lookup"], self.report_date)

    @cached_property
    def unknown_field_labels(self) -> DataFrame:
        return audits.unknown_field_labels(self.scoped, self.tables["measure_dictionary"])

    @cached_property
    def accepted_revisions(self) -> DataFrame:
        return audits.accepted_revisions(self.scoped, self.tables["measure_dictionary"], self.cfg)

    @cached_property
    def retired_code_usage(self) -> DataFrame:
        return audits.retired_code_usage(self.scoped, self.cfg)

    @cached_property
    def projection_rule_coverage(self) -> DataFrame:
        from scorecard.functions import fiscal_month

        fm = self.spark.range(1).select(fiscal_month(F.lit(self.report_date), self.cfg.fiscal_start_month)).first()[0]
        return audits.projection_rule_coverage(
            self.tables["scheme_rules"], self.tables["projection_rules"], fm, self.cfg
        )

    @cached_property
    def active_entities(self) -> DataFrame:
        return organisation.active_entities(self.tables["networks"], self.tables["memberships"], self.report_date)
