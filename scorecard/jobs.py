"""Jobs: one function per report product, each taking ``(spark, folder)``.

Jobs that depend on the scheme also take a :class:`SchemeConfig`, for example for another year.

``folder`` holds the input tables as ``<name>.parquet``. A job builds its product with the
operators of :mod:`scorecard.operators`; jobs whose product is a stored table write it under a
fresh folder in the shared checkpoint folder (``spark.checkpoint.dir``) and return it read
back, so consumers read the stored copy rather than recomputing the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecard.config import SchemeConfig, fiscal_year_start, month_ends, previous_fiscal_year
from scorecard.operators import analysis, audits, memberships, organisation, outlook, panel, reviews
from scorecard.operators import submissions as subs
from scorecard.pipeline import Scorecard
from scorecard.runtime import cut_lineage, run_folder
from scorecard.sources import files
from scorecard.sources.tables import read_table

# Period used by the single-period extract job.
EXTRACT_PERIOD = 20230930
# Cutoff of the open-year refresh job: the end of the closed fiscal year.
REFRESH_CUTOFF = 20230331


def _card(spark: SparkSession, folder: str, cfg: SchemeConfig | None, **kw) -> Scorecard:
    return Scorecard.from_folder(spark, folder, cfg, **kw)


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return files.publish(df, f"{run_folder(spark, name)}/{name}")


# ---- lookups and published counts ------------------------------------------------------
def read_rule_lookups(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Projection rule lookup with the growth factor typed; null tokens become NULL."""
    from scorecard.operators.achievement import typed_rules

    return typed_rules(read_table(spark, folder, "projection_rules"), cfg or SchemeConfig())


def parse_national_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Published national counts as numbers: padding and thousands commas removed, no digits is NULL."""
    return analysis.parse_national_counts(read_table(spark, folder, "national_counts"))


def exception_rates(spark: SparkSession, folder: str) -> DataFrame:
    """National achievement with and without exceptions, and the exception share, per indicator and period."""
    return analysis.national_exception_rates(read_table(spark, folder, "national_counts"))


def practice_exception_rates(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """The same three exception rates pooled from the clean practice cells per indicator and period."""
    return _card(spark, folder, cfg).practice_exception_rates


def dictionary_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary labels whose type is still unknown once manual corrections are applied."""
    return audits.dictionary_audit(read_table(spark, folder, "measure_dictionary"))


def scheme_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Scheme rows scoring cannot use, with the first check each fails."""
    return audits.scheme_validation(read_table(spark, folder, "scheme_rules"))


def duplicate_list_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Practices with several list size rows, which would inflate their network list."""
    return audits.duplicate_list_sizes(read_table(spark, folder, "list_sizes"))


# ---- submissions -----------------------------------------------------------------------
def ingest_submissions(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Scoped, typed history appended to a period-partitioned store (created when absent)."""
    history = f"{run_folder(spark, 'history')}/submissions"
    raw = read_table(spark, folder, "submissions")
    files.append_submissions(subs.scope_submissions(raw, cfg or SchemeConfig()), history)
    return files.read_history(spark, history)


def refresh_open_year(
    spark: SparkSession, folder: str, cfg: SchemeConfig | None = None, cutoff: int = REFRESH_CUTOFF
) -> DataFrame:
    """Replaces the stored history after the cutoff with a year-to-date extract.

    The stored history is the scoped extract; the incoming year-to-date extract is its rows
    flagged as the last submission. The refresh writes a new snapshot, so a rerun leaves
    the same rows.
    """
    history = read_history_of(spark, folder, cfg)
    incoming = history.where(F.col("last_submission") == "Y")
    snapshot = f"{run_folder(spark, 'refresh')}/snapshot"
    files.write_snapshot(files.refresh_after(history, incoming, cutoff), snapshot)
    return files.read_history(spark, snapshot)


def read_history_of(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """The scoped, typed submission history of the extract in ``folder``."""
    return subs.scope_submissions(read_table(spark, folder, "submissions"), cfg or SchemeConfig())


def report_date(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """The report date: the latest period of the scoped history."""
    return subs.report_date(read_history_of(spark, folder, cfg))


def clean_measures(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Accepted, classified, recoded submissions pivoted to num, den and pca per practice cell."""
    return _card(spark, folder, cfg).cells


def period_extract(
    spark: SparkSession, folder: str, cfg: SchemeConfig | None = None, period: int | None = EXTRACT_PERIOD
) -> DataFrame:
    """The clean practice cells of one period, or of every period when it is None."""
    return _card(spark, folder, cfg).period_cells(period)


def retired_code_usage(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Rows still sent under a retired code after its cutoff, per code and period."""
    return _card(spark, folder, cfg).retired_code_usage


def unknown_field_labels(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Submitted (code, label) pairs that the dictionary does not list, with row counts."""
    return _card(spark, folder, cfg).unknown_field_labels


def accepted_revisions(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Counted-label cells that sum several accepted rows or set rows aside."""
    return _card(spark, folder, cfg).accepted_revisions


# ---- organisation ----------------------------------------------------------------------
def active_networks(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Networks and membership rows valid on the report date."""
    return _card(spark, folder, cfg).active_entities


def build_organisation(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Active networks with their active practices and ancestors, stored."""
    return _stored(spark, _card(spark, folder, cfg).organisation, "organisation")


def build_list(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """List size rows of every active membership, stored."""
    return _stored(spark, _card(spark, folder, cfg).list_rows, "list")


def membership_overlaps(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Practices active in more than one network on the report date."""
    return _card(spark, folder, cfg).membership_overlaps


def hierarchy_gaps(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Active networks whose sub-area is missing from the hierarchy lookup or named differently there."""
    return _card(spark, folder, cfg).hierarchy_gaps


def unmapped_submitters(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Practices with clean cells but no active network or no list size."""
    return _card(spark, folder, cfg).unmapped_submitters


def organisation_dimension(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Network-level hierarchy dimension, stored."""
    return _stored(spark, _card(spark, folder, cfg).organisation_dimension, "dim_organisation")


def practice_mapping_dimension(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Practice-level hierarchy dimension, stored."""
    return _stored(spark, _card(spark, folder, cfg).practice_mapping_dimension, "dim_practice_mapping")


def scheme_dimension(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Scheme indicator dimension with thresholds, points and budget, stored."""
    return _stored(spark, _card(spark, folder, cfg).scheme_dimension, "dim_scheme")


def system_suppliers_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical system supplier per practice, stored unchanged."""
    return _stored(spark, read_table(spark, folder, "system_suppliers"), "dim_system_suppliers")


# ---- panels and calendar ---------------------------------------------------------------
def unit_facts(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Dense practice counts per period and indicator with submit status, stored."""
    return _stored(spark, _card(spark, folder, cfg).unit_facts, "fact_practice_counts")


def group_panel(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Dense network counts per period and indicator, rolled up from practices."""
    return _card(spark, folder, cfg).group_panel


def missing_submissions(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Member practices and those without a denominator per network, period and indicator."""
    return _card(spark, folder, cfg).missing_submissions


def date_dimension(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Calendar written newest first, in one ordered file."""
    card = _card(spark, folder, cfg)
    path = f"{run_folder(spark, 'dim_dates')}/dim_dates"
    card.date_dimension.orderBy(F.desc("ach_date")).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---- achievement, projection, scores ---------------------------------------------------
def group_achievement(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Achievement rate of each network cell."""
    return _card(spark, folder, cfg).group_achievement


def national_rates(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """National pooled rate per indicator for each of the last four periods."""
    return _card(spark, folder, cfg).national_rates


def national_rate_trend(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """National pooled rate per indicator for every period of the history."""
    return _card(spark, folder, cfg).national_rate_trend


def achievement_by_area(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Pooled achievement rate per area, period and indicator."""
    return _card(spark, folder, cfg).achievement_by_area


def growth_factor_calibration(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Growth factors implied by the last closed fiscal year: closing rate over each month's rate."""
    return _card(spark, folder, cfg).growth_factor_calibration()


def imputation_audit(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Observed, national and filled lags per network and indicator, stored."""
    return _stored(spark, _card(spark, folder, cfg).imputation_audit, "imputation_audit")


def projection_audit(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Both candidate year-end projections and the chosen rule per network and indicator, stored."""
    return _stored(spark, _card(spark, folder, cfg).projection_audit, "projection_audit")


def projection_rule_coverage(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Scheme indicators without a usable projection rule for the report month."""
    return _card(spark, folder, cfg).projection_rule_coverage


def year_end_projection(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Projected year-end rate and projected counts per network cell."""
    return _card(spark, folder, cfg).year_end_projection


def threshold_scores(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Share of points for the actual and the projected rate per network cell."""
    return _card(spark, folder, cfg).threshold_scores


# ---- payment ---------------------------------------------------------------------------
def group_sizes(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Registered list per network and the mean over networks."""
    return _card(spark, folder, cfg).group_sizes


def list_adjustment(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Size adjustment per network: its list relative to the mean."""
    return _card(spark, folder, cfg).list_adjustment


def national_prevalence(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Pooled denominator over pooled list per period and indicator."""
    return _card(spark, folder, cfg).national_prevalence


def prevalence_adjustment(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Prevalence adjustment per network cell against national prevalence."""
    return _card(spark, folder, cfg).prevalence_adjustment


def payouts(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Earned, projected and budgeted money per network cell, with the score band."""
    return _card(spark, folder, cfg).payouts


def performance_facts(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """The flagship fact table: counts, rates, projections, scores, adjustments and money per network cell."""
    return _card(spark, folder, cfg).performance


def payout_by_region(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Money rolled up to region per period and indicator."""
    return _card(spark, folder, cfg).payout_by_region


def score_band_histogram(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Network cells per score band, period and indicator."""
    return _card(spark, folder, cfg).score_band_histogram


# ---- quality ---------------------------------------------------------------------------
def quality_facts(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Zero and NULL flags per practice, indicator and recent period, stored."""
    return _stored(spark, _card(spark, folder, cfg).quality_facts, "fact_data_quality")


def quality_summary(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Counts of the quality flags per network, period and indicator."""
    return _card(spark, folder, cfg).quality_summary


# ---- whole report ----------------------------------------------------------------------
def monthly_report_build(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Builds and stores all three facts and five dimensions; returns a manifest of them.
    The clean cells and the network panel are checkpointed once and shared by every table."""
    from scorecard.plans import report

    card = _card(spark, folder, cfg, materialize=True)
    paths = report.build_report(card, run_folder(spark, "report"))
    return report.manifest(spark, paths)


def export_report_csv(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Builds the report and exports each table as headered CSV; the manifest is read from the files."""
    from scorecard.plans import report

    card = _card(spark, folder, cfg, materialize=True)
    paths = report.build_report(card, run_folder(spark, "report"))
    csv_dir = run_folder(spark, "export")
    exported = report.export_report(spark, paths, csv_dir)
    return report.manifest(spark, exported, fmt="csv")


def historical_backfill(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Performance facts recomputed at every past report date of the history."""
    from scorecard.plans.backfill import backfill
    from scorecard.sources.tables import read_tables

    out = f"{run_folder(spark, 'backfill')}/fact_performance_history"
    return backfill(spark, read_tables(spark, folder), out, cfg=cfg)


# ---- streams ---------------------------------------------------------------------------
def _landed(folder: str) -> str:
    # A glob naming exactly the submissions file: the file source reads folders or globs.
    return f"{folder.rstrip('/')}/submission[s].parquet"


def streaming_submission_intake(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Streams the landed extract into the history store and returns the stored history."""
    from scorecard.streaming import intake

    base = run_folder(spark, "intake")
    intake.run_intake(spark, _landed(folder), f"{base}/history", f"{base}/checkpoint", cfg)
    return intake.intake_history(spark, f"{base}/history")


def streaming_clean_measures(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Streams the landed extract into continuously upserted practice cell totals."""
    from scorecard.streaming import cell_totals

    base = run_folder(spark, "cell_totals")
    dictionary = read_table(spark, folder, "measure_dictionary")
    cell_totals.run_cell_totals(spark, _landed(folder), dictionary, f"{base}/cells", f"{base}/checkpoint", cfg)
    return cell_totals.stored_cells(spark, f"{base}/cells")


# ---- analyses over the report ----------------------------------------------------------
def projection_backtest(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """How close each past report date's year-end projection came to the rate reached."""
    return analysis.projection_backtest(_card(spark, folder, cfg, materialize=True, every_period=True).projected)


def supplier_quality_summary(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Quality flags of the latest periods per clinical system supplier."""
    card = _card(spark, folder, cfg)
    return analysis.supplier_quality_summary(card.quality_facts, card.tables["system_suppliers"])


def network_payout_trend(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Each network's earned and budgeted money across every period, with year-to-date totals."""
    return analysis.network_payout_trend(_card(spark, folder, cfg).performance)


# ---- reviews ---------------------------------------------------------------------------
def national_reconciliation(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Counts pooled from practice submissions against the published national counts."""
    card = _card(spark, folder, cfg)
    published = analysis.parse_national_counts(card.tables["national_counts"])
    return reviews.national_reconciliation(published, card.practice_exception_rates)


def suspicious_counts(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Practice counts to query with the practice."""
    return reviews.suspicious_counts(_card(spark, folder, cfg).period_cells(None))


def patients_to_target(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Further patients and open money of each network in the latest period."""
    card = _card(spark, folder, cfg)
    return reviews.patients_to_target(card.priced_by_date, max(card.periods, default=None))


def submission_punctuality(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """How often each practice sent each indicator in time for the first extract, later or never."""
    card = _card(spark, folder, cfg)
    t, extracts = card.tables, read_table(spark, folder, "extracts")
    return reviews.submission_punctuality(
        card.scoped, t["measure_dictionary"], t["scheme_rules"], card.member_rows, extracts,
        card.indicators, card.report_date, card.cfg,
    )


def _settlement_card(spark: SparkSession, folder: str, cfg: SchemeConfig | None, year_end: int) -> Scorecard:
    card = _card(spark, folder, cfg, report_dates=[year_end])
    card.tables["list_sizes"] = reviews.sizes_as_of(read_table(spark, folder, "list_size_history"), [year_end])
    return card


def year_end_settlement(
    spark: SparkSession, folder: str, cfg: SchemeConfig | None = None, year_end: int = REFRESH_CUTOFF
) -> DataFrame:
    """What each network earned at the year end, with the organisation and lists of that day; stored."""
    card = _settlement_card(spark, folder, cfg, year_end)
    settled = reviews.year_end_settlement(card.priced_by_date, card.members, year_end)
    return _stored(spark, settled, "settlement")


def payout_change_drivers(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Each network's change in payout since the period before, by what caused it."""
    card = _card(spark, folder, cfg)
    history = read_table(spark, folder, "list_size_history")
    return reviews.payout_change_drivers(
        card.scored_by_date, card.panel_by_date, card.members, history, card.tables["scheme_rules"],
        card.periods, card.indicators, card.cfg,
    )


def restated_figures(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Each period's network figures in its first extract and now."""
    card, extracts = _card(spark, folder, cfg), read_table(spark, folder, "extracts")
    first = reviews.first_accepted(card.scoped, card.tables["measure_dictionary"], extracts, card.cfg)
    facts = panel.labelled_facts(first, card.tables["scheme_rules"], card.member_rows)
    return reviews.restated_figures(card.group_panel, panel.roll_up(facts), extracts)


# ---- outlook and memberships -----------------------------------------------------------
def year_end_range(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Each network's projected year-end rate and payout, with a range from last year's errors; stored."""
    card = _card(spark, folder, cfg)
    if card.report_date is None:
        then, year_end = card, None
    else:
        latest, start = max(card.periods, default=card.report_date), card.cfg.fiscal_start_month
        before = month_ends(latest - 10000, latest)[0]
        year_end = previous_fiscal_year(fiscal_year_start(before, start) + 10000, start)[1]
        # What was known then about today's networks: only their submissions are those of a year ago.
        then = _card(spark, folder, cfg, report_dates=[before])
        then.members = card.members.withColumn("as_of", F.lit(before))
        then.cells = card.cells
    reached = card.group_achievement.where(F.col("ach_date") == F.lit(year_end))
    projected = then.year_end_projection.where(F.col("proj").isNotNull())
    ranged = outlook.year_end_range(card.priced_by_date, projected, reached, max(card.periods, default=None))
    return _stored(spark, ranged, "year_end_range")


def threshold_scenarios(
    spark: SparkSession, folder: str, cfg: SchemeConfig | None = None, year_end: int = REFRESH_CUTOFF
) -> DataFrame:
    """What the closed year would have cost under thresholds set from the networks' own rates."""
    card = _settlement_card(spark, folder, cfg, year_end)
    return outlook.threshold_scenarios(card.priced_by_date.where(F.col("ach_date") == year_end), card.tables["scheme_rules"])


def practice_benchmarks(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Each practice's latest rates beside those of its network, area and country, and its effect on the score."""
    card = _card(spark, folder, cfg)
    return outlook.practice_benchmarks(
        card.facts, card.organisation, card.group_achievement, card.achievement_by_area, card.national_rate_trend,
        card.tables["scheme_rules"], card.indicators, max(card.periods, default=None),
    )


def membership_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each practice's time in each network, and the gaps in which it belonged to none."""
    return memberships.membership_timeline(read_table(spark, folder, "memberships"))


def submitter_matches(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """The practices that submitters without a network may be, by code or by name."""
    card = _card(spark, folder, cfg)
    unknown = card.unmapped_submitters.where("no_network")
    return memberships.submitter_matches(unknown, card.scoped, card.organisation, card.cells)


# ---- figures and alerts that follow the submissions ------------------------------------
def report_updates(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """What each extract changed in the stored network figures, late and corrected submissions included."""
    from scorecard.plans.updates import replay_loads

    card, extracts = _card(spark, folder, cfg), read_table(spark, folder, "extracts")
    return replay_loads(
        card.scoped, extracts, cut_lineage(card.member_rows), card.tables["measure_dictionary"], card.tables["scheme_rules"],
        card.cfg, run_folder(spark, "updates"),
    )


def overdue_alerts(spark: SparkSession, folder: str, cfg: SchemeConfig | None = None) -> DataFrame:
    """Streams the landed extract and returns the alerts for overdue counts that stand at the end."""
    from scorecard.streaming import overdue

    card, extracts = _card(spark, folder, cfg), read_table(spark, folder, "extracts")
    practices = card.member_rows.where(F.col("practice_cd").isNotNull()).select("practice_cd").distinct()
    periods = extracts.where(F.col("report_date") <= F.lit(card.report_date)).distinct().collect()  # one row a month
    axis = [(i, r["report_date"], r["taken_on"]) for i in card.indicators for r in periods]
    due = panel.expand_axis(practices, axis, [("ind_code", "string"), ("ach_date", "int"), ("deadline", "int")])
    base = run_folder(spark, "overdue")
    overdue.run_overdue_alerts(
        spark, _landed(folder), cut_lineage(due), card.tables["measure_dictionary"], card.tables["scheme_rules"],
        f"{base}/store", f"{base}/checkpoint", card.cfg,
    )
    return overdue.standing_alerts(spark, f"{base}/store")
