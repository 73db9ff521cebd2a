"""Named jobs: each takes a SparkSession and the folder of raw exports and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each builds the
layers it needs lazily from the raw folder, so one plan runs from the raw scans
to the report.  Jobs that write tables keep them in one fixed place for each raw
folder (``tables_root``): a later run replaces them, appends to the run log or
goes on with a stream.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from hrlake.config import DEFAULT, Params
from hrlake.operators import approx, checks, corrections, cube, drift, findings, gold, hierarchy, hiring, linkage, metrics, reconcile, workforce
from hrlake.operators import forecast as forecasts
from hrlake.operators.joins import by_shuffle
from hrlake.plans import incremental
from hrlake.plans.refresh import bronze_load as load_bronze_tables
from hrlake.plans.refresh import calendar_folder, current_run, run_folder
from hrlake.plans.refresh import full_refresh as refresh_all_layers
from hrlake.plans.report import Forecast
from hrlake.plans.report import forecast_report as publish_forecast
from hrlake.plans.warehouse import DIMENSIONS, FACTS, SILVER_SOURCES, Warehouse
from hrlake.session import ensure_checkpoint_dir
from hrlake.sources.raw import RAW_TABLES, input_state
from hrlake.sources.sinks import replace_table, tables_root
from hrlake.streaming.stage_events import ingest_stage_events, read_funnel, run_funnel_stream
from hrlake.streaming.stalled import run_stalled_stream
from hrlake.streaming.stalled import stalled_applications as read_stalled_applications


def warehouse(spark: SparkSession, raw_dir: str, params: Params = DEFAULT) -> Warehouse:
    return Warehouse(spark, raw_dir, params)


def write(spark: SparkSession, raw_dir: str, layer: str, name: str) -> DataFrame:
    """Replace a stored table of the warehouse and return it."""
    return replace_table(warehouse(spark, raw_dir).table(name), tables_root(spark, raw_dir), layer, name)


# Layers ---------------------------------------------------------------------------

def silver_jobs(spark, raw_dir):
    return write(spark, raw_dir, "silver", "silver_jobs")


def silver_candidates(spark, raw_dir):
    return write(spark, raw_dir, "silver", "silver_candidates")


def silver_applications(spark, raw_dir):
    return write(spark, raw_dir, "silver", "silver_applications")


def silver_stage_events(spark, raw_dir):
    return write(spark, raw_dir, "silver", "silver_stage_events")


def silver_offers(spark, raw_dir):
    return write(spark, raw_dir, "silver", "silver_offers")


def silver_employees(spark, raw_dir):
    return write(spark, raw_dir, "silver", "silver_employees")


def silver_reviews(spark, raw_dir):
    return write(spark, raw_dir, "silver", "silver_reviews")


def silver_pay_changes(spark, raw_dir):
    return write(spark, raw_dir, "silver", "silver_pay_changes")


def silver_headcount_plan(spark, raw_dir):
    return write(spark, raw_dir, "silver", "silver_headcount_plan")


def dim_job(spark, raw_dir):
    return write(spark, raw_dir, "gold", "dim_job")


def dim_candidate(spark, raw_dir):
    return write(spark, raw_dir, "gold", "dim_candidate")


def fact_applications(spark, raw_dir):
    return write(spark, raw_dir, "gold", "fact_applications")


def fact_stage_events(spark, raw_dir):
    return write(spark, raw_dir, "gold", "fact_stage_events")


def fact_offers(spark, raw_dir):
    return write(spark, raw_dir, "gold", "fact_offers")


def fact_headcount(spark, raw_dir):
    return write(spark, raw_dir, "gold", "fact_headcount")


def best_offer(spark, raw_dir):
    return warehouse(spark, raw_dir).best_offer


def quality_of_hire(spark, raw_dir):
    return warehouse(spark, raw_dir).quality_of_hire


# Loads ----------------------------------------------------------------------------

def bronze_load_job(spark, raw_dir):
    return load_bronze_tables(spark, raw_dir, tables_root(spark, raw_dir))


def full_refresh_job(spark, raw_dir):
    return refresh_all_layers(spark, raw_dir, tables_root(spark, raw_dir))


def incremental_refresh(spark, raw_dir, last_export: dt.date = dt.date(2025, 6, 1)):
    """Bring the stored tables from the export of ``last_export`` up to the present one and report what changed."""
    wh, root = warehouse(spark, raw_dir), tables_root(spark, raw_dir)
    incremental.refresh_tables(incremental.export_before(wh, last_export), root)
    return incremental.incremental_refresh(wh, root)


def compact_tables(spark, raw_dir, first_export: dt.date = dt.date(2024, 9, 1), months: int = 10):
    """Load ten monthly exports and the present one into the stored tables, then merge what they left."""
    month = lambda k: dt.date(first_export.year + (first_export.month - 1 + k) // 12, (first_export.month - 1 + k) % 12 + 1, 1)
    return incremental.compact_tables(warehouse(spark, raw_dir), tables_root(spark, raw_dir), [month(k) for k in range(months)])


# Analyses -------------------------------------------------------------------------

def funnel_overall(spark, raw_dir):
    return metrics.funnel_overall(warehouse(spark, raw_dir).fact_applications)


def funnel_by_department(spark, raw_dir):
    return metrics.funnel_by_department(warehouse(spark, raw_dir).fact_applications)


def funnel_by_level(spark, raw_dir):
    return metrics.funnel_by_level(warehouse(spark, raw_dir).fact_applications)


def source_effectiveness(spark, raw_dir):
    return metrics.source_effectiveness(warehouse(spark, raw_dir).fact_applications)


def source_by_department(spark, raw_dir):
    return metrics.source_by_department(warehouse(spark, raw_dir).fact_applications)


def stage_velocity(spark, raw_dir):
    return metrics.stage_velocity(warehouse(spark, raw_dir).stage_dwell)


def stage_bottleneck(spark, raw_dir):
    return metrics.stage_bottleneck(warehouse(spark, raw_dir).fact_stage_events)


def time_to_hire(spark, raw_dir):
    return metrics.time_to_hire(warehouse(spark, raw_dir).fact_applications)


def recruiter_scorecard(spark, raw_dir):
    return metrics.recruiter_scorecard(warehouse(spark, raw_dir).fact_applications)


def offer_outcomes(spark, raw_dir):
    return metrics.offer_outcomes(warehouse(spark, raw_dir).fact_offers)


def offer_outcomes_by_currency(spark, raw_dir):
    return metrics.offer_outcomes_by_currency(warehouse(spark, raw_dir).fact_offers)


def offer_decline_by_currency(spark, raw_dir):
    return metrics.offer_decline_by_currency(warehouse(spark, raw_dir).silver_offers)


def pay_equity(spark, raw_dir):
    return metrics.pay_equity(warehouse(spark, raw_dir).silver_employees)


def offer_acceptance(spark, raw_dir):
    return metrics.offer_acceptance(warehouse(spark, raw_dir).fact_offers)


def plan_vs_actual(spark, raw_dir):
    return metrics.plan_vs_actual(warehouse(spark, raw_dir).fact_headcount)


def plan_variance_trend(spark, raw_dir):
    return metrics.plan_variance_trend(warehouse(spark, raw_dir).fact_headcount)


def attrition_by_department(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return metrics.attrition_by_department(wh.silver_employees, wh.params)


def attrition_by_tenure(spark, raw_dir):
    return metrics.attrition_by_tenure(warehouse(spark, raw_dir).silver_employees)


def stage_funnel(spark, raw_dir):
    return metrics.stage_funnel(warehouse(spark, raw_dir).silver_stage_events)


def reason_breakdown(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return metrics.reason_breakdown(wh.silver_stage_events, wh.silver_offers)


def department_scorecard(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return metrics.department_scorecard(wh.fact_applications, wh.fact_offers, wh.silver_employees, wh.params)


def approx_distinct_candidates(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return approx.approx_distinct_candidates(wh.silver_applications, wh.candidate_contacts)


def approx_stage_percentiles(spark, raw_dir):
    return approx.approx_stage_percentiles(warehouse(spark, raw_dir).stage_dwell)


# Forecast -------------------------------------------------------------------------

def _forecast(spark, raw_dir) -> Forecast:
    return Forecast(warehouse(spark, raw_dir))


def active_headcount(spark, raw_dir):
    return _forecast(spark, raw_dir).active_headcount


def monthly_hires(spark, raw_dir):
    return _forecast(spark, raw_dir).monthly_hires


def monthly_attrition(spark, raw_dir):
    return _forecast(spark, raw_dir).monthly_attrition


def open_requisitions(spark, raw_dir):
    return _forecast(spark, raw_dir).open_requisitions


def forward_plan(spark, raw_dir):
    return _forecast(spark, raw_dir).forward_plan


def hiring_lead_time(spark, raw_dir):
    return _forecast(spark, raw_dir).hiring_lead_time


def hiring_velocity(spark, raw_dir):
    return _forecast(spark, raw_dir).hiring_velocity


def project_headcount(spark, raw_dir):
    return _forecast(spark, raw_dir).project_headcount


def department_forecast(spark, raw_dir):
    return _forecast(spark, raw_dir).department_forecast


def scenario_matrix(spark, raw_dir):
    return _forecast(spark, raw_dir).scenario_matrix


def target_gap(spark, raw_dir):
    return _forecast(spark, raw_dir).target_gap


def forecast_assumptions(spark, raw_dir):
    return _forecast(spark, raw_dir).forecast_assumptions


def forecast_report_job(spark, raw_dir):
    return publish_forecast(warehouse(spark, raw_dir), tables_root(spark, raw_dir))


# Checks ---------------------------------------------------------------------------

def _bronze(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.bronze(name) for name in RAW_TABLES}


def _silver(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.table(name) for name in SILVER_SOURCES}


# Each checked table and the table whose row count it must keep.
COUNT_SOURCES = {
    **{s: f"bronze.{r}" for s, r in SILVER_SOURCES.items()},
    "dim_job": "silver.silver_jobs",
    "dim_candidate": "silver.silver_candidates",
    "fact_stage_events": "silver.silver_stage_events",
    "fact_offers": "silver.silver_offers",
    "fact_headcount": "silver.silver_headcount_plan",
}


def reconcile_counts(spark, raw_dir):
    """Count the tables that the last refresh wrote; refresh first if the exports have been written since."""
    root = tables_root(spark, raw_dir)
    run = run_folder(root, current_run(spark, raw_dir, root) or refresh_all_layers(spark, raw_dir, root, triggered_by="reconcile_counts").first().run_id)
    wh = Warehouse.from_layers(spark, raw_dir, run, calendar_path=calendar_folder(root))
    wh.bronze_root = run
    tables = {("bronze", n): df for n, df in _bronze(wh).items()}
    tables.update({("silver", n): df for n, df in _silver(wh).items()})
    tables.update({("gold", n): wh.table(n) for n in DIMENSIONS + FACTS})
    return checks.reconcile_counts(tables, COUNT_SOURCES)


def null_profile(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return checks.null_profile(_bronze(wh), wh.params)


def value_distribution(spark, raw_dir):
    return checks.value_distribution(_silver(warehouse(spark, raw_dir)))


def key_cardinality(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return checks.key_cardinality(wh.silver_candidates, wh.silver_stage_events)


def domain_conformance(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return checks.domain_conformance(wh.bronze("ats_applications"), wh.bronze("ats_stage_events"))


def grain_violations(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return checks.grain_violations(wh.fact_applications, wh.fact_offers, wh.fact_stage_events)


def numeric_profile(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return checks.numeric_profile(wh.silver_reviews, wh.silver_employees, wh.silver_pay_changes)


def outcome_totals(spark, raw_dir):
    return checks.outcome_totals(warehouse(spark, raw_dir).fact_applications)


def dwell_profile(spark, raw_dir):
    return checks.dwell_profile(warehouse(spark, raw_dir).fact_stage_events)


def plan_exceptions(spark, raw_dir):
    return checks.plan_exceptions(warehouse(spark, raw_dir).fact_headcount)


def kpi_check(spark, raw_dir):
    return checks.kpi_check(_bronze(warehouse(spark, raw_dir)))


# Reconciliation -------------------------------------------------------------------

def resolve_ambiguous_dates(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return reconcile.resolve_ambiguous_dates(wh.bronze("ats_stage_events"), wh.silver_applications)


def review_unmapped(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return reconcile.review_unmapped(wh.bronze("ats_stage_events"), wh.bronze("ats_applications"))


def refine_linkedin_source(spark, raw_dir):
    return reconcile.refine_linkedin_source(warehouse(spark, raw_dir).silver_applications)


def duplicate_candidate_pairs(spark, raw_dir):
    return reconcile.duplicate_candidate_pairs(warehouse(spark, raw_dir).candidate_contacts)


def sequence_violations(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return reconcile.sequence_violations(wh.silver_stage_events, wh.silver_applications)


def reconcile_requisitions(spark, raw_dir):
    """Write the corrected job table and return the change log (also written)."""
    wh = warehouse(spark, raw_dir)
    fixed, log = reconcile.reconcile_requisitions(wh.silver_jobs, wh.fact_applications)
    out = tables_root(spark, raw_dir)
    replace_table(fixed, out, "silver", "silver_jobs_reconciled")
    return replace_table(log, out, "logs", "requisition_changes")


def application_skips(spark, raw_dir):
    return reconcile.application_skips(warehouse(spark, raw_dir).silver_stage_events)


def review_salaries(spark, raw_dir):
    return reconcile.review_salaries(warehouse(spark, raw_dir).silver_employees)


def link_employees(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return reconcile.link_employees(wh.silver_employees, wh.candidate_contacts, wh.silver_applications,
                                    wh.silver_offers)


def allocate_plan(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return reconcile.allocate_plan(wh.silver_headcount_plan, wh.silver_employees)


def complete_plan(spark, raw_dir):
    return reconcile.complete_plan(warehouse(spark, raw_dir).silver_headcount_plan)


def headcount_at_quarter_end(spark, raw_dir):
    return reconcile.headcount_at_quarter_end(warehouse(spark, raw_dir).silver_employees)


def quality_report(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return reconcile.quality_report(_bronze(wh), _silver(wh))


def reporting_lines(spark, raw_dir):
    ensure_checkpoint_dir(spark)
    return hierarchy.reporting_lines(warehouse(spark, raw_dir).silver_employees)


# Streams --------------------------------------------------------------------------

def stream_folder(spark: SparkSession, raw_dir: str, job: str) -> str:
    """The fixed folder of a stream's table and progress, so that its next run goes on where the last one ended.

    An export that was written anew in the same place is a new input and starts a new stream.
    """
    state = input_state(spark, os.path.join(raw_dir, "ats_stage_events.parquet"))
    return os.path.join(tables_root(spark, raw_dir), "streams", job, state)


def stage_events_stream(spark, raw_dir):
    """Stream the raw stage events into the cleaned event table and return that table."""
    out = stream_folder(spark, raw_dir, "stage_events_stream")
    table = os.path.join(out, "silver_stage_events")
    ingest_stage_events(spark, os.path.join(raw_dir, "ats_stage_events.parquet"), table,
                        os.path.join(out, "_checkpoint"))
    return spark.read.parquet(table)


def funnel_stream(spark, raw_dir):
    """Stream the raw stage events into the live funnel table and return that table."""
    out = stream_folder(spark, raw_dir, "funnel_stream")
    table = os.path.join(out, "stage_funnel")
    run_funnel_stream(spark, os.path.join(raw_dir, "ats_stage_events.parquet"), table,
                      os.path.join(out, "_checkpoint"))
    return read_funnel(spark, table)


def stalled_applications_stream(spark, raw_dir):
    """Stream the raw stage events into the alerts for waiting applications and return those due."""
    out = stream_folder(spark, raw_dir, "stalled_applications_stream")
    run_stalled_stream(spark, os.path.join(raw_dir, "ats_stage_events.parquet"), out, os.path.join(out, "_checkpoint"))
    return read_stalled_applications(spark, out, DEFAULT.as_of)


# Further reports --------------------------------------------------------------------

def pay_change_summary(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return metrics.pay_change_summary(wh.silver_pay_changes, wh.silver_employees)


def pay_on_date(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return workforce.pay_on_date(wh.silver_employees, wh.silver_pay_changes, wh.params)


def retention_curve(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return workforce.retention_curve(wh.silver_employees, wh.params)


def funnel_cube(spark, raw_dir):
    """Store the funnel's finest combinations and each month's candidates, and return all combinations."""
    root = tables_root(spark, raw_dir)
    cells = replace_table(cube.funnel_cells(warehouse(spark, raw_dir).fact_applications), root, "cube", "funnel_cells")
    replace_table(cube.monthly_candidates(cells), root, "cube", "monthly_candidates")
    return cube.funnel_cube(cells)


def conversion_ranges(spark, raw_dir):
    return hiring.conversion_ranges(warehouse(spark, raw_dir).silver_applications)


def adjusted_time_to_hire(spark, raw_dir):
    ensure_checkpoint_dir(spark)
    wh = warehouse(spark, raw_dir)
    return hiring.adjusted_time_to_hire(wh.fact_applications, wh.params)


def common_stage_paths(spark, raw_dir):
    ensure_checkpoint_dir(spark)
    wh = warehouse(spark, raw_dir)
    return hiring.common_stage_paths(wh.silver_stage_events, wh.silver_applications)


def expected_hires(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return hiring.expected_hires(wh.silver_applications, wh.silver_jobs, wh.silver_stage_events, _forecast(spark, raw_dir).open_requisitions)


def past_finalists(spark, raw_dir):
    ensure_checkpoint_dir(spark)
    wh = warehouse(spark, raw_dir)
    return hiring.past_finalists(wh.silver_jobs, wh.silver_applications, wh.silver_stage_events)


def person_links(spark, raw_dir):
    ensure_checkpoint_dir(spark)
    return linkage.person_links(warehouse(spark, raw_dir).silver_candidates)


def profile_drift(spark, raw_dir):
    """Store each month's profile of every watched column and compare the months."""
    profiles = drift.monthly_profiles(_bronze(warehouse(spark, raw_dir)))
    return drift.profile_drift(replace_table(profiles, tables_root(spark, raw_dir), "profiles", "monthly_profiles"))


def interviewer_load(spark, raw_dir):
    return metrics.interviewer_load(warehouse(spark, raw_dir).silver_stage_events)


def time_to_fill(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return metrics.time_to_fill(wh.silver_jobs, wh.fact_applications)


# Corrections ------------------------------------------------------------------------

def candidate_groups(spark, raw_dir):
    ensure_checkpoint_dir(spark)
    return reconcile.candidate_groups(warehouse(spark, raw_dir).candidate_contacts)


def missing_expected_stages(spark, raw_dir):
    return warehouse(spark, raw_dir).missing_expected_stages


def corrected_stage_events(spark, raw_dir):
    return write(spark, raw_dir, "corrected", "corrected_stage_events")


def corrected_hires(spark, raw_dir):
    return write(spark, raw_dir, "corrected", "corrected_hires")


def corrected_report(spark, raw_dir):
    """Write both corrected tables and compare the figures they give with the published ones."""
    wh = warehouse(spark, raw_dir)
    # Of the applications only hires count, so a lookup of their requisitions by shuffle moves few rows.
    hired = gold.fact_applications(
        wh.silver_applications.where("hired"), by_shuffle(wh.dim_job), wh.silver_offers, wh.silver_employees, wh.silver_reviews
    )
    _fixed, changes = reconcile.reconcile_requisitions(wh.silver_jobs, hired)
    return corrections.corrected_report(
        wh.stage_dwell, hired, wh.silver_jobs, changes,
        corrected_stage_events(spark, raw_dir), corrected_hires(spark, raw_dir), wh.params,
    )


def forecast_backtest(spark, raw_dir):
    wh = warehouse(spark, raw_dir)
    return forecasts.forecast_backtest(wh.silver_employees, wh.fact_applications, wh.params)


def key_findings(spark, raw_dir):
    wh, f = warehouse(spark, raw_dir), _forecast(spark, raw_dir)
    return findings.key_findings(
        wh.fact_stage_events, wh.fact_applications, wh.fact_headcount, wh.silver_employees, f.active_headcount, f.hiring_velocity, wh.params
    )
