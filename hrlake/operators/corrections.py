"""Figures with the documented data corrections applied, beside the published ones.

Ambiguous dates are resolved, impossible sequences and applications with skipped stages are left out of durations,
and hires are joined to their HR record by confirmed name-and-date matches too.  The published facts and reports do not
use any of this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.config import DEFAULT, Params
from hrlake.functions import lookups as L
from hrlake.functions.parse import lookup
from hrlake.operators.gold import quality_of_hire
from hrlake.operators.joins import by_shuffle
from hrlake.operators.metrics import NON_DWELL_STAGES, valid_dwell, valid_hire
from hrlake.operators.reconcile import application_dates
from hrlake.operators.silver import stage_rank, stage_rank_sql

EVERY_ROLE = None
TECHNICAL = ["technology", "data and analytics"]
#: Stages that a role calls for: stage, job levels and departments (None for all of them).
EXPECTED_STAGES: tuple[tuple[str, list[str] | None, list[str] | None], ...] = (
    ("Applied", EVERY_ROLE, EVERY_ROLE),
    ("Resume Screen", EVERY_ROLE, EVERY_ROLE),
    ("Recruiter Screen", EVERY_ROLE, EVERY_ROLE),
    ("Hiring Manager Screen", EVERY_ROLE, EVERY_ROLE),
    ("Technical Assessment", ["ic1", "ic2", "ic3"], [*TECHNICAL, "product"]),
    ("Technical Interview", ["ic3"], TECHNICAL),
    ("Final Panel Interview", EVERY_ROLE, EVERY_ROLE),
    ("Reference Check", ["ic3", "manager", "senior_manager", "director", "vp"], EVERY_ROLE),
    ("Offer", EVERY_ROLE, EVERY_ROLE),
    ("Offer Accepted", EVERY_ROLE, EVERY_ROLE),
    ("Hired", EVERY_ROLE, EVERY_ROLE),
)


def missing_expected_stages(events: DataFrame, apps: DataFrame, jobs: DataFrame, expected=EXPECTED_STAGES) -> DataFrame:
    """Stages that an application's role calls for, rank below the furthest it reached, and are in none of its events.

    The stages seen are kept as one bit each, so an application is a single row before any join.
    """
    bit = lambda c: F.expr(f"shiftleft(1, {stage_rank_sql(c)})")
    seen = events.where(F.col("application_id").isNotNull()).groupBy("application_id").agg(
        F.max(stage_rank("to_stage")).alias("_furthest"),
        F.coalesce(F.bit_or(bit("from_stage")), F.lit(0)).bitwiseOR(F.coalesce(F.bit_or(bit("to_stage")), F.lit(0))).alias("_seen"),
    )
    per_job = jobs.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(F.min(F.struct("job_level", "department")).alias("_job"))
    per_app = apps.where(F.col("application_id").isNotNull()).groupBy("application_id").agg(F.min("job_id").alias("job_id"))
    roles = seen.join(by_shuffle(per_app), "application_id", "left").join(by_shuffle(per_job), "job_id", "left")
    plain = lambda c: F.regexp_replace(F.lower(F.trim(F.col(f"_job.{c}"))), "&", "and")
    among = lambda c, values: F.lit(True) if values is None else F.coalesce(plain(c).isin(values), F.lit(False))
    ranks = L.stage_ranks()

    def missing(stage: str, levels: list[str] | None, departments: list[str] | None) -> Column:
        rank = ranks[stage]
        lacks = (F.col("_furthest") > rank) & (F.col("_seen").bitwiseAND(F.lit(1 << rank)) == 0)
        row = F.struct(F.lit(stage).alias("missing_stage"), F.lit(rank).alias("stage_rank"))
        return F.when(lacks & among("job_level", levels) & among("department", departments), row)

    found = F.filter(F.array(*[missing(*e) for e in expected]), lambda s: s.isNotNull())
    return roles.select("application_id", F.explode(found).alias("s"), "_job").select(
        "application_id", "s.missing_stage", "s.stage_rank", "_job.job_level", "_job.department"
    )


def corrected_stage_events(events: DataFrame, resolved: DataFrame, missing: DataFrame, apps: DataFrame) -> DataFrame:
    """Events into ranked stages with corrected dates, why an event does not count, and the days spent in its stage.

    ``resolved`` are the ambiguous dates as resolved, ``missing`` the stages that applications skipped.  Days run to the
    application's next event by stage, and only between events that both count.
    """
    once = events.where(stage_rank("to_stage").isNotNull()).select("event_id", "application_id", "to_stage", "event_date").dropDuplicates(["event_id"])
    dates = resolved.select("event_id", F.struct(F.col("event_date").alias("date"), "date_flag").alias("_new"))
    skipping = missing.select("application_id").distinct().withColumn("_skips", F.lit(True))
    rows = once.join(by_shuffle(dates), "event_id", "left")
    rows = rows.join(by_shuffle(application_dates(apps)), "application_id", "left").join(by_shuffle(skipping), "application_id", "left")
    rows = rows.withColumn("event_date", F.when(F.col("_new").isNotNull(), F.col("_new.date")).otherwise(F.col("event_date")))
    order = Window.partitionBy("application_id", F.when(F.col("application_id").isNull(), F.col("event_id"))).orderBy(stage_rank("to_stage"), "event_id")
    latest = F.max("event_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    known = F.col("application_id").isNotNull()
    early = known & ((F.col("event_date") < F.col("application_date")) | (F.col("event_date") < F.col("_latest")))
    rows = rows.withColumn("_latest", latest).withColumn(
        "exclusion",
        F.when(F.col("_new.date_flag") == "DATE_AMBIGUOUS", "DATE_AMBIGUOUS").when(early, "DATE_SEQUENCE_ERROR")
        .when(F.col("_skips"), "STAGE_SKIP_DETECTED").otherwise(""),
    )
    counts = F.when(F.col("exclusion") == "", F.col("event_date"))
    return rows.select(
        "event_id", "application_id", "to_stage", "event_date", "exclusion",
        F.datediff(F.lead(counts).over(order), counts).alias("days_in_stage"),
    )


def corrected_hires(apps: DataFrame, jobs_dim: DataFrame, employees: DataFrame, links: DataFrame, reviews: DataFrame) -> DataFrame:
    """Hired applications with the employees hired through them, also where only a confirmed link names the candidate.

    ``links`` is the result of ``link_employees``.  A recorded candidate id comes before a link to the same candidate.
    """
    staff = employees.select("employee_id", "ats_candidate_id", F.col("start_date").alias("hired_date"))
    direct = staff.where(F.col("ats_candidate_id").isNotNull()).select(
        F.col("ats_candidate_id").alias("candidate_id"), "employee_id", F.lit("DIRECT").alias("link_type"), "hired_date"
    )
    confirmed = links.where(F.col("match_status") == "CONFIRMED").select("employee_id", "candidate_id").join(
        by_shuffle(staff.where(F.col("ats_candidate_id").isNull())), "employee_id"
    ).select("candidate_id", "employee_id", F.lit("CONFIRMED").alias("link_type"), "hired_date")
    free = confirmed.join(by_shuffle(direct.select("candidate_id")), "candidate_id", "left_anti")
    ratings = quality_of_hire(reviews).select("employee_id", "avg_performance_rating")
    people = direct.unionByName(free).join(by_shuffle(ratings), "employee_id", "left")
    job_cols = jobs_dim.select(F.col("job_key").alias("job_id"), "department", "recruiter_id", "hiring_manager_id")
    hires = apps.where("hired").select("application_id", "candidate_id", "job_id", "source", "application_date")
    return hires.join(by_shuffle(people), "candidate_id", "left").join(by_shuffle(job_cols), "job_id", "left").select(
        "application_id", "employee_id", F.coalesce("link_type", F.lit("NONE")).alias("link_type"), "hired_date",
        F.datediff("hired_date", "application_date").alias("days_to_hire"), "avg_performance_rating",
        lookup({k: k for k in L.source_categories()}, "source").alias("source_name"),
        "department", "recruiter_id", "hiring_manager_id",
    )


def corrected_report(
    dwell: DataFrame, fa: DataFrame, jobs: DataFrame, requisition_changes: DataFrame, corrected_events: DataFrame,
    hires: DataFrame, params: Params = DEFAULT,
) -> DataFrame:
    """Time in stage, time to hire, quality of hire and open requisitions, as published and with the corrections."""
    days = F.avg("days_in_stage")
    published = dwell.where(valid_dwell(params) & ~F.col("to_stage").isin(NON_DWELL_STAGES)).groupBy("to_stage").agg(days.alias("published"))
    counted = corrected_events.where(F.col("days_in_stage") < params.max_dwell_days).groupBy("to_stage").agg(days.alias("corrected"))
    stages = published.join(counted, "to_stage", "left").select(F.lit("days_in_stage").alias("metric"), F.col("to_stage").alias("stage"), "published", "corrected")

    names = ["days_to_hire", "quality_of_hire", "rated_hires"]
    rating = F.col("avg_performance_rating")

    def measures(rows: DataFrame) -> DataFrame:
        found = rows.agg(F.avg(F.when(valid_hire(params), F.col("days_to_hire"))).alias("a"), F.avg(rating).alias("b"), F.count(rating).cast("double").alias("c"))
        return found.select(F.posexplode(F.array("a", "b", "c")).alias("k", "value"))

    before = measures(fa.where("hired")).withColumnRenamed("value", "published")
    after = measures(hires.withColumn("hired", F.lit(True))).withColumnRenamed("value", "corrected")
    none = F.lit(None).cast("string").alias("stage")
    metric = F.element_at(F.array(*map(F.lit, names)), F.col("k") + 1).alias("metric")
    figures = before.join(after, "k").select(metric, none, "published", "corrected")

    open_jobs = jobs.where(F.col("status") == "open").join(
        by_shuffle(requisition_changes.select("job_id").distinct().withColumn("_closed", F.lit(True))), "job_id", "left"
    )
    requisitions = open_jobs.agg(
        F.count("*").cast("double").alias("published"), F.count_if(F.col("_closed").isNull()).cast("double").alias("corrected")
    ).select(F.lit("open_requisitions").alias("metric"), none, "published", "corrected")
    return stages.unionByName(figures).unionByName(requisitions)
