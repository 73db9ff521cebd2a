"""Gold layer: the star schema of five dimensions and four facts.

The calendar, department and channel dimensions are fixed by the business
rules, so facts derive their keys with literal expressions rather than joins.
Dimensions and facts that grow with the data (jobs, candidates, applications,
events, offers) are joined on their natural keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hrlake.functions import lookups as L
from hrlake.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    date_key,
    quarter_start,
    quarter_start_sql,
    week_of_year,
)
from hrlake.functions.parse import lookup, norm
from hrlake.operators.joins import by_shuffle, lookup_join


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from start to end: yyyyMMdd key and calendar attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("calendar_date")
    )
    d = F.col("calendar_date")
    return days.select(
        date_key("calendar_date", start, end).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d), F.lit("_"), F.year(d)).alias("quarter_label"),
        week_of_year("calendar_date").alias("week"),
        F.dayofweek(d).alias("weekday"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def department_key(c: str) -> F.Column:
    """dim_department key of a canonical department name (exact text); NULL otherwise."""
    return lookup(L.department_keys(), c).cast("bigint")


def dim_department(spark: SparkSession) -> DataFrame:
    rows = [(k, c, h, f) for k, (c, h, f) in
            ((L.department_keys()[c], (c, h, f)) for c, h, f in L.DEPARTMENTS)]
    return spark.createDataFrame(
        sorted(rows),
        "department_key bigint, canonical_name string, hris_name string, finance_name string",
    )


def dim_source(spark: SparkSession) -> DataFrame:
    cats = L.source_categories()
    rows = [(k, name, cats[name]) for name, k in L.source_keys().items()]
    return spark.createDataFrame(sorted(rows), "source_key bigint, source_name string, source_category string")


def dim_job(jobs: DataFrame) -> DataFrame:
    return jobs.select(
        F.col("job_id").alias("job_key"),
        "job_title",
        "department",
        department_key("department").alias("department_key"),
        "location", "job_level", "employment_type", "hiring_manager_id", "recruiter_id",
        "headcount_approved", "status", "requisition_open_date", "requisition_close_date",
        "target_fill_date",
        F.datediff("requisition_close_date", "requisition_open_date").alias("days_open"),
        "dq_unclosed_flag",
    )


def dim_candidate(candidates: DataFrame) -> DataFrame:
    full_name = F.concat(
        F.coalesce(F.col("first_name"), F.lit("")), F.lit(" "), F.coalesce(F.col("last_name"), F.lit(""))
    )
    return candidates.select(
        F.col("candidate_id").alias("candidate_key"),
        "first_name", "last_name", full_name.alias("full_name"),
        "location_city", "location_country", "current_company", "current_title", "created_date",
        "dq_duplicate_flag",
    )


OFFER_PRIORITY = ["accepted", "declined", "rescinded"]


def offer_priority(status: str) -> F.Column:
    """1 accepted, 2 declined, 3 rescinded, 4 anything else (NULL included)."""
    s = norm(status)
    expr = F.lit(len(OFFER_PRIORITY) + 1)
    for i, name in reversed(list(enumerate(OFFER_PRIORITY, start=1))):
        expr = F.when(s == name, F.lit(i)).otherwise(expr)
    return expr


def best_offer(offers: DataFrame) -> DataFrame:
    """One offer per application: best status priority, then lowest offer_id.

    Written as a grouped min over a (priority, offer_id, ...) struct, which Spark
    aggregates map-side; an application with very many offers still costs one
    partial row per task, unlike a window that would gather them in one task.
    """
    cols = ["offer_id", "offer_date", "offer_amount", "offer_currency", "offer_status", "equity_offered"]
    best = (
        offers.where(F.col("application_id").isNotNull())
        .groupBy("application_id")
        .agg(F.min(F.struct(offer_priority("offer_status").alias("_p"), *cols)).alias("_b"))
    )
    return best.select("application_id", *[F.col(f"_b.{c}").alias(c) for c in cols])


def quality_of_hire(reviews: DataFrame) -> DataFrame:
    """Mean non-null rating per employee; every review row counts, repeats included."""
    return (
        reviews.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.avg(F.col("rating").cast("double")).alias("avg_performance_rating"),
            F.count("rating").alias("review_count"),
        )
    )


def _source_columns(source: str) -> list[F.Column]:
    cats = L.source_categories()
    return [
        lookup(L.source_keys(), source).cast("bigint").alias("source_key"),
        lookup({k: k for k in cats}, source).alias("source_name"),
        lookup(cats, source).alias("source_category"),
    ]


def fact_applications(
    apps: DataFrame, jobs_dim: DataFrame, offers: DataFrame, employees: DataFrame, reviews: DataFrame,
) -> DataFrame:
    """One row per application times the employees hired through it.

    The employee side is joined only for hired applications (the condition is
    part of the join, so unhired rows are kept, not filtered).  Offers and
    ratings are first reduced to one row per application and per employee.
    """
    job_cols = jobs_dim.select(
        F.col("job_key").alias("job_id"), "job_title", "job_level", "department", "department_key",
        "recruiter_id", "hiring_manager_id",
    )
    hires = (
        employees.where(F.col("ats_candidate_id").isNotNull())
        .select(
            F.col("ats_candidate_id").alias("candidate_id"), "employee_id",
            F.col("start_date").alias("hired_date"), F.col("pre_ats").alias("_emp_pre_ats"),
        )
        .join(by_shuffle(quality_of_hire(reviews).select("employee_id", "avg_performance_rating")), "employee_id", "left")
        .drop("employee_id")
    )
    best = best_offer(offers).select(
        "application_id",
        F.col("offer_date").alias("_offer_date"),
        "offer_amount", "offer_currency", "offer_status", "equity_offered",
    )
    a = apps.select(
        "application_id", "candidate_id", "job_id", "source", "application_date", "current_stage",
        "hired", "rejected", "withdrawn",
    )
    # Only hired rows (a few percent) take part in the employee join's shuffle; it runs first, so
    # the split into hired and other rows reaches back to the scan and the later joins run once.
    # job_id and application_id are never NULL on applications, so those are plain left joins.
    a = lookup_join(a, by_shuffle(hires), "candidate_id", only_when=F.col("hired"))
    a = a.join(job_cols, "job_id", "left")
    a = a.join(best, "application_id", "left")
    hired_date = F.col("hired_date")
    return a.select(
        "application_id",
        F.col("candidate_id").alias("candidate_key"),
        F.col("job_id").alias("job_key"),
        _source_columns("source")[0],
        "department_key",
        date_key("application_date").alias("application_date_key"),
        date_key("hired_date").alias("hired_date_key"),
        "application_date", "current_stage", "hired", "rejected", "withdrawn",
        hired_date,
        F.when(F.col("hired"), F.datediff(hired_date, "application_date")).alias("days_to_hire"),
        F.datediff("_offer_date", "application_date").alias("days_to_offer"),
        "offer_amount", "offer_currency", "offer_status", "equity_offered",
        *_source_columns("source")[1:],
        "job_title", "job_level", "department", "recruiter_id", "hiring_manager_id",
        "avg_performance_rating",
        F.coalesce(F.col("_emp_pre_ats"), F.lit(False)).alias("pre_ats"),
    )


def application_attributes(apps: DataFrame, jobs_dim: DataFrame) -> DataFrame:
    """Per application: its job's attributes and hired flag (lookup side of event and offer facts)."""
    job_cols = jobs_dim.select(
        F.col("job_key").alias("job_id"), "department", "job_level", "recruiter_id", "department_key",
    )
    a = apps.select("application_id", "candidate_id", "job_id", "hired")
    return a.join(job_cols, "job_id", "left")


def stage_dwell(events: DataFrame) -> DataFrame:
    """Silver stage events with the days spent in the stage each one entered.

    The dwell is the next event's date minus this one's, ordered by (event_date
    nulls first, event_id) within the application; NULL for the last event and
    for flagged rows, which still serve as another row's next event.  Events
    without an application have no next one.
    """
    order = Window.partitionBy("application_id").orderBy(F.col("event_date").asc_nulls_first(), "event_id")
    flagged = F.coalesce((F.col("dq_date_sequence_flag") != "") | (F.col("dq_stage_skip_flag") != ""), F.lit(False))
    dwell = F.datediff(F.lead("event_date").over(order), "event_date")
    return events.withColumn("days_in_stage", F.when(F.col("application_id").isNotNull() & ~flagged, dwell))


def fact_stage_events(events: DataFrame, apps: DataFrame, jobs_dim: DataFrame) -> DataFrame:
    """Each transition with its dwell days, job attributes and whether the application was hired.

    Applications are unique by id, so the left join keeps one fact row per
    event row; reports that need only the dwell read ``stage_dwell`` and skip
    the join.
    """
    attrs = application_attributes(apps, jobs_dim).select(
        "application_id", F.col("job_id").alias("job_key"), "department", "job_level", "recruiter_id",
        "department_key", F.col("hired").alias("application_hired"),
    )
    e = stage_dwell(events).join(attrs, "application_id", "left")
    return e.select(
        "event_id", "application_id", "from_stage", "to_stage", "event_date", "event_type",
        "rejection_reason", "dq_date_sequence_flag", "dq_stage_skip_flag",
        "job_key", "department", "job_level", "recruiter_id", "department_key",
        date_key("event_date").alias("event_date_key"),
        "days_in_stage", "application_hired",
    )


def fact_offers(offers: DataFrame, apps: DataFrame, jobs_dim: DataFrame) -> DataFrame:
    attrs = application_attributes(apps, jobs_dim).select(
        "application_id", F.col("candidate_id").alias("candidate_key"), F.col("job_id").alias("job_key"),
        "department", "job_level", "recruiter_id", "department_key",
    )
    o = offers.join(attrs, "application_id", "left")
    return o.select(
        "offer_id", "application_id", "candidate_key", "job_key", "department", "job_level",
        "recruiter_id", "department_key",
        date_key("offer_date").alias("offer_date_key"),
        date_key("accepted_date").alias("accepted_date_key"),
        "offer_date", "accepted_date", "offer_amount", "offer_currency", "offer_status",
        "equity_offered", "decline_reason",
        F.when(F.col("accepted_date").isNotNull(), F.datediff("accepted_date", "offer_date")).alias(
            "days_to_accept"
        ),
        F.coalesce(norm("offer_status") == "accepted", F.lit(False)).alias("is_accepted"),
    )


def fact_headcount(plan: DataFrame) -> DataFrame:
    total = F.col("headcount_total_approved")
    actual = F.col("headcount_actual")
    variance = F.when(total.isNotNull() & actual.isNotNull(), actual - total)
    start = quarter_start("quarter")
    return plan.select(
        "plan_id",
        F.col("department").alias("finance_department"),
        "department_canonical", "quarter", "headcount_approved", "headcount_emergency_approved",
        "headcount_total_approved", "headcount_actual", "dq_plan_flag",
        variance.cast("int").alias("headcount_variance"),
        F.when((total > 0) & actual.isNotNull(), variance.cast("double") / total * 100).alias(
            "headcount_variance_pct"
        ),
        start.alias("quarter_start_date"),
        date_key(f"({quarter_start_sql('quarter')})").alias("quarter_date_key"),
    )
