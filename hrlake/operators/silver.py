"""Silver layer: one typed, flagged row per raw row.

Each function takes the bronze DataFrame (all text, null tokens already NULL)
and returns the cleaned table.  All rules are row-local projections, written
as one ``selectExpr`` per table, except the duplicate-email flag, which needs
one aggregate joined back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.config import DEFAULT, Params
from hrlake.functions import lookups as L
from hrlake.functions.parse import (
    amount_flag_sql,
    amount_sql,
    digits_int_sql,
    flag_sql,
    in_list_sql,
    iso_date_sql,
    lit_sql,
    lookup_sql,
    mixed_date_sql,
    norm_sql,
    plain_decimal_sql,
    whole_count_sql,
)
from hrlake.operators.joins import lookup_join


def canonical_source_sql(c: str) -> str:
    """Raw channel text to one of the ten channels; anything else, NULL included, is Other."""
    return f"coalesce({lookup_sql(L.source_aliases(), norm_sql(c))}, {lit_sql(L.OTHER_SOURCE)})"


def canonical_stage_sql(c: str) -> str:
    """Raw stage text to its canonical name; unknown text passes through trimmed."""
    return f"coalesce({lookup_sql(L.stage_aliases(), norm_sql(c))}, trim({c}))"


def stage_rank_sql(c: str) -> str:
    """Rank of a canonical stage (Applied 0 ... Hired 10); NULL when unranked."""
    return lookup_sql(L.stage_ranks(), c)


def canonical_hr_department_sql(c: str) -> str:
    """HR department name to canonical; unknown names pass through trimmed."""
    return f"coalesce({lookup_sql(L.hris_to_canonical(), norm_sql(c))}, trim({c}))"


def canonical_ats_department_sql(c: str) -> str:
    """A requisition's department to its canonical spelling ('&' reads as 'and'); unknown names pass through trimmed."""
    names = {name.lower(): name for name, _hris, _fin in L.DEPARTMENTS}
    return f"coalesce({lookup_sql(names, f"replace({norm_sql(c)}, '&', 'and')")}, trim({c}))"


def canonical_finance_department_sql(c: str) -> str:
    """Finance department name to canonical or joint label; unknown names pass through trimmed."""
    return f"coalesce({lookup_sql(L.finance_to_canonical(), norm_sql(c))}, trim({c}))"


def canonical_source(c: str) -> Column:
    return F.expr(canonical_source_sql(c))


def canonical_stage(c: str) -> Column:
    return F.expr(canonical_stage_sql(c))


def stage_rank(c: str) -> Column:
    return F.expr(stage_rank_sql(c))


def canonical_hr_department(c: str) -> Column:
    return F.expr(canonical_hr_department_sql(c))


def canonical_ats_department(c: str) -> Column:
    return F.expr(canonical_ats_department_sql(c))


def jobs_exprs(params: Params = DEFAULT) -> list[str]:
    """The silver requisition columns as SQL over the bronze jobs table."""
    stale_before = (params.as_of - dt.timedelta(days=params.stale_days)).isoformat()
    opened = iso_date_sql("requisition_open_date")
    return [
        "job_id", "job_title", "department", "location", "employment_type",
        f"{opened} AS requisition_open_date",
        f"{iso_date_sql('requisition_close_date')} AS requisition_close_date",
        "hiring_manager_id", "recruiter_id",
        f"{digits_int_sql('headcount_approved')} AS headcount_approved",
        f"{norm_sql('status')} AS status",
        f"{iso_date_sql('target_fill_date')} AS target_fill_date",
        "job_level",
        f"CASE WHEN {norm_sql('status')} = 'open' AND {opened} < DATE'{stale_before}' "
        "THEN 'POSSIBLY_UNCLOSED' ELSE '' END AS dq_unclosed_flag",
    ]


def silver_jobs(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    return raw.selectExpr(*jobs_exprs(params))


def candidates_exprs(params: Params = DEFAULT) -> list[str]:
    """The typed candidate columns (everything but the duplicate flag) as SQL."""
    return [
        "candidate_id", "first_name", "last_name", f"{norm_sql('email')} AS email", "phone",
        "location_city", "location_country", "current_company", "current_title", "linkedin_url",
        f"{iso_date_sql('created_date')} AS created_date",
    ]


def silver_candidates(raw: DataFrame) -> DataFrame:
    """Types candidates and flags every row whose normalized email another row shares.

    The flag is a per-email count joined back: emails are aggregated map-side
    first, so a placeholder address on millions of rows costs one counter per
    task, and rows without an email never enter the join's shuffle.
    """
    typed = raw.selectExpr(*candidates_exprs())
    shared = (
        typed.where("email IS NOT NULL")
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .selectExpr("email", "TRUE AS _shared")
    )
    cols = typed.columns
    return lookup_join(typed, shared, "email").selectExpr(
        *cols, "CASE WHEN _shared THEN 'PROBABLE_DUPLICATE' ELSE '' END AS dq_duplicate_flag"
    )


def applications_exprs(params: Params = DEFAULT) -> list[str]:
    return [
        "application_id", "candidate_id", "job_id",
        f"{canonical_source_sql('source')} AS source",
        "source_subtype",
        f"{mixed_date_sql('application_date')} AS application_date",
        "current_stage",
        f"{mixed_date_sql('current_stage_date')} AS current_stage_date",
        f"{flag_sql('hired')} AS hired",
        f"{flag_sql('rejected')} AS rejected",
        f"{flag_sql('withdrawn')} AS withdrawn",
    ]


def silver_applications(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*applications_exprs())


def stage_event_exprs(params: Params = DEFAULT) -> list[str]:
    """Row-local cleaning of one stage event, as SQL; shared by the batch and streaming jobs."""
    from_stage = canonical_stage_sql("from_stage")
    to_stage = canonical_stage_sql("to_stage")
    jump = f"({stage_rank_sql(to_stage)} - {stage_rank_sql(from_stage)})"
    reason_missing = "(rejection_reason IS NULL OR trim(rejection_reason) = '')"
    return [
        "event_id", "application_id",
        f"{from_stage} AS from_stage", f"{to_stage} AS to_stage",
        f"{mixed_date_sql('event_date')} AS event_date",
        "event_type",
        f"CASE WHEN {norm_sql('event_type')} = 'rejected' AND {reason_missing} THEN 'REASON_NOT_RECORDED' "
        "ELSE rejection_reason END AS rejection_reason",
        "interviewer_id", "notes",
        # The documented rule orders by the date it tests, so it never fires; kept as ''.
        "'' AS dq_date_sequence_flag",
        f"CASE WHEN coalesce({jump} > {params.max_stage_jump}, FALSE) THEN 'STAGE_SKIP_DETECTED' ELSE '' END "
        "AS dq_stage_skip_flag",
    ]


def silver_stage_events(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    return raw.selectExpr(*stage_event_exprs(params))


def offers_exprs(params: Params = DEFAULT) -> list[str]:
    return [
        "offer_id", "application_id",
        f"{mixed_date_sql('offer_date')} AS offer_date",
        f"{amount_sql('offer_amount')} AS offer_amount",
        "offer_currency",
        f"{flag_sql('equity_offered')} AS equity_offered",
        "offer_status", "decline_reason",
        f"{mixed_date_sql('accepted_date')} AS accepted_date",
        f"{amount_flag_sql('offer_amount')} AS dq_amount_flag",
    ]


def silver_offers(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*offers_exprs())


def silver_employees(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    return raw.selectExpr(*employees_exprs(params))


def employees_exprs(params: Params = DEFAULT) -> list[str]:
    city = norm_sql("location_city")
    remote = f"coalesce({in_list_sql(city, L.REMOTE_CITIES)}, FALSE)"
    country = (
        f"CASE WHEN {remote} THEN location_country ELSE coalesce(location_country, "
        f"{lookup_sql(L.city_countries(), city)}, 'LOCATION_UNKNOWN') END"
    )
    salary = plain_decimal_sql("salary_amount")
    monthly = f"coalesce({norm_sql('salary_type')} = 'monthly', FALSE)"
    probable = (
        f"coalesce({norm_sql('salary_type')} = 'annual' AND {norm_sql('employment_type')} = 'full_time' "
        f"AND ({salary}) < {params.salary_floor}, FALSE)"
    )
    annualized = f"CASE WHEN {monthly} OR {probable} THEN try_cast(({salary}) * 12 AS decimal(12,2)) ELSE {salary} END"
    salary_flag = (
        f"CASE WHEN {monthly} THEN 'MONTHLY_CONVERTED' WHEN {probable} THEN 'PROBABLE_MONTHLY_CONVERTED' ELSE '' END"
    )
    terminated = f"coalesce({norm_sql('status')} = 'terminated', FALSE)"
    start = iso_date_sql("start_date")
    pre_ats = f"coalesce(({start}) < DATE'{params.go_live.isoformat()}' AND ats_candidate_id IS NULL, FALSE)"
    return [
        "employee_id", "first_name", "last_name", f"{norm_sql('email')} AS email",
        "department", f"{canonical_hr_department_sql('department')} AS department_canonical",
        "sub_department", "job_title", "job_level", "employment_type",
        f"{iso_date_sql('hire_date')} AS hire_date",
        f"{start} AS start_date",
        "manager_id",
        f"CASE WHEN {remote} THEN CAST(NULL AS STRING) ELSE location_city END AS location_city",
        f"{country} AS location_country",
        f"{remote} AS is_remote",
        f"{annualized} AS salary_amount",
        "salary_currency",
        "'annual' AS salary_type",
        f"{salary_flag} AS salary_dq_flag",
        "gender", "nationality", "status",
        f"{iso_date_sql('termination_date')} AS termination_date",
        f"CASE WHEN {terminated} AND termination_reason IS NULL THEN 'unknown' ELSE termination_reason END "
        "AS termination_reason",
        "ats_candidate_id",
        f"{pre_ats} AS pre_ats",
    ]


def reviews_exprs(params: Params = DEFAULT) -> list[str]:
    return [
        "review_id", "employee_id", "review_period",
        f"{digits_int_sql('rating')} AS rating",
        "reviewer_id",
        f"{iso_date_sql('submitted_date')} AS submitted_date",
    ]


def silver_reviews(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*reviews_exprs())


def pay_changes_exprs(params: Params = DEFAULT) -> list[str]:
    return [
        "change_id", "employee_id",
        f"{iso_date_sql('change_date')} AS change_date",
        f"{plain_decimal_sql('old_salary')} AS old_salary",
        f"{plain_decimal_sql('new_salary')} AS new_salary",
        "change_reason",
    ]


def silver_pay_changes(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(*pay_changes_exprs())


def plan_emergency_sql(department: str, quarter: str, adjustments=None) -> str:
    """Emergency heads approved outside the plan for a (finance department, quarter)."""
    cases = " ".join(
        f"WHEN {norm_sql(department)} = {lit_sql(dept.lower())} AND {quarter} = {lit_sql(q)} THEN {heads}"
        for dept, q, heads in (adjustments or L.PLAN_ADJUSTMENTS)
    )
    return f"CASE {cases} ELSE 0 END" if cases else "0"


def silver_headcount_plan(raw: DataFrame, adjustments: list[tuple[str, str, int]] | None = None) -> DataFrame:
    return raw.selectExpr(*headcount_plan_exprs(adjustments=adjustments))


def headcount_plan_exprs(params: Params = DEFAULT, adjustments: list[tuple[str, str, int]] | None = None) -> list[str]:
    approved = whole_count_sql("headcount_approved")
    emergency = plan_emergency_sql("department", "quarter", adjustments)
    return [
        "plan_id", "department", "quarter",
        f"{approved} AS headcount_approved",
        f"{whole_count_sql('headcount_actual')} AS headcount_actual",
        "notes",
        f"{canonical_finance_department_sql('department')} AS department_canonical",
        f"CAST({emergency} AS INT) AS headcount_emergency_approved",
        f"CAST(({approved}) + ({emergency}) AS INT) AS headcount_total_approved",
        f"CASE WHEN ({approved}) IS NULL THEN 'PLAN_NOT_SUBMITTED' ELSE '' END AS dq_plan_flag",
    ]


# Each silver table's row-local projection over its bronze table, as SQL expressions.
SILVER_PROJECTIONS = {
    "silver_jobs": jobs_exprs,
    "silver_candidates": candidates_exprs,
    "silver_applications": applications_exprs,
    "silver_stage_events": stage_event_exprs,
    "silver_offers": offers_exprs,
    "silver_employees": employees_exprs,
    "silver_reviews": reviews_exprs,
    "silver_pay_changes": pay_changes_exprs,
    "silver_headcount_plan": headcount_plan_exprs,
}


def flag_date_sequence(events: DataFrame, order_by: str = "event_date") -> DataFrame:
    """Set dq_date_sequence_flag to 'DATE_SEQUENCE_ERROR' where an event is dated before the previous one.

    "Previous" follows ``order_by`` (then event_id) within the application.
    Ordered by event_date, as the documented rule does, a date can never precede
    the one before it, so every flag is ''.  Ordered by event_id it catches
    events keyed with an earlier date than their predecessor.
    """
    if order_by == "event_date":
        return events.withColumn("dq_date_sequence_flag", F.lit(""))
    if order_by != "event_id":
        raise ValueError("order_by must be 'event_date' or 'event_id'")
    before = F.lag("event_date").over(Window.partitionBy("application_id").orderBy("event_id"))
    backwards = F.col("application_id").isNotNull() & (F.col("event_date") < before)
    return events.withColumn("dq_date_sequence_flag", F.when(backwards, "DATE_SEQUENCE_ERROR").otherwise(""))
