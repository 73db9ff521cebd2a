"""The headline findings of the executive brief, recomputed from the facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.config import DEFAULT, Params
from hrlake.functions import lookups as L
from hrlake.functions.parse import norm
from hrlake.operators.forecast import projection
from hrlake.operators.metrics import pct, valid_dwell


def _metrics(totals: DataFrame, found: dict[str, tuple[Column, Column | None]]) -> DataFrame:
    """A one-row table's columns as (metric, value, comparison) rows."""
    number = lambda c: F.lit(None).cast("double") if c is None else c.cast("double")
    rows = [F.struct(F.lit(name).alias("metric"), number(a).alias("value"), number(b).alias("comparison")) for name, (a, b) in found.items()]
    return totals.select(F.inline(F.array(*rows)))


def key_findings(
    fe: DataFrame, fa: DataFrame, fh: DataFrame, emp: DataFrame, headcount: DataFrame, velocity: DataFrame,
    params: Params = DEFAULT, sla: int = 7, min_n: int = 5, channel: str = "Employee Referral",
) -> DataFrame:
    """One row per finding, unrounded, with the figure it is compared to where there is one.

    Each fact is aggregated once; a finding about a group without rows is NULL.
    """
    department, days = F.col("department"), F.col("days_in_stage")
    assessed = fe.where((F.col("to_stage") == "Technical Assessment") & valid_dwell(params, check_skip=False))
    in_tech = department == "Technology"
    assessments = assessed.agg(
        F.avg(F.when(in_tech, days)).alias("tech"), F.avg(F.when(department == "Data and Analytics", days)).alias("data"),
        pct(F.count_if(in_tech & (days > sla)), F.count_if(in_tech)).alias("late"),
    )
    referred = F.col("source_name") == channel
    hired, rating = F.col("hired"), F.col("avg_performance_rating")
    names = sorted(L.department_keys())
    applications = fa.agg(
        F.count_if(referred & in_tech).alias("n"), F.count_if(referred & in_tech & hired).alias("hires"),
        F.count_distinct(F.when(referred & hired & department.isin(names), department)).alias("with_hires"),
        F.avg(F.when(referred & hired, rating)).alias("referral"), F.avg(F.when(hired, rating)).alias("everyone"),
    )
    half_year = F.col("quarter").isin("Q1_2025", "Q2_2025") & F.col("headcount_total_approved").isNotNull()
    variance, year_end = F.col("headcount_variance"), F.col("quarter") == "Q4_2024"
    plan = fh.agg(
        F.sum(F.when(half_year, variance)).alias("variance"), F.sum(F.when(half_year, F.col("headcount_total_approved"))).alias("approved"),
        F.count_if(year_end & (variance >= 0)).alias("on_target"), F.count_if(year_end & variance.isNotNull()).alias("planned"),
    )
    left, hr = F.coalesce(norm("status") == "terminated", F.lit(False)), department == "HR"
    staff = emp.agg(
        F.count_if(hr).alias("hr"), F.count_if(hr & left).alias("hr_left"), F.count("*").alias("all"), F.count_if(left).alias("all_left"),
        F.count_if(hr & (norm("termination_reason") == "unknown")).alias("unknown"),
    )
    last = projection(headcount, velocity, params).where("scenario = 'Base case'").agg(F.max_by("closing", "month").alias("closing"))
    c, in_hr = F.col, F.col("hr") > 0
    return reduce(DataFrame.unionByName, [
        _metrics(assessments, {"assessment_days": (c("tech"), c("data")), "assessment_over_7_days_pct": (c("late"), None)}),
        _metrics(applications, {
            "referral_conversion_pct": (F.when(c("n") >= min_n, pct(c("hires"), c("n"))), None),
            "departments_without_referral_hires": (len(names) - c("with_hires"), None),
            "referral_quality": (c("referral"), c("everyone")),
        }),
        _metrics(plan, {"plan_variance_pct": (pct(c("variance"), c("approved")), None), "departments_on_target": (c("on_target"), c("planned"))}),
        _metrics(last, {"year_end_headcount": (c("closing"), F.lit(params.headcount_target))}),
        _metrics(staff, {
            "hr_attrition_pct": (pct(c("hr_left"), c("hr")), pct(c("all_left"), c("all"))),
            "hr_exits_without_reason": (F.when(in_hr, c("unknown")), F.when(in_hr, c("hr_left"))),
        }),
    ])
