"""Recruiting and workforce reports over the gold facts and silver employees.

Every report is one or two grouped aggregates.  Spark aggregates map-side before
the shuffle, so a hot group (one department holding most rows) costs one partial
row per task.  Shares of a total use a window over the already grouped rows,
which are few (one per department, channel, status or band).

Rounding: ``F.round`` rounds half away from zero, as the reports require.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hrlake.config import DEFAULT, Params
from hrlake.functions import lookups as L
from hrlake.functions.dates import month_boundaries
from hrlake.functions.parse import norm


def _days(c: str = "days_to_hire") -> Column:
    return F.col(c)


def valid_hire(params: Params = DEFAULT) -> Column:
    """Hired, and more than 0 and fewer than 365 days from application to start."""
    d = _days()
    return F.col("hired") & (d > 0) & (d < params.max_days_to_hire)


def truncated_mean(c: Column) -> Column:
    """Mean of the non-null values, truncated toward zero to an integer; NULL if none."""
    return F.try_divide(F.sum(c), F.count(c)).cast("int")


def pct(part: Column, whole: Column) -> Column:
    """part / whole x 100 as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * 100, whole)


def funnel_measures(params: Params = DEFAULT) -> list[Column]:
    hired = F.col("hired")
    return [
        F.count(F.lit(1)).alias("total_applications"),
        F.count_if(hired).alias("total_hires"),
        pct(F.count_if(hired), F.count(F.lit(1))).alias("conversion_rate_pct"),
        truncated_mean(F.when(valid_hire(params), _days())).alias("avg_days_to_hire"),
        F.avg(F.when(hired, F.col("avg_performance_rating"))).alias("avg_quality_of_hire"),
    ]


def funnel_overall(fa: DataFrame, params: Params = DEFAULT) -> DataFrame:
    m = funnel_measures(params)
    return fa.agg(
        m[0], m[1],
        F.count_if(F.col("rejected")).alias("total_rejected"),
        F.count_if(F.col("withdrawn")).alias("total_withdrawn"),
        *m[2:],
    )


def funnel_by_department(fa: DataFrame, params: Params = DEFAULT) -> DataFrame:
    m = funnel_measures(params)
    return (
        fa.groupBy("department")
        .agg(
            m[0], m[1],
            F.count_if(F.col("rejected")).alias("total_rejected"),
            F.count_if(F.col("withdrawn")).alias("total_withdrawn"),
            *m[2:],
            F.count_distinct("job_title").alias("distinct_roles_hired"),
        )
        .orderBy(F.col("conversion_rate_pct").asc_nulls_first(), "department")
    )


def funnel_by_level(fa: DataFrame, params: Params = DEFAULT, levels: list[str] | None = None) -> DataFrame:
    levels = levels or L.JOB_LEVELS
    order = F.array_position(F.array(*[F.lit(x) for x in levels]), F.col("job_level"))
    return (
        fa.where(F.col("job_level").isNotNull())
        .groupBy("job_level")
        .agg(*funnel_measures(params))
        .orderBy(F.when(order > 0, order).otherwise(F.lit(len(levels) + 1)), "job_level")
    )


def source_effectiveness(fa: DataFrame, params: Params = DEFAULT) -> DataFrame:
    everyone = Window.partitionBy()
    grouped = (
        fa.where(F.col("source_name").isNotNull())
        .groupBy("source_name", "source_category")
        .agg(*funnel_measures(params))
    )
    return grouped.select(
        "source_name", "source_category", "total_applications",
        pct(F.col("total_applications"), F.sum("total_applications").over(everyone)).alias("pct_of_applications"),
        "total_hires",
        pct(F.col("total_hires"), F.sum("total_hires").over(everyone)).alias("pct_of_hires"),
        "conversion_rate_pct", "avg_days_to_hire", "avg_quality_of_hire",
    ).orderBy(F.col("conversion_rate_pct").desc(), "source_name")


def source_by_department(
    fa: DataFrame, params: Params = DEFAULT, sources: list[str] | None = None, min_n: int = 5
) -> DataFrame:
    return (
        fa.where(F.col("source_name").isin(sources or L.KEY_CHANNELS))
        .groupBy("department", "source_name")
        .agg(*funnel_measures(params))
        .where(F.col("total_applications") >= min_n)
        .orderBy(F.col("department").asc_nulls_first(), F.col("conversion_rate_pct").desc(), "source_name")
    )


def valid_dwell(params: Params = DEFAULT, check_skip: bool = True) -> Column:
    d = F.col("days_in_stage")
    cond = d.isNotNull() & (d >= 0) & (d < params.max_dwell_days) & (F.col("dq_date_sequence_flag") == "")
    if check_skip:
        cond = cond & (F.col("dq_stage_skip_flag") == "")
    return cond


NON_DWELL_STAGES = ["Applied", "Hired", "Offer Accepted"]


def stage_velocity(fe: DataFrame, params: Params = DEFAULT) -> DataFrame:
    d = F.col("days_in_stage")
    return (
        fe.where(valid_dwell(params) & ~F.col("to_stage").isin(NON_DWELL_STAGES))
        .groupBy(F.col("to_stage").alias("stage"))
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.round(F.avg(d), 1).alias("avg_days_in_stage"),
            F.round(F.percentile(d, 0.5), 1).alias("median_days"),
            F.min(d).cast("int").alias("min_days"),
            F.max(d).cast("int").alias("max_days"),
            F.round(F.stddev_samp(d), 1).alias("stdev_days"),
        )
        .orderBy(F.col("avg_days_in_stage").desc(), "stage")
    )


def stage_bottleneck(
    fe: DataFrame, params: Params = DEFAULT, stage: str = "Technical Assessment", sla: int = 7
) -> DataFrame:
    d = F.col("days_in_stage")
    return (
        fe.where((F.col("to_stage") == stage) & valid_dwell(params, check_skip=False))
        .groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("assessments"),
            F.round(F.avg(d), 1).alias("avg_days"),
            F.round(F.min(d).cast("double"), 1).alias("min_days"),
            F.round(F.max(d).cast("double"), 1).alias("max_days"),
            F.round(F.stddev_samp(d), 1).alias("stdev_days"),
            F.count_if(d > sla).alias("over_7_days"),
            F.round(pct(F.count_if(d > sla), F.count(F.lit(1))), 1).alias("pct_over_7_days"),
        )
        .orderBy(F.col("avg_days").desc(), "department")
    )


def time_to_hire(fa: DataFrame, params: Params = DEFAULT, sla: int = 60) -> DataFrame:
    d = _days()
    return (
        fa.where(valid_hire(params))
        .groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("total_hires"),
            F.round(F.avg(d), 0).alias("avg_days_to_hire"),
            F.round(F.min(d).cast("double"), 0).alias("min_days"),
            F.round(F.max(d).cast("double"), 0).alias("max_days"),
            F.round(F.stddev_samp(d), 0).alias("stdev_days"),
            F.count_if(d > sla).alias("hires_over_60_days"),
            F.round(pct(F.count_if(d > sla), F.count(F.lit(1))), 1).alias("pct_over_60_days"),
        )
        .orderBy(F.col("avg_days_to_hire").desc(), "department")
    )


def recruiter_scorecard(fa: DataFrame, params: Params = DEFAULT, min_n: int = 5) -> DataFrame:
    d = _days()
    kept = (
        fa.where(valid_hire(params) & F.col("recruiter_id").isNotNull())
        .groupBy("recruiter_id")
        .agg(
            F.count(F.lit(1)).alias("total_hires"),
            F.count_distinct("department").alias("departments_covered"),
            F.round(F.avg(d), 0).alias("avg_days_to_hire"),
            F.round(F.min(d).cast("double"), 0).alias("min_days"),
            F.round(F.max(d).cast("double"), 0).alias("max_days"),
            F.round(F.stddev_samp(d), 0).alias("stdev_days"),
            F.round(F.avg("avg_performance_rating"), 2).alias("avg_quality_of_hire"),
            F.avg(d).alias("_mean"),
        )
        .where(F.col("total_hires") >= min_n)
    )
    total = F.broadcast(kept.agg(F.sum("total_hires").alias("_total")))
    return kept.join(total).select(
        *[c for c in kept.columns if c != "_mean"],
        F.round(pct(F.col("total_hires"), F.col("_total")), 1).alias("pct_of_total_hires"),
        "_mean",
    ).orderBy("_mean", "recruiter_id").drop("_mean")


def _whole(c: Column) -> Column:
    """Round half away from zero to whole units, as a double."""
    return F.round(c, 0).cast("double")


def offer_outcomes(fo: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or ["offer_status"]
    amt = F.col("offer_amount")
    grouped = (
        fo.where(amt.isNotNull())
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("total_offers"),
            _whole(F.avg(amt.cast("double"))).alias("avg_offer_amount"),
            _whole(F.min(amt)).alias("min_offer"),
            _whole(F.max(amt)).alias("max_offer"),
        )
    )
    return grouped.select(
        *by, "total_offers",
        F.round(pct(F.col("total_offers"), F.sum("total_offers").over(Window.partitionBy())), 1).alias(
            "pct_of_offers"
        ),
        "avg_offer_amount", "min_offer", "max_offer",
    ).orderBy(F.col("total_offers").desc(), *[F.col(c).asc_nulls_first() for c in by])


def offer_outcomes_by_currency(fo: DataFrame) -> DataFrame:
    return offer_outcomes(fo, ["offer_status", "offer_currency"])


def offer_decline_by_currency(offers: DataFrame) -> DataFrame:
    """Declined offers per currency and reason, with mean amounts beside those accepted in the same currency.

    Reasons not recorded form a row of their own, without a share.
    """
    status, amount = norm("offer_status"), F.col("offer_amount").cast("double")
    accepted = offers.where(status == "accepted").groupBy(F.col("offer_currency").alias("_currency")).agg(
        F.avg(amount).alias("avg_accepted_amount")
    )
    declined = offers.where(status == "declined").groupBy("offer_currency", "decline_reason").agg(
        F.count(F.lit(1)).alias("declined_offers"), F.avg(amount).alias("avg_declined_amount")
    )
    has_reason = F.col("decline_reason").isNotNull()
    recorded = F.sum(F.when(has_reason, F.col("declined_offers"))).over(Window.partitionBy("offer_currency"))
    shares = declined.withColumn("pct_of_recorded", F.when(has_reason, F.col("declined_offers") / recorded * 100))
    return shares.join(accepted, F.col("offer_currency").eqNullSafe(F.col("_currency")), "left").select(
        "offer_currency", "decline_reason", "declined_offers", "pct_of_recorded", "avg_declined_amount", "avg_accepted_amount",
        (F.col("avg_accepted_amount") - F.col("avg_declined_amount")).alias("accepted_vs_declined_gap"),
    )


def pay_equity(employees: DataFrame) -> DataFrame:
    """Median annual pay of each gender within a job level and currency, beside the median of all in it.

    Covers active full-time staff with a known salary; an unknown level, currency or gender is a group of its own.
    """
    staff = employees.where(
        (norm("status") == "active") & (norm("employment_type") == "full_time") & F.col("salary_amount").isNotNull()
    ).select("job_level", "salary_currency", "gender", F.col("salary_amount").cast("double").alias("salary"))
    level = staff.groupBy(F.col("job_level").alias("_level"), F.col("salary_currency").alias("_currency")).agg(
        F.median("salary").alias("level_median")
    )
    groups = staff.groupBy("job_level", "salary_currency", "gender").agg(
        F.count(F.lit(1)).alias("employees"), F.median("salary").alias("median_salary")
    )
    same = F.col("job_level").eqNullSafe(F.col("_level")) & F.col("salary_currency").eqNullSafe(F.col("_currency"))
    share = F.when(F.col("level_median") != 0, F.col("median_salary") / F.col("level_median") * 100)
    return groups.join(level, same).select(
        "job_level", "salary_currency", "gender", "employees", "median_salary", "level_median",
        share.alias("pct_of_level_median"),
    )


def offer_acceptance(fo: DataFrame, min_n: int = 3) -> DataFrame:
    status = norm("offer_status")
    amt = F.col("offer_amount").cast("double")
    acc = F.avg(F.when(F.col("is_accepted"), amt))
    dec = F.avg(F.when(status == "declined", amt))
    return (
        fo.where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("total_offers"),
            F.count_if(F.col("is_accepted")).alias("offers_accepted"),
            F.round(pct(F.count_if(F.col("is_accepted")), F.count(F.lit(1))), 1).alias("acceptance_rate_pct"),
            _whole(acc).alias("avg_accepted_amount"),
            _whole(dec).alias("avg_declined_amount"),
            _whole(acc - dec).alias("accepted_vs_declined_gap"),
            F.count_if(status == "declined").alias("declines"),
            F.count_if(status == "expired").alias("expired"),
        )
        .where(F.col("total_offers") >= min_n)
        .orderBy("acceptance_rate_pct", "department")
    )


def plan_vs_actual(fh: DataFrame) -> DataFrame:
    return (
        fh.where(F.col("headcount_total_approved").isNotNull())
        .orderBy("finance_department", "quarter_start_date", "quarter", "plan_id")
        .select(
            "plan_id", "finance_department", "quarter", "headcount_total_approved", "headcount_actual",
            "headcount_variance",
            F.round("headcount_variance_pct", 1).alias("variance_pct"),
            "headcount_emergency_approved", "dq_plan_flag",
        )
    )


def plan_variance_trend(fh: DataFrame) -> DataFrame:
    v = F.col("headcount_variance")
    grouped = (
        fh.where(F.col("headcount_total_approved").isNotNull())
        .groupBy("quarter")
        .agg(
            F.sum("headcount_total_approved").cast("bigint").alias("total_approved"),
            F.sum("headcount_actual").cast("bigint").alias("total_actual"),
            F.sum(v).cast("bigint").alias("total_variance"),
            F.count_if(v > 0).alias("depts_above_plan"),
            F.count_if(v < 0).alias("depts_below_plan"),
            F.count_if(v == 0).alias("depts_on_plan"),
            F.min("quarter_start_date").alias("_start"),
        )
    )
    return grouped.select(
        "quarter", "total_approved", "total_actual", "total_variance",
        F.round(pct(F.col("total_variance"), F.col("total_approved")), 1).alias("overall_variance_pct"),
        "depts_above_plan", "depts_below_plan", "depts_on_plan", "_start",
    ).orderBy(F.col("_start").asc_nulls_last(), "quarter").drop("_start")


def _reason_counts() -> list[Column]:
    reason = norm("termination_reason")
    return [
        F.count_if(reason.isin(L.VOLUNTARY_REASONS)).alias("voluntary"),
        F.count_if(reason.isin(L.INVOLUNTARY_REASONS)).alias("involuntary"),
    ]


def attrition_by_department(emp: DataFrame, params: Params = DEFAULT) -> DataFrame:
    terminated = F.coalesce(norm("status") == "terminated", F.lit(False))
    end = (
        f"CASE WHEN coalesce(lower(trim(status)) = 'terminated', FALSE) THEN termination_date "
        f"ELSE DATE'{params.as_of.isoformat()}' END"
    )
    tenure = month_boundaries("start_date", end)
    return (
        emp.groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("total_employees"),
            F.count_if(terminated).alias("total_terminated"),
            F.round(pct(F.count_if(terminated), F.count(F.lit(1))), 1).alias("attrition_rate_pct"),
            *_reason_counts(),
            F.count_if(norm("termination_reason") == "unknown").alias("unknown_reason"),
            F.round(F.avg(tenure.cast("double")), 1).alias("avg_tenure_months"),
        )
        .orderBy(F.col("attrition_rate_pct").desc(), "department")
    )


TENURE_BANDS = [(6, "0-6 months"), (12, "7-12 months"), (24, "13-24 months")]
LAST_BAND = "25+ months"


def attrition_by_tenure(emp: DataFrame) -> DataFrame:
    reason = norm("termination_reason")
    leavers = emp.where((norm("status") == "terminated") & reason.isNotNull() & (reason != "unknown"))
    tenure = month_boundaries("start_date", "termination_date")
    band, order = F.lit(LAST_BAND), F.lit(len(TENURE_BANDS) + 1)
    for i, (limit, label) in reversed(list(enumerate(TENURE_BANDS, start=1))):
        band = F.when(tenure <= limit, F.lit(label)).otherwise(band)
        order = F.when(tenure <= limit, F.lit(i)).otherwise(order)
    grouped = (
        leavers.select(band.alias("tenure_band"), order.alias("_order"), tenure.alias("_t"), "termination_reason")
        .groupBy("tenure_band", "_order")
        .agg(
            F.count(F.lit(1)).alias("terminations"),
            *_reason_counts(),
            F.round(F.avg(F.col("_t").cast("double")), 1).alias("avg_tenure_months"),
        )
    )
    return grouped.select(
        "tenure_band", "terminations",
        F.round(pct(F.col("terminations"), F.sum("terminations").over(Window.partitionBy())), 1).alias(
            "pct_of_terminations"
        ),
        "voluntary", "involuntary", "avg_tenure_months", "_order",
    ).orderBy("_order").drop("_order")


def stage_table(spark: SparkSession) -> DataFrame:
    """The eleven ranked stages as (stage_rank, stage)."""
    return spark.createDataFrame(list(enumerate(L.stage_names())), "stage_rank int, stage string")


def stage_funnel(events: DataFrame) -> DataFrame:
    """Applications reaching each ranked stage, conversion to the next, and drop-outs.

    Events are first reduced to one row per (stage, application), so repeats
    never count twice; the distinct pairs shuffle on both columns, which spreads
    even a stage that every application reaches.
    """
    spark = events.sparkSession
    dropped = norm("event_type").isin("rejected", "withdrawn")
    pairs = (
        events.where(F.col("application_id").isNotNull() & F.col("to_stage").isin(L.stage_names()))
        .groupBy(F.col("to_stage").alias("stage"), "application_id")
        .agg(F.max(F.coalesce(dropped, F.lit(False))).alias("_dropped"))
    )
    counts = pairs.groupBy("stage").agg(
        F.count(F.lit(1)).alias("applications_reached"), F.count_if("_dropped").alias("dropped_out")
    )
    full = stage_table(spark).join(counts, "stage", "left").select(
        "stage_rank", "stage",
        F.coalesce("applications_reached", F.lit(0)).cast("bigint").alias("applications_reached"),
        F.coalesce("dropped_out", F.lit(0)).cast("bigint").alias("dropped_out"),
    )
    nxt = F.lead("applications_reached").over(Window.orderBy("stage_rank"))
    return full.select(
        "stage_rank", "stage", "applications_reached",
        pct(nxt, F.when(F.col("applications_reached") > 0, F.col("applications_reached"))).alias(
            "conversion_to_next_pct"
        ),
        "dropped_out",
    ).orderBy("stage_rank")


def reason_breakdown(events: DataFrame, offers: DataFrame) -> DataFrame:
    rejections = events.where(norm("event_type") == "rejected").select(
        F.lit("rejection").alias("reason_kind"), F.col("rejection_reason").alias("reason")
    )
    declines = offers.where(norm("offer_status") == "declined").select(
        F.lit("decline").alias("reason_kind"), F.col("decline_reason").alias("reason")
    )
    rows = rejections.unionByName(declines)
    recorded = F.col("reason").isNotNull() & (F.col("reason") != "REASON_NOT_RECORDED")
    by_reason = rows.where(recorded).groupBy("reason_kind", "reason").agg(F.count(F.lit(1)).alias("reason_count"))
    unrecorded = rows.groupBy("reason_kind").agg(
        F.lit(None).cast("string").alias("reason"), F.count_if(~recorded).alias("reason_count")
    )
    shares = by_reason.select(
        "reason_kind", "reason", "reason_count",
        pct(F.col("reason_count"), F.sum("reason_count").over(Window.partitionBy("reason_kind"))).alias(
            "pct_of_recorded"
        ),
    )
    return shares.unionByName(unrecorded.withColumn("pct_of_recorded", F.lit(None).cast("double"))).orderBy(
        "reason_kind", F.col("reason_count").desc(), F.col("reason").asc_nulls_last()
    )


def department_scorecard(fa: DataFrame, fo: DataFrame, emp: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Funnel, offers, staff and attrition per canonical department, side by side."""
    spark = fa.sparkSession
    names = [d[0] for d in L.DEPARTMENTS]
    d = _days()
    valid = F.col("hired") & (d > 0) & (d < params.max_days_to_hire)
    apps = (
        fa.where(F.col("department").isin(names))
        .groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("total_applications"),
            F.count_if(F.col("hired")).alias("total_hires"),
            F.avg(F.when(valid, d)).alias("avg_days_to_hire"),
        )
    )
    offers = (
        fo.where(F.col("department").isin(names))
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("total_offers"), F.count_if("is_accepted").alias("_accepted"))
    )
    staff = (
        emp.where(F.col("department_canonical").isin(names))
        .groupBy(F.col("department_canonical").alias("department"))
        .agg(
            F.count(F.lit(1)).alias("_staff"),
            F.count_if(norm("status") == "active").alias("active_employees"),
            F.count_if(norm("status") == "terminated").alias("terminated_employees"),
        )
    )
    base = spark.createDataFrame([(n,) for n in sorted(names)], "department string")
    joined = base.join(apps, "department", "left").join(offers, "department", "left").join(staff, "department", "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return joined.select(
        "department",
        zero("total_applications").alias("total_applications"),
        zero("total_hires").alias("total_hires"),
        pct(zero("total_hires"), F.when(zero("total_applications") > 0, zero("total_applications"))).alias(
            "conversion_rate_pct"
        ),
        "avg_days_to_hire",
        zero("total_offers").alias("total_offers"),
        pct(zero("_accepted"), F.when(zero("total_offers") > 0, zero("total_offers"))).alias("acceptance_rate_pct"),
        zero("active_employees").alias("active_employees"),
        zero("terminated_employees").alias("terminated_employees"),
        pct(zero("terminated_employees"), F.when(zero("_staff") > 0, zero("_staff"))).alias("attrition_rate_pct"),
    ).orderBy("department")


def pay_change_summary(pay: DataFrame, emp: DataFrame) -> DataFrame:
    """Raises per change reason and canonical department of the employee.

    changes counts pay-change rows; priced_changes those with both salaries;
    avg_raise is the mean of new - old, avg_raise_pct the mean of
    (new - old) / old x 100 over rows with a positive old salary.  Employees are
    one row per id, so the lookup keeps one row per pay change.
    """
    staff = emp.select("employee_id", F.col("department_canonical").alias("department"))
    p = pay.join(staff, "employee_id", "left")
    old, new = F.col("old_salary").cast("double"), F.col("new_salary").cast("double")
    priced = F.col("old_salary").isNotNull() & F.col("new_salary").isNotNull()
    return (
        p.groupBy(norm("change_reason").alias("change_reason"), "department")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if(priced).alias("priced_changes"),
            F.avg(F.when(priced, new - old)).alias("avg_raise"),
            F.avg(F.when(priced & (old > 0), (new - old) / old * 100)).alias("avg_raise_pct"),
        )
        .orderBy(F.col("change_reason").asc_nulls_last(), F.col("department").asc_nulls_last())
    )


def interviewer_load(events: DataFrame) -> DataFrame:
    """Stage events per interviewer and stage: events, distinct applications, first and last date.

    A shared scheduling account may sit on a large share of all rows; the
    distinct count first reduces to (interviewer, stage, application) pairs,
    which spread over the shuffle.
    """
    return (
        events.where(F.col("interviewer_id").isNotNull())
        .groupBy("interviewer_id", F.col("to_stage").alias("stage"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("application_id").alias("applications"),
            F.min("event_date").alias("first_event_date"),
            F.max("event_date").alias("last_event_date"),
        )
        .orderBy(F.col("events").desc(), "interviewer_id", "stage")
    )


def time_to_fill(jobs: DataFrame, fa: DataFrame) -> DataFrame:
    """Days from requisition opening to its first confirmed hire, per department and level.

    A confirmed hire is a hired fact row with a start date.  Requisitions are
    reduced to their first hire before the lookup, so the join keeps one row per
    filled requisition.  Days may be negative where the opening date was keyed
    after the hire.
    """
    first = (
        fa.where(F.col("hired") & F.col("hired_date").isNotNull() & F.col("job_key").isNotNull())
        .groupBy(F.col("job_key").alias("job_id"))
        .agg(F.min("hired_date").alias("_first_hire"))
    )
    filled = jobs.join(first, "job_id").where(F.col("requisition_open_date").isNotNull())
    d = F.datediff("_first_hire", "requisition_open_date")
    return (
        filled.groupBy("department", "job_level")
        .agg(
            F.count(F.lit(1)).alias("filled_requisitions"),
            F.avg(d).alias("avg_days_to_fill"),
            F.percentile(d, 0.5).alias("median_days_to_fill"),
            F.min(d).alias("min_days_to_fill"),
            F.max(d).alias("max_days_to_fill"),
        )
        .orderBy(F.col("department").asc_nulls_last(), F.col("job_level").asc_nulls_last())
    )
