"""Facts, reports and forecast on small tables; every row is made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from hrlake.operators import forecast as fc
from hrlake.operators import gold, metrics

D = dt.date


def events(spark, rows):
    schema = ("event_id string, application_id string, from_stage string, to_stage string, event_date date, "
              "event_type string, rejection_reason string, interviewer_id string, notes string, "
              "dq_date_sequence_flag string, dq_stage_skip_flag string")
    return spark.createDataFrame(rows, schema)


def apps(spark, rows):
    schema = ("application_id string, candidate_id string, job_id string, source string, source_subtype string, "
              "application_date date, current_stage string, current_stage_date date, hired boolean, "
              "rejected boolean, withdrawn boolean")
    return spark.createDataFrame(rows, schema)


def jobs_dim(spark):
    jobs = spark.createDataFrame(
        [("J1", "Engineer", "Technology", None, "ic2", "full_time", "HM-1", "REC-1", 1, "open",
          D(2024, 1, 1), None, None, "")],
        "job_id string, job_title string, department string, location string, job_level string, "
        "employment_type string, hiring_manager_id string, recruiter_id string, headcount_approved int, "
        "status string, requisition_open_date date, requisition_close_date date, target_fill_date date, "
        "dq_unclosed_flag string",
    )
    return gold.dim_job(jobs)


def test_dwell_days_skip_flagged_rows(spark):
    ev = events(spark, [
        ("E1", "A1", "Applied", "Applied", D(2024, 1, 1), "advanced", None, None, None, "", ""),
        ("E2", "A1", "Applied", "Hired", D(2024, 1, 4), "advanced", None, None, None, "", "STAGE_SKIP_DETECTED"),
        ("E3", "A1", "Hired", "Hired", D(2024, 1, 9), "advanced", None, None, None, "", ""),
        ("E4", "A2", "Applied", "Applied", None, "advanced", None, None, None, "", ""),
    ])
    a = apps(spark, [("A1", "C1", "J1", "Other", None, D(2024, 1, 1), None, None, True, False, False)])
    out = {r.event_id: r for r in gold.fact_stage_events(ev, a, jobs_dim(spark)).collect()}
    assert [out[e].days_in_stage for e in ("E1", "E2", "E3")] == [3, None, None]
    assert out["E1"].department == "Technology" and out["E1"].application_hired is True
    assert out["E4"].department is None and out["E1"].event_date_key == 20240101


def test_best_offer_priority(spark):
    offers = spark.createDataFrame(
        [("O3", "A1", "expired"), ("O2", "A1", "Declined"), ("O9", "A1", " accepted "), ("O1", "A1", "accepted"),
         ("O5", "A2", None), ("O4", "A2", "rescinded")],
        "offer_id string, application_id string, offer_status string",
    ).select("*", F.lit(None).cast("date").alias("offer_date"), F.lit(None).cast("decimal(12,2)").alias("offer_amount"),
             F.lit(None).cast("string").alias("offer_currency"), F.lit(False).alias("equity_offered"))
    got = {r.application_id: r.offer_id for r in gold.best_offer(offers).collect()}
    assert got == {"A1": "O1", "A2": "O4"}


def test_calendar_weeks(spark):
    cal = {r.calendar_date: r for r in gold.dim_date(spark).collect()}
    assert len(cal) == 1461
    assert [cal[d].week for d in (D(2023, 1, 1), D(2024, 1, 6), D(2024, 1, 7))] == [1, 1, 2]
    assert cal[D(2024, 1, 6)].is_weekend and cal[D(2023, 1, 1)].day_name == "Sunday"


def fact(spark, days, hired=True, department="Technology", recruiter="REC-1"):
    rows = [(f"A{i}", hired, False, False, d, department, recruiter, "Engineer", "ic2", 4.0) for i, d in enumerate(days)]
    return spark.createDataFrame(
        rows,
        "application_id string, hired boolean, rejected boolean, withdrawn boolean, days_to_hire int, "
        "department string, recruiter_id string, job_title string, job_level string, avg_performance_rating double",
    )


def test_funnel_truncates_valid_hire_mean(spark):
    r = metrics.funnel_overall(fact(spark, [10, 11, 0, 365])).first()
    assert (r.total_applications, r.total_hires, r.avg_days_to_hire) == (4, 4, 10)
    assert r.conversion_rate_pct == 100.0


def test_time_to_hire_rounds(spark):
    r = metrics.time_to_hire(fact(spark, [10, 11, 0, 365])).first()
    assert (r.total_hires, r.avg_days_to_hire, r.hires_over_60_days) == (2, 11.0, 0)


def test_recruiter_share_among_kept(spark):
    fa = fact(spark, [10] * 5, recruiter="R1").unionByName(fact(spark, [20] * 4, recruiter="R2"))
    rows = metrics.recruiter_scorecard(fa).collect()
    assert [(r.recruiter_id, r.total_hires, r.pct_of_total_hires) for r in rows] == [("R1", 5, 100.0)]


def test_stage_velocity_median(spark):
    fe = spark.createDataFrame(
        [("Technical Assessment", d, "", "") for d in (1, 2, 3, 10, 60)],
        "to_stage string, days_in_stage int, dq_date_sequence_flag string, dq_stage_skip_flag string",
    )
    r = metrics.stage_velocity(fe).first()
    assert (r.total_events, r.avg_days_in_stage, r.median_days, r.min_days, r.max_days) == (4, 4.0, 2.5, 1, 10)


def test_tenure_counts_month_boundaries(spark):
    emp = spark.createDataFrame(
        [("Engineering", "terminated", D(2024, 1, 31), D(2024, 2, 1), "voluntary_resignation")],
        "department string, status string, start_date date, termination_date date, termination_reason string",
    )
    assert metrics.attrition_by_department(emp).first().avg_tenure_months == 1.0
    r = metrics.attrition_by_tenure(emp).first()
    assert (r.tenure_band, r.terminations, r.voluntary, r.avg_tenure_months) == ("0-6 months", 1, 1, 1.0)


def test_projection_worked_example(spark):
    headcount = spark.createDataFrame([(None, True, 300)], "department string, is_total boolean, current_headcount bigint")
    velocity = spark.createDataFrame(
        [(None, True, 5.0, 2.0, 3.0)],
        "department string, is_company boolean, avg_monthly_hires double, avg_monthly_attrition double, "
        "net_monthly_growth double",
    )
    proj = fc.project_headcount(headcount, velocity)
    assert proj.count() == 21
    last = {r.scenario: r for r in proj.where(F.col("month") == D(2025, 12, 1)).collect()}
    assert [last[s].closing_hc for s in ("Base case", "Optimistic", "Pessimistic")] == [321, 329, 313]
    assert [last[s].gap_to_target for s in ("Base case", "Optimistic", "Pessimistic")] == [179, 171, 187]
    assert [last[s].pct_of_target for s in ("Base case", "Optimistic", "Pessimistic")] == [64.2, 65.9, 62.6]
    gap = fc.target_gap(proj, headcount, velocity).first()
    assert abs(gap.needed_monthly_hires - 200 / 7) < 1e-9 and abs(gap.hiring_shortfall - (200 / 7 - 5)) < 1e-9
    first = proj.where((F.col("scenario") == "Base case") & (F.col("month") == D(2025, 6, 1))).first()
    assert (first.opening_hc, first.month_label) == (300, "Jun 2025")


def test_velocity_divisors(spark):
    hires = spark.createDataFrame([("2025-03", "Technology", 6)], "month string, department string, hires bigint")
    exits = spark.createDataFrame([], "month string, department string, termination_reason string, terminations bigint")
    rows = {r.is_company: r for r in fc.hiring_velocity(hires, exits).collect()}
    assert rows[True].avg_monthly_hires == 6.0 and rows[False].avg_monthly_hires == 1.0
    assert rows[True].avg_monthly_attrition == 0.0


def test_departments_meet_under_their_canonical_names(spark):
    """Spellings of requisitions and names of the HR system form one row; unknown names and NULL keep their own."""
    hires = spark.createDataFrame(
        [("2025-03", "Technology", 3), ("2025-03", " technology", 3), ("2025-04", "Data & Analytics", 6), ("2025-04", "Space ", 12), ("2025-04", None, 18)],
        "month string, department string, hires bigint",
    )
    exits = spark.createDataFrame(
        [("2025-03", "Engineering ", None, 6), ("2025-03", "analytics", "x", 12), ("2025-05", None, "x", 6)],
        "month string, department string, termination_reason string, terminations bigint",
    )
    velocity = fc.hiring_velocity(hires, exits)
    rows = {(r.department, r.is_company): (r.avg_monthly_hires, r.avg_monthly_attrition, r.net_monthly_growth) for r in velocity.collect()}
    assert rows == {
        (None, True): (21.0, 12.0, 9.0), ("Technology", False): (1.0, 1.0, 0.0), ("Data and Analytics", False): (1.0, 2.0, -1.0),
        ("Space", False): (2.0, 0.0, 2.0), (None, False): (3.0, 1.0, 2.0),
    }
    headcount = spark.createDataFrame([("Engineering", False, 10), ("Analytics", False, 20), ("Legal", False, 3), (None, True, 33)], "department string, is_total boolean, current_headcount bigint")
    reqs = spark.createDataFrame([("technology", 1, 2), ("Technology", 3, 4), ("Data & Analytics", 1, 5), (None, 1, 7)], "department string, open_reqs bigint, open_headcount bigint")
    found = {r.department_hris: (r.department, r.open_requisitions, r.projected_year_end, r.change) for r in fc.department_forecast(headcount, velocity, reqs).collect()}
    assert found == {"Engineering": ("Technology", 6, 10, 0), "Analytics": ("Data and Analytics", 5, 13, -7), "Legal": ("Legal and Compliance", 0, 3, 0)}


def test_date_sequence_flag_depends_on_order(spark):
    from hrlake.operators.silver import flag_date_sequence

    ev = events(spark, [
        ("E1", "A1", "Applied", "Resume Screen", D(2024, 6, 10), "advanced", None, None, None, "", ""),
        ("E2", "A1", "Resume Screen", "Recruiter Screen", D(2024, 6, 5), "advanced", None, None, None, "", ""),
    ])
    by_date = {r.event_id: r.dq_date_sequence_flag for r in flag_date_sequence(ev).collect()}
    by_id = {r.event_id: r.dq_date_sequence_flag for r in flag_date_sequence(ev, "event_id").collect()}
    assert by_date == {"E1": "", "E2": ""}
    assert by_id == {"E1": "", "E2": "DATE_SEQUENCE_ERROR"}


def test_department_forecast_conform_switch(spark):
    headcount = spark.createDataFrame(
        [("Engineering", False, 10), ("Product", False, 5), (None, True, 15)],
        "department string, is_total boolean, current_headcount bigint",
    )
    velocity = spark.createDataFrame(
        [(None, True, 2.0, 1.0, 1.0), ("Technology", False, 1.0, 0.0, 1.0), ("Product", False, 0.5, 0.5, 0.0)],
        "department string, is_company boolean, avg_monthly_hires double, avg_monthly_attrition double, "
        "net_monthly_growth double",
    )
    reqs = spark.createDataFrame([("Technology", 3, 4)], "department string, open_reqs bigint, open_headcount bigint")
    conformed = {r.department_hris: r for r in fc.department_forecast(headcount, velocity, reqs).collect()}
    assert (conformed["Engineering"].department, conformed["Engineering"].projected_year_end) == ("Technology", 17)
    assert conformed["Engineering"].open_requisitions == 4
    raw = {r.department_hris: r for r in fc.department_forecast(headcount, velocity, reqs, conform=False).collect()}
    assert (raw["Engineering"].projected_year_end, raw["Engineering"].open_requisitions) == (10, 0)
    assert raw["Product"].projected_year_end == conformed["Product"].projected_year_end == 5


def test_date_sequence_flag_equals_plain_lag(spark, data_dir):
    import os

    from pyspark.sql import Window

    from hrlake.operators.silver import flag_date_sequence
    from hrlake.plans.warehouse import Warehouse

    ev = Warehouse(spark, os.path.join(data_dir, "sf0.01")).silver_stage_events
    w = Window.partitionBy("application_id").orderBy("event_id")
    plain = ev.withColumn("dq_date_sequence_flag", F.when(
        F.coalesce(F.col("event_date") < F.lag("event_date").over(w), F.lit(False)), "DATE_SEQUENCE_ERROR"
    ).otherwise(""))
    got = flag_date_sequence(ev, "event_id")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert plain.where("dq_date_sequence_flag <> ''").count() > 0


def test_days_in_stage_do_not_depend_on_where_events_come_from(spark, data_dir):
    import os

    from hrlake.operators.gold import stage_dwell
    from hrlake.plans.warehouse import Warehouse

    wh = Warehouse(spark, os.path.join(data_dir, "sf0.01"))
    events = wh.silver_stage_events
    joined = events.join(wh.silver_applications.select("application_id"), "application_id").select(*events.columns)
    total = lambda df: stage_dwell(df).agg(F.sum("days_in_stage"), F.count("days_in_stage")).first()
    assert tuple(total(events)) == tuple(total(joined.repartition(5)))


def test_days_in_stage_by_hand(spark):
    from hrlake.operators.gold import stage_dwell

    rows = [("E1", "A", "2024-01-01", ""), ("E2", "A", "2024-01-05", ""), ("E3", "A", "2024-01-05", "X"), ("E4", "A", "2024-01-09", ""), ("E5", None, "2024-01-01", ""), ("E6", None, "2024-01-02", "")]
    events = spark.createDataFrame(rows, "event_id string, application_id string, d string, dq_stage_skip_flag string")
    events = events.withColumn("event_date", F.to_date("d")).withColumn("dq_date_sequence_flag", F.lit(""))
    got = {r.event_id: r.days_in_stage for r in stage_dwell(events).collect()}
    assert got == {"E1": 4, "E2": 0, "E3": None, "E4": None, "E5": None, "E6": None}


def test_declines_by_currency_by_hand(spark):
    rows = [("EUR", "pay", 100, "declined"), ("EUR", "pay", 200, " Declined"), ("EUR", "role", None, "declined"), ("EUR", None, 50, "declined"),
            ("EUR", None, 400, "Accepted"), (None, None, 10, "declined"), (None, None, 30, "accepted"), ("GBP", None, 70, "accepted")]
    offers = spark.createDataFrame(rows, "offer_currency string, decline_reason string, offer_amount int, offer_status string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in metrics.offer_decline_by_currency(offers).collect()}
    assert got.pop(("EUR", "pay"))[1:] == (2 / 3 * 100, 150.0, 400.0, 250.0)
    assert got.pop(("EUR", "role"))[2:] == (None, 400.0, None)
    assert got == {("EUR", None): (1, None, 50.0, 400.0, 350.0), (None, None): (1, None, 10.0, 30.0, 20.0)}


def test_pay_equity_by_hand(spark):
    rows = [("ic1", "EUR", g, a, s, "full_time") for g, a, s in [("f", 40000, "active"), ("f", 50000, "Active "), ("m", 60000, "active"), ("m", 9, "terminated"), ("m", None, "active")]]
    staff = spark.createDataFrame([*rows, (None, None, None, 0, "active", "Full_Time")], "job_level string, salary_currency string, gender string, salary_amount int, status string, employment_type string")
    got = {r.gender: tuple(r)[3:] for r in metrics.pay_equity(staff).collect()}
    assert got == {"f": (2, 45000.0, 50000.0, 90.0), "m": (1, 60000.0, 50000.0, 120.0), None: (1, 0.0, 0.0, None)}
