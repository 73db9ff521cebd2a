"""Reports on small tables with every expected row worked out by hand; all rows are made up for the test."""

import datetime as dt

import pytest

from hrlake.operators import checks, forecast, gold, metrics, reconcile

D = dt.date
APPLICATION = {
    "application_id": "string", "job_key": "string", "source_name": "string", "source_category": "string", "department": "string", "job_level": "string", "job_title": "string",
    "hired": "boolean", "rejected": "boolean", "withdrawn": "boolean", "days_to_hire": "int", "days_to_offer": "int", "hired_date": "date", "avg_performance_rating": "double",
}
OFFER = {"offer_id": "string", "department": "string", "offer_status": "string", "offer_currency": "string", "offer_amount": "double", "is_accepted": "boolean"}
EVENT = {
    "event_id": "string", "application_id": "string", "from_stage": "string", "to_stage": "string", "event_type": "string", "rejection_reason": "string", "department": "string",
    "interviewer_id": "string", "event_date": "date", "days_in_stage": "int", "dq_date_sequence_flag": "string", "dq_stage_skip_flag": "string",
}
PLAN = {
    "plan_id": "string", "finance_department": "string", "quarter": "string", "quarter_start_date": "date", "headcount_approved": "int", "headcount_emergency_approved": "int",
    "headcount_total_approved": "int", "headcount_actual": "int", "headcount_variance": "int", "headcount_variance_pct": "double", "dq_plan_flag": "string",
}


@pytest.fixture
def table(spark):
    """A table of the given columns from rows that name only what matters; flags default to false and ''."""

    def make(columns, *rows):
        blank = {c: False if t == "boolean" else "" if c.startswith("dq_") else None for c, t in columns.items()}
        return spark.createDataFrame([tuple((blank | r).values()) for r in rows], ", ".join(f"{c} {t}" for c, t in columns.items()))

    return make


def found(df, keys=1):
    """Rows as a dict from their first column or columns to the others."""
    rows = [tuple(r) for r in df.collect()]
    result = {r[0] if keys == 1 else r[:keys]: r[keys:] for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.fixture
def applications(table):
    tech = {"department": "Technology", "job_level": "ic1", "source_name": "Indeed", "source_category": "Job Board"}
    return table(
        APPLICATION,
        tech | {"hired": True, "days_to_hire": 10, "days_to_offer": 5, "avg_performance_rating": 4.0, "job_title": "A"},
        tech | {"hired": True, "days_to_hire": 11, "days_to_offer": 6, "job_title": "A"},
        tech | {"hired": True, "days_to_hire": 400, "avg_performance_rating": 3.0, "job_title": "B"},
        tech | {"rejected": True, "avg_performance_rating": 1.0},
        {"withdrawn": True, "source_name": "Glassdoor", "source_category": "Job Board"},
        {"rejected": True, "job_level": "other"},
    )


def test_funnels(applications):
    assert found(metrics.funnel_by_department(applications)) == {"Technology": (4, 3, 1, 0, 75.0, 10, 3.5, 2), None: (2, 0, 1, 1, 0.0, None, None, 0)}
    assert found(metrics.funnel_by_level(applications)) == {"ic1": (4, 3, 75.0, 10, 3.5), "other": (1, 0, 0.0, None, None)}
    assert [r.job_level for r in metrics.funnel_by_level(applications).collect()] == ["ic1", "other"]


def test_sources(applications):
    assert found(metrics.source_effectiveness(applications), 2) == {
        ("Indeed", "Job Board"): (4, 80.0, 3, 100.0, 75.0, 10, 3.5), ("Glassdoor", "Job Board"): (1, 20.0, 0, 0.0, 0.0, None, None)}
    chosen = ["Indeed", "Glassdoor"]
    assert found(metrics.source_by_department(applications, sources=chosen, min_n=4), 2) == {("Technology", "Indeed"): (4, 3, 75.0, 10, 3.5)}
    assert metrics.source_by_department(applications, sources=chosen).count() == 0


def test_outcome_totals(applications):
    assert found(checks.outcome_totals(applications), 3) == {
        (True, None, None): (6, 3, 2, 1, 140, 5, 3.5, 50.0), (False, "Indeed", "Job Board"): (4, 3, 1, 0, 140, 5, 3.5, 75.0),
        (False, "Glassdoor", "Job Board"): (1, 0, 0, 1, None, None, None, 0.0), (False, None, None): (1, 0, 1, 0, None, None, None, 0.0)}


def test_offers(table):
    offers = table(
        OFFER,
        {"department": "Finance", "offer_status": "accepted", "offer_amount": 100.0, "offer_currency": "EUR", "is_accepted": True},
        {"department": "Finance", "offer_status": "accepted", "offer_amount": 101.0, "offer_currency": "EUR", "is_accepted": True},
        {"department": "Finance", "offer_status": " Declined", "offer_amount": 50.0, "offer_currency": "PLN"},
        {"department": "Finance", "offer_status": "expired"}, {"department": "People", "offer_status": "expired", "offer_amount": 7.0}, {"offer_status": "expired"})
    # The mean of 100 and 101 rounds up, and so does the gap of 50.5.
    assert found(metrics.offer_acceptance(offers)) == {"Finance": (4, 2, 50.0, 101.0, 50.0, 51.0, 1, 1)}
    assert found(metrics.offer_outcomes(offers)) == {"accepted": (2, 50.0, 101.0, 100.0, 101.0), " Declined": (1, 25.0, 50.0, 50.0, 50.0), "expired": (1, 25.0, 7.0, 7.0, 7.0)}
    assert set(found(metrics.offer_outcomes_by_currency(offers), 2)) == {("accepted", "EUR"), (" Declined", "PLN"), ("expired", None)}


def test_stage_times(table):
    late = {"to_stage": "Technical Assessment", "department": "Product"}
    events = table(
        EVENT, late | {"days_in_stage": 7, "event_id": "E1"}, late | {"days_in_stage": 8, "dq_stage_skip_flag": "X", "event_id": "E1"}, late | {"days_in_stage": 60, "event_id": "E2"},
        late | {"days_in_stage": 1, "dq_date_sequence_flag": "X"}, late | {"days_in_stage": -1}, {"to_stage": "Technical Assessment", "days_in_stage": 2}, {"to_stage": "Offer", "days_in_stage": 4})
    assert found(metrics.stage_bottleneck(events)) == {"Product": (2, 7.5, 7.0, 8.0, 0.7, 1, 50.0), None: (1, 2.0, 2.0, 2.0, None, 0, 0.0)}
    assert found(checks.dwell_profile(events), 2) == {
        ("stage", "Technical Assessment"): (5, 15.6, 60), ("stage", "Offer"): (1, 4.0, 4), ("assessment_department", "Product"): (4, 19.0, 60), ("assessment_department", None): (1, 2.0, 2)}
    repeated = checks.grain_violations(table(APPLICATION, {"application_id": "A"}, {"application_id": "A"}, {}, {}), table(OFFER, {"offer_id": "O"}), events)
    assert found(repeated, 3) == {("fact_applications", "application_id", "A"): (2,), ("fact_stage_events", "event_id", "E1"): (2,)}


def test_plan(table):
    plan = table(
        PLAN,
        {"plan_id": "P1", "finance_department": "B", "quarter": "Q1_2025", "quarter_start_date": D(2025, 1, 1), "headcount_total_approved": 10, "headcount_actual": 9, "headcount_variance": -1, "headcount_variance_pct": -10.0},
        {"plan_id": "P2", "finance_department": "A", "quarter": "Q1_2025", "quarter_start_date": D(2025, 1, 1), "headcount_total_approved": 6, "headcount_emergency_approved": 2, "dq_plan_flag": "PLAN_NOT_SUBMITTED"},
        {"plan_id": "P3", "finance_department": "A", "quarter": "Q4_2024", "quarter_start_date": D(2024, 10, 1), "headcount_total_approved": 8, "headcount_actual": 9, "headcount_variance": 1, "headcount_variance_pct": 12.25},
        {"plan_id": "P4", "finance_department": "A", "quarter": "Q4_2024", "headcount_actual": 5})
    trend = metrics.plan_variance_trend(plan)
    assert found(trend) == {"Q4_2024": (8, 9, 1, 12.5, 1, 0, 0), "Q1_2025": (16, 9, -1, -6.3, 0, 1, 0)}
    assert [r.quarter for r in trend.collect()] == ["Q4_2024", "Q1_2025"]
    assert [(r.plan_id, r.variance_pct) for r in metrics.plan_vs_actual(plan).collect()] == [("P3", 12.3), ("P2", None), ("P1", -10.0)]
    assert set(found(checks.plan_exceptions(plan), 2)) == {("P2", "EMERGENCY_ADJUSTED"), ("P2", "PLAN_NOT_SUBMITTED")}
    assert found(forecast.forward_plan(plan.replace({"Q1_2025": "Q3_2025"}))) == {"P1": ("B", "Q3_2025", 10, 9), "P2": ("A", "Q3_2025", 6, None)}


def test_headcount_fact(spark):
    rows = [("Q3_2025", 10, 12), ("Q1_2031", 0, 3), ("later", 5, None)]
    plan = spark.createDataFrame([(f"P{k}", "Finance", "Finance", q, total, 0, total, actual, "") for k, (q, total, actual) in enumerate(rows)],
                                 "plan_id string, department string, department_canonical string, quarter string, headcount_approved int, headcount_emergency_approved int, "
                                 "headcount_total_approved int, headcount_actual int, dq_plan_flag string")
    got = {r.plan_id: (r.headcount_variance, r.headcount_variance_pct, r.quarter_start_date, r.quarter_date_key) for r in gold.fact_headcount(plan).collect()}
    assert got == {"P0": (2, 20.0, D(2025, 7, 1), 20250701), "P1": (3, None, D(2031, 1, 1), None), "P2": (None, None, None, None)}


def test_ratings_and_reasons(spark, table):
    reviews = spark.createDataFrame([("S1", 3), ("S1", 4), ("S1", None), ("S2", None), (None, 5)], "employee_id string, rating int")
    assert found(gold.quality_of_hire(reviews)) == {"S1": (3.5, 2), "S2": (None, 0)}
    events = table(EVENT, *[{"event_type": "Rejected", "rejection_reason": r} for r in ("skills", "skills", "skills", "pay", "REASON_NOT_RECORDED")], {"event_type": "advanced"})
    offers = spark.createDataFrame([("declined", "pay"), ("declined", None), ("accepted", None)], "offer_status string, decline_reason string")
    assert found(metrics.reason_breakdown(events, offers), 2) == {
        ("rejection", "skills"): (3, 75.0), ("rejection", "pay"): (1, 25.0), ("rejection", None): (1, None), ("decline", "pay"): (1, 100.0), ("decline", None): (1, None)}


def test_forecast_history(spark, table):
    staff = spark.createDataFrame(
        [("HR", "Active ", None, None), ("HR", "terminated", D(2025, 1, 1), "unknown"), ("Legal", "terminated", D(2024, 12, 31), None), ("HR", "terminated", D(2025, 7, 1), None), (None, "active", None, None)],
        "department string, status string, termination_date date, termination_reason string")
    assert found(forecast.active_headcount(staff), 2) == {("HR", False): (1,), (None, False): (1,), (None, True): (2,)}
    assert found(forecast.monthly_attrition(staff), 3) == {("2025-01", "HR", "unknown"): (1,)}
    hires = table(APPLICATION, *[{"hired": True, "hired_date": d, "department": "People", "days_to_hire": n} for d, n in ((D(2025, 1, 1), 9), (D(2025, 1, 31), 12), (D(2024, 12, 31), 0), (None, None))])
    assert found(forecast.monthly_hires(hires), 2) == {("2025-01", "People"): (2,)}
    assert found(forecast.hiring_lead_time(hires)) == {"People": (10, 2)}
    jobs = spark.createDataFrame([("People", "open", 2), ("People", "open", None), ("People", "filled", 5), (None, "open", None)], "department string, status string, headcount_approved int")
    assert found(forecast.open_requisitions(jobs)) == {"People": (2, 2), None: (1, None)}


def test_column_checks(spark, table):
    apps = spark.createDataFrame([("indeed ",), (" Indeed",), (None,), ("Other",)], "source string")
    events = table(EVENT, {"from_stage": "Applied", "to_stage": "cv review"}, {"from_stage": "applied", "to_stage": None})
    assert found(checks.domain_conformance(apps, events), 2) == {
        ("ats_applications", "source"): (4, 2, 1, 50.0), ("ats_stage_events", "from_stage"): (2, 2, 0, 100.0), ("ats_stage_events", "to_stage"): (2, 0, 1, 0.0)}
    people = spark.createDataFrame([("a@x.example",), ("a@x.example",), (None,)], "email string")
    assert found(checks.key_cardinality(people, events), 2) == {
        ("silver_candidates", "email"): (3, 2, 1), ("silver_stage_events", "from_stage"): (2, 2, 2), ("silver_stage_events", "to_stage"): (2, 1, 1)}
    assert found(checks.value_distribution({"t": people}, [("t", ["email"])]), 3) == {("t", "email", "a@x.example"): (2, 200 / 3), ("t", "email", None): (1, 100 / 3)}
    ratings = spark.createDataFrame([(3,), (4,), (None,)], "rating int")
    pay = spark.createDataFrame([(10, 15), (None, 7)], "old_salary int, new_salary int")
    none = spark.createDataFrame([], "salary_amount int")
    assert found(checks.numeric_profile(ratings, none, pay), 2) == {
        ("silver_reviews", "rating"): (2, 1, 3.0, 4.0, 3.5), ("silver_employees", "salary_amount"): (0, 0, None, None, None), ("silver_pay_changes", "old_salary"): (1, 1, 10.0, 10.0, 10.0),
        ("silver_pay_changes", "new_salary"): (2, 0, 7.0, 15.0, 11.0), ("silver_pay_changes", "raise"): (1, 0, 5.0, 5.0, 5.0)}
    counts = checks.reconcile_counts({("bronze", "a"): pay, ("silver", "b"): pay, ("gold", "c"): ratings}, {"b": "bronze.a", "c": "silver.b"})
    assert found(counts, 2) == {("bronze", "a"): (2, None, None), ("silver", "b"): (2, 2, True), ("gold", "c"): (3, 2, False)}


def test_values_for_review(spark, table):
    events = table(EVENT, {"from_stage": "Applied", "to_stage": " Coffee"}, {"from_stage": "Coffee ", "to_stage": "CV Review "})
    apps = spark.createDataFrame([("Indeed",), ("Fax",), ("other ",), (None,)], "source string")
    assert found(reconcile.review_unmapped(events, apps), 2) == {("stage", "Coffee"): ("UNMAPPED_STAGE", 2), ("source", "Fax"): ("UNMAPPED_SOURCE", 1)}
    linkedin = spark.createDataFrame(
        [("1", "LinkedIn Organic", "InMail x"), ("2", "LinkedIn Organic", "Sponsored"), ("3", "LinkedIn Paid", "post"), ("4", "LinkedIn Paid", None), ("5", "Indeed", "paid")],
        "application_id string, source string, source_subtype string")
    assert {k: v[2:] for k, v in found(reconcile.refine_linkedin_source(linkedin)).items()} == {
        "1": ("LinkedIn Recruiter", True), "2": ("LinkedIn Paid", True), "3": ("LinkedIn Organic", True), "4": ("LinkedIn Paid", False)}
    skips = table(EVENT, {"application_id": "A", "from_stage": "Applied", "to_stage": "Offer", "dq_stage_skip_flag": "X"}, {"application_id": "A", "from_stage": "Offer", "to_stage": "Hired"}, {"application_id": "B", "to_stage": "Coffee"}, {})
    assert found(reconcile.application_skips(skips)) == {"A": (2, 1, True, 8), "B": (1, 0, False, None)}


def test_incomplete_plan_and_requisitions(spark, table):
    plan = spark.createDataFrame([("P1", " finance", "Q1_2025", 1, 2, "n"), ("P2", "Analytics", "Q2_2025", 1, None, None)], "plan_id string, department string, quarter string, headcount_approved int, headcount_actual int, notes string")
    full = reconcile.complete_plan(plan, ["Finance", "Analytics"]).collect()
    assert sorted((r.department, r.quarter, r.is_added, r.note) for r in full if r.is_added) == [("Analytics", "Q1_2025", True, "ROW_MISSING_FROM_PLAN"), ("Finance", "Q2_2025", True, "ROW_MISSING_FROM_PLAN")]
    assert len(full) == 4
    jobs = spark.createDataFrame([("J1", "open", None), ("J2", "open", None), ("J3", "filled", D(2025, 1, 1))], "job_id string, status string, requisition_close_date date")
    hires = table(APPLICATION, *[{"job_key": j, "hired": h, "hired_date": d} for j, h, d in (("J1", True, D(2025, 2, 1)), ("J1", True, D(2025, 3, 1)), ("J2", True, None), ("J3", True, D(2025, 3, 1)))])
    fixed, log = reconcile.reconcile_requisitions(jobs, hires)
    assert found(log) == {"J1": ("open", "filled", "STATUS_MISMATCH", 2, D(2025, 3, 1), None)}
    assert found(fixed) == {"J1": ("filled", D(2025, 3, 1), "STATUS_MISMATCH"), "J2": ("open", None, ""), "J3": ("filled", D(2025, 1, 1), "")}
