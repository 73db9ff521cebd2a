"""Figures with corrections applied, worked out by hand; every row is made up for the test."""

import datetime as dt
import os

from hrlake.operators import corrections, findings, forecast, reconcile
from hrlake.plans import jobs

D = dt.date
EVENTS = "event_id string, application_id string, from_stage string, to_stage string, event_date date"
RESOLVED = "event_id string, event_date date, date_flag string"
MISSING = "application_id string, missing_stage string"


def test_missing_stages_depend_on_the_role(spark):
    events = spark.createDataFrame(
        [("E1", "A1", "Applied", "Resume Screen", None), ("E2", "A1", "Hiring Manager Screen", "Final Panel Interview", None),
         ("E3", "A2", "Applied", "Final Panel Interview", None), ("E4", "A3", "Applied", "Applied", None), ("E5", None, "Applied", "Hired", None),
         ("E6", "A4", "Applied", "Recruiter Screen", None)], EVENTS)
    apps = spark.createDataFrame([("A1", "J1"), ("A2", "J2"), ("A3", "J1")], "application_id string, job_id string")
    jobs = spark.createDataFrame([("J1", " IC3", "Data & Analytics"), ("J2", "ic1", "Finance")], "job_id string, job_level string, department string")
    got = {(r.application_id, r.stage_rank): (r.missing_stage, r.job_level, r.department) for r in corrections.missing_expected_stages(events, apps, jobs).collect()}
    role, other = (" IC3", "Data & Analytics"), ("ic1", "Finance")
    assert got == {
        ("A1", 2): ("Recruiter Screen", *role), ("A1", 4): ("Technical Assessment", *role), ("A1", 5): ("Technical Interview", *role),
        ("A2", 1): ("Resume Screen", *other), ("A2", 2): ("Recruiter Screen", *other), ("A2", 3): ("Hiring Manager Screen", *other),
        ("A4", 1): ("Resume Screen", None, None),
    }


def test_days_run_only_between_events_that_count(spark):
    stages = ["Applied", "Resume Screen", "Recruiter Screen", "Hiring Manager Screen"]
    dates = [D(2024, 6, 8), D(2024, 6, 10), D(2024, 6, 5), D(2024, 6, 14)]
    rows = [(f"E{k}", "A1", None, s, d) for k, (s, d) in enumerate(zip(stages, dates))]
    rows += [rows[0], ("F1", "A2", None, "Applied", D(2024, 5, 6)), ("F2", "A2", None, "Resume Screen", D(2024, 6, 9)), ("F3", "A2", None, "Offer", D(2024, 6, 10)),
             ("G1", "A3", None, "Applied", D(2024, 1, 1)), ("G2", "A3", None, "Hired", D(2024, 1, 9)), ("H1", None, None, "Applied", D(2024, 1, 1)), ("X", "A1", None, "Coffee", D(2024, 6, 9))]
    resolved = spark.createDataFrame([("F1", D(2024, 6, 5), ""), ("F3", None, "DATE_AMBIGUOUS")], RESOLVED)
    missing = spark.createDataFrame([("A3", "Offer")], MISSING)
    apps = spark.createDataFrame([("A1", D(2024, 6, 1)), ("A2", D(2024, 6, 1))], "application_id string, application_date date")
    got = corrections.corrected_stage_events(spark.createDataFrame(rows, EVENTS), resolved, missing, apps).collect()
    assert {r.event_id: (r.exclusion, r.days_in_stage) for r in got} == {
        "E0": ("", 2), "E1": ("", None), "E2": ("DATE_SEQUENCE_ERROR", None), "E3": ("", None),
        "F1": ("", 4), "F2": ("", None), "F3": ("DATE_AMBIGUOUS", None),
        "G1": ("STAGE_SKIP_DETECTED", None), "G2": ("STAGE_SKIP_DETECTED", None), "H1": ("", None),
    }
    assert len(got) == 10


def test_confirmed_links_add_hires(spark):
    apps = spark.createDataFrame(
        [("A1", "C1", "J1", "Indeed", D(2024, 1, 1), True), ("A2", "C2", "J1", "Indeed", D(2024, 1, 1), True), ("A3", "C3", "J9", "Other", D(2024, 1, 1), True), ("A4", "C4", "J1", "Indeed", D(2024, 1, 1), False)],
        "application_id string, candidate_id string, job_id string, source string, application_date date, hired boolean")
    jobs = spark.createDataFrame([("J1", "Finance", "R", "H")], "job_key string, department string, recruiter_id string, hiring_manager_id string")
    staff = spark.createDataFrame([("S1", "C1", D(2024, 1, 11)), ("S2", None, D(2024, 1, 21)), ("S3", None, D(2024, 2, 1)), ("S4", None, None)], "employee_id string, ats_candidate_id string, start_date date")
    links = spark.createDataFrame([("S2", "C2", "CONFIRMED"), ("S3", "C1", "CONFIRMED"), ("S4", "C3", "PROBABLE_MATCH")], "employee_id string, candidate_id string, match_status string")
    reviews = spark.createDataFrame([("S2", 3), ("S2", 4), ("S1", None)], "employee_id string, rating int")
    got = {r.application_id: tuple(r)[1:] for r in corrections.corrected_hires(apps, jobs, staff, links, reviews).collect()}
    assert got == {
        "A1": ("S1", "DIRECT", D(2024, 1, 11), 10, None, "Indeed", "Finance", "R", "H"),
        "A2": ("S2", "CONFIRMED", D(2024, 1, 21), 20, 3.5, "Indeed", "Finance", "R", "H"),
        "A3": (None, "NONE", None, None, None, "Other", None, None, None),
    }


def test_the_report_sends_no_table_whole(spark, data_dir, monkeypatch):
    # Written tables and the report itself; what it may send are its figures, at most one row for each stage.
    plans, raw_dir = [], os.path.join(data_dir, "sf0.001")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    write = jobs.replace_table
    monkeypatch.setattr(jobs, "replace_table", lambda df, *where: plans.append(plan(df)) or write(df, *where))
    report = jobs.corrected_report(spark, raw_dir)
    assert [p.count("BroadcastExchange") for p in plans] == [0, 0]
    assert plan(report).count("BroadcastExchange") <= 2


def test_groups_hold_records_linked_through_others(spark):
    # Each name is two edits from the next, and the first and last are four apart.
    names = [("A", "abcdefghijklm"), ("B", "abcdefghijkxy"), ("C", "abcdefghizwxy"), ("D", "abcdefghijklm"), ("E", "unrelated"), ("F", None)]
    rows = [(k, n, "x", None if k == "F" else "one@mail.example") for k, n in names]
    people = spark.createDataFrame(rows, "candidate_id string, first_name string, last_name string, email string")
    got = {r.candidate_id: tuple(r)[1:] for r in reconcile.candidate_groups(people).collect()}
    assert got == {"A": ("A", 4, 2), "B": ("A", 4, 3), "C": ("A", 4, 1), "D": ("A", 4, 2), "E": ("E", 1, 0), "F": ("F", 1, 0)}


def test_back_test_by_hand(spark):
    # Four start before July 2024, two of them in the half year before; one leaves in June and one joins in July.
    staff = spark.createDataFrame(
        [("active", D(2023, 1, 1), None), ("active", D(2024, 5, 1), None), ("active", D(2024, 6, 2), None), ("terminated", D(2023, 1, 1), D(2024, 6, 9)), ("active", D(2024, 7, 8), None)],
        "status string, start_date date, termination_date date")
    hires = spark.createDataFrame([(True, D(2024, 5, 1)), (True, D(2024, 6, 2)), (True, D(2024, 6, 3)), (False, D(2024, 6, 3))], "hired boolean, hired_date date")
    rows = {(r.as_of, r.months_ahead, r.scenario): r for r in forecast.forecast_backtest(staff, hires).collect()}
    assert len(rows) == 3 * (6 * 7 + 6 + 5 + 4 + 3 + 2 + 1)
    r = rows[(D(2024, 7, 1), 2, "Base case")]
    assert (r.start_headcount, r.projected, r.actual_headcount, r.error, r.error_pct) == (3, 4.0, 4, 0.0, 0.0)
    assert rows[(D(2024, 7, 1), 1, "Optimistic")].projected == 3 + 1.5 * 1.2 - 0.9


def test_findings_without_rows_are_null(spark):
    empty = lambda schema: spark.createDataFrame([], schema)
    fa = spark.createDataFrame([("Technology", "Employee Referral", k == 0, 4.0) for k in range(5)] + [("Finance", "Indeed", True, 2.0)], "department string, source_name string, hired boolean, avg_performance_rating double")
    fe = empty("to_stage string, department string, days_in_stage int, dq_date_sequence_flag string, dq_stage_skip_flag string")
    fh = spark.createDataFrame([("Q1_2025", 10, -1), ("Q2_2025", 30, -3), ("Q4_2024", 9, 0), ("Q4_2024", 9, -2), ("Q4_2024", None, None)], "quarter string, headcount_total_approved int, headcount_variance int")
    staff = spark.createDataFrame([("HR", "terminated", "Unknown"), ("HR", "active", None), ("Legal", "active", None), (None, "active", None)], "department string, status string, termination_reason string")
    headcount = spark.createDataFrame([(None, True, 300)], "department string, is_total boolean, current_headcount bigint")
    velocity = spark.createDataFrame([(None, True, 5.0, 2.0, 3.0)], "department string, is_company boolean, avg_monthly_hires double, avg_monthly_attrition double, net_monthly_growth double")
    got = {r.metric: (r.value, r.comparison) for r in findings.key_findings(fe, fa, fh, staff, headcount, velocity).collect()}
    assert got == {
        "assessment_days": (None, None), "assessment_over_7_days_pct": (None, None), "referral_conversion_pct": (20.0, None),
        "departments_without_referral_hires": (7.0, None), "referral_quality": (4.0, 3.0), "plan_variance_pct": (-10.0, None),
        "departments_on_target": (1.0, 2.0), "year_end_headcount": (321.0, 500.0), "hr_attrition_pct": (50.0, 25.0), "hr_exits_without_reason": (1.0, 1.0),
    }
