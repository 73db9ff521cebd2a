"""Silver cleaning rules on small tables; every row is made up for the test."""

import decimal

from conftest import raw

from hrlake.operators import silver
from hrlake.sources.raw import RAW_TABLES


def table(spark, name, rows):
    cols = RAW_TABLES[name]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return raw(spark, cols, full)


def test_stale_requisitions(spark):
    jobs = table(spark, "ats_jobs", [
        {"job_id": "J1", "status": "Open ", "requisition_open_date": "2025-03-02"},
        {"job_id": "J2", "status": "open", "requisition_open_date": "2025-03-03"},
        {"job_id": "J3", "status": "filled", "requisition_open_date": "2020-01-01"},
        {"job_id": "J4", "status": "open", "requisition_open_date": None},
    ])
    got = {r.job_id: r.dq_unclosed_flag for r in silver.silver_jobs(jobs).collect()}
    assert got == {"J1": "POSSIBLY_UNCLOSED", "J2": "", "J3": "", "J4": ""}


def test_duplicate_emails(spark):
    # Invented addresses for the test.
    cands = table(spark, "ats_candidates", [
        {"candidate_id": "C1", "email": "A@x.com"},
        {"candidate_id": "C2", "email": " a@x.com"},
        {"candidate_id": "C3", "email": None},
        {"candidate_id": "C4", "email": None},
        {"candidate_id": "C5", "email": "b@x.com"},
    ])
    got = {r.candidate_id: r.dq_duplicate_flag for r in silver.silver_candidates(cands).collect()}
    assert got == {"C1": "PROBABLE_DUPLICATE", "C2": "PROBABLE_DUPLICATE", "C3": "", "C4": "", "C5": ""}


def test_employee_location_and_salary(spark):
    emp = table(spark, "hr_employees", [
        {"employee_id": "E1", "location_city": "Remote", "location_country": None, "salary_amount": "3500",
         "salary_type": "monthly", "employment_type": "full_time", "status": "active"},
        {"employee_id": "E2", "location_city": "Riga", "location_country": None, "salary_amount": "3500",
         "salary_type": "annual", "employment_type": "full_time", "status": "terminated"},
        {"employee_id": "E3", "location_city": "Paris", "location_country": None, "salary_amount": "3500",
         "salary_type": "annual", "employment_type": "contractor", "status": "active"},
        {"employee_id": "E4", "location_city": "Berlin", "location_country": "Germany", "salary_amount": "10000",
         "salary_type": "Annual", "employment_type": "full_time", "status": "active", "start_date": "2023-05-01"},
    ])
    rows = {r.employee_id: r for r in silver.silver_employees(emp).collect()}
    D = decimal.Decimal
    assert (rows["E1"].location_city, rows["E1"].location_country, rows["E1"].is_remote) == (None, None, True)
    assert rows["E2"].location_country == "Latvia" and rows["E3"].location_country == "LOCATION_UNKNOWN"
    assert [rows[e].salary_amount for e in ("E1", "E2", "E3", "E4")] == [D("42000.00"), D("42000.00"), D("3500.00"), D("10000.00")]
    assert [rows[e].salary_dq_flag for e in ("E1", "E2", "E3", "E4")] == [
        "MONTHLY_CONVERTED", "PROBABLE_MONTHLY_CONVERTED", "", ""]
    assert all(r.salary_type == "annual" for r in rows.values())
    assert rows["E2"].termination_reason == "unknown" and rows["E1"].termination_reason is None
    assert rows["E4"].pre_ats is True and rows["E1"].pre_ats is False


def test_stage_skips_and_reasons(spark):
    ev = table(spark, "ats_stage_events", [
        {"event_id": "1", "from_stage": "Technical Assessment", "to_stage": "Final Panel Interview",
         "event_type": "advanced", "event_date": "2024-01-01"},
        {"event_id": "2", "from_stage": "HM Screen", "to_stage": "final panel", "event_type": "Rejected",
         "rejection_reason": " ", "event_date": "2024-01-01"},
        {"event_id": "3", "from_stage": "Coffee Chat", "to_stage": "Offer", "event_type": "rejected",
         "rejection_reason": "salary", "event_date": "2024-01-01"},
    ])
    rows = {r.event_id: r for r in silver.silver_stage_events(ev).collect()}
    assert [rows[i].dq_stage_skip_flag for i in "123"] == ["", "STAGE_SKIP_DETECTED", ""]
    assert rows["2"].rejection_reason == "REASON_NOT_RECORDED" and rows["3"].rejection_reason == "salary"
    assert all(r.dq_date_sequence_flag == "" for r in rows.values())


def test_headcount_plan(spark):
    plan = table(spark, "fin_headcount_plan", [
        {"plan_id": "P1", "department": "Engineering & Product", "quarter": "Q2_2024", "headcount_approved": "85.0"},
        {"plan_id": "P2", "department": "analytics ", "quarter": "Q2_2024", "headcount_approved": None},
        {"plan_id": "P3", "department": "Sales and Marketing", "quarter": "Q1_2024", "headcount_approved": "50.96"},
    ])
    rows = {r.plan_id: r for r in silver.silver_headcount_plan(plan).collect()}
    assert (rows["P1"].headcount_emergency_approved, rows["P1"].headcount_total_approved) == (7, 92)
    assert rows["P1"].department_canonical == "Technology / Product"
    assert (rows["P2"].headcount_total_approved, rows["P2"].dq_plan_flag) == (None, "PLAN_NOT_SUBMITTED")
    assert rows["P2"].department_canonical == "Data and Analytics"
    assert (rows["P3"].headcount_approved, rows["P3"].department_canonical) == (51, "Sales and Marketing")


def test_row_counts_kept(spark):
    rows = [{"review_id": "R1", "employee_id": "E1", "rating": "4"}] * 3
    assert silver.silver_reviews(table(spark, "hr_reviews", rows)).count() == 3
