"""Tables and forecast sheets against values worked out by hand; all rows are made up for the test."""

import datetime as dt
from decimal import Decimal

from conftest import raw

from hrlake.operators import checks, gold, silver
from hrlake.operators import forecast as fc
from hrlake.sources.raw import RAW_TABLES

D = dt.date


def test_pay_changes_are_typed_and_never_annualized(spark):
    rows = [("P1", "E1", "2024-03-05 00:00:00", "3000", "3300.00", "Promotion"), ("P2", "E1", "soon", None, "n/a", "role_change")]
    found = {r.change_id: tuple(r)[2:] for r in silver.silver_pay_changes(raw(spark, RAW_TABLES["hr_pay_changes"], rows)).collect()}
    assert found == {"P1": (D(2024, 3, 5), Decimal(3000), Decimal(3300), "Promotion"), "P2": (None, None, None, "role_change")}


def test_candidate_dimension_has_a_full_name_and_no_contact_data(spark):
    rows = [("C1", "Ana", None, "a@mail.example", "+999 1", "Berlin", "Germany", "Acme", "Analyst", None, "2024-01-02")]
    dim = gold.dim_candidate(silver.silver_candidates(raw(spark, RAW_TABLES["ats_candidates"], rows)))
    r = dim.first()
    assert (r.candidate_key, r.full_name, r.location_city, r.created_date) == ("C1", "Ana ", "Berlin", D(2024, 1, 2))
    assert not {"email", "phone", "linkedin_url"} & set(dim.columns)


def test_offer_fact_takes_its_jobs_attributes(spark):
    offers = [("O1", "A1", "2024-02-01", "67k", "EUR", "True", "Accepted ", None, "2024-02-08"), ("O2", "A9", "2024-02-01", "tbd", "EUR", "0", "declined", "pay", None)]
    apps = [("A1", "C1", "J1", "Indeed", None, "2024-01-01", "Offer", None, "True", "False", "False")]
    jobs = [("J1", "Analyst", "People", None, None, "2024-01-01", None, "H1", "R1", "1", "open", None, "Senior")]
    make = lambda name, rows: raw(spark, RAW_TABLES[name], rows)
    dim = gold.dim_job(silver.silver_jobs(make("ats_jobs", jobs)))
    fact = gold.fact_offers(silver.silver_offers(make("ats_offers", offers)), silver.silver_applications(make("ats_applications", apps)), dim)
    found = {r.offer_id: (r.candidate_key, r.department, r.recruiter_id, r.offer_date_key, r.offer_amount, r.days_to_accept, r.is_accepted) for r in fact.collect()}
    assert found == {"O1": ("C1", "People", "R1", 20240201, Decimal(67000), 7, True), "O2": (None, None, None, 20240201, None, None, False)}


def test_forecast_sheets(spark):
    headcount = spark.createDataFrame([(None, True, 300)], "department string, is_total boolean, current_headcount bigint")
    velocity = spark.createDataFrame([(None, True, 5.0, 2.0, 3.0)], "department string, is_company boolean, avg_monthly_hires double, avg_monthly_attrition double, net_monthly_growth double")
    months = fc.scenario_matrix(fc.project_headcount(headcount, velocity)).collect()
    assert [m.month for m in months] == [D(2025, k, 1) for k in range(6, 13)]
    # 300 + 3; 300 + 6 - 1.8; 300 + 4.25 - 2.4
    assert (months[0].base_closing_hc, months[0].optimistic_closing_hc, months[0].pessimistic_closing_hc) == (303, 304, 302)
    assert (months[6].base_closing_hc, months[6].base_gap_to_target, months[6].base_pct_of_target) == (321, 179, 64.2)
    sheet = {r.assumption: r.value for r in fc.forecast_assumptions(headcount, velocity).collect()}
    assert len(sheet) == 13 and sheet["Current active headcount"] == "300" and sheet["Avg monthly hires (base)"] == "5.00"
    assert sheet["Forecast end"] == "2025-12-31" and sheet["Optimistic attrition multiplier"] == "0.90 (-10%)"


def test_profiles_and_rates_of_the_exports(spark):
    make = lambda name, rows: raw(spark, RAW_TABLES[name], rows)
    rows = {
        "ats_offers": [("O1", "A1", "2024-02-01", "tbd", "EUR", None, "accepted", None, None), ("O2", "A1", "never", "45000.50", "EUR", None, "declined", None, None), ("O3", "A1", None, None, "EUR", None, " ACCEPTED", None, None)],
        "ats_applications": [(f"A{k}", "C", "J", s, None, None, "Offer", None, h, None, None) for k, (s, h) in enumerate([("Employee Referral", "True"), ("referral", "False"), ("Indeed", " TRUE"), ("Job Fair", "1")])],
        "hr_employees": [tuple({"employee_id": f"E{k}", "status": s, "ats_candidate_id": c}.get(n) for n in RAW_TABLES["hr_employees"]) for k, (s, c) in enumerate([("active", "C1"), ("Active ", None), ("terminated", None), ("on_leave", None)])],
    }
    bronze = {name: make(name, rows.get(name, [])) for name in RAW_TABLES}
    profile = {(r.table_name, r.column_name): (r.raw_present, r.parsed, r.failed, r.null_count) for r in checks.null_profile(bronze).collect()}
    assert profile["silver_offers", "offer_date"] == (2, 1, 1, 2) and profile["silver_offers", "offer_amount"] == (2, 1, 1, 2)
    kpis = {r.kpi: r.actual_value for r in checks.kpi_check(bronze).collect()}
    assert (kpis["ats_applications_rows"], kpis["total_hires"], kpis["referral_application_pct"], kpis["referral_hire_pct"]) == (4, 2, 50, 50)
    assert (kpis["non_canonical_source_pct"], kpis["active_employees"], kpis["ats_link_pct"]) == (50, 2, 25)
    assert abs(kpis["offer_acceptance_pct"] - 200 / 3) < 1e-9
