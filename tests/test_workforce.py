"""Pay on a date, retention, and the funnel cube on rows made up for the test."""

import collections
import datetime as dt
import itertools
import random
from decimal import Decimal

from hrlake.operators import cube, workforce
from hrlake.plans import jobs
from hrlake.sources.sinks import read_table, tables_root

D = dt.date


def test_pay_follows_the_last_change(spark):
    staff = "employee_id string, start_date date, termination_date date, salary_amount decimal(12,2), salary_currency string"
    emp = spark.createDataFrame([
        ("none", D(2023, 7, 1), None, Decimal(50), "EUR"),
        ("one", D(2024, 9, 1), None, Decimal(99), "PLN"),
        ("two", D(2024, 6, 30), D(2024, 12, 31), Decimal(99), "EUR"),
        ("blank", D(2025, 6, 1), None, Decimal(99), None),
        (None, D(2025, 6, 1), None, Decimal(7), "EUR"),
        ("unknown start", None, None, Decimal(7), "EUR"),
    ], staff)
    changes = spark.createDataFrame([
        ("P3", "one", D(2025, 1, 1), Decimal(10), Decimal(11)),
        ("P1", "two", D(2024, 9, 30), Decimal(30000), Decimal(33000)),
        ("P2", "two", D(2024, 10, 1), Decimal(33000), Decimal(36000)),
        ("P4", "two", None, Decimal(1), Decimal(2)),
        ("P6", "blank", D(2025, 6, 30), Decimal(5), Decimal(6)),
        ("P7", "blank", D(2025, 6, 30), Decimal(6), None),
        ("P8", None, D(2025, 6, 2), Decimal(1), Decimal(2)),
    ], "change_id string, employee_id string, change_date date, old_salary decimal(12,2), new_salary decimal(12,2)")
    found = {(r.employee_id, r.quarter): (r.quarter_end, r.salary and int(r.salary), r.salary_currency, r.change_id) for r in workforce.pay_on_date(emp, changes).collect()}
    assert {q: v for (e, q), v in found.items() if e == "two"} == {"Q2_2024": (D(2024, 6, 30), 30000, "EUR", None), "Q3_2024": (D(2024, 9, 30), 33000, "EUR", "P1")}
    assert {q: v[1:] for (e, q), v in found.items() if e == "one"} == {"Q3_2024": (10, "PLN", None), "Q4_2024": (10, "PLN", None), "Q1_2025": (11, "PLN", "P3"), "Q2_2025": (11, "PLN", "P3")}
    assert sorted(q for e, q in found if e == "none") == sorted(["Q3_2023", "Q4_2023", "Q1_2024", "Q2_2024", "Q3_2024", "Q4_2024", "Q1_2025", "Q2_2025"])
    assert found["blank", "Q2_2025"][1:] == (None, None, "P7") and found[None, "Q2_2025"][1:] == (7, "EUR", None)
    assert not any(e == "unknown start" for e, _ in found)


def curve(spark, rows):
    emp = spark.createDataFrame(rows, "department_canonical string, start_date date, termination_date date, status string")
    return {(r.department, r.is_company, r.tenure_month): (r.at_risk, r.leavers, r.retained) for r in workforce.retention_curve(emp).collect()}


def test_current_staff_count_as_not_yet_left(spark):
    # Tenures of 1 (left), 1, 2 (left) and 3 months by July 2025.
    rows = [("People", D(2025, 1, 1), D(2025, 2, 3), "Terminated "), ("People", D(2025, 6, 9), None, "active"),
            ("People", D(2025, 1, 1), D(2025, 3, 1), "terminated"), ("People", D(2025, 4, 30), D(2025, 5, 1), "on_leave")]
    found = curve(spark, rows)
    assert [found["People", False, m] for m in range(4)] == [(4, 0, 1.0), (4, 1, 0.75), (2, 1, 0.375), (1, 0, 0.375)]
    assert [found[None, True, m] for m in range(4)] == [found["People", False, m] for m in range(4)] and len(found) == 8


def test_retention_equals_plain_python(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(300):
        start = D(2022, 1, 1) + dt.timedelta(days=rng.randint(0, 1300))
        left = rng.random() < 0.5
        end = start + dt.timedelta(days=rng.randint(-20, 500)) if left and rng.random() < 0.95 else None
        rows.append((rng.choice(["A", "B", None]), start if rng.random() < 0.97 else None, end, "terminated" if left else None))
    tenures = collections.defaultdict(list)
    for dept, start, end, status in rows:
        end = end if status else D(2025, 7, 1)
        if start and end and (months := 12 * (end.year - start.year) + end.month - start.month) >= 0:
            for key in ((dept, False), (None, True)):
                tenures[key].append((months, bool(status)))
    wanted = {}
    for key, staff in tenures.items():
        kept = 1.0
        for month in range(max(staff)[0] + 1):
            risk, leavers = sum(t >= month for t, _ in staff), staff.count((month, True))
            kept *= 1 - leavers / risk
            wanted[*key, month] = (risk, leavers, kept)
    found = curve(spark, rows)
    assert found.keys() == wanted.keys()
    assert all(found[k][:2] == wanted[k][:2] and abs(found[k][2] - wanted[k][2]) < 1e-12 for k in wanted)


FACTS = "application_date date, department string, job_level string, source_name string, hired boolean, candidate_key string"


def test_cube_holds_every_combination(spark):
    rng = random.Random(6)
    rows = [(rng.choice([D(2025, 1, 9), D(2025, 2, 1), None]), rng.choice(["People", "Product", None]), rng.choice(["Junior", "Senior"]),
             rng.choice(["Indeed", "Other"]), rng.random() < 0.2, rng.choice([None, *map(str, range(60))])) for _ in range(400)]
    wanted = collections.defaultdict(list)
    for day, *held, hired, who in rows:
        values = (day and day.strftime("%Y-%m"), *held)
        for left_open in itertools.product([False, True], repeat=4):
            wanted[*[None if o else v for v, o in zip(values, left_open)], *left_open].append((hired, who))
    cells = cube.funnel_cells(spark.createDataFrame(rows, FACTS)).cache()
    found = {tuple(r)[:8]: tuple(r)[8:] for r in cube.funnel_cube(cells).collect()}
    assert found.keys() == wanted.keys()
    for key, members in wanted.items():
        hires, people = sum(h for h, _ in members), {w for _, w in members if w}
        assert found[key][:2] == (len(members), hires) and abs(found[key][2] - 100 * hires / len(members)) < 1e-9
        assert abs(found[key][3] - len(people)) <= 1
    monthly = cube.monthly_candidates(cells)
    both = {r[5] for r in rows if r[0] and r[5]}
    assert abs(cube.candidates_between(monthly, "2025-01", "2025-02") - len(both)) <= 1
    assert cube.candidates_between(monthly, "2030-01", "2030-02") == 0
    assert cube.funnel_cube(cube.funnel_cells(spark.createDataFrame([], FACTS))).count() == 0


def test_merged_sketches_stay_within_two_percent(spark):
    # 40,000 candidates apply in each month, half of them again in the next.
    rows = spark.range(6 * 40_000).selectExpr(
        "add_months(DATE'2025-01-01', CAST(id DIV 40000 AS INT)) AS application_date", "'People' AS department", "'Junior' AS job_level", "'Other' AS source_name",
        "id % 9 = 0 AS hired", "concat('CAND-', id % 40000 + 20000 * (id DIV 40000)) AS candidate_key")
    monthly = cube.monthly_candidates(cube.funnel_cells(rows)).cache()
    for last in range(1, 7):
        exact = 40_000 + 20_000 * (last - 1)
        assert abs(cube.candidates_between(monthly, "2025-01", f"2025-0{last}") - exact) <= 0.02 * exact


def test_cube_total_is_the_overall_funnel(spark, data_dir):
    raw_dir = f"{data_dir}/sf0.001"
    total = jobs.funnel_cube(spark, raw_dir).where("all_months AND all_departments AND all_levels AND all_sources").first()
    overall = jobs.funnel_overall(spark, raw_dir).first()
    assert (total.total_applications, total.total_hires, total.conversion_rate_pct) == (overall.total_applications, overall.total_hires, overall.conversion_rate_pct)
    stored = read_table(spark, tables_root(spark, raw_dir), "cube", "monthly_candidates")
    exact = jobs.warehouse(spark, raw_dir).fact_applications.where("application_date IS NOT NULL").select("candidate_key").distinct().count()
    assert abs(cube.candidates_between(stored, "0000", "9999") - exact) <= 1
