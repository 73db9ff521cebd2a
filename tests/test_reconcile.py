"""Reconciliation jobs on small tables; every row is made up for the test."""

import datetime as dt
import itertools
import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from hrlake.operators import hierarchy, reconcile

D = dt.date


def test_link_employees_seven_days(spark):
    # Invented people and dates for the test.
    emp = spark.createDataFrame(
        [("E1", "Mira", "Kovan", D(2024, 3, 8), None), ("E2", "Ana", "Lis", D(2024, 3, 9), None),
         ("E3", "Nobody", "Here", D(2024, 3, 9), None)],
        "employee_id string, first_name string, last_name string, hire_date date, ats_candidate_id string",
    )
    cands = spark.createDataFrame(
        [("C1", "mira ", "KOVAN"), ("C2", "Mira", "Kovan"), ("C3", "Ana", "Lis")],
        "candidate_id string, first_name string, last_name string",
    )
    apps = spark.createDataFrame([("A1", "C2"), ("A3", "C3")], "application_id string, candidate_id string")
    offers = spark.createDataFrame(
        [("A1", "Accepted", D(2024, 3, 1)), ("A3", "accepted", D(2024, 3, 1))],
        "application_id string, offer_status string, accepted_date date",
    )
    got = {r.employee_id: r for r in reconcile.link_employees(emp, cands, apps, offers).collect()}
    assert set(got) == {"E1", "E2"}
    assert (got["E1"].candidate_id, got["E1"].match_status, got["E1"].gap_days, got["E1"].candidate_matches) == (
        "C2", "CONFIRMED", 7, 2)
    assert (got["E2"].candidate_id, got["E2"].match_status, got["E2"].gap_days) == ("C3", "PROBABLE_MATCH", None)


def test_headcount_on_a_day(spark):
    emp = spark.createDataFrame(
        [("Technology", D(2024, 3, 31), None), ("Technology", D(2024, 1, 1), D(2024, 3, 31)),
         ("Technology", D(2024, 1, 1), D(2024, 4, 1)), ("Product", None, None)],
        "department_canonical string, start_date date, termination_date date",
    )
    markers = spark.createDataFrame([("Technology", D(2024, 3, 31))], "department string, day date")
    assert reconcile.headcount_at(emp, F.col("department_canonical"), markers).first().headcount == 2


def brute_pairs(rows, min_score=85.0):
    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    def name(f, l):
        return (f or "").strip().lower() + " " + (l or "").strip().lower()

    out = set()
    for a, b in itertools.combinations(rows, 2):
        if a[3] is None or a[3] != b[3]:
            continue
        x, y = sorted([a, b])
        na, nb = name(x[1], x[2]), name(y[1], y[2])
        longer = max(len(na), len(nb))
        sim = 100.0 if longer == 0 else (longer - lev(na, nb)) * 100.0 / longer
        if sim >= min_score:
            out.add((x[0], y[0], round(sim, 9)))
    return out


def test_duplicate_pairs_match_brute_force(spark):
    # Invented candidate records for the test: a shared placeholder address,
    # truncated first names, accents, empty names and a NULL email.
    first = ["Torpą", "Torp", "Mira", "mira", "Miran", "Ana", "", None, "Jonathan", "Jonat", "Li", "Lu"]
    last = ["Arvi", "arvi", "Kovan", "Kovan ", "Kovan", "Lis", "", None, "Smithson", "Smithson", "X", "X"]
    rows = []
    for i, (f, l) in enumerate(zip(first, last)):
        email = "apply@agency-intake.example" if i % 3 else f"p{i % 4}@x.example"
        rows.append((f"C{i:02d}", f, l, email))
    rows.append(("C99", "Mira", "Kovan", None))
    df = spark.createDataFrame(rows, "candidate_id string, first_name string, last_name string, email string")
    got = {(r.candidate_id, r.partner_id, round(r.similarity, 9)) for r in reconcile.duplicate_candidate_pairs(df).collect()}
    assert got == brute_pairs(rows)
    assert got


def stored(df):
    """The table read from a small file, whose size Spark knows."""
    path = tempfile.mkdtemp(prefix="joins-test-") + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def joins_by_broadcast(df):
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


def test_candidates_are_joined_by_shuffle(spark):
    # Cut names take many times the memory of the table they come from, so a small table must not be sent whole either.
    people = spark.createDataFrame([("C1", "Mira", "Kovan", "m@x.example"), ("C2", "Miran", "Kovan", "m@x.example")], "candidate_id string, first_name string, last_name string, email string")
    people = stored(people)
    pairs, groups = reconcile.duplicate_candidate_pairs(people), reconcile.candidate_groups(people)
    assert joins_by_broadcast(pairs) == joins_by_broadcast(groups) == 0
    assert pairs.count() == 1 and [r.group_size for r in groups.collect()] == [2, 2]


def test_employees_are_joined_by_shuffle(spark):
    # Each employee is looked up on fifteen days, which no estimate of the table's size covers.
    empty = lambda schema: spark.createDataFrame([], schema)
    emp = spark.createDataFrame([("E1", "Mira", "Kovan", D(2024, 3, 8), None)], "employee_id string, first_name string, last_name string, hire_date date, ats_candidate_id string")
    people = spark.createDataFrame([("C1", "Mira", "Kovan")], "candidate_id string, first_name string, last_name string")
    emp, people = stored(emp), stored(people)
    links = reconcile.link_employees(emp, people, empty("application_id string, candidate_id string"), empty("application_id string, offer_status string, accepted_date date"))
    assert joins_by_broadcast(links) == 0 and links.first().match_status == "PROBABLE_MATCH"


def test_reporting_lines(spark):
    emp = spark.createDataFrame(
        [("E1", None), ("E2", "E1"), ("E3", "E2"), ("E4", "E9"), ("E5", "E6"), ("E6", "E5"), ("E7", "E5")],
        "employee_id string, manager_id string",
    )
    got = {r.employee_id: r for r in hierarchy.reporting_lines(emp).collect()}
    assert (got["E1"].chain_status, got["E1"].top_manager_id, got["E1"].depth) == ("ok", "E1", 0)
    assert (got["E3"].chain_status, got["E3"].top_manager_id, got["E3"].depth) == ("ok", "E1", 2)
    assert (got["E1"].direct_reports, got["E1"].total_reports, got["E2"].total_reports) == (1, 2, 1)
    assert (got["E4"].chain_status, got["E4"].top_manager_id, got["E4"].depth) == ("broken", None, None)
    assert [got[e].chain_status for e in ("E5", "E6", "E7")] == ["cycle", "cycle", "cycle"]
    assert (got["E5"].total_reports, got["E6"].total_reports) == (2, 2)


def test_reporting_lines_equal_walking_up(spark):
    # Made-up staff: long chains, cycles of several lengths with chains into them, and managers who are no employees.
    rng = random.Random(4)
    manager = {k: k - 1 if k % 40 else None for k in range(120)}
    manager |= {k: 200 + (k - 199) % 13 for k in range(200, 213)} | {k: k - 1 for k in range(213, 240)} | {300: 300, 301: 302, 302: 301, 303: 999, 304: 303}
    manager |= {k: rng.choice([*manager, 998]) for k in range(400, 480)}
    passing, lines = Counter(), {}
    for k in manager:
        seen, at = [], k
        while at in manager and at not in seen:
            seen.append(at)
            at = manager[at]
        passing.update(seen[1:])
        status = "ok" if at is None else "cycle" if at in manager else "broken"
        lines[k] = (status, str(seen[-1]), len(seen) - 1) if status == "ok" else (status, None, None)
    emp = spark.createDataFrame([(str(k), None if m is None else str(m)) for k, m in manager.items()], "employee_id string, manager_id string")
    got = {int(r.employee_id): r for r in hierarchy.reporting_lines(emp).collect()}
    assert {k: (r.chain_status, r.top_manager_id, r.depth) for k, r in got.items()} == lines
    assert {k: r.total_reports for k, r in got.items()} == {k: passing[k] for k in manager}
    assert {k: r.direct_reports for k, r in got.items()} == {k: list(manager.values()).count(k) for k in manager}
    assert hierarchy.reporting_lines(emp.limit(0)).isEmpty()


def test_allocation_sums_to_total(spark):
    plan = spark.createDataFrame(
        [("P1", "Q1_2024", "Technology / Product", 7), ("P2", "Q1_2024", "Finance", 5),
         ("P3", "Q1_2024", "People / Legal and Compliance", 3)],
        "plan_id string, quarter string, department_canonical string, headcount_total_approved int",
    )
    emp = spark.createDataFrame(
        [("Technology", D(2023, 1, 1), None)] * 2 + [("Product", D(2023, 1, 1), None)],
        "department_canonical string, start_date date, termination_date date",
    )
    rows = {(r.plan_id, r.department): r for r in reconcile.allocate_plan(plan, emp).collect()}
    assert (rows[("P1", "Technology")].allocated_approved, rows[("P1", "Product")].allocated_approved) == (5, 2)
    assert abs(rows[("P1", "Technology")].share - 2 / 3) < 1e-12
    assert (rows[("P2", "Finance")].allocated_approved, rows[("P2", "Finance")].is_approximate) == (5, False)
    # No staff in either member: equal halves, the odd head to the alphabetically first name.
    assert rows[("P3", "Legal and Compliance")].allocated_approved == 2 and rows[("P3", "People")].allocated_approved == 1


def test_sequence_violation_example(spark):
    ev = spark.createDataFrame(
        [("E1", "A1", "Resume Screen", D(2024, 6, 10)), ("E2", "A1", "Recruiter Screen", D(2024, 6, 5)),
         ("E2", "A1", "Recruiter Screen", D(2024, 6, 5)), ("E3", "A2", "Applied", D(2024, 1, 1))],
        "event_id string, application_id string, to_stage string, event_date date",
    )
    apps = spark.createDataFrame([("A1", D(2024, 6, 1)), ("A2", D(2024, 2, 1))], "application_id string, application_date date")
    got = {r.event_id: r.violation for r in reconcile.sequence_violations(ev, apps).collect()}
    assert got == {"E2": "BEFORE_EARLIER_STAGE", "E3": "BEFORE_APPLICATION"}


def test_ambiguous_dates_resolved_by_neighbours(spark):
    ev = spark.createDataFrame(
        [("E1", "A1", "2024-03-01"), ("E2", "A1", "05/04/2024"), ("E3", "A1", "2024-04-10"),
         ("E4", "A2", "03/04/2024"), ("E5", "A1", "07/07/2024")],
        "event_id string, application_id string, event_date string",
    )
    apps = spark.createDataFrame([("A1", D(2024, 3, 1)), ("A2", D(2024, 1, 1))], "application_id string, application_date date")
    got = {r.event_id: r for r in reconcile.resolve_ambiguous_dates(ev, apps).collect()}
    assert set(got) == {"E2", "E4"}
    assert (got["E2"].event_date, got["E2"].date_flag) == (D(2024, 4, 5), "")
    assert (got["E4"].event_date, got["E4"].date_flag) == (None, "DATE_AMBIGUOUS")


def test_salaries_meet_only_bands_in_their_currency(spark):
    rows = [(c, "Poland", "ic1", c, 2500.0, "") for c in ("PLN", "EUR", "GBP")]
    columns = "employee_id string, location_country string, job_level string, salary_currency string, salary_amount double, salary_dq_flag string"
    got = {r.employee_id: (r.review_flag, r.band_low) for r in reconcile.review_salaries(spark.createDataFrame(rows, columns)).collect()}
    assert got == {"EUR": ("PROBABLE_MONTHLY_ENTRY", 25000), "PLN": ("SALARY_REVIEW_NEEDED", None), "GBP": ("SALARY_REVIEW_NEEDED", None)}


def test_csv_columns_are_read_by_name(spark, tmp_path):
    import pytest

    from hrlake.sources.raw import RAW_TABLES, read_raw

    columns = RAW_TABLES["hr_reviews"]
    rows = spark.createDataFrame([tuple(f"{c} value" for c in columns)], ", ".join(f"{c} string" for c in columns))
    rows.select(F.lit("more").alias("extra"), *reversed(columns)).write.option("header", True).csv(str(tmp_path / "a/hr_reviews.csv"))
    assert read_raw(spark, str(tmp_path / "a"), "hr_reviews", "csv").collect() == rows.collect()
    rows.drop(columns[1]).write.option("header", True).csv(str(tmp_path / "b/hr_reviews.csv"))
    with pytest.raises(ValueError, match=columns[1]):
        read_raw(spark, str(tmp_path / "b"), "hr_reviews", "csv")
