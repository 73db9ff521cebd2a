"""Ranges, fair comparisons, stage paths, drift and record linkage against plain Python; all rows are made up for the test."""

import collections
import datetime as dt
import math
import random

import numpy as np
import pytest

from hrlake.operators import drift, hiring
from hrlake.sources.raw import RAW_TABLES

D = dt.date


def test_resampled_hires_are_binomial_percentiles():
    for n, hires in ((1, 1), (5, 0), (7, 3), (60, 2), (400, 390), (1000, 37)):
        p, upto, wanted = hires / n, 0.0, []
        for k in range(n + 1):
            before, upto = upto, upto + math.comb(n, k) * p**k * (1 - p) ** (n - k)
            wanted += [k for share in (0.025, 0.975) if before < share <= upto]
        assert hiring.resampled_hires(n, hires, (0.025, 0.975)) == wanted
    low, high = hiring.resampled_hires(10**9, 5 * 10**7, (0.025, 0.975))
    assert abs(high - low - 2 * 1.95996 * math.sqrt(10**9 * 0.05 * 0.95)) < 3


def test_conversion_ranges_by_channel(spark):
    rows = [("Indeed", k < 30) for k in range(500)] + [("Other", False)] * 9 + [("GitHub Sourcing", None), ("GitHub Sourcing", True)]
    found = {r.source: tuple(r)[1:] for r in hiring.conversion_ranges(spark.createDataFrame(rows, "source string, hired boolean")).collect()}
    assert found["Other"] == (9, 0, 0.0, 0.0, 0.0) and found["GitHub Sourcing"] == (2, 1, 50.0, 0.0, 100.0)
    assert found["Indeed"][:3] == (500, 30, 6.0) and found["Indeed"][3:] == pytest.approx((4.0, 8.2), abs=0.2)


HIRES = "recruiter_id string, department string, job_level string, hired boolean, days_to_hire int"


def test_adjusted_days_equal_least_squares(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        who, dept, level = rng.randint(0, 12), rng.choice(["People", "Product", None]), rng.choice(["Junior", "Senior", ""])
        dept = "Alone" if who == 12 else dept  # its effect can't be told from the recruiter's
        rows.append((f"R{who}", dept, level, True, 40 + who + {"People": 20, "Product": 0}.get(dept, 7) + len(level) + rng.randint(0, 9)))
    rows += [("R99", "People", "Junior", True, 30), (None, "People", "Junior", True, 300), ("R1", "People", "Junior", True, 400), ("R1", "People", "Junior", False, 9)]
    used = [r for r in rows if r[0] and r[3] and 0 < r[4] < 365]
    recruiters = sorted({r[0] for r in used})
    others = sorted({(k, r[k]) for r in used for k in (1, 2)}, key=str)
    x = np.array([[r[0] == who for who in recruiters] + [r[k] == v for k, v in others] for r in used], float)
    y = np.array([r[4] for r in used], float)
    a, b = x[:, : len(recruiters)], x[:, len(recruiters) :]
    off = np.eye(len(used)) - a @ np.linalg.pinv(a)
    gamma = np.linalg.pinv(off @ b, rcond=1e-9) @ (off @ y)
    alpha = np.linalg.lstsq(a, y - b @ gamma, rcond=None)[0]
    wanted = {who: y.mean() + alpha[k] - (a @ alpha).mean() for k, who in enumerate(recruiters) if a[:, k].sum() >= 5}
    found = {r.recruiter_id: r for r in hiring.adjusted_time_to_hire(spark.createDataFrame(rows, HIRES).repartition(3)).collect()}
    assert found.keys() == wanted.keys() and "R99" not in found
    for who, r in found.items():
        days = [u[4] for u in used if u[0] == who]
        assert (r.total_hires, r.avg_days_to_hire) == (len(days), pytest.approx(np.mean(days))) and r.adjusted_days == pytest.approx(wanted[who])


def test_without_departments_to_allow_for_means_stay(spark):
    rows = [(f"R{k % 2}", None, "Senior", True, 10 + 3 * k) for k in range(12)]
    assert all(r.adjusted_days == pytest.approx(r.avg_days_to_hire) for r in hiring.adjusted_time_to_hire(spark.createDataFrame(rows, HIRES)).collect())
    assert hiring.adjusted_time_to_hire(spark.createDataFrame([], HIRES)).count() == 0


def test_stage_paths_equal_brute_force(spark):
    rng = random.Random(8)
    events, histories = [], {}
    for app in range(200):
        stages = [rng.choice("ABCD") if rng.random() < 0.3 else "ABCD"[k % 4] for k in range(rng.randint(1, 9))]
        histories[f"A{app}"] = stages
        events += [(f"E{app:03d}{k}", f"A{app}", None if k == 0 else D(2024, 1, 1 + k // 2), s) for k, s in enumerate(stages)]
    schema = "event_id string, application_id string, event_date date, to_stage string"
    extra = events[:50] + [("X", None, None, "A"), ("Y", "A1", None, None)]
    apps = spark.createDataFrame([(f"A{k}", k % 3 == 0) for k in range(200)], "application_id string, hired boolean")
    wanted = collections.defaultdict(set)
    for app, stages in histories.items():
        for a in range(len(stages)):
            for b in range(a + 2, len(stages) + 1):
                wanted[" > ".join(stages[a:b])].add(app)
    wanted = {path: (path.count(">") + 1, len(found), len(found) / 2, 100 * sum(int(a[1:]) % 3 == 0 for a in found) / len(found)) for path, found in wanted.items() if len(found) >= 10}
    found = {r.path: tuple(r)[1:] for r in hiring.common_stage_paths(spark.createDataFrame(events + extra, schema), apps, 0.05).collect()}
    assert found.keys() == wanted.keys() and all(found[p] == pytest.approx(wanted[p]) for p in wanted)
    assert hiring.common_stage_paths(spark.createDataFrame([], schema), apps).count() == 0


def test_a_planted_shift_is_found(spark):
    offers = [("O%d" % k, "A", f"2024-0{m}-03", None, "EUR" if k % 4 or m < 4 else "USD", None, "sent", None, None) for m in (1, 2, 4) for k in range(8)]
    offers += [("late", "A", "2031-01-01", None, "EUR", None, "sent", None, None), ("none", "A", None, None, "EUR", None, "sent", None, None)]
    text = lambda name: ", ".join(f"{c} string" for c in RAW_TABLES[name])
    event = lambda i, day, stage: (i, "A", None, stage, day, "advanced", None, None, None)
    events = [event("E1", "2024-01-01", "Offer"), event("E2", "2024-02-01", "Offer"), event("E2", "2024-02-01", "Offer"), event("E3", "2024-02-01", "offer"), event("E4", "2024-02-09", None)]
    bronze = {"ats_offers": spark.createDataFrame(offers, text("ats_offers")), "ats_stage_events": spark.createDataFrame(events, text("ats_stage_events")), "ats_applications": spark.createDataFrame([], text("ats_applications"))}
    found = {(r.column_name, r.month): (r.records, r.drift, r.new_values) for r in drift.profile_drift(drift.monthly_profiles(bronze)).collect()}
    assert found["offer_currency", "2024-04"] == (8, 0.25, 1) and found["offer_currency", "2024-02"] == (8, 0.0, 0)
    assert found["to_stage", "2024-02"] == (3, pytest.approx(2 / 3), 2) and ("to_stage", "2024-01") not in found
