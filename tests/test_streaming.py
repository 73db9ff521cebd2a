"""Streaming ingest and live funnel; every event is made up for the test."""

import datetime as dt
import os
import tempfile

from conftest import raw

from hrlake.operators.metrics import stage_funnel
from hrlake.operators.silver import silver_stage_events
from hrlake.sources.raw import RAW_TABLES, normalize_nulls
from hrlake.streaming.stage_events import ingest_stage_events, read_funnel, run_funnel_stream
from hrlake.streaming.stalled import run_stalled_stream, stalled_applications

COLS = RAW_TABLES["ats_stage_events"]


def batch(spark, rows):
    return raw(spark, COLS, [tuple(r.get(c) for c in COLS) for r in rows])


def ev(i, app, to, date, kind="advanced"):
    return {"event_id": f"EVT-{i:09d}", "application_id": app, "from_stage": "Applied", "to_stage": to,
            "event_date": date, "event_type": kind}


def test_ingest_drops_late_repeats_and_resumes(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src, table, cp = (os.path.join(root, p) for p in ("in", "out", "cp"))
    first = [ev(1, "A1", "Applied", "2024-01-01"), ev(2, "A1", "phone screen", "2024-01-05"),
             ev(2, "A1", "phone screen", "2024-01-05")]
    batch(spark, first).write.parquet(os.path.join(src, "part1"))
    ingest_stage_events(spark, src + "/*", table, cp)
    assert spark.read.parquet(table).count() == 2
    # A later file repeats an event already written and adds one dated earlier than the others.
    second = [ev(2, "A1", "phone screen", "2024-01-05"), ev(3, "A2", "Applied", "2023-12-01")]
    batch(spark, second).write.parquet(os.path.join(src, "part2"))
    ingest_stage_events(spark, src + "/*", table, cp)
    out = spark.read.parquet(table)
    assert sorted(r.event_id for r in out.collect()) == ["EVT-000000001", "EVT-000000002", "EVT-000000003"]
    expected = silver_stage_events(normalize_nulls(batch(spark, first + second))).distinct()
    assert sorted(map(tuple, out.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_funnel_stream_equals_batch_funnel(spark):
    root = tempfile.mkdtemp(prefix="funnel-test-")
    src, table, cp = (os.path.join(root, p) for p in ("in", "out", "cp"))
    rows = [ev(1, "A1", "Applied", "2024-01-01"), ev(2, "A1", "cv review", "2024-01-02", "rejected"),
            ev(3, "A2", "Applied", "2024-01-01"), ev(4, "A2", "Resume Screen", "2024-01-03", "Withdrawn")]
    batch(spark, rows[:2]).write.parquet(os.path.join(src, "part1"))
    run_funnel_stream(spark, src + "/*", table, cp)
    batch(spark, rows[2:] + rows[:1]).write.parquet(os.path.join(src, "part2"))
    run_funnel_stream(spark, src + "/*", table, cp)
    live = {r.stage_rank: (r.applications_reached, r.dropped_out) for r in read_funnel(spark, table).collect()}
    once = stage_funnel(silver_stage_events(normalize_nulls(batch(spark, rows))))
    assert live == {r.stage_rank: (r.applications_reached, r.dropped_out) for r in once.collect()}
    assert live[0] == (2, 0) and live[1] == (2, 2) and len(live) == 11


def alerts(spark, root, as_of=dt.date(2025, 7, 1)):
    return {(r.event_id[-1], r.application_id, r.entered_date.day, r.alert_date.day, r.next_event_date and r.next_event_date.day) for r in stalled_applications(spark, root, as_of).collect()}


def test_late_events_take_back_alerts_after_a_restart(spark):
    root = tempfile.mkdtemp(prefix="stalled-test-")
    src, out, cp = (os.path.join(root, p) for p in ("in", "out", "cp"))
    first = [ev(1, "A1", "technical assessment", "2024-03-01"), ev(1, "A1", "technical assessment", "2024-03-01"),
             ev(2, "A2", "Technical Assessment", "2024-03-01"), ev(3, "A2", "Offer", "2024-03-09"),
             ev(4, "A3", "Technical Assessment", "2024-03-01", "Rejected"), ev(5, None, "Technical Assessment", "2024-03-01"),
             ev(6, "A4", "Technical Assessment", None), ev(7, "A5", "Technical Assessment", "2025-06-24")]
    batch(spark, first).write.parquet(os.path.join(src, "part1"))
    run_stalled_stream(spark, src + "/*", out, cp)
    assert alerts(spark, out) == {("1", "A1", 1, 9, None), ("2", "A2", 1, 9, 9)}
    assert ("7", "A5", 24, 2, None) in alerts(spark, out, dt.date(2025, 7, 2))
    # A late event shows that A1 moved on in time; so did A2.
    second = [ev(8, "A1", "Offer", "2024-03-08"), ev(9, "A2", "Coffee Chat", "2024-03-08"), ev(3, "A2", "Offer", "2024-03-09")]
    batch(spark, second).write.parquet(os.path.join(src, "part2"))
    run_stalled_stream(spark, src + "/*", out, cp)
    assert alerts(spark, out) == set()
    run_stalled_stream(spark, src + "/*", out, cp)
    assert alerts(spark, out) == set()
