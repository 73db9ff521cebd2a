"""Plan shape and whole-run behaviour: no Python UDFs, no cartesian products, repeatable refresh."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from hrlake.operators import approx
from hrlake.plans import jobs
from hrlake.plans.refresh import full_refresh, run_folder
from hrlake.plans.warehouse import Warehouse
from hrlake.sources.raw import RAW_TABLES
from hrlake.sources.sinks import complete_versions, read_table, tables_root

PLAN_CHECKED = ["fact_applications", "fact_stage_events", "funnel_by_department", "stage_velocity",
                "duplicate_candidate_pairs", "link_employees", "headcount_at_quarter_end", "department_forecast"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_no_python_udfs_or_cartesian_products(spark, data_dir, name):
    raw_dir = os.path.join(data_dir, "sf0.001")
    table = Warehouse(spark, raw_dir).table(name) if name.startswith("fact_") else getattr(jobs, name)(spark, raw_dir)
    text = plan_text(table)
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_filters_reach_the_scan(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(wh.silver_employees.where(F.col("employee_id") == "EMP-000000001").select("employee_id"))
    assert "PushedFilters" in plan


def test_refresh_is_repeatable_and_counts_rows(spark, data_dir):
    raw_dir = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="refresh-test-")
    first = full_refresh(spark, raw_dir, out).first()

    def gold(run_id, n):
        return sorted(map(tuple, spark.read.parquet(os.path.join(run_folder(out, run_id), "gold", n)).collect()))

    snapshot = {n: gold(first.run_id, n) for n in ("fact_applications", "fact_headcount")}
    second = full_refresh(spark, raw_dir, out, triggered_by="test").first()
    assert first.status == second.status == "success" and second.triggered_by == "test"
    assert first.rows_silver == second.rows_silver == sum(
        spark.read.parquet(os.path.join(raw_dir, f"{t}.parquet")).count()
        for t in ("ats_jobs", "ats_candidates", "ats_applications", "ats_stage_events", "ats_offers",
                  "hr_employees", "hr_reviews", "hr_pay_changes", "fin_headcount_plan"))
    for n, rows in snapshot.items():
        assert gold(second.run_id, n) == rows
    assert spark.read.parquet(os.path.join(out, "calendar", "dim_date")).count() == 1461
    assert spark.read.parquet(os.path.join(out, "run_log")).count() == 2


def test_counts_are_those_of_the_stored_tables(spark, data_dir):
    raw_dir = tempfile.mkdtemp(prefix="exports-")
    exports = os.path.join(data_dir, "sf0.001")
    for name in RAW_TABLES:
        spark.read.parquet(os.path.join(exports, f"{name}.parquet")).write.parquet(os.path.join(raw_dir, f"{name}.parquet"))
    root, time_apart = tables_root(spark, raw_dir), 1.1  # runs are logged by the second
    runs = lambda: spark.read.parquet(os.path.join(root, "run_log")).count()
    counts = lambda: {(r.layer, r.table_name): (r.row_count, r.counts_match) for r in jobs.reconcile_counts(spark, raw_dir).collect()}

    time.sleep(time_apart)
    first = counts()
    events = spark.read.parquet(os.path.join(exports, "ats_stage_events.parquet"))
    assert len(first) == 27 and all(match is not False for _, match in first.values())
    assert first["bronze", "ats_stage_events"][0] == first["gold", "fact_stage_events"][0] == events.count()
    assert counts() == first and runs() == 1

    events.limit(5).write.mode("append").parquet(os.path.join(raw_dir, "ats_stage_events.parquet"))
    time.sleep(time_apart)
    changed = counts()
    assert changed["bronze", "ats_stage_events"] == (events.count() + 5, None) and runs() == 2
    assert changed["silver", "silver_stage_events"] == changed["gold", "fact_stage_events"] == (events.count() + 5, True)


def test_failed_refresh_is_logged_then_raised(spark):
    out = tempfile.mkdtemp(prefix="refresh-fail-")
    with pytest.raises(FileNotFoundError):
        full_refresh(spark, os.path.join(out, "no-such-folder"), out)
    log = spark.read.parquet(os.path.join(out, "run_log")).first()
    assert log.status == "failed" and "not found" in log.error_message


def test_approximations_within_tolerance(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.01"))
    est = {r.source: r for r in approx.approx_distinct_candidates(wh.silver_applications, wh.silver_candidates).collect()}
    people = wh.silver_candidates.select("candidate_id", "email")
    exact = (wh.silver_applications.join(people, "candidate_id", "left").groupBy("source")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("email").alias("d")).collect())
    for r in exact:
        assert est[r.source].applications == r.n
        assert abs(est[r.source].approx_people - r.d) <= 0.05 * r.d
    fe = wh.fact_stage_events
    for r in approx.approx_stage_percentiles(fe).collect():
        vals = sorted(x[0] for x in fe.where(
            (F.col("to_stage") == r.stage) & F.col("days_in_stage").between(0, 59)
            & (F.col("dq_stage_skip_flag") == "") & (F.col("dq_date_sequence_flag") == "")
        ).select("days_in_stage").collect())
        n = len(vals)
        assert n == r.total_events and r.p50_days <= r.p90_days
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = -(-int(q * n * 1000) // 1000)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_quality_report_counts(spark, data_dir):
    from hrlake.operators import reconcile

    raw_dir = os.path.join(data_dir, "sf0.001")
    report = {r.issue_code: r.records_affected for r in jobs.quality_report(spark, raw_dir).collect()}
    assert len(report) == 18
    wh = Warehouse(spark, raw_dir)
    assert report["DQ-ATS-04"] == wh.silver_candidates.where("dq_duplicate_flag <> ''").count()
    assert report["DQ-ATS-08"] == wh.silver_stage_events.where("rejection_reason = 'REASON_NOT_RECORDED'").count()
    assert report["DQ-ATS-09"] == reconcile.application_skips(wh.silver_stage_events).where("has_stage_skip").count()
    assert report["DQ-PLAN-02"] == reconcile.complete_plan(wh.silver_headcount_plan).where("is_added").count()
    assert report["DQ-HRIS-04"] == wh.silver_employees.where("pre_ats").count()


def test_reports_from_written_layers_equal_reports_from_raw(spark, data_dir):
    from hrlake.operators import metrics

    raw_dir = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="refresh-read-")
    run = full_refresh(spark, raw_dir, out).first()
    stored = Warehouse.from_layers(spark, raw_dir, run_folder(out, run.run_id),
                                   calendar_path=os.path.join(out, "calendar", "dim_date"))
    fresh = Warehouse(spark, raw_dir)
    for report in (metrics.funnel_by_department, metrics.source_effectiveness):
        assert sorted(map(tuple, report(stored.fact_applications).collect())) == sorted(
            map(tuple, report(fresh.fact_applications).collect()))
    assert sorted(map(tuple, metrics.stage_velocity(stored.stage_dwell).collect())) == sorted(
        map(tuple, metrics.stage_velocity(fresh.stage_dwell).collect()))
    assert stored.dim_date.count() == 1461


def test_csv_exports_give_the_same_silver_tables(spark, data_dir):
    from hrlake.plans.warehouse import SILVER_SOURCES
    from hrlake.sources.raw import RAW_TABLES

    raw_dir = os.path.join(data_dir, "sf0.001")
    csv_dir = tempfile.mkdtemp(prefix="csv-exports-")
    for name in RAW_TABLES:
        (spark.read.parquet(os.path.join(raw_dir, f"{name}.parquet")).coalesce(1).write
         .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(csv_dir, f"{name}.csv")))
    from_csv = Warehouse(spark, csv_dir, fmt="csv")
    from_parquet = Warehouse(spark, raw_dir)
    for name in SILVER_SOURCES:
        assert sorted(map(tuple, from_csv.table(name).collect()), key=str) == sorted(
            map(tuple, from_parquet.table(name).collect()), key=str), name


def test_forecast_report_publishes_its_three_tables(spark, data_dir):
    from hrlake.plans.report import forecast_report

    raw_dir = os.path.join(data_dir, "sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="forecast-report-"), "published")
    summary = forecast_report(Warehouse(spark, raw_dir), out)
    assert sorted(map(tuple, summary.collect())) == sorted(map(tuple, jobs.target_gap(spark, raw_dir).collect()))
    for name in ("scenario_matrix", "department_forecast", "forecast_assumptions"):
        published = read_table(spark, out, "reports", name)
        expected = getattr(jobs, name)(spark, raw_dir)
        assert published.columns == expected.columns
        assert sorted(map(tuple, published.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_table_jobs_replace_their_table_in_one_place(spark, data_dir):
    raw_dir = os.path.join(data_dir, "sf0.001")
    root = tables_root(spark, raw_dir)
    before = len(complete_versions(spark, root, "gold", "fact_offers"))
    first, second = jobs.fact_offers(spark, raw_dir), jobs.fact_offers(spark, raw_dir)
    assert len(complete_versions(spark, root, "gold", "fact_offers")) == before + 2
    stored = sorted(map(tuple, read_table(spark, root, "gold", "fact_offers").collect()), key=str)
    assert stored == sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)
    with pytest.raises(FileNotFoundError):
        read_table(spark, root, "gold", "no_such_table")


def test_registered_refresh_and_loads_keep_their_place(spark, data_dir):
    raw_dir = os.path.join(data_dir, "sf0.001")
    log = os.path.join(tables_root(spark, raw_dir), "run_log")
    jobs.full_refresh_job(spark, raw_dir)
    runs = spark.read.parquet(log).count()
    jobs.full_refresh_job(spark, raw_dir)
    assert spark.read.parquet(log).count() == runs + 1
    loads = [sorted(map(tuple, jobs.bronze_load_job(spark, raw_dir).collect())) for _ in range(2)]
    assert loads[0] == loads[1] and len(loads[0]) == 9
    streamed = [jobs.stage_events_stream(spark, raw_dir) for _ in range(2)]
    assert streamed[0].count() == streamed[1].count() == streamed[1].select("event_id").distinct().count()


def test_calendar_is_filled_while_it_has_no_rows(spark, data_dir):
    from hrlake.plans.refresh import bronze_load, build_layers

    raw_dir, out = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="calendar-test-")
    calendar = os.path.join(out, "calendar")
    os.mkdir(calendar)
    for run in ("first", "second"):
        bronze_load(spark, raw_dir, os.path.join(out, run))
        assert build_layers(spark, raw_dir, os.path.join(out, run), calendar)["dim_date"] == 1461
    assert spark.read.parquet(calendar).count() == 1461
