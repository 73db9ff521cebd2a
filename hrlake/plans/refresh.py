"""Full refresh: raw exports to bronze, silver and gold tables, with a run log.

Every run writes a complete new set of tables under ``<out_root>/runs/<run_id>``,
which replaces the previous set as the current one; nothing is deleted, and the
run log (appended at ``<out_root>/run_log``) names each run's folder.  The
calendar is shared by all runs and filled only while it has no rows.  Silver is built from the written bronze tables
and gold from the written silver tables, so every layer on disk is consistent
with the one below it, and each layer's plan starts from a short lineage.  Row
counts are observed while the tables are written, not by extra scans.  The
tables of one layer do not depend on each other, so their writes are submitted
as concurrent Spark jobs and share the cluster instead of queueing.
"""

from __future__ import annotations

import datetime as dt
import os
import traceback
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hrlake.config import DEFAULT, Params
from hrlake.plans.warehouse import DIMENSIONS, FACTS, SILVER_SOURCES, Warehouse
from hrlake.sources.raw import RAW_TABLES, has_free_text, normalize_nulls, path_exists, raw_path, read_text_table
from hrlake.sources.sinks import append_rows, new_version

RUN_LOG_SCHEMA = (
    "run_id string, started_at timestamp, ended_at timestamp, duration_seconds bigint, status string, "
    "error_message string, triggered_by string, rows_silver bigint, rows_gold bigint"
)
GOLD_COUNTED = ["fact_applications", "fact_stage_events", "fact_offers", "fact_headcount", "dim_job", "dim_candidate"]


def _write_counted(df: DataFrame, path: str, mode: str = "errorifexists") -> int:
    """Write a table and return the number of rows written, observed during the write."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])


def _write_all(tables: dict[str, tuple[DataFrame, str]], parallel: int = 9, modes: dict[str, str] | None = None) -> dict[str, int]:
    """Write several independent tables as concurrent jobs; rows written per table."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        futures = {name: pool.submit(_write_counted, df, path, (modes or {}).get(name, "errorifexists")) for name, (df, path) in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def run_folder(out_root: str, run_id: str) -> str:
    """The folder holding the bronze, silver and gold tables of one refresh run."""
    return os.path.join(out_root, "runs", run_id)


def calendar_folder(out_root: str) -> str:
    """The folder of the calendar, which all runs share."""
    return os.path.join(out_root, "calendar", "dim_date")


def current_run(spark: SparkSession, raw_dir: str, out_root: str, fmt: str = "parquet") -> str | None:
    """The id of the last successful refresh, if it began after the exports were last written; else None."""
    log = os.path.join(out_root, "run_log")
    if not path_exists(spark, log):
        return None
    last = spark.read.schema(RUN_LOG_SCHEMA).parquet(log).where("status = 'success'").orderBy(F.desc("started_at")).first()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([raw_path(raw_dir, name, fmt) for name in RAW_TABLES])
    written = files.agg(F.max("modificationTime")).first()[0]
    return last.run_id if last and written and last.started_at > written else None


def bronze_load(
    spark: SparkSession, raw_dir: str, out_root: str, on_missing: str = "skip", fmt: str = "parquet"
) -> DataFrame:
    """Load the nine raw exports into bronze tables; one (table_name, row_count, column_count) row each.

    Each load writes a new version of every table, which readers take from then on.

    ``on_missing`` is 'skip' (a missing export is left out) or 'fail'.
    """
    if on_missing not in ("skip", "fail"):
        raise ValueError("on_missing must be 'skip' or 'fail'")
    tables: dict[str, tuple[DataFrame, str]] = {}
    for name in RAW_TABLES:
        if not path_exists(spark, raw_path(raw_dir, name, fmt)):
            if on_missing == "fail":
                raise FileNotFoundError(f"raw export {name} not found in {raw_dir}")
            continue
        df = normalize_nulls(read_text_table(spark, raw_path(raw_dir, name, fmt), fmt, has_free_text(name)))
        tables[name] = (df, new_version(out_root, "bronze", name))
    counts = _write_all(tables) if tables else {}
    rows = [(name, counts[name], len(df.columns)) for name, (df, _path) in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def build_layers(
    spark: SparkSession, raw_dir: str, run_root: str, calendar_path: str | None = None, params: Params = DEFAULT
) -> dict[str, int]:
    """Write silver, then dimensions, then facts under run_root; return rows written per table.

    The calendar goes to ``calendar_path`` (default: inside run_root) and is
    written only while it has no rows there.
    """
    wh = Warehouse(spark, raw_dir, params, bronze_root=run_root)
    calendar_path = calendar_path or os.path.join(run_root, "gold", "dim_date")
    written: dict[str, int] = {}
    for layer, names in (("silver", list(SILVER_SOURCES)), ("gold", DIMENSIONS), ("gold", FACTS)):
        tables = {}
        paths = {n: calendar_path if n == "dim_date" else os.path.join(run_root, layer, n) for n in names}
        for name in names:
            if name == "dim_date" and path_exists(spark, calendar_path) and (
                days := spark.read.schema(wh.dim_date.schema).parquet(calendar_path).count()
            ):
                written[name] = days
            else:
                tables[name] = (wh.table(name), paths[name])
        written.update(_write_all(tables, modes={"dim_date": "append"}))
        for name in names:
            wh.use_stored(name, paths[name])
    return written


def full_refresh(
    spark: SparkSession, raw_dir: str, out_root: str, triggered_by: str = "manual",
    params: Params = DEFAULT, fmt: str = "parquet",
) -> DataFrame:
    """Rebuild every layer into a new run folder and append one row to the run log.

    A failure is logged, then raised.  The run's tables are under
    ``run_folder(out_root, run_id)``; ``Warehouse.from_layers`` reads them.
    """
    run_id = uuid.uuid4().hex
    run_root = run_folder(out_root, run_id)
    started = dt.datetime.now().replace(microsecond=0)
    status, error, rows_silver, rows_gold = "success", None, None, None
    failure: BaseException | None = None
    try:
        bronze_load(spark, raw_dir, run_root, on_missing="fail", fmt=fmt)
        written = build_layers(spark, raw_dir, run_root, calendar_folder(out_root), params)
        rows_silver = sum(written[n] for n in SILVER_SOURCES)
        rows_gold = sum(written[n] for n in GOLD_COUNTED)
    except Exception as exc:
        status, error, failure = "failed", "".join(traceback.format_exception_only(type(exc), exc)).strip(), exc
    ended = dt.datetime.now().replace(microsecond=0)
    row = (run_id, started, ended, int((ended - started).total_seconds()), status, error, triggered_by,
           rows_silver, rows_gold)
    log_row = spark.createDataFrame([row], RUN_LOG_SCHEMA)
    append_rows(log_row, os.path.join(out_root, "run_log"))
    if failure is not None:
        raise failure
    return spark.read.parquet(os.path.join(out_root, "run_log")).where(F.col("run_id") == run_id)
