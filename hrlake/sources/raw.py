"""Raw exports: read each table with every column as text and normalize null tokens.

The nine exports come from three systems: the applicant tracking system (``ats_``),
the HR system (``hr_``) and the finance headcount plan (``fin_``).  Columns are
taken by header name, so extra columns are kept and order does not matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hrlake.functions.parse import ident, null_tokens_sql

# Raw table name and the columns the cleaning jobs rely on.
RAW_TABLES: dict[str, list[str]] = {
    "ats_jobs": [
        "job_id", "job_title", "department", "location", "employment_type", "requisition_open_date",
        "requisition_close_date", "hiring_manager_id", "recruiter_id", "headcount_approved", "status",
        "target_fill_date", "job_level",
    ],
    "ats_candidates": [
        "candidate_id", "first_name", "last_name", "email", "phone", "location_city", "location_country",
        "current_company", "current_title", "linkedin_url", "created_date",
    ],
    "ats_applications": [
        "application_id", "candidate_id", "job_id", "source", "source_subtype", "application_date",
        "current_stage", "current_stage_date", "hired", "rejected", "withdrawn",
    ],
    "ats_stage_events": [
        "event_id", "application_id", "from_stage", "to_stage", "event_date", "event_type",
        "rejection_reason", "interviewer_id", "notes",
    ],
    "ats_offers": [
        "offer_id", "application_id", "offer_date", "offer_amount", "offer_currency", "equity_offered",
        "offer_status", "decline_reason", "accepted_date",
    ],
    "hr_employees": [
        "employee_id", "first_name", "last_name", "email", "department", "sub_department", "job_title",
        "job_level", "employment_type", "hire_date", "start_date", "manager_id", "location_city",
        "location_country", "salary_amount", "salary_currency", "salary_type", "gender", "nationality",
        "status", "termination_date", "termination_reason", "ats_candidate_id",
    ],
    "hr_reviews": ["review_id", "employee_id", "review_period", "rating", "reviewer_id", "submitted_date"],
    "hr_pay_changes": ["change_id", "employee_id", "change_date", "old_salary", "new_salary", "change_reason"],
    "fin_headcount_plan": [
        "plan_id", "department", "quarter", "headcount_approved", "headcount_actual", "notes",
    ],
}


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can read."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def input_state(spark: SparkSession, path: str) -> str:
    """Tells one state of a single file from another; the same for a folder whatever arrives in it."""
    fs, hpath = _fs_path(spark, path)
    status = fs.getFileStatus(hpath)
    return f"{status.getModificationTime()}-{status.getLen()}" if status.isFile() else "folder"


def raw_path(raw_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(raw_dir, f"{name}.{fmt}")


def has_free_text(name: str) -> bool:
    """Whether values of a raw table may hold line breaks; True for unknown tables."""
    return "notes" in RAW_TABLES.get(name, ["notes"])


def read_text_table(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Read one export with every column as text (CSV: header names, no type inference).

    ``multi_line`` allows line breaks within quoted CSV values, at the price of one task for each file.
    """
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')
            .option("multiLine", multi_line)
            .csv(path)
        )
    else:
        df = spark.read.parquet(path)
    return df.selectExpr(*[f"CAST({ident(c)} AS STRING) AS {ident(c)}" for c in df.columns])


def normalize_nulls(df: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Exact '', 'nan', 'None' become NULL in every column, in one projection."""
    return df.selectExpr(*[f"{null_tokens_sql(ident(c), tokens)} AS {ident(c)}" for c in df.columns])


def read_raw(spark: SparkSession, raw_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The bronze form of a known raw table: its columns by name as text, null tokens normalized.

    Columns may stand in any order and others are left out; a missing one is an error.
    ``read_text_table`` keeps every column of an export for the bronze load.
    """
    path = raw_path(raw_dir, name, fmt)
    df, known = read_text_table(spark, path, fmt, has_free_text(name)), RAW_TABLES.get(name)
    if known:
        missing = [c for c in known if c not in df.columns]
        if missing:
            raise ValueError(f"{path} has no column {', '.join(missing)}")
        df = df.select(*known)
    return normalize_nulls(df)
