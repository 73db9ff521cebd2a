"""Data checks that return DataFrames, so jobs and tests can assert on them.

Each check reduces a table with one aggregate (counts, distinct counts,
min/max/mean) and reshapes the one-row result with ``unpivot`` or ``inline``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.functions import lookups as L
from hrlake.config import DEFAULT, Params
from hrlake.functions.parse import ident, norm
from hrlake.operators.metrics import pct
from hrlake.operators.silver import SILVER_PROJECTIONS, applications_exprs

# Silver table, its raw table, and the typed columns whose parsing is profiled.
TYPED_COLUMNS: list[tuple[str, str, list[str]]] = [
    ("silver_jobs", "ats_jobs", ["requisition_open_date", "requisition_close_date", "target_fill_date", "headcount_approved"]),
    ("silver_candidates", "ats_candidates", ["created_date"]),
    ("silver_applications", "ats_applications", ["application_date", "current_stage_date"]),
    ("silver_stage_events", "ats_stage_events", ["event_date"]),
    ("silver_offers", "ats_offers", ["offer_date", "accepted_date", "offer_amount"]),
    ("silver_employees", "hr_employees", ["hire_date", "start_date", "termination_date", "salary_amount"]),
    ("silver_reviews", "hr_reviews", ["rating", "submitted_date"]),
    ("silver_pay_changes", "hr_pay_changes", ["change_date", "old_salary", "new_salary"]),
    ("silver_headcount_plan", "fin_headcount_plan", ["headcount_approved", "headcount_actual"]),
]

# Silver table and the categorical columns whose value frequencies are reported.
CATEGORICAL_COLUMNS: list[tuple[str, list[str]]] = [
    ("silver_jobs", ["status", "dq_unclosed_flag"]),
    ("silver_candidates", ["dq_duplicate_flag"]),
    ("silver_applications", ["source"]),
    ("silver_stage_events", ["to_stage", "event_type", "rejection_reason", "dq_stage_skip_flag", "dq_date_sequence_flag"]),
    ("silver_offers", ["offer_status", "dq_amount_flag"]),
    ("silver_employees", ["status", "salary_dq_flag", "termination_reason", "department_canonical"]),
    ("silver_headcount_plan", ["dq_plan_flag"]),
]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def reconcile_counts(counts: dict[tuple[str, str], DataFrame], sources: dict[str, str]) -> DataFrame:
    """Row counts per (layer, table) beside the count each must match.

    ``counts`` maps (layer, table) to the table; ``sources`` maps a table to the
    (layer-qualified) table whose count it must equal, as 'layer.table'.
    """
    rows = union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for (layer, name), df in counts.items()
    ])
    src = rows.select(
        F.concat_ws(".", "layer", "table_name").alias("_src"), F.col("row_count").alias("source_row_count")
    )
    mapping = rows.sparkSession.createDataFrame(
        [(t, s) for t, s in sources.items()], "table_name string, _src string"
    )
    out = rows.join(mapping, "table_name", "left").join(src, "_src", "left")
    return out.select(
        "layer", "table_name", "row_count", "source_row_count",
        F.when(F.col("source_row_count").isNotNull(), F.col("row_count") == F.col("source_row_count")).alias(
            "counts_match"
        ),
    ).orderBy(F.array_position(F.array(*[F.lit(x) for x in ("bronze", "silver", "gold")]), F.col("layer")), "table_name")


def null_profile(bronze: dict[str, DataFrame], params: Params = DEFAULT) -> DataFrame:
    """Raw values present, parsed, failed and NULL for every typed silver column.

    Each raw table is read once: one projection carries every profiled column
    both as raw text and as its silver value (the silver projection keeps one
    row per raw row), and one aggregate counts both.
    """
    frames = []
    for table, raw_name, cols in TYPED_COLUMNS:
        both = bronze[raw_name].selectExpr(
            *[f"{ident(c)} AS {ident('_raw_' + c)}" for c in cols], *SILVER_PROJECTIONS[table](params)
        )
        counts = both.agg(
            *[F.count(f"_raw_{c}").alias(f"_raw_{c}") for c in cols],
            *[F.count(c).alias(c) for c in cols],
            F.count(F.lit(1)).alias("_rows"),
        )
        pairs = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_raw_{c}").alias("raw_present"), F.col(c).alias("parsed"))
            for c in cols
        ])
        frames.append(
            counts.select(F.inline(pairs), "_rows").select(
                F.lit(table).alias("table_name"), "column_name", "raw_present", "parsed",
                (F.col("raw_present") - F.col("parsed")).alias("failed"),
                (F.col("_rows") - F.col("parsed")).alias("null_count"),
            )
        )
    return union_all(frames)


def value_distribution(silver: dict[str, DataFrame], columns: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    frames = []
    for table, cols in columns or CATEGORICAL_COLUMNS:
        df = silver[table]
        stacked = df.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]))
        )
        counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("value_count"))
        frames.append(
            counts.select(
                F.lit(table).alias("table_name"), "column_name", "value", "value_count",
                pct(F.col("value_count"), F.sum("value_count").over(Window.partitionBy("column_name"))).alias(
                    "pct_of_rows"
                ),
            )
        )
    return union_all(frames)


def _per_column(one_row: DataFrame, table: str, cols: list[str], fields: list[str]) -> DataFrame:
    """Unpivot a one-row aggregate with columns '<field>__<col>' into one row per column."""
    pairs = F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 *[F.col(f"{f}__{c}").alias(f) for f in fields])
        for c in cols
    ])
    return one_row.select(F.inline(pairs))


def key_cardinality(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """Rows, non-NULL and distinct values per checked column; one aggregate per table."""

    def card(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        one = df.agg(*[
            x for c in cols for x in (
                F.count(F.lit(1)).alias(f"total_rows__{c}"), F.count(c).alias(f"non_null__{c}"),
                F.count_distinct(c).alias(f"distinct_values__{c}"),
            )
        ])
        return _per_column(one, table, cols, ["total_rows", "non_null", "distinct_values"])

    return union_all([
        card(candidates, "silver_candidates", ["email"]),
        card(events, "silver_stage_events", ["from_stage", "to_stage"]),
    ])


def _canonical_text(c: Column, names: list[str]) -> Column:
    """Equal to a name ignoring case and trailing spaces (leading spaces count)."""
    return F.lower(F.rtrim(c)).isin([n.lower() for n in names])


def domain_conformance(raw_apps: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Raw values already canonical, per checked column; one aggregate per raw table."""
    channels = [s[0] for s in L.SOURCES] + [L.OTHER_SOURCE]
    stages = L.stage_names()

    def conf(df: DataFrame, table: str, cols: list[str], names: list[str]) -> DataFrame:
        measures = []
        for c in cols:
            ok = F.count_if(F.coalesce(_canonical_text(F.col(c), names), F.lit(False)))
            measures += [
                F.count(F.lit(1)).alias(f"total_rows__{c}"), ok.alias(f"already_canonical__{c}"),
                F.count_if(F.col(c).isNull()).alias(f"null_count__{c}"),
                pct(ok, F.count(F.lit(1))).alias(f"pct_canonical__{c}"),
            ]
        return _per_column(df.agg(*measures), table, cols,
                           ["total_rows", "already_canonical", "null_count", "pct_canonical"])

    return union_all([
        conf(raw_apps, "ats_applications", ["source"], channels),
        conf(raw_events, "ats_stage_events", ["from_stage", "to_stage"], stages),
    ])


def grain_violations(fa: DataFrame, fo: DataFrame, fe: DataFrame) -> DataFrame:
    def dup(df: DataFrame, table: str, key: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "key_value", "occurrences")
        )

    return union_all([
        dup(fa, "fact_applications", "application_id"),
        dup(fo, "fact_offers", "offer_id"),
        dup(fe, "fact_stage_events", "event_id"),
    ])


def numeric_profile(reviews: DataFrame, employees: DataFrame, pay: DataFrame) -> DataFrame:
    """Presence, min, max and mean of ratings, salaries and raises; one aggregate per table."""
    fields = ["non_null", "null_count", "min_value", "max_value", "mean_value"]

    def prof(df: DataFrame, table: str, measures: list[tuple[str, Column, Column | None]]) -> DataFrame:
        aggs = []
        for name, c, only in measures:
            scope = F.lit(True) if only is None else only
            v = F.when(scope, c.cast("double"))
            aggs += [
                F.count(v).alias(f"non_null__{name}"),
                F.count_if(scope & v.isNull()).alias(f"null_count__{name}"),
                F.min(v).alias(f"min_value__{name}"), F.max(v).alias(f"max_value__{name}"),
                F.avg(v).alias(f"mean_value__{name}"),
            ]
        one = df.agg(*aggs)
        pairs = F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("measure"),
                     *[F.col(f"{f}__{name}").alias(f) for f in fields])
            for name, _c, _only in measures
        ])
        return one.select(F.inline(pairs))

    both = F.col("old_salary").isNotNull() & F.col("new_salary").isNotNull()
    return union_all([
        prof(reviews, "silver_reviews", [("rating", F.col("rating"), None)]),
        prof(employees, "silver_employees", [("salary_amount", F.col("salary_amount"), None)]),
        prof(pay, "silver_pay_changes", [
            ("old_salary", F.col("old_salary"), None),
            ("new_salary", F.col("new_salary"), None),
            ("raise", F.col("new_salary") - F.col("old_salary"), both),
        ]),
    ])


def outcome_totals(fa: DataFrame) -> DataFrame:
    """Outcome totals overall and per channel, from one pass over the fact.

    Every row is counted under two keys (the overall total and its channel), so
    one aggregate yields both scopes.
    """
    hired = F.col("hired")
    keys = F.array(
        F.struct(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("source_name"),
                 F.lit(None).cast("string").alias("source_category")),
        F.struct(F.lit(False).alias("is_total"), F.col("source_name"), F.col("source_category")),
    )
    rows = fa.select(F.explode(keys).alias("_k"), "hired", "rejected", "withdrawn", "days_to_hire",
                     "days_to_offer", "avg_performance_rating")
    return rows.groupBy(
        F.col("_k.is_total").alias("is_total"), F.col("_k.source_name").alias("source_name"),
        F.col("_k.source_category").alias("source_category"),
    ).agg(
        F.count(F.lit(1)).alias("total_applications"),
        F.count_if(hired).alias("total_hired"),
        F.count_if(F.col("rejected")).alias("total_rejected"),
        F.count_if(F.col("withdrawn")).alias("total_withdrawn"),
        F.try_divide(F.sum(F.when(hired, F.col("days_to_hire"))), F.count(F.when(hired, F.col("days_to_hire"))))
        .cast("int").alias("avg_days_to_hire"),
        F.try_divide(F.sum(F.when(hired, F.col("days_to_offer"))), F.count(F.when(hired, F.col("days_to_offer"))))
        .cast("int").alias("avg_days_to_offer"),
        F.avg(F.when(hired, F.col("avg_performance_rating"))).alias("avg_quality_of_hire"),
        pct(F.count_if(hired), F.count(F.lit(1))).alias("conversion_rate_pct"),
    )


def dwell_profile(fe: DataFrame, stage: str = "Technical Assessment") -> DataFrame:
    """Uncapped dwell per stage and, for one stage, per department, from one pass over the fact."""
    d = F.col("days_in_stage")
    keys = F.array(
        F.struct(F.lit("stage").alias("scope"), F.col("to_stage").alias("group_value")),
        F.struct(F.lit("assessment_department").alias("scope"), F.col("department").alias("group_value")),
    )
    only_stage = F.slice(keys, 1, 1)
    rows = fe.where(d.isNotNull() & (d >= 0)).select(
        F.explode(F.when(F.col("to_stage") == stage, keys).otherwise(only_stage)).alias("_k"), "days_in_stage"
    )
    return rows.groupBy(F.col("_k.scope").alias("scope"), F.col("_k.group_value").alias("group_value")).agg(
        F.count(F.lit(1)).alias("total_events"), F.avg(d).alias("avg_days"), F.max(d).cast("int").alias("max_days")
    )


def plan_exceptions(fh: DataFrame) -> DataFrame:
    cols = [
        "plan_id", "finance_department", "quarter", "headcount_approved", "headcount_emergency_approved",
        "headcount_total_approved", "headcount_actual", "headcount_variance",
    ]
    emergency = fh.where(F.col("headcount_emergency_approved") > 0).select(
        "plan_id", F.lit("EMERGENCY_ADJUSTED").alias("exception_type"), *cols[1:]
    )
    unsubmitted = fh.where(F.col("dq_plan_flag") == "PLAN_NOT_SUBMITTED").select(
        "plan_id", F.lit("PLAN_NOT_SUBMITTED").alias("exception_type"), *cols[1:]
    )
    return emergency.unionByName(unsubmitted).orderBy("plan_id", "exception_type")


# Reference targets for the key volumes and rates, in percent.
KPI_TARGETS = {
    "referral_application_pct": 11.0,
    "referral_hire_pct": 28.0,
    "offer_acceptance_pct": 90.0,
    "ats_link_pct": 52.0,
    "missing_rejection_reason_pct": 35.0,
    "non_canonical_source_pct": 20.0,
}


def kpi_check(bronze: dict[str, DataFrame], targets: dict[str, float] | None = None) -> DataFrame:
    """Volumes and rates beside their targets, as (kpi, actual_value, target_value).

    Each raw table is read once: one aggregate per table computes its row count
    and its rates, from the raw text and, for applications, the cleaned channel
    and hired flag of the same scan.
    """
    targets = {**KPI_TARGETS, **(targets or {})}
    channels = [s[0] for s in L.SOURCES]
    rows = F.count(F.lit(1))

    def kpis(df: DataFrame, measures: list[tuple[str, Column]]) -> DataFrame:
        one = df.agg(*[m.cast("double").alias(f"_k{i}") for i, (_name, m) in enumerate(measures)])
        pairs = F.array(*[F.struct(F.lit(name).alias("kpi"), F.col(f"_k{i}").alias("actual_value"))
                          for i, (name, _m) in enumerate(measures)])
        return one.select(F.inline(pairs))

    apps = bronze["ats_applications"].selectExpr("source AS _raw_source", *applications_exprs())
    referral = F.col("source") == "Employee Referral"
    hired = F.col("hired")
    rejected = norm("event_type") == "rejected"
    reason = F.col("rejection_reason")
    frames = []
    for name, df in bronze.items():
        measures = [(f"{name}_rows", rows)]
        if name == "ats_applications":
            df = apps
            measures += [
                ("total_hires", F.count_if(hired)),
                ("referral_application_pct", pct(F.count_if(referral), rows)),
                ("referral_hire_pct", pct(F.count_if(referral & hired), F.count_if(hired))),
                ("non_canonical_source_pct",
                 pct(F.count_if(~F.coalesce(F.col("_raw_source").isin(channels), F.lit(False))), rows)),
            ]
        elif name == "ats_stage_events":
            measures.append(("missing_rejection_reason_pct", pct(
                F.count_if(rejected & (reason.isNull() | (F.trim(reason) == ""))), F.count_if(rejected))))
        elif name == "ats_offers":
            measures.append(("offer_acceptance_pct", pct(F.count_if(norm("offer_status") == "accepted"), rows)))
        elif name == "hr_employees":
            measures += [
                ("active_employees", F.count_if(norm("status") == "active")),
                ("ats_link_pct", pct(F.count("ats_candidate_id"), rows)),
            ]
        frames.append(kpis(df, measures))
    t = F.create_map(*[x for k, v in targets.items() for x in (F.lit(k), F.lit(v))])
    return union_all(frames).select("kpi", "actual_value", F.try_element_at(t, F.col("kpi")).alias("target_value"))
