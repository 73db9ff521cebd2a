"""Scenario headcount forecast, as Spark jobs from fact rows to projection rows.

The history (hires, exits, active staff, open requisitions) is aggregated from
the facts; the rates stay in DataFrames that are joined to the literal
scenario-by-month grid, never collected.  The projection has a closed form,
closing(k) = start + k * (hires * h - exits * a), so every month is computed
independently.  Forecast rounding is half to even (``F.bround``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.config import DEFAULT, Params
from hrlake.functions import lookups as L
from hrlake.functions.parse import norm
from hrlake.operators.silver import canonical_ats_department, canonical_hr_department
from hrlake.operators.metrics import truncated_mean, valid_hire
from hrlake.operators.reconcile import headcount_at


def _window(c: Column, params: Params) -> Column:
    """Inside [as_of - lookback months, as_of)."""
    start = F.add_months(F.lit(params.as_of), -params.lookback_months)
    return (c >= start) & (c < F.lit(params.as_of))


def active_headcount(emp: DataFrame) -> DataFrame:
    """Active staff per HR department, plus one company total row (is_total true)."""
    active = emp.where(norm("status") == "active")
    by_dept = active.groupBy("department").agg(F.count(F.lit(1)).alias("current_headcount"))
    total = active.agg(F.count(F.lit(1)).alias("current_headcount"))
    return by_dept.select("department", F.lit(False).alias("is_total"), "current_headcount").unionByName(
        total.select(F.lit(None).cast("string").alias("department"), F.lit(True).alias("is_total"), "current_headcount")
    )


def monthly_hires(fa: DataFrame, params: Params = DEFAULT) -> DataFrame:
    d = F.col("hired_date")
    return (
        fa.where(F.col("hired") & _window(d, params))
        .groupBy(F.date_format(d, "yyyy-MM").alias("month"), "department")
        .agg(F.count(F.lit(1)).alias("hires"))
    )


def monthly_attrition(emp: DataFrame, params: Params = DEFAULT) -> DataFrame:
    d = F.col("termination_date")
    return (
        emp.where((norm("status") == "terminated") & _window(d, params))
        .groupBy(F.date_format(d, "yyyy-MM").alias("month"), "department", "termination_reason")
        .agg(F.count(F.lit(1)).alias("terminations"))
    )


def open_requisitions(jobs: DataFrame) -> DataFrame:
    return (
        jobs.where(F.col("status") == "open")
        .groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("open_reqs"),
            F.sum("headcount_approved").cast("bigint").alias("open_headcount"),
        )
    )


def forward_plan(fh: DataFrame, params: Params = DEFAULT) -> DataFrame:
    return fh.where(F.col("quarter").isin(list(params.forward_quarters))).select(
        "plan_id", F.col("finance_department").alias("department"), "quarter",
        "headcount_total_approved", "headcount_actual",
    )


def hiring_lead_time(fa: DataFrame, params: Params = DEFAULT) -> DataFrame:
    d = F.col("days_to_hire")
    return (
        fa.where(valid_hire(params))
        .groupBy("department")
        .agg(truncated_mean(d).alias("avg_days_to_hire"), F.count(F.lit(1)).alias("n_hires"))
        .orderBy(F.col("avg_days_to_hire").desc(), "department")
    )


def hr_to_canonical(c: str) -> Column:
    """HR department name to canonical; unknown names unchanged (trimmed)."""
    return canonical_hr_department(c)


def hiring_velocity(hires: DataFrame, exits: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Monthly hire, exit and net rates: a company row and one row per canonical department.

    The company rate averages over the months that have rows; a department's
    rate divides its total by the whole lookback.  Staff without a department
    form a row of their own, with a NULL department.
    """
    company_hires = hires.groupBy("month").agg(F.sum("hires").alias("n")).agg(
        F.coalesce(F.avg("n"), F.lit(0.0)).alias("avg_monthly_hires")
    )
    company_exits = exits.groupBy("month").agg(F.sum("terminations").alias("n")).agg(
        F.coalesce(F.avg("n"), F.lit(0.0)).alias("avg_monthly_attrition")
    )
    company = (
        company_hires.withColumn("is_company", F.lit(True))
        .join(company_exits.withColumn("is_company", F.lit(True)), "is_company")
        .select(
            F.lit(None).cast("string").alias("department"), "is_company",
            F.col("avg_monthly_hires").cast("double"), F.col("avg_monthly_attrition").cast("double"),
        )
    )
    # Hires carry the requisition's department, exits the HR department's name.
    none = F.lit(0).cast("bigint")
    moves = hires.select(canonical_ats_department("department").alias("department"), F.col("hires").alias("_h"), none.alias("_a")).unionByName(
        exits.select(hr_to_canonical("department").alias("department"), none.alias("_h"), F.col("terminations").alias("_a"))
    )
    n = float(params.lookback_months)
    depts = moves.groupBy("department").agg(
        (F.sum("_h") / n).alias("avg_monthly_hires"), (F.sum("_a") / n).alias("avg_monthly_attrition")
    ).withColumn("is_company", F.lit(False))
    both = company.unionByName(depts)
    return both.withColumn("net_monthly_growth", F.col("avg_monthly_hires") - F.col("avg_monthly_attrition"))


def scenario_months(spark: SparkSession, params: Params = DEFAULT) -> DataFrame:
    """The literal grid of scenarios and forecast months (k = 1 .. n)."""
    rows = []
    for name, _prefix, h, a in params.scenarios:
        for k in range(1, params.forecast_months + 1):
            y, m = divmod(params.forecast_start.month - 1 + k - 1, 12)
            rows.append((name, float(h), float(a), k, dt.date(params.forecast_start.year + y, m + 1, 1)))
    return spark.createDataFrame(rows, "scenario string, h double, a double, k int, month date")


def projection(headcount: DataFrame, velocity: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Each scenario and month with unrounded ``opening`` and ``closing`` headcount, and the monthly rates."""
    spark = headcount.sparkSession
    start = headcount.where(F.col("is_total")).select(
        F.lit(True).alias("is_company"), F.col("current_headcount").alias("_start")
    )
    rates = velocity.where(F.col("is_company")).select(
        "is_company", F.col("avg_monthly_hires").alias("_hires"), F.col("avg_monthly_attrition").alias("_exits")
    )
    grid = scenario_months(spark, params).withColumn("is_company", F.lit(True))
    g = grid.join(start, "is_company").join(rates, "is_company")
    step = F.col("_hires") * F.col("h") - F.col("_exits") * F.col("a")
    closing = F.col("_start") + F.col("k") * step
    return g.withColumn("opening", F.col("_start") + (F.col("k") - 1) * step).withColumn("closing", closing)


def project_headcount(headcount: DataFrame, velocity: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Monthly opening and closing headcount per scenario against the target."""
    opening, closing, target = F.col("opening"), F.col("closing"), float(params.headcount_target)
    return projection(headcount, velocity, params).select(
        "scenario", "month",
        F.date_format("month", "MMM yyyy").alias("month_label"),
        F.bround(opening, 0).cast("bigint").alias("opening_hc"),
        F.bround(F.col("_hires") * F.col("h"), 1).alias("projected_hires"),
        F.bround(F.col("_exits") * F.col("a"), 1).alias("projected_attrition"),
        F.bround(closing, 0).cast("bigint").alias("closing_hc"),
        F.bround(F.lit(target) - closing, 0).cast("bigint").alias("gap_to_target"),
        F.bround(closing / target * 100, 1).alias("pct_of_target"),
    ).orderBy("scenario", "month")


def department_forecast(
    headcount: DataFrame, velocity: DataFrame, reqs: DataFrame, params: Params = DEFAULT, conform: bool = True
) -> DataFrame:
    """Base-case year-end headcount per HR department; open heads shown, not added.

    Rates and open heads are keyed by canonical department, so each HR name is
    first mapped to its canonical name.  ``conform=False`` looks the HR name up
    as it is, which finds only the departments whose HR and canonical names agree.
    """
    canonical = hr_to_canonical("department") if conform else F.col("department")
    depts = headcount.where(~F.col("is_total")).select(
        F.col("department").alias("department_hris"),
        canonical.alias("department"),
        "current_headcount",
    )
    rates = velocity.where(~F.col("is_company")).select(
        "department", F.col("avg_monthly_hires").alias("_h"), F.col("avg_monthly_attrition").alias("_a")
    )
    opens = reqs.groupBy(canonical_ats_department("department").alias("department")).agg(
        F.sum("open_headcount").alias("_open")
    )
    j = depts.join(rates, "department", "left").join(opens, "department", "left")
    h = F.coalesce(F.col("_h"), F.lit(0.0))
    a = F.coalesce(F.col("_a"), F.lit(0.0))
    net = h - a
    year_end = F.bround(F.col("current_headcount") + net * params.forecast_months, 0).cast("bigint")
    return j.select(
        "department_hris", "department", "current_headcount",
        F.bround(h, 1).alias("avg_monthly_hires"),
        F.bround(a, 1).alias("avg_monthly_attrition"),
        F.bround(net, 1).alias("net_monthly_growth"),
        F.coalesce(F.col("_open"), F.lit(0)).cast("bigint").alias("open_requisitions"),
        year_end.alias("projected_year_end"),
        (year_end - F.col("current_headcount")).alias("change"),
    ).orderBy(F.col("projected_year_end").desc(), F.col("department_hris").asc_nulls_last())


def scenario_matrix(projection: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per month with each scenario's closing, gap and percent side by side."""
    names = [s[0] for s in params.scenarios]
    wide = projection.groupBy("month", "month_label").pivot("scenario", names).agg(
        F.first("closing_hc").alias("closing_hc"),
        F.first("gap_to_target").alias("gap_to_target"),
        F.first("pct_of_target").alias("pct_of_target"),
    )
    cols = []
    for name, prefix, _h, _a in params.scenarios:
        for m in ("closing_hc", "gap_to_target", "pct_of_target"):
            cols.append(F.col(f"`{name}_{m}`").alias(f"{prefix}_{m}"))
    return wide.select("month", "month_label", *cols).orderBy("month")


def target_gap(projection: DataFrame, headcount: DataFrame, velocity: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Year-end outcome per scenario and the monthly hires needed to reach the target."""
    last = projection.groupBy("scenario").agg(
        F.max_by(F.struct("closing_hc", "gap_to_target", "pct_of_target"), F.col("month")).alias("_last")
    )
    start = headcount.where(F.col("is_total")).select(
        F.lit(True).alias("is_company"), F.col("current_headcount")
    )
    rates = velocity.where(F.col("is_company")).select(
        "is_company", F.col("avg_monthly_hires").alias("current_monthly_hires")
    )
    needed = (F.lit(float(params.headcount_target)) - F.col("current_headcount")) / float(params.forecast_months)
    return (
        last.withColumn("is_company", F.lit(True))
        .join(start, "is_company")
        .join(rates, "is_company")
        .select(
            "scenario",
            F.col("_last.closing_hc").alias("final_closing_hc"),
            F.col("_last.gap_to_target").alias("final_gap_to_target"),
            F.col("_last.pct_of_target").alias("final_pct_of_target"),
            "current_headcount",
            needed.alias("needed_monthly_hires"),
            "current_monthly_hires",
            (needed - F.col("current_monthly_hires")).alias("hiring_shortfall"),
        )
        .orderBy("scenario")
    )


def forecast_assumptions(headcount: DataFrame, velocity: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Name/value table of the parameters and the measured company rates."""
    end = dt.date(params.forecast_start.year, params.forecast_start.month, 1)
    y, m = divmod(end.month - 1 + params.forecast_months, 12)
    end = dt.date(end.year + y, m + 1, 1) - dt.timedelta(days=1)

    def two(c: Column) -> Column:
        return F.format_string("%.2f", F.bround(c, 2))

    def mult(v: float) -> str:
        change = round((v - 1) * 100)
        return f"{v:.2f} ({'+' if change >= 0 else '-'}{abs(change)}%)"

    scen = {name: (h, a) for name, _p, h, a in params.scenarios}
    opt, pes = scen.get("Optimistic", (1.0, 1.0)), scen.get("Pessimistic", (1.0, 1.0))
    start = headcount.where(F.col("is_total")).select(F.lit(True).alias("is_company"), "current_headcount")
    rates = velocity.where(F.col("is_company"))
    one = rates.join(start, "is_company")
    pairs = [
        ("Data as-of date", F.lit(params.as_of.isoformat())),
        ("Forecast start", F.lit(params.forecast_start.isoformat())),
        ("Forecast end", F.lit(end.isoformat())),
        ("Board headcount target", F.lit(str(params.headcount_target))),
        ("Velocity lookback (months)", F.lit(str(params.lookback_months))),
        ("Current active headcount", F.col("current_headcount").cast("string")),
        ("Avg monthly hires (base)", two(F.col("avg_monthly_hires"))),
        ("Avg monthly attrition (base)", two(F.col("avg_monthly_attrition"))),
        ("Net monthly growth (base)", two(F.col("net_monthly_growth"))),
        ("Optimistic hire multiplier", F.lit(mult(opt[0]))),
        ("Optimistic attrition multiplier", F.lit(mult(opt[1]))),
        ("Pessimistic hire multiplier", F.lit(mult(pes[0]))),
        ("Pessimistic attrition multiplier", F.lit(mult(pes[1]))),
    ]
    arr = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(k).alias("assumption"), v.alias("value")) for i, (k, v) in enumerate(pairs)])
    return one.select(F.inline(arr)).orderBy("i").drop("i")


def forecast_backtest(
    emp: DataFrame, fa: DataFrame, params: Params = DEFAULT, first: dt.date = dt.date(2024, 7, 1), months: int = 12
) -> DataFrame:
    """The forecast as it would have stood on the first of each month, beside the headcount that followed.

    Monthly hires and exits are counted once; each month then serves the ``lookback_months`` dates after it.
    """
    spark = emp.sparkSession

    def mean_before(days: DataFrame, name: str) -> DataFrame:
        """Mean over the months with rows in the lookback of each date."""
        monthly = days.where(F.col("day").isNotNull()).groupBy(F.trunc("day", "month").alias("month")).agg(F.count("*").alias("n"))
        dated = monthly.select("n", F.explode(F.sequence(F.lit(1), F.lit(params.lookback_months))).alias("k"), "month")
        return dated.groupBy(F.add_months("month", F.col("k")).alias("as_of")).agg(F.avg("n").alias(name))

    hires = mean_before(fa.where("hired").select(F.col("hired_date").alias("day")), "hires")
    exits = mean_before(emp.where(norm("status") == "terminated").select(F.col("termination_date").alias("day")), "exits")
    month = lambda k: dt.date(first.year + (first.month - 1 + k) // 12, (first.month - 1 + k) % 12 + 1, 1)
    days = spark.createDataFrame([("all", month(k)) for k in range(months + params.forecast_months)], "department string, day date")
    staff = headcount_at(emp, F.lit("all"), days).select("day", "headcount")
    rows = [
        (month(k), ahead, name, month(k + ahead), float(h), float(a))
        for k in range(months) for ahead in range(1, params.forecast_months + 1) for name, _prefix, h, a in params.scenarios
        if month(k + ahead) <= params.as_of
    ]
    grid = spark.createDataFrame(rows, "as_of date, months_ahead int, scenario string, target_date date, h double, a double")
    grid = grid.join(hires, "as_of", "left").join(exits, "as_of", "left")
    grid = grid.join(staff.select(F.col("day").alias("as_of"), F.col("headcount").alias("start_headcount")), "as_of")
    grid = grid.join(staff.select(F.col("day").alias("target_date"), F.col("headcount").alias("actual_headcount")), "target_date")
    step = F.coalesce("hires", F.lit(0.0)) * F.col("h") - F.coalesce("exits", F.lit(0.0)) * F.col("a")
    done = grid.withColumn("projected", F.col("start_headcount") + F.col("months_ahead") * step)
    done = done.withColumn("error", F.col("projected") - F.col("actual_headcount"))
    return done.select(
        "as_of", "months_ahead", "scenario", "target_date", "start_headcount", "projected", "actual_headcount", "error",
        F.try_divide("error", F.col("actual_headcount").cast("double")).alias("_share"),
    ).withColumn("error_pct", F.col("_share") * 100).drop("_share")
