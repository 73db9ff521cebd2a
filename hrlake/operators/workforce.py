"""Pay and tenure of employees over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlake.config import DEFAULT, Params
from hrlake.functions.dates import month_boundaries, quarter_end, quarter_labels
from hrlake.functions.parse import norm


def pay_on_date(emp: DataFrame, changes: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """What each employee earned at every quarter end on which they were employed.

    An as-of join: an employee's pay changes and quarter ends stand in one window in order of their days, and each quarter
    end takes the last change before it.  Before the first change that one's old salary holds; without changes, the
    employee's own salary.
    """
    quarters = F.array(*[F.lit(q) for q in quarter_labels(*params.pay_quarters)])
    days = emp.select("employee_id", "start_date", "termination_date", "salary_amount", "salary_currency", F.explode(quarters).alias("quarter")).withColumn("day", quarter_end("quarter"))
    employed = days.where((F.col("start_date") <= F.col("day")) & (F.col("termination_date").isNull() | (F.col("termination_date") > F.col("day"))))
    change = F.struct("change_id", "old_salary", "new_salary")
    dated = changes.where(F.col("employee_id").isNotNull() & F.col("change_date").isNotNull()).select("employee_id", F.col("change_date").alias("day"), change.alias("change"))
    both = employed.select("employee_id", "day", F.lit(True).alias("is_quarter"), "quarter", "salary_amount", "salary_currency").unionByName(
        dated.withColumn("is_quarter", F.lit(False)), allowMissingColumns=True
    )
    # A change on the quarter's last day comes before the quarter end.
    order = Window.partitionBy("employee_id").orderBy("day", "is_quarter", "change.change_id")
    last = F.last("change", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first("change", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = both.withColumn("last", last).withColumn("first", first).where("is_quarter")
    salary = (
        F.when(F.col("last").isNotNull(), F.col("last.new_salary"))
        .when(F.col("first").isNotNull(), F.col("first.old_salary"))
        .otherwise(F.col("salary_amount"))
    )
    return found.select(
        "employee_id", "quarter", F.col("day").alias("quarter_end"), salary.cast("decimal(12,2)").alias("salary"),
        "salary_currency", F.col("last.change_id").alias("change_id"),
    )


def retention_curve(emp: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Share of staff still employed after each month of tenure, per department and for all staff (Kaplan-Meier estimate).

    Current staff count as at risk up to their present tenure and never as leavers.  Staff are first counted by department
    and month, so the running figures are taken over a few hundred rows.
    """
    left = F.coalesce(norm("status") == "terminated", F.lit(False))
    staff = emp.select(
        F.col("department_canonical").alias("department"), "start_date", left.alias("left"),
        F.when(left, F.col("termination_date")).otherwise(F.lit(params.as_of)).alias("until"),
    ).withColumn("tenure_month", month_boundaries("start_date", "until"))
    group = ["department", "is_company"]
    by_month = staff.where("tenure_month >= 0").groupBy("department", "tenure_month").agg(F.count("*").alias("staff"), F.count_if("left").alias("leavers"))
    every = by_month.withColumn("is_company", F.lit(False)).unionByName(
        by_month.withColumn("department", F.lit(None).cast("string")).withColumn("is_company", F.lit(True))
    )
    months = every.groupBy(*group).agg(F.max("tenure_month").alias("longest")).select(
        *group, F.explode(F.sequence(F.lit(0), F.col("longest"))).alias("tenure_month"), F.lit(0).cast("bigint").alias("staff"), F.lit(0).cast("bigint").alias("leavers")
    )
    filled = every.unionByName(months).groupBy(*group, "tenure_month").agg(F.sum("staff").alias("staff"), F.sum("leavers").alias("leavers"))
    up = Window.partitionBy(*group).orderBy("tenure_month").rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*group).orderBy(F.col("tenure_month").desc()).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = filled.withColumn("at_risk", F.sum("staff").over(down))
    stayed = at_risk.withColumn("stayed", 1 - F.col("leavers") / F.col("at_risk"))
    return stayed.select(*group, F.col("tenure_month").cast("int").alias("tenure_month"), "at_risk", "leavers", F.product("stayed").over(up).alias("retained"))
