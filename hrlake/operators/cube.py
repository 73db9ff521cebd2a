"""The hiring funnel for every combination of month, department, level and channel, totals included.

Applications are aggregated once, to the finest combinations.  Distinct candidates are kept there as HyperLogLog
sketches, which merge into all coarser combinations and over any range of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.operators.metrics import pct

DIMENSIONS = ["month", "department", "job_level", "source_name"]
OPEN = ["all_months", "all_departments", "all_levels", "all_sources"]
#: Two to this power registers: a standard error of 0.3%, so 2% is seven of them.
SKETCH_SIZE = 17


def funnel_cells(fa: DataFrame) -> DataFrame:
    """Applications, hires and a sketch of the candidates for each month, department, level and channel that has any."""
    month = F.date_format("application_date", "yyyy-MM")
    return fa.select(month.alias("month"), *DIMENSIONS[1:], "hired", "candidate_key").groupBy(*DIMENSIONS).agg(
        F.count("*").alias("total_applications"), F.count_if("hired").alias("total_hires"),
        F.hll_sketch_agg("candidate_key", SKETCH_SIZE).alias("candidates"),
    )


def funnel_cube(cells: DataFrame) -> DataFrame:
    """``funnel_cells`` summed for each choice of dimensions to hold or to leave open; an open one is NULL, its flag true."""
    summed = cells.cube(*DIMENSIONS).agg(
        *[(F.grouping(d) == 1).alias(o) for d, o in zip(DIMENSIONS, OPEN, strict=True)],
        F.sum("total_applications").alias("total_applications"), F.sum("total_hires").alias("total_hires"),
        F.hll_sketch_estimate(F.hll_union_agg("candidates")).alias("distinct_candidates"),
    )
    rate = pct(F.col("total_hires"), F.col("total_applications")).alias("conversion_rate_pct")
    found = summed.where("total_applications > 0")  # without applications the total is one row of zeros
    return found.select(*DIMENSIONS, *OPEN, "total_applications", "total_hires", rate, "distinct_candidates")


def monthly_candidates(cells: DataFrame) -> DataFrame:
    """Each month's candidates as one sketch, to be stored and merged over months."""
    return cells.groupBy("month").agg(F.hll_union_agg("candidates").alias("candidates"))


def candidates_between(monthly: DataFrame, first: str, last: str) -> int:
    """Distinct candidates that applied from month ``first`` to ``last`` ('yyyy-MM'), from stored ``monthly_candidates``."""
    return monthly.where(F.col("month").between(first, last)).agg(F.hll_sketch_estimate(F.hll_union_agg("candidates"))).first()[0] or 0
