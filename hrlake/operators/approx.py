"""Approximate statistics for very large volumes.

Both use Spark's mergeable sketches, which aggregate map-side into a fixed-size
state per group, so a group holding most of the rows costs no more memory than
a small one: HyperLogLog++ for distinct counts and the Greenwald-Khanna quantile
summary for percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.functions.parse import norm
from hrlake.operators.joins import lookup_join
from hrlake.operators.metrics import NON_DWELL_STAGES, valid_dwell
from hrlake.config import DEFAULT, Params


def approx_distinct_candidates(apps: DataFrame, candidates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Applications and approximate distinct people (by normalized email) per channel.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps estimates well
    inside 5% of the exact count.
    """
    people = candidates.select("candidate_id", norm("email").alias("_email")).where(F.col("_email").isNotNull())
    people = people.groupBy("candidate_id").agg(F.min("_email").alias("_email"))
    a = lookup_join(apps.select("application_id", "candidate_id", "source"), people, "candidate_id")
    return (
        a.groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.approx_count_distinct("_email", rsd).alias("approx_people"),
        )
        .orderBy(F.col("applications").desc(), "source")
    )


def approx_stage_percentiles(fe: DataFrame, params: Params = DEFAULT, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of valid dwell days per stage.

    With ``accuracy`` 10000 the rank error is at most n/10000, well inside the
    one-percent tolerance.
    """
    d = F.col("days_in_stage")
    q = F.percentile_approx(d, [0.5, 0.9], accuracy)
    return (
        fe.where(valid_dwell(params) & ~F.col("to_stage").isin(NON_DWELL_STAGES))
        .groupBy(F.col("to_stage").alias("stage"))
        .agg(F.count(F.lit(1)).alias("total_events"), q.alias("_q"))
        .select(
            "stage", "total_events",
            F.col("_q")[0].cast("int").alias("p50_days"),
            F.col("_q")[1].cast("int").alias("p90_days"),
        )
        .orderBy("stage")
    )
