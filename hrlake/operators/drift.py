"""How far the mix of values in each column of the exports moves from one month's records to the next."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlake.functions.parse import mixed_date

#: Table, the date that places its records in a month, and the columns watched.
WATCHED = [
    ("ats_applications", "application_date", ["source", "source_subtype", "current_stage", "hired", "rejected", "withdrawn"]),
    ("ats_stage_events", "event_date", ["to_stage", "event_type", "rejection_reason"]),
    ("ats_offers", "offer_date", ["offer_currency", "offer_status"]),
]


def monthly_profiles(bronze: dict[str, DataFrame], until: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Records of each month by value, for every watched column, NULL included; records dated after ``until`` are left out."""

    def profile(table: str, date: str, columns: list[str]) -> DataFrame:
        rows = bronze[table]
        if table == "ats_stage_events":  # exports repeat events
            rows = rows.dropDuplicates(["event_id"])
        dated = rows.withColumn("_day", mixed_date(date)).where(F.col("_day") <= F.lit(until))
        # Values are counted together first, so that the rows of a month are not multiplied by the columns.
        grouped = dated.groupBy(F.date_format("_day", "yyyy-MM").alias("month"), *columns).agg(F.count("*").alias("n"))
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        return grouped.select(F.lit(table).alias("table_name"), "month", "n", F.inline(values)).groupBy("table_name", "column_name", "month", "value").agg(F.sum("n").alias("records"))

    return reduce(DataFrame.unionByName, [profile(*w) for w in WATCHED])


def profile_drift(profiles: DataFrame) -> DataFrame:
    """Each month's profile against that of the latest earlier month with records.

    Drift is half the sum of the differences between the values' shares: 0 for equal profiles, 1 without a common value.
    """
    column = ["table_name", "column_name"]
    months = profiles.groupBy(*column, "month").agg(F.sum("records").alias("total"))
    months = months.withColumn("following", F.lead("month").over(Window.partitionBy(*column).orderBy("month")))
    shares = profiles.join(months, [*column, "month"]).withColumn("share", F.col("records") / F.col("total"))
    now = shares.select(*column, "month", "value", "share", F.lit(0.0).alias("earlier"))
    before = shares.where("following IS NOT NULL").select(*column, F.col("following").alias("month"), "value", F.lit(0.0).alias("share"), F.col("share").alias("earlier"))
    both = now.unionByName(before).groupBy(*column, "month", "value").agg(F.sum("share").alias("share"), F.sum("earlier").alias("earlier"))
    moved = both.groupBy(*column, "month").agg(
        (F.sum(F.abs(F.col("share") - F.col("earlier"))) / 2).alias("drift"), F.count_if(F.col("earlier") == 0).alias("new_values"), F.sum("earlier").alias("_before")
    )
    return moved.where("_before > 0").join(months, [*column, "month"]).select(*column, "month", F.col("total").alias("records"), "drift", "new_values")
