"""Alerts for applications that wait too long in a technical assessment, from a stream of stage events.

The state holds each application's events, about a dozen.  Whenever one arrives, in whatever order, the application's
alerts are worked out anew and replace those it had, so a late event takes back an alert that it disproves.  The alerts
are a stored table of change sets: a batch that is repeated after a stop writes the same alerts again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.config import DEFAULT, Params
from hrlake.functions.parse import norm
from hrlake.plans.incremental import stored_table, write_changes
from hrlake.streaming.stage_events import clean_event_stream, read_event_stream, use_disk_state

ASSESSMENT = "Technical Assessment"
TABLE = "stalled_applications"


def waits(events: Column, days: int) -> Column:
    """From an application's events, those into an assessment after which nothing happened for more than ``days`` days."""
    ordered = F.array_sort(events)
    following = F.transform(ordered, lambda e, k: F.struct(
        e["event_id"].alias("event_id"), e["starts"].alias("starts"), e["event_date"].alias("entered_date"),
        F.date_add(e["event_date"], days + 1).alias("alert_date"), F.get(ordered, k + 1)["event_date"].alias("next_event_date"),
    ))
    stalled = F.filter(following, lambda e: e["starts"] & (e["next_event_date"].isNull() | (e["next_event_date"] >= e["alert_date"])))
    return F.transform(stalled, lambda e: e.dropFields("starts"))


def run_stalled_stream(
    spark: SparkSession, source: str, root: str, checkpoint: str, fmt: str = "parquet", params: Params = DEFAULT, max_files: int | None = None
) -> None:
    """Bring the alerts stored in ``root`` up to date with every file present under ``source``."""
    use_disk_state(spark)
    events = clean_event_stream(read_event_stream(spark, source, fmt, max_files), params)
    ended = F.coalesce(norm("event_type").isin("rejected", "withdrawn"), F.lit(False))
    starts = F.coalesce(F.col("to_stage") == ASSESSMENT, F.lit(False)) & ~ended
    event = F.struct("event_date", "event_id", starts.alias("starts"))  # sorts by day, then id
    known = events.where("event_date IS NOT NULL AND application_id IS NOT NULL").groupBy("application_id").agg(F.collect_set(event).alias("events"))

    def store(batch: DataFrame, _batch_id: int) -> None:
        alerts = F.struct(waits(F.col("events"), params.assessment_days).alias("alerts"))
        write_changes(batch.select(F.col("application_id").alias("key"), alerts.alias("row")), root, TABLE)

    query = known.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store).trigger(availableNow=True).start()
    query.awaitTermination()


def stalled_applications(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    """The alerts due by ``as_of``: the event into the assessment, its day, the alert's day and the next event's, if any."""
    stored = stored_table(spark, root, TABLE, with_key=True)
    if stored is None:
        raise FileNotFoundError(f"no stage events have been read into {root}")
    alerts = stored.select(F.col("key").alias("application_id"), F.inline("alerts"))
    return alerts.where(F.col("alert_date") <= F.lit(as_of)).select("event_id", "application_id", "entered_date", "alert_date", "next_event_date")
