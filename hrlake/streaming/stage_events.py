"""Structured Streaming jobs over arriving stage-event files.

Stage events arrive as Parquet (or CSV) files with every column as text.  Both
jobs clean each row exactly as the batch silver job does (all row-local rules),
keep their progress in a checkpoint folder, and so resume after a stop without
losing or repeating rows.

* ``ingest_stage_events`` appends cleaned events to a table, dropping any
  re-exported copy of an event_id already seen, however late it arrives.
* ``run_funnel_stream`` keeps the live stage funnel: distinct applications that
  reached, and that dropped out at, each ranked stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hrlake.config import DEFAULT, Params
from hrlake.functions import lookups as L
from hrlake.functions.parse import norm
from hrlake.operators.silver import stage_event_exprs
from hrlake.sources.raw import RAW_TABLES, is_file, normalize_nulls
from hrlake.sources.sinks import read_table, replace_table

EVENT_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_TABLES["ats_stage_events"]])
#: Where the funnel's snapshots are kept under its folder.
SNAPSHOTS = ("live", "stage_funnel")

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless the session chose a provider.

    The deduplication state holds every key ever seen, which outgrows executor
    heap at volume.  A query keeps the provider it started with across restarts.
    """
    if not spark.conf.get(STATE_PROVIDER_CONF, None):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def read_event_stream(spark: SparkSession, source: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """Raw stage events arriving under ``source``: a folder of files, or one file
    (read through its folder with a file-name filter, as the file source needs a folder)."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if is_file(spark, source):
        folder, name = os.path.split(source.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
        source = folder
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "csv":
        return (
            # Files whose header differs from the schema fail instead of being read by position.
            reader.option("header", True).option("enforceSchema", False).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(source)
        )
    return reader.parquet(source)


def clean_event_stream(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    return normalize_nulls(raw).selectExpr(*stage_event_exprs(params))


def ingest_stage_events(
    spark: SparkSession, source: str, table_path: str, checkpoint: str,
    fmt: str = "parquet", params: Params = DEFAULT, max_files: int | None = None,
) -> None:
    """Run the ingest until every file present has been processed.

    Deduplication keeps one state entry per event_id ever seen (no watermark,
    since a repeat may arrive at any delay), in RocksDB unless the session set
    another state store provider.
    """
    use_disk_state(spark)
    events = clean_event_stream(read_event_stream(spark, source, fmt, max_files), params)
    query = (
        events.dropDuplicates(["event_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_path)
    )
    query.awaitTermination()


def funnel_pairs(events: DataFrame) -> DataFrame:
    """(stage, application_id, kind) facts: 'reached' for every event into a ranked stage,
    'dropped' as well when it was a rejection or withdrawal."""
    dropped = F.coalesce(norm("event_type").isin("rejected", "withdrawn"), F.lit(False))
    kinds = F.when(dropped, F.array(F.lit("reached"), F.lit("dropped"))).otherwise(F.array(F.lit("reached")))
    return events.where(F.col("application_id").isNotNull() & F.col("to_stage").isin(L.stage_names())).select(
        F.col("to_stage").alias("stage"), "application_id", F.explode(kinds).alias("kind")
    )


def funnel_table(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """All eleven ranked stages with their reached and dropped-out counts (zeros included)."""
    stages = spark.createDataFrame(list(enumerate(L.stage_names())), "stage_rank int, stage string")
    wide = counts.groupBy("stage").agg(
        F.sum(F.when(F.col("kind") == "reached", F.col("n"))).alias("applications_reached"),
        F.sum(F.when(F.col("kind") == "dropped", F.col("n"))).alias("dropped_out"),
    )
    return stages.join(wide, "stage", "left").select(
        "stage_rank", "stage",
        F.coalesce("applications_reached", F.lit(0)).cast("bigint").alias("applications_reached"),
        F.coalesce("dropped_out", F.lit(0)).cast("bigint").alias("dropped_out"),
    ).orderBy("stage_rank")


def run_funnel_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str,
    fmt: str = "parquet", params: Params = DEFAULT, max_files: int | None = None,
) -> None:
    """Maintain the funnel table at ``table_path`` until every file present is processed.

    State holds each (stage, application, kind) once, so repeats and late rows
    never count twice.  Each micro-batch writes the full eleven-row table from
    the running counts as the next version under ``table_path``, a batch
    replayed after a stop included; ``read_funnel`` returns the latest complete one.
    """
    use_disk_state(spark)
    events = clean_event_stream(read_event_stream(spark, source, fmt, max_files), params)
    counts = (
        funnel_pairs(events)
        .dropDuplicates(["stage", "application_id", "kind"])
        .groupBy("stage", "kind")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        replace_table(funnel_table(batch.sparkSession, batch).coalesce(1), table_path, *SNAPSHOTS)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_funnel(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest funnel snapshot written by ``run_funnel_stream``."""
    return read_table(spark, table_path, *SNAPSHOTS).orderBy("stage_rank")
