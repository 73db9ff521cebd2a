"""Writing layers and reports: full replacement per table, appends for logs."""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from hrlake.session import ensure_checkpoint_dir


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def export_report(frames: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Publish each result table as its next version under out_dir/reports and return their folders; CSV gets a header row."""
    paths = {}
    for name, df in frames.items():
        path, writer = new_version(out_dir, "reports", name), df.write
        if fmt == "csv":
            writer.option("header", True).csv(path)
        else:
            writer.parquet(path)
        paths[name] = path
    return paths


def tables_root(spark: SparkSession, raw_dir: str) -> str:
    """The fixed folder of all tables made from one folder of exports, under the shared ``spark.checkpoint.dir``."""
    key = hashlib.sha256(raw_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(ensure_checkpoint_dir(spark), "hrlake-tables", key)


def new_version(root: str, layer: str, name: str) -> str:
    """A folder for the next version of a table; versions sort by the time they were begun."""
    return os.path.join(root, layer, name, f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def complete_versions(spark: SparkSession, root: str, layer: str, name: str) -> list[str]:
    """The folders of a table's complete versions, oldest first."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(root, layer, name, "v*", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """The current version of a table."""
    versions = complete_versions(spark, root, layer, name)
    if not versions:
        raise FileNotFoundError(f"no table {layer}.{name} in {root}")
    return spark.read.parquet(versions[-1])


def replace_table(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Write a table's next version, which readers take once it is complete, and return it read back.

    Earlier versions stay for readers that still use them; remove them by the storage's retention rules.
    """
    path = new_version(root, layer, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
