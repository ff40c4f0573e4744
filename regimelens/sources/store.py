"""Stored tables with all-or-nothing runs.

A pipeline run writes every output under ``<root>/runs/<run_id>/<table>`` and,
only after the last table is written, a one-row ``_committed`` marker. Readers
resolve the newest committed run, so a stopped or partial run is never visible
and outputs of two runs are never mixed. A rerun writes a complete new run that
supersedes the old one; nothing is deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def new_run_id() -> str:
    """Sortable, unique run id: UTC time first, then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short key of the files under ``paths``: their names, sizes and times, not their content."""
    files = spark.read.format("binaryFile").load(paths)
    row = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{row[0]}-{(row[1] or 0) % (1 << 64):016x}"


class RunWriter:
    """Writes the tables of one run and commits them together."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_run_id()
        self.tables: list[str] = []

    @property
    def run_dir(self) -> str:
        return f"{self.root}/runs/{self.run_id}"

    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write a table of this run; rewriting it within the same run overwrites it."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        if name not in self.tables:
            self.tables.append(name)
        return self.path(name)

    def write_report(self, df: DataFrame, name: str, order_by: list) -> str:
        """Write a small report as one ordered file (reports are bounded by label sets)."""
        df.coalesce(1).sortWithinPartitions(*order_by).write.mode("overwrite").parquet(self.path(name))
        if name not in self.tables:
            self.tables.append(name)
        return self.path(name)

    def commit(self) -> None:
        marker = self.spark.createDataFrame(
            [(self.run_id, list(self.tables))], "run_id string, tables array<string>")
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.run_dir}/_committed")


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Newest committed run id under ``root``, or None."""
    markers = read_written(spark, f"{root.rstrip('/')}/runs/*/_committed")
    if markers is None:
        return None
    row = markers.agg(F.max("run_id").alias("run_id")).first()
    return row["run_id"] if row else None


def read_stored(spark: SparkSession, root: str, name: str, schema: StructType | None = None,
                run_id: str | None = None) -> DataFrame:
    """Reload a table of the newest committed run, restoring its declared types."""
    run_id = run_id or latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no committed run under {root}")
    df = spark.read.parquet(f"{root.rstrip('/')}/runs/{run_id}/{name}")
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
