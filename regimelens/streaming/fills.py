"""Structured Streaming jobs over the fill export.

Every job reads the fill files as a stream in file order, with the declared
schema, and keeps its progress in a checkpoint folder. Sinks are written from
``foreachBatch`` into one folder per micro-batch id with overwrite: when a
batch is replayed after a stop (its commit was never recorded), it rewrites
exactly the same folder, so each input row reaches a sink once.

The account-day and market-day tables are kept in :mod:`regimelens.streaming.day_tables`. A
fill counts however late it arrives, and no state has to stay in memory for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens import schemas
from regimelens.operators import clean
from regimelens.sources.store import read_written
from regimelens.sources.tables import _conform
from regimelens.streaming.day_tables import DayTables


def single_file_glob(path: str) -> str:
    """A glob that matches exactly ``path``: streaming file sources watch folders or globs."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_fill_stream(spark: SparkSession, source: str, files_per_trigger: int = 1000) -> DataFrame:
    """The fill files under ``source`` (a folder or glob) as a stream, in file order, many to a batch."""
    raw = (spark.readStream.schema(schemas.FILLS_RAW)
           .option("maxFilesPerTrigger", files_per_trigger)
           .option("latestFirst", "false").parquet(source))
    return _conform(raw, schemas.FILLS_RAW)


def _batch_writer(targets: dict[str, callable], root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, make in targets.items():
                (make(batch).write.mode("overwrite")
                 .parquet(f"{root}/{name}/batch_id={batch_id}"))
        finally:
            batch.unpersist()
    return write


def _run(stream: DataFrame, writer, checkpoint: str, available_now: bool = True):
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    query = w.start()
    if available_now:
        query.awaitTermination()
    return query


def read_sink(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """All batch folders of a sink, as one table (the batch id column dropped)."""
    df = read_written(spark, f"{root}/{name}")
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def ingest_fill_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                       available_now: bool = True):
    """Split the stream into the clean sink and the quarantine sink under ``root``."""
    writer = _batch_writer({"clean": clean.clean_fills, "quarantine": clean.quarantined_fills}, root)
    return _run(read_fill_stream(spark, source), writer, checkpoint, available_now)


def maintain_days(spark: SparkSession, source: str, tables: DayTables, sentiment: DataFrame, available_now: bool = True):
    """Bring the account-day and market-day tables up to date with every micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        tables.merge(batch, sentiment, f"stream-{batch_id}")

    return _run(read_fill_stream(spark, source), write, f"{tables.root}/_checkpoint", available_now)
