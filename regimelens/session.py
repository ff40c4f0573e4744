"""Session helpers: a tuned builder and the shared folder for durable outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "regimelens.output.dir"


def build_session(master: str | None = None, app_name: str = "regimelens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs rely on.

    Session time zone is pinned to UTC so that nothing depends on the host; the
    fill times are wall-clock values and are kept as TIMESTAMP_NTZ throughout.
    AQE is on so that joins against small dimension tables become broadcasts at
    run time, and skewed shuffle partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when the session names none.

    The configured folder comes first: it stays the same from session to session, while the
    one in use is a new folder inside it each time.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables, which every executor must be able to reach.

    ``regimelens.output.dir`` wins; otherwise it is a ``regimelens`` folder inside the
    shared checkpoint folder.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError(
            "No output folder: set regimelens.output.dir or spark.checkpoint.dir "
            "to a folder that every executor can reach.")
    return base.rstrip("/") + "/regimelens"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once for iterative or repeated use, cutting its lineage.

    The rows are written to the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``), so a lost executor re-reads them instead of
    recomputing the whole plan.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise ValueError("Set spark.checkpoint.dir to a folder that every executor can reach.")
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
