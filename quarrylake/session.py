"""Spark session settings and run context shared by every job.

Every job in the library takes its run time (``run_ts``) as an argument so that a
rerun with the same inputs writes the same rows. The helpers here build a session
tuned for the workload and resolve the shared checkpoint folder the cluster names.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Settings every session of the library should carry. AQE re-plans joins with
#: runtime sizes (a small side becomes a broadcast only once its real size is
#: known), coalesces tiny shuffle partitions and splits skewed ones.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quarrylake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if not key.startswith("spark.ui") and not key.startswith("spark.driver"):
            try:
                spark.conf.set(key, value)
            except Exception:  # static settings of a session built elsewhere stay as they are
                pass
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder for staged writes.

    ``spark.checkpoint.dir`` when the cluster names one; otherwise a folder under
    the session's warehouse directory (the shared table storage), which is then
    recorded as the session's checkpoint folder.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return ensure_checkpoint_dir(spark, f"{warehouse.rstrip('/')}/_checkpoints")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only where none is set."""
    current = checkpoint_dir(spark)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


@dataclass(frozen=True)
class RunContext:
    """The instant a run stands for; ``version`` is its whole Unix seconds."""

    run_ts: _dt.datetime

    @staticmethod
    def at(run_ts: _dt.datetime | str | None = None) -> "RunContext":
        if run_ts is None:
            run_ts = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
        elif isinstance(run_ts, str):
            run_ts = _dt.datetime.fromisoformat(run_ts)
        if run_ts.tzinfo is None:
            run_ts = run_ts.replace(tzinfo=_dt.timezone.utc)
        return RunContext(run_ts.astimezone(_dt.timezone.utc))

    @property
    def version(self) -> int:
        epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        return (self.run_ts - epoch) // _dt.timedelta(seconds=1)

    def ts_col(self) -> Column:
        """The run instant as a TIMESTAMP literal."""
        epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
        micros = (self.run_ts - epoch) // _dt.timedelta(microseconds=1)
        return F.timestamp_micros(F.lit(micros).cast("bigint"))

    def version_col(self) -> Column:
        return F.lit(self.version).cast("bigint")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder (a reliable checkpoint).

    Used where a small derived frame feeds several branches of one plan, so the
    plan below it runs once instead of once per branch.
    """
    spark = df.sparkSession
    shared_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_checkpoint_dir(spark))
    return df.checkpoint(eager=True)
