"""The warehouse models: current-state views, daily silver tables and gold tables.

Each model is a function of DataFrames, so the same code serves a batch rebuild,
an incremental upsert and the streaming jobs. ``ModelSet`` wires them over the
staging tables of one warehouse folder and builds each model once per run.

Plan notes (checked with ``explain``):

* ``daily_mine_production`` aggregates the current logs before joining the mine
  names, so the join sees one row per mine-day instead of one per log; current
  mines are unique on ``mine_id``, so the order changes no result.
* The gold tables join day-level rollups (one row per day) onto the weather
  spine; their size is bounded by the calendar, so AQE broadcasts them. Gold
  reads the mine-day rollup before mine enrichment, so its plan never resolves
  the current mines.
* ``daily_equipment`` keeps two exchanges on purpose: readings are dealt out by
  (date, equipment_id), which serves version resolution and the daily rollup, and
  the fill window is on equipment_id over one row per machine-day. One exchange on
  equipment_id alone would serve both, but would send every reading of a machine
  to one task; a machine that sends a third of all readings would then stall the
  stage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrylake.functions.scalar import clamp_non_negative, month_key, nan_to_null
from quarrylake.operators import aggregates as A
from quarrylake.operators.dedup import latest_per_key
from quarrylake.operators.relational import align_on_spine, enrich_dimension, forward_fill
from quarrylake.schemas import NATURAL_KEYS
from quarrylake.session import RunContext
from quarrylake.sources.tables import Warehouse

ACTIVE_STATUS = "active"


# ---------------------------------------------------------------- bronze
def current_mines(mines: DataFrame) -> DataFrame:
    return latest_per_key(mines, NATURAL_KEYS["mines"])


def current_production_logs(logs: DataFrame) -> DataFrame:
    return latest_per_key(logs, NATURAL_KEYS["production_logs"])


def current_equipment_sensors(sensors: DataFrame) -> DataFrame:
    return latest_per_key(sensors, NATURAL_KEYS["equipment_sensors"])


def sensor_day(timestamp_col: str = "timestamp"):
    """Day of a reading: the first ten characters of its zone-less time text."""
    return F.try_to_date(F.substring(F.col(timestamp_col), 1, 10))


def current_dated_sensors(sensors: DataFrame) -> DataFrame:
    """The current readings whose day is known, with those of a machine's day in one partition."""
    return latest_per_key(sensors.where(sensor_day().isNotNull()), NATURAL_KEYS["equipment_sensors"],
                          together=[sensor_day(), F.col("equipment_id")])


def current_weather(weather: DataFrame) -> DataFrame:
    return latest_per_key(weather, NATURAL_KEYS["weather"])


# ---------------------------------------------------------------- silver
def daily_mine_production_rollup(logs: DataFrame) -> DataFrame:
    """Per (date, mine_id): clamped tons, anomaly flag, weighted quality, freshness."""
    qw, w = A.weighted_mean_parts("quality_grade", "tons_extracted")
    agg = (logs.groupBy("date", "mine_id")
               .agg(A.grouped_sum(clamp_non_negative("tons_extracted")).alias("_tons"),
                    A.anomaly_flag("tons_extracted").alias("has_anomaly"),
                    qw.alias("_qw"), w.alias("_w"),
                    A.carry_freshness().alias("ingested_at")))
    return agg.select(
        "date", "mine_id",
        F.col("_tons").cast("double").alias("total_tons_extracted"),
        "has_anomaly",
        A.finish_weighted_mean("_qw", "_w").alias("avg_quality_grade"),
        "ingested_at",
    )


def daily_mine_production(cur_logs: DataFrame, cur_mines: DataFrame,
                          run: RunContext) -> DataFrame:
    """Per mine and day; logs of mines the mines table lacks keep NULL code and name."""
    rollup = daily_mine_production_rollup(cur_logs)
    joined = enrich_dimension(rollup, cur_mines, "mine_id", ["mine_code", "mine_name"])
    return joined.select(
        "date", "mine_id", "mine_code", "mine_name", "total_tons_extracted",
        "has_anomaly", "avg_quality_grade", "ingested_at",
        run.version_col().alias("version"),
    )


def daily_equipment_counts(cur_sensors: DataFrame) -> DataFrame:
    """Per (date, equipment_id): reading counts, exact-'active' share, raw mean fuel."""
    readings = cur_sensors.select(
        sensor_day().alias("date"), "equipment_id", "status",
        nan_to_null("fuel_consumption").alias("fuel"), "ingested_at")
    is_active = F.col("status") == F.lit(ACTIVE_STATUS)
    agg = (readings.where(F.col("date").isNotNull())
                   .groupBy("date", "equipment_id")
                   .agg(A.conditional_count(is_active).alias("active_count"),
                        F.count(F.lit(1)).alias("total_count"),
                        A.grouped_mean("fuel").alias("raw_avg_fuel"),
                        A.carry_freshness().alias("ingested_at")))
    return agg.withColumn(
        "active_rate", (F.col("active_count") / F.col("total_count")).cast("double"))


def daily_equipment(cur_sensors: DataFrame, run: RunContext) -> DataFrame:
    """Per machine and day, with mean fuel filled from the machine's last known day."""
    counts = daily_equipment_counts(cur_sensors)
    filled = forward_fill(counts, ["equipment_id"], "date", "raw_avg_fuel",
                          out="avg_fuel_consumption")
    return filled.select(
        "date", "equipment_id", "active_count", "total_count", "active_rate",
        "avg_fuel_consumption", "ingested_at", run.version_col().alias("version"))


def daily_weather(cur_weather: DataFrame, run: RunContext) -> DataFrame:
    """Per day: mean temperature and total precipitation, NaN read as NULL."""
    rows = cur_weather.select(
        F.try_to_date(F.substring("time", 1, 10)).alias("date"),
        nan_to_null("temperature_2m_mean").alias("t"),
        nan_to_null("precipitation_sum").alias("p"), "ingested_at")
    agg = (rows.where(F.col("date").isNotNull())
               .groupBy("date")
               .agg(A.grouped_mean("t").alias("temperature_2m_mean"),
                    A.grouped_sum("p").alias("precipitation_sum"),
                    A.carry_freshness().alias("ingested_at")))
    return agg.select("date", "temperature_2m_mean", "precipitation_sum", "ingested_at",
                      run.version_col().alias("version"))


# ---------------------------------------------------------------- gold
def production_by_day(dmp: DataFrame) -> DataFrame:
    """Roll mine-days up to days, re-weighting each mine-day's quality by its tons."""
    qw, w = A.weighted_mean_parts("avg_quality_grade", "total_tons_extracted")
    agg = (dmp.groupBy("date")
              .agg(A.grouped_sum("total_tons_extracted").alias("total_production_daily"),
                   qw.alias("_qw"), w.alias("_w"),
                   A.any_true("has_anomaly").alias("has_anomaly")))
    return agg.select("date", "total_production_daily",
                      A.finish_weighted_mean("_qw", "_w").alias("average_quality_grade"),
                      "has_anomaly")


def equipment_by_day(de: DataFrame) -> DataFrame:
    """Fleet figures per day: every machine counts once, whatever its readings."""
    return (de.groupBy("date")
              .agg(A.grouped_mean("active_rate").alias("equipment_utilization"),
                   A.grouped_mean("avg_fuel_consumption").alias("equipment_avg_fuel_consumption")))


GOLD_DAILY_COLUMNS = [
    "date", "temperature_2m_mean", "precipitation_sum", "equipment_utilization",
    "equipment_avg_fuel_consumption", "total_production_daily", "average_quality_grade",
    "has_anomaly", "ingested_at",
]


def daily_production_metrics(dw: DataFrame, dmp: DataFrame, de: DataFrame,
                             run: RunContext) -> DataFrame:
    """One row per weather day; production days without weather drop out."""
    spine = dw.select("date", "temperature_2m_mean", "precipitation_sum", "ingested_at")
    joined = align_on_spine(spine, "date", production_by_day(dmp), equipment_by_day(de))
    return joined.select(*GOLD_DAILY_COLUMNS, run.version_col().alias("version"))


def monthly_rainy_metrics(dpm: DataFrame, run: RunContext) -> DataFrame:
    """Per month: mean daily production on rainy days and on dry days."""
    agg = (dpm.groupBy(month_key("date").alias("month"))
              .agg(A.rainy_mean("total_production_daily", "precipitation_sum")
                   .alias("rainy_days_production"),
                   A.dry_mean("total_production_daily", "precipitation_sum")
                   .alias("non_rainy_days_production"),
                   A.carry_freshness().alias("ingested_at")))
    return agg.select("month", "rainy_days_production", "non_rainy_days_production",
                      "ingested_at", run.version_col().alias("version"))


# ---------------------------------------------------------------- wiring
class ModelSet:
    """All models over the staging tables of one warehouse folder, built lazily."""

    def __init__(self, spark: SparkSession, root: str, run: RunContext | None = None,
                 staging: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.warehouse = Warehouse(spark, root)
        self.run = run or RunContext.at()
        self._staging = dict(staging or {})

    def staging(self, name: str) -> DataFrame:
        if name not in self._staging:
            self._staging[name] = self.warehouse.table(name)
        return self._staging[name]

    @cached_property
    def current_mines(self) -> DataFrame:
        return current_mines(self.staging("mines"))

    @cached_property
    def current_production_logs(self) -> DataFrame:
        return current_production_logs(self.staging("production_logs"))

    @cached_property
    def current_equipment_sensors(self) -> DataFrame:
        return current_equipment_sensors(self.staging("equipment_sensors"))

    @cached_property
    def current_dated_sensors(self) -> DataFrame:
        return current_dated_sensors(self.staging("equipment_sensors"))

    @cached_property
    def current_weather(self) -> DataFrame:
        return current_weather(self.staging("weather"))

    @cached_property
    def daily_mine_production(self) -> DataFrame:
        return daily_mine_production(self.current_production_logs, self.current_mines, self.run)

    @cached_property
    def mine_day_rollup(self) -> DataFrame:
        """The mine-day measures without mine names: same rows as ``daily_mine_production``.

        Consumers that need no names read this, so their plans skip resolving the
        current mines (an outer join Catalyst cannot drop on its own).
        """
        return daily_mine_production_rollup(self.current_production_logs)

    @cached_property
    def daily_equipment(self) -> DataFrame:
        return daily_equipment(self.current_dated_sensors, self.run)

    @cached_property
    def daily_weather(self) -> DataFrame:
        return daily_weather(self.current_weather, self.run)

    @cached_property
    def daily_production_metrics(self) -> DataFrame:
        return daily_production_metrics(self.daily_weather, self.mine_day_rollup,
                                        self.daily_equipment, self.run)

    @cached_property
    def monthly_rainy_metrics(self) -> DataFrame:
        return monthly_rainy_metrics(self.daily_production_metrics, self.run)
