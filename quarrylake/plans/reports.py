"""Operational reports over the staging tables and the models.

Monthly rollups, gap runs, load audits and revision audits. Each function takes
``(spark, staging_root)`` and returns a lazy DataFrame over the whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarrylake.functions.scalar import (
    is_rainy, month_key, same_value, utc_date, wall_clock_text,
)
from quarrylake.operators import aggregates as A
from quarrylake.operators import levels
from quarrylake.operators.dedup import earliest_per_key, first_and_latest
from quarrylake.operators.relational import date_gaps
from quarrylake.plans.models import ACTIVE_STATUS, ModelSet, daily_equipment_counts
from quarrylake.schemas import NATURAL_KEYS
from quarrylake.session import RunContext
from quarrylake.sources import weather_api

#: Zone of the operations' wall clock for load-time text.
LOCAL_ZONE = "Asia/Jakarta"


def _models(spark: SparkSession, root: str) -> ModelSet:
    return ModelSet(spark, root, RunContext.at())


def _rain_classes(df: DataFrame, keys: list[str], value: str, precip: str) -> DataFrame:
    return (df.groupBy(*keys)
              .agg(A.rainy_mean(value, precip).alias("rainy_days_production"),
                   A.dry_mean(value, precip).alias("non_rainy_days_production")))


# ------------------------------------------------------------------ production
def monthly_mine_production(spark: SparkSession, root: str) -> DataFrame:
    """Per mine and month: mine-days, anomaly days, tons and tonnage-weighted quality."""
    dmp = _models(spark, root).mine_day_rollup
    qw, w = A.weighted_mean_parts("avg_quality_grade", "total_tons_extracted")
    agg = (dmp.groupBy("mine_id", month_key("date").alias("month"))
              .agg(F.count(F.lit(1)).alias("production_days"),
                   F.count_if(F.col("has_anomaly")).alias("anomaly_days"),
                   F.sum("total_tons_extracted").alias("total_tons"),
                   qw.alias("_qw"), w.alias("_w")))
    return agg.select("mine_id", "month", "production_days", "anomaly_days", "total_tons",
                      A.finish_weighted_mean("_qw", "_w").alias("avg_quality_grade"))


def monthly_rainy_metrics_by_mine(spark: SparkSession, root: str) -> DataFrame:
    """Per mine and month: mean daily tons on rainy and dry days at the central weather station."""
    m = _models(spark, root)
    days = m.mine_day_rollup.select("mine_id", "date", "total_tons_extracted").join(
        m.daily_weather.select("date", "precipitation_sum"), "date", "left")
    return _rain_classes(days.withColumn("month", month_key("date")), ["mine_id", "month"],
                         "total_tons_extracted", "precipitation_sum")


def mine_local_rainy_metrics(spark: SparkSession, root: str) -> DataFrame:
    """As ``monthly_rainy_metrics_by_mine`` but with each mine's own site weather."""
    m = _models(spark, root)
    site = weather_api.weather_by_site_daily(m.staging("weather_responses"))
    days = m.mine_day_rollup.select("mine_id", "date", "total_tons_extracted").join(
        site.select("mine_id", "date", "precipitation_sum"), ["mine_id", "date"], "left")
    return _rain_classes(days.withColumn("month", month_key("date")), ["mine_id", "month"],
                         "total_tons_extracted", "precipitation_sum")


def production_lost_without_weather(spark: SparkSession, root: str) -> DataFrame:
    """Per date without weather: mine-days and tons that drop out of the daily gold table."""
    m = _models(spark, root)
    lost = m.mine_day_rollup.join(m.daily_weather.select("date"), "date", "left_anti")
    return (lost.groupBy("date")
                .agg(F.count(F.lit(1)).alias("mine_days"),
                     F.sum("total_tons_extracted").alias("total_tons")))


def rain_effect_overall(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history mean daily production on rainy and dry days, and their gap."""
    dpm = _models(spark, root).daily_production_metrics
    known = dpm.where(F.col("total_production_daily").isNotNull()
                      & F.col("precipitation_sum").isNotNull())
    rainy = is_rainy("precipitation_sum")
    agg = known.agg(F.count_if(rainy).alias("rainy_days"),
                    F.count_if(~rainy).alias("dry_days"),
                    A.conditional_mean("total_production_daily", rainy).alias("rainy_mean"),
                    A.conditional_mean("total_production_daily", ~rainy).alias("dry_mean"))
    return agg.withColumn("dry_minus_rainy", F.col("dry_mean") - F.col("rainy_mean"))


def production_load_lag(spark: SparkSession, root: str) -> DataFrame:
    """Logs by days between production date and the UTC date of their first load."""
    logs = _models(spark, root).staging("production_logs")
    first = earliest_per_key(logs, NATURAL_KEYS["production_logs"])
    lag = F.datediff(utc_date("ingested_at"), F.col("date")).cast("int")
    return first.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("logs"))


def corrected_production_logs(spark: SparkSession, root: str) -> DataFrame:
    """Logs staged in more than one version: version count, first and current tons."""
    logs = _models(spark, root).staging("production_logs")
    fl = first_and_latest(logs, NATURAL_KEYS["production_logs"], ["tons_extracted", "date"])
    return (fl.where(F.col("versions") >= 2)
              .select("log_id", F.col("versions").cast("bigint"),
                      F.col("first.tons_extracted").alias("first_tons"),
                      F.col("current.tons_extracted").alias("current_tons"),
                      (~same_value("first.date", "current.date")).alias("date_changed")))


# ------------------------------------------------------------------ mines
def mine_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per mine: staged loads, distinct statuses it has had, and its current status."""
    m = _models(spark, root)
    mines = m.staging("mines")
    agg = (mines.groupBy("mine_id")
                .agg(F.count_distinct("version").alias("loads"),
                     F.count_distinct("operational_status").alias("statuses")))
    current = m.current_mines.select("mine_id", F.col("operational_status").alias("current_status"))
    return agg.join(current, "mine_id", "left").select(
        "mine_id", F.col("loads").cast("bigint"), F.col("statuses").cast("bigint"),
        "current_status")


# ------------------------------------------------------------------ equipment
def monthly_equipment_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and month: days reported, mean daily active rate, mean daily fuel."""
    de = _models(spark, root).daily_equipment
    return (de.groupBy("equipment_id", month_key("date").alias("month"))
              .agg(F.count(F.lit(1)).alias("machine_days"),
                   F.avg("active_rate").alias("mean_active_rate"),
                   F.avg("avg_fuel_consumption").alias("mean_fuel")))


def equipment_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per machine: runs of days without any reading between its first and last day."""
    de = _models(spark, root).daily_equipment
    return date_gaps(de.select("equipment_id", "date"), "date", ["equipment_id"], unique=True)


def sensor_status_values(spark: SparkSession, root: str) -> DataFrame:
    """Profile of raw status texts in current readings; which count as active."""
    cur = _models(spark, root).current_equipment_sensors
    return (cur.groupBy("status").agg(F.count(F.lit(1)).alias("readings"))
               .withColumn("counts_as_active",
                           F.coalesce(F.col("status") == F.lit(ACTIVE_STATUS), F.lit(False))))


def duplicate_sensor_readings(spark: SparkSession, root: str) -> DataFrame:
    """Reading keys staged more than once, and whether the copies disagree.

    ``min`` and ``max`` of (status, fuel) are equal exactly when all copies
    agree (NULL equal to NULL, NaN equal to NaN), so one pass over the table
    answers copies, versions and disagreement. Rows are dealt out by key once; the counts per
    version and then per key need no other shuffle.
    """
    sensors = _models(spark, root).staging("equipment_sensors")
    pair = F.struct("status", "fuel_consumption")
    key = ["timestamp", "equipment_id"]
    agg = (sensors.select(*key, "version", pair.alias("_pair")).repartition(*key)
                  .groupBy(*key, "version")
                  .agg(F.count(F.lit(1)).alias("_n"), F.min("_pair").alias("_lo"), F.max("_pair").alias("_hi"))
                  .groupBy(*key)
                  .agg(F.sum("_n").alias("copies"), F.count("version").alias("versions"),
                       F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")))
    return (agg.where(F.col("copies") > 1)
               .select("timestamp", "equipment_id", "copies",
                       F.col("versions").cast("bigint"),
                       (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("values_differ")))


# ------------------------------------------------------------------ weather
def weather_date_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of calendar days with no weather record between the first and last day.

    The input holds one row per calendar day, so the single ordered window it
    needs is bounded by the calendar span, not by the volume of staged rows.
    """
    dw = _models(spark, root).daily_weather
    return date_gaps(dw.select("date"), "date", unique=True)


def weather_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Weather days fetched in several versions; first versus current precipitation."""
    weather = _models(spark, root).staging("weather")
    fl = first_and_latest(weather, NATURAL_KEYS["weather"], ["precipitation_sum"])
    return (fl.where(F.col("versions") >= 2)
              .select("time", F.col("versions").cast("bigint").alias("fetches"),
                      F.col("first.precipitation_sum").alias("first_precipitation"),
                      F.col("current.precipitation_sum").alias("current_precipitation"),
                      (~same_value("first.precipitation_sum", "current.precipitation_sum"))
                      .alias("precipitation_changed")))


def weather_by_site_daily(spark: SparkSession, root: str) -> DataFrame:
    return weather_api.weather_by_site_daily(_models(spark, root).staging("weather_responses"))


def site_weather_refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    return weather_api.site_weather_refetch_changes(
        _models(spark, root).staging("weather_responses"))


def site_monthly_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Per site and month: rainy, dry and unknown days and total rain from its own weather."""
    site = weather_by_site_daily(spark, root)
    rainy = is_rainy("precipitation_sum")
    return (site.groupBy("mine_id", month_key("date").alias("month"))
                .agg(F.count_if(rainy).alias("rainy_days"),
                     F.count_if(~rainy).alias("dry_days"),
                     F.count_if(F.col("precipitation_sum").isNull()).alias("unknown_days"),
                     F.sum("precipitation_sum").alias("total_precipitation")))


# ------------------------------------------------------------------ loads
def staging_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per staging table and load version: rows, distinct records and local load time."""
    m = _models(spark, root)
    parts = []
    for table in ("mines", "production_logs", "equipment_sensors", "weather"):
        keys = NATURAL_KEYS[table]
        # sorting the records of a load takes less memory than a hash table of them
        repeats = Window.partitionBy("version", *keys).orderBy("ingested_at")
        known = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
        df = m.staging(table).select("version", "ingested_at", ((F.row_number().over(repeats) == 1) & known).alias("is_first"))
        parts.append(df.groupBy("version")
                       .agg(F.count(F.lit(1)).alias("rows"),
                            F.count_if("is_first").alias("distinct_keys"),
                            F.min("ingested_at").alias("first_ingested_at"))
                       .select(F.lit(table).alias("table_name"), "version", "rows",
                               "distinct_keys", "first_ingested_at"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "version", "rows",
                      F.col("distinct_keys").cast("bigint"), "first_ingested_at",
                      wall_clock_text("first_ingested_at", LOCAL_ZONE).alias("loaded_at_local"))


# ------------------------------------------------------------------ source metadata
def ingest_weather_responses(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    m = ModelSet(spark, root, RunContext.at(run_ts))
    return weather_api.ingest_weather_responses(m.staging("weather_responses"), m.run)


def reject_weather_responses(spark: SparkSession, root: str) -> DataFrame:
    return weather_api.reject_weather_responses(_models(spark, root).staging("weather_responses"))


def source_type_mapping(spark: SparkSession, root: str) -> DataFrame:
    from quarrylake.sources.source_metadata import source_type_mapping as mapping
    return mapping(_models(spark, root).staging("source_columns"))


def infer_dedup_key(spark: SparkSession, root: str) -> DataFrame:
    from quarrylake.sources.source_metadata import infer_dedup_key as infer
    return infer(_models(spark, root).staging("source_columns"))


# ------------------------------------------------------------------ further reports
def shift_production_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per mine, month and shift: logs, clamped tons and negative logs.

    Shift text arrives with stray case and spaces ('day', 'NIGHT', 'Night '); it is
    normalised to lower case without surrounding spaces, so each shift is one row.
    """
    from quarrylake.functions.scalar import clamp_non_negative
    logs = _models(spark, root).current_production_logs
    shift = F.lower(F.trim(F.col("shift")))
    return (logs.groupBy("mine_id", month_key("date").alias("month"), shift.alias("shift"))
                .agg(F.count(F.lit(1)).alias("logs"),
                     F.sum(clamp_non_negative("tons_extracted")).cast("double")
                     .alias("total_tons"),
                     F.count_if(F.col("tons_extracted") < 0).alias("negative_logs")))


def negative_fuel_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and month: current readings with negative fuel, which daily means keep."""
    cur = _models(spark, root).current_equipment_sensors
    from quarrylake.plans.models import sensor_day
    fuel = F.col("fuel_consumption")
    neg = cur.where((fuel < 0) & ~F.isnan(fuel)).select(
        "equipment_id", month_key(sensor_day()).alias("month"), fuel.alias("fuel"))
    return (neg.groupBy("equipment_id", "month")
               .agg(F.count(F.lit(1)).alias("readings"), F.min("fuel").alias("lowest_fuel")))


def equipment_status_time_share(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and day: share of observed time in the exact 'active' status.

    Each current reading holds its status until the machine's next reading that
    day; the day's last reading holds until midnight. Observed time runs from the
    day's first reading to midnight. This weights readings by time where the
    daily active rate weights them by count. The window is per machine and day,
    so a machine that sends a large share of all readings still spreads over
    many tasks.
    """
    from pyspark.sql import Window
    cur = _models(spark, root).current_equipment_sensors
    from quarrylake.plans.models import sensor_day
    ts = F.col("timestamp").try_cast("timestamp_ntz")
    rows = (cur.select(sensor_day().alias("date"), "equipment_id", "status", "timestamp", ts.alias("_t"))
               .where(F.col("date").isNotNull() & F.col("_t").isNotNull()))
    w = Window.partitionBy("equipment_id", "date").orderBy("_t", "timestamp", "status")
    midnight = F.date_add("date", 1).cast("timestamp_ntz")
    # zone-less times: differences carry no zone or daylight-saving shift
    held = F.timestamp_diff("MICROSECOND", F.col("_t"),
                            F.coalesce(F.lead("_t").over(w), midnight)) / F.lit(1_000_000.0)
    spans = rows.withColumn("_held", held)
    agg = (spans.groupBy("date", "equipment_id")
                .agg(F.count(F.lit(1)).alias("readings"),
                     F.sum("_held").alias("observed_seconds"),
                     F.sum(F.when(F.col("status") == F.lit(ACTIVE_STATUS), F.col("_held"))
                           .otherwise(F.lit(0.0))).alias("active_seconds")))
    return agg.withColumn("active_time_share",
                          F.when(F.col("observed_seconds") > 0,
                                 F.col("active_seconds") / F.col("observed_seconds")))


# ------------------------------------------------------------------ lasting changes
def level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which a mine's daily tons or a machine's daily fuel moved to a new lasting level."""
    m = _models(spark, root)
    tons = m.mine_day_rollup.select(F.lit("mine_tons").alias("series"), F.col("mine_id").cast("string").alias("series_id"),
                                    "date", F.col("total_tons_extracted").alias("value"))
    fuel = daily_equipment_counts(m.current_dated_sensors).select(
        F.lit("machine_fuel").alias("series"), F.col("equipment_id").alias("series_id"), "date",
        F.col("raw_avg_fuel").alias("value"))
    return levels.level_shifts(tons.unionByName(fuel), ["series", "series_id"])
