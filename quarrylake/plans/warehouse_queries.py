"""Published warehouse queries over a staging folder: views, models and checks.

Every function takes ``(spark, staging_root)`` and returns a lazy DataFrame over
the whole staging tables in that folder. ``run_ts`` fixes the run instant the
outputs' ``version`` column stands for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrylake.operators import quality as Q
from quarrylake.plans.models import ModelSet
from quarrylake.session import RunContext


def models(spark: SparkSession, root: str, run_ts=None) -> ModelSet:
    return ModelSet(spark, root, RunContext.at(run_ts))


# ------------------------------------------------------------------ bronze views
def current_mines(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).current_mines


def current_production_logs(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).current_production_logs


def current_equipment_sensors(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).current_equipment_sensors


def current_weather(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).current_weather


# ------------------------------------------------------------------ silver and gold
def daily_mine_production(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    return models(spark, root, run_ts).daily_mine_production


def daily_equipment(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    return models(spark, root, run_ts).daily_equipment


def daily_weather(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    return models(spark, root, run_ts).daily_weather


def daily_production_metrics(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    return models(spark, root, run_ts).daily_production_metrics


def monthly_rainy_metrics(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    return models(spark, root, run_ts).monthly_rainy_metrics


# ------------------------------------------------------------------ log and mine joins
def enriched_production_logs(spark: SparkSession, root: str) -> DataFrame:
    """Each current log with its current mine's code, name and status."""
    m = models(spark, root)
    mines = m.current_mines.select("mine_id", "mine_code", "mine_name", "operational_status")
    return (m.current_production_logs
            .join(mines, "mine_id", "left")
            .select("log_id", "date", "mine_id", "shift", "tons_extracted", "quality_grade",
                    "mine_code", "mine_name", "operational_status"))


def orphan_production_logs(spark: SparkSession, root: str) -> DataFrame:
    """Current logs whose mine never occurs in the mines table."""
    m = models(spark, root)
    known = m.staging("mines").select("mine_id").distinct()
    return (m.current_production_logs.join(known, "mine_id", "left_anti")
            .select("log_id", "date", "mine_id", "tons_extracted"))


def negative_log_report(spark: SparkSession, root: str) -> DataFrame:
    """Current logs with negative tonnage: the anomalies the daily totals clamp away."""
    return (enriched_production_logs(spark, root)
            .where(F.col("tons_extracted") < 0)
            .select("log_id", "date", "mine_id", "mine_code", "shift", "tons_extracted"))


# ------------------------------------------------------------------ checks
def check_negative_production(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    return Q.check_non_negative(models(spark, root, run_ts).daily_production_metrics,
                                "total_production_daily")


def check_utilization_range(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    return Q.check_range(models(spark, root, run_ts).daily_production_metrics,
                         "equipment_utilization", 0.0, 1.0)


def check_weather_coverage(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    m = models(spark, root, run_ts)
    return Q.check_coverage(m.mine_day_rollup, m.daily_weather, "date", ["date", "mine_id"])


def quality_checks(dpm: DataFrame, dmp: DataFrame, dw: DataFrame) -> dict[str, DataFrame]:
    """The three published checks over gold and silver tables."""
    return {
        Q.CHECK_NON_NEGATIVE: Q.check_non_negative(dpm, "total_production_daily"),
        Q.CHECK_UTILIZATION: Q.check_range(dpm, "equipment_utilization", 0.0, 1.0),
        Q.CHECK_COVERAGE: Q.check_coverage(dmp, dw, "date", ["date", "mine_id"]),
    }


def quality_report(dpm: DataFrame, dmp: DataFrame, dw: DataFrame) -> DataFrame:
    """The three checks' violation counts, reading the gold table once.

    Both gold checks are conditional counts of one aggregation over the daily
    gold rows; the coverage check counts the anti join of mine-days with weather
    days. The one-row results are unpivoted and stacked into the report.
    """
    total = F.col("total_production_daily")
    util = F.col("equipment_utilization")
    gold = dpm.agg(F.count_if(total < 0).alias("neg"),
                   F.count_if((util < 0) | (util > 1)).alias("util"))
    gold_rows = gold.select(F.explode(F.array(
        F.struct(F.lit(Q.CHECK_NON_NEGATIVE).alias("check_name"), F.col("neg").alias("v")),
        F.struct(F.lit(Q.CHECK_UTILIZATION).alias("check_name"), F.col("util").alias("v")),
    )).alias("c")).select("c.check_name", "c.v")
    coverage = (Q.check_coverage(dmp, dw, "date", ["date", "mine_id"])
                .agg(F.count(F.lit(1)).alias("v"))
                .select(F.lit(Q.CHECK_COVERAGE).alias("check_name"), "v"))
    stacked = gold_rows.unionByName(coverage)
    return stacked.select("check_name", F.col("v").cast("bigint").alias("violations"),
                          (F.col("v") == 0).alias("passed"))


def data_quality_report(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """The check report (not raising; the refresh jobs raise after writing it)."""
    m = models(spark, root, run_ts)
    return quality_report(m.daily_production_metrics, m.mine_day_rollup, m.daily_weather)
