"""Production forecasts: the daily gold series and one series per mine.

The daily series forecasts ``total_production_daily`` with the day's
precipitation as regressor; the per-mine series forecast each mine's daily tons
with the central weather station's precipitation. Both publish the actual days
labelled ``actual`` and 365 scored days labelled ``predicted``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrylake.operators import forecast as FC
from quarrylake.operators.relational import labelled_union
from quarrylake.plans.models import ModelSet
from quarrylake.session import RunContext, cut_lineage

REGRESSOR = "precipitation_sum"
ACTUAL = "actual"
PREDICTED = "predicted"


def _models(spark: SparkSession, root: str) -> ModelSet:
    return ModelSet(spark, root, RunContext.at())


# ------------------------------------------------------------------ daily gold series
def daily_training_frame(dpm: DataFrame) -> DataFrame:
    return FC.training_frame(dpm, "date", "total_production_daily", [REGRESSOR])


def publish_forecast(history: DataFrame, params: DataFrame, series: list[str],
                     y_name: str) -> DataFrame:
    """Actual rows of ``history`` plus scored horizon rows, labelled."""
    future = FC.future_calendar(history, [REGRESSOR], series)
    scored = FC.score(future, params, [REGRESSOR], series)
    actual = history.select(*series, F.col("ds").alias("date"), F.col("y").alias(y_name),
                            F.col(REGRESSOR),
                            F.lit(None).cast("double").alias(f"{REGRESSOR}_effect"))
    predicted = scored.select(*series, F.col("ds").alias("date"), F.col("yhat").alias(y_name),
                              F.col(REGRESSOR), F.col(f"{REGRESSOR}_effect"))
    out = labelled_union([(ACTUAL, actual), (PREDICTED, predicted)])
    return out.select(*series, "date", y_name, REGRESSOR, f"{REGRESSOR}_effect", "label")


def forecast_training_frame(spark: SparkSession, root: str) -> DataFrame:
    return daily_training_frame(_models(spark, root).daily_production_metrics)


def forecast_last_regressor(spark: SparkSession, root: str) -> DataFrame:
    return FC.last_regressor(forecast_training_frame(spark, root), REGRESSOR)


def forecast_future_calendar(spark: SparkSession, root: str) -> DataFrame:
    return FC.future_calendar(forecast_training_frame(spark, root), [REGRESSOR])


def forecast_fit_parameters(spark: SparkSession, root: str) -> DataFrame:
    return FC.fit_parameters(forecast_training_frame(spark, root), [REGRESSOR])


def forecast_scores(spark: SparkSession, root: str) -> DataFrame:
    """Model components on history and horizon days of the daily series."""
    frame = cut_lineage(forecast_training_frame(spark, root))
    params = FC.fit_parameters(frame, [REGRESSOR])
    history = frame.select("ds", REGRESSOR).withColumn("label", F.lit(ACTUAL))
    future = FC.future_calendar(frame, [REGRESSOR]).withColumn("label", F.lit(PREDICTED))
    return FC.score(history.unionByName(future), params, [REGRESSOR])


def production_forecast(spark: SparkSession, root: str) -> DataFrame:
    frame = cut_lineage(forecast_training_frame(spark, root))
    params = FC.fit_parameters(frame, [REGRESSOR])
    return publish_forecast(frame, params, [], "total_production_daily")


# ------------------------------------------------------------------ other rain
def rain_scenarios(calendar: DataFrame, dw: DataFrame) -> DataFrame:
    """The days of ``calendar`` once per assumption about their precipitation.

    ``last_value`` holds the calendar's own figure, ``last_year`` repeats that of 365 days
    earlier (the calendar's where there is none), and ``dry`` is without rain.
    """
    year_ago = dw.select(F.date_add("date", 365).alias("ds"), F.col(REGRESSOR).alias("_year_ago"))
    days = calendar.join(year_ago, "ds", "left")
    assumed = F.array(*[F.struct(F.lit(name).alias("scenario"), rain.cast("double").alias("rain")) for name, rain in (
        ("last_value", F.col(REGRESSOR)),
        ("last_year", F.coalesce("_year_ago", REGRESSOR)),
        ("dry", F.lit(0.0)))])
    return days.select("ds", F.explode(assumed).alias("_a")).select(
        "_a.scenario", "ds", F.col("_a.rain").alias(REGRESSOR))


def forecast_rain_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Next year's daily production if rain stays, repeats last year's, or fails to come."""
    m = _models(spark, root)
    frame = cut_lineage(daily_training_frame(m.daily_production_metrics))
    params = FC.fit_parameters(frame, [REGRESSOR])
    days = rain_scenarios(FC.future_calendar(frame, [REGRESSOR]), m.daily_weather)
    return FC.score(days, params, [REGRESSOR]).select(
        "scenario", F.col("ds").alias("date"), REGRESSOR,
        F.col("yhat").alias("total_production_daily"), f"{REGRESSOR}_effect")


# ------------------------------------------------------------------ one series per mine
def mine_training_frame(dmp: DataFrame, dw: DataFrame) -> DataFrame:
    """Per mine and day: tons, and the central weather station's precipitation (NULL if none)."""
    days = dmp.select("mine_id", "date", "total_tons_extracted").join(
        dw.select("date", REGRESSOR), "date", "left")
    return FC.training_frame(days, "date", "total_tons_extracted", [REGRESSOR], ["mine_id"])


def _mine_frame(spark: SparkSession, root: str) -> DataFrame:
    m = _models(spark, root)
    return mine_training_frame(m.mine_day_rollup, m.daily_weather)


def forecast_series_status(spark: SparkSession, root: str) -> DataFrame:
    return FC.series_status(_mine_frame(spark, root), ["mine_id"])


def production_forecast_by_mine(spark: SparkSession, root: str) -> DataFrame:
    frame = cut_lineage(_mine_frame(spark, root))
    params = FC.fit_parameters(frame, [REGRESSOR], ["mine_id"])
    return publish_forecast(frame, params, ["mine_id"], "total_production_daily")


def rain_regressor_effect(spark: SparkSession, root: str) -> DataFrame:
    """Per mine series: fitted tons per millimetre of precipitation."""
    params = FC.fit_parameters(_mine_frame(spark, root), [REGRESSOR], ["mine_id"])
    return FC.regressor_effect_per_unit(params, 0, ["mine_id"]).withColumnRenamed(
        "effect_per_unit", "tons_per_mm")


#: Days at the end of each series held out from the fit to measure accuracy.
HOLDOUT_DAYS = 90


def holdout_accuracy(frame: DataFrame, series: list[str], holdout_days: int = HOLDOUT_DAYS
                     ) -> DataFrame:
    """Per series: error of a forecast fitted without its last ``holdout_days`` days.

    The fit sees only rows up to ``last_ds - holdout_days``; the held-out rows with
    a known target are scored with that fit. ``mae`` is the mean absolute error,
    ``baseline_mae`` that of predicting the training mean on every held-out day.
    """
    ends = frame.groupBy(*series).agg(F.max("ds").alias("_last"))
    marked = frame.join(ends, series).withColumn(
        "_train", F.col("ds") <= F.date_sub("_last", holdout_days))
    train = marked.where("_train").drop("_last", "_train")
    test = marked.where(~F.col("_train") & F.col("in_fit")).drop("_last", "_train")
    params = FC.fit_parameters(train, [REGRESSOR], series)
    scored = FC.score(test.select(*series, "ds", "y", REGRESSOR), params, [REGRESSOR], series)
    means = (train.where("in_fit").groupBy(*series).agg(F.avg("y").alias("_mean"),
                                                        F.count(F.lit(1)).alias("train_rows")))
    return (scored.join(means, series)
                  .groupBy(*series)
                  .agg(F.first("train_rows").alias("train_rows"),
                       F.count(F.lit(1)).alias("test_days"),
                       F.avg(F.abs(F.col("yhat") - F.col("y"))).alias("mae"),
                       F.avg(F.abs(F.col("_mean") - F.col("y"))).alias("baseline_mae")))


def forecast_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per mine series: held-out error of the production forecast against a mean baseline."""
    return holdout_accuracy(cut_lineage(_mine_frame(spark, root)), ["mine_id"])


# ------------------------------------------------------------------ intervals
def forecast_with_bounds(history: DataFrame, days: DataFrame, series: list[str]) -> DataFrame:
    """``days`` with the prediction of a fit on ``history`` and bounds of the middle 80%."""
    params = cut_lineage(FC.fit_parameters(history, [REGRESSOR], series))
    return FC.bounded(FC.score(days, params, [REGRESSOR], series), params, series)


def forecast_intervals_by_mine(spark: SparkSession, root: str) -> DataFrame:
    """Next year's daily production per mine with 80% bounds, and the same for the last 90 known days.

    The latter are predicted from earlier days alone, so their actual figures test the bounds.
    """
    series = ["mine_id"]
    frame = cut_lineage(_mine_frame(spark, root))
    ends = frame.groupBy(*series).agg(F.max("ds").alias("_last"))
    marked = frame.join(ends, series).withColumn("_early", F.col("ds") <= F.date_sub("_last", HOLDOUT_DAYS))
    early = marked.where("_early").drop("_last", "_early")
    held = marked.where(~F.col("_early") & F.col("y").isNotNull()).select(*series, "ds", "y").join(
        FC.last_regressor(early, REGRESSOR, series).select(*series, REGRESSOR), series)
    future = FC.future_calendar(frame, [REGRESSOR], series).withColumn("y", F.lit(None).cast("double"))
    parts = [forecast_with_bounds(past, days.select(*series, "ds", "y", REGRESSOR), series)
             .select(*series, F.lit(kind).alias("kind"), F.col("ds").alias("date"), F.col("y").alias("actual"),
                     F.col("yhat").alias("predicted"), "lower", "upper")
             for kind, past, days in (("future", frame, future), ("held_out", early, held))]
    return parts[0].unionByName(parts[1])
