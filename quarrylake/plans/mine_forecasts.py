"""Upkeep of the stored forecasts per mine: only series whose history changed are fitted again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrylake.operators import forecast as FC
from quarrylake.plans.forecasting import ACTUAL, PREDICTED, REGRESSOR, publish_forecast
from quarrylake.session import cut_lineage
from quarrylake.sources.sinks import read_model, replace_staging, replace_table, table_exists
from quarrylake.sources.tables import read_settled

SERIES, TARGET = ["mine_id"], "total_production_daily"
KEYS = ["mine_id", "date", "label"]
FORECASTS = "mine_id long, date date, total_production_daily double, precipitation_sum double, " \
    "precipitation_sum_effect double, label string"
UNCHANGED, REFITTED, FAILED = "unchanged", "refitted", "failed"
#: Relative difference up to which two figures of a history are equal, and mines that an alarm names.
EQUAL, NAMED = 1e-9, 10


def _equal(a: Column, b: Column) -> Column:
    near = F.abs(a - b) < EQUAL * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))


def changed_histories(stored: DataFrame, frame: DataFrame) -> DataFrame:
    """Per mine with a history before or now, whether the two differ."""
    before = stored.where(F.col("label") == ACTUAL).select(
        "mine_id", F.col("date").alias("ds"), F.struct(F.col(TARGET).alias("y"), REGRESSOR).alias("was"))
    now = frame.select("mine_id", "ds", F.struct("y", REGRESSOR).alias("now"))
    same = F.col("was").isNotNull() & F.col("now").isNotNull() & _equal(F.col("was.y"), F.col("now.y")) \
        & _equal(F.col(f"was.{REGRESSOR}"), F.col(f"now.{REGRESSOR}"))
    return before.join(now, ["mine_id", "ds"], "full").groupBy("mine_id").agg(F.bool_or(~same).alias("changed"))


def refresh_forecasts(spark: SparkSession, frame: DataFrame, path: str, alarm: bool = True) -> DataFrame:
    """Bring the forecast table at ``path`` up to date with the histories in ``frame``; return each mine's outcome.

    ``frame`` is a training frame per mine. The stored actual days tell what each forecast was fitted on, so a
    series whose days are all the same isn't fitted. Where no fit is possible, the last forecast stays, the
    outcome is ``failed``, and the next run tries again. Outcomes are stored beside the table before it changes;
    a stopped run can be repeated. With ``alarm``, the run then fails if any outcome is ``failed``.
    """
    outcomes_path = f"{path.rstrip('/')}-outcomes"
    frame = cut_lineage(frame)
    stored = read_model(spark, path) if table_exists(spark, path) else spark.createDataFrame([], FORECASTS)
    predicted = stored.where(F.col("label") == PREDICTED)
    # a mine without a forecast, or whose last fit failed, is fitted although its days are the same
    settled = predicted.select("mine_id").distinct()
    if table_exists(spark, outcomes_path):
        settled = settled.join(read_settled(spark, outcomes_path).where(F.col("outcome") == FAILED), "mine_id", "left_anti")
    states = cut_lineage(
        changed_histories(stored, frame)
        .join(FC.series_status(frame, SERIES), "mine_id", "left")
        .join(settled.withColumn("settled", F.lit(True)), "mine_id", "left")
        .select("mine_id", (F.col("status") == FC.STATUS_OK).alias("long_enough"),
                (F.col("changed") | F.col("settled").isNull()).alias("due")))
    due = frame.join(states.where("long_enough and due"), "mine_id", "left_semi")
    fits = cut_lineage(FC.fit_parameters(due, [REGRESSOR], SERIES)
                       .where(F.col("status").isin(FC.STATUS_OK, FC.STATUS_NOT_CONVERGED)))
    kept = predicted.join(fits, "mine_id", "left_anti")
    table = cut_lineage(publish_forecast(frame, fits, SERIES, TARGET).unionByName(kept))
    begins = table.where(F.col("label") == PREDICTED).groupBy("mine_id").agg(F.min("date").alias("forecast_from"))
    outcome = F.when(~F.coalesce("long_enough", F.lit(False)), FAILED).when(~F.col("due"), UNCHANGED) \
        .when(F.col("fitted"), REFITTED).otherwise(FAILED)
    outcomes = states.join(fits.select("mine_id", F.lit(True).alias("fitted")), "mine_id", "left") \
        .join(begins, "mine_id", "left").select("mine_id", outcome.alias("outcome"), "forecast_from")
    replace_staging(spark, outcomes, outcomes_path)
    replace_table(spark, table, path, KEYS, "date", "date")
    outcomes = read_settled(spark, outcomes_path)
    if alarm:
        raise_on_failed(outcomes)
    return outcomes


def raise_on_failed(outcomes: DataFrame) -> None:
    """Fail the run if any mine's forecast couldn't be brought up to date."""
    failed = outcomes.where(F.col("outcome") == FAILED)
    count = failed.count()
    if count:
        some = ", ".join(str(r[0]) for r in failed.select("mine_id").orderBy("mine_id").limit(NAMED).collect())
        raise FC.ForecastFailed(f"no new forecast for {count} mines, among them {some}")
