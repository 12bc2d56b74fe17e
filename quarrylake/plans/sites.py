"""Mine sites: the daily gold table on each site's own weather, complete weather, fuel per ton, and what drives output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarrylake.functions.scalar import month_key, nan_to_null, safe_ratio
from quarrylake.operators.dedup import latest_per_key
from quarrylake.operators.nearest import fill_from_nearest
from quarrylake.operators.regression import linear_effects
from quarrylake.operators.relational import align_on_spine
from quarrylake.plans.models import ModelSet, sensor_day
from quarrylake.plans.refresh import run_folder
from quarrylake.plans.reports import monthly_mine_production
from quarrylake.schemas import NATURAL_KEYS
from quarrylake.session import RunContext, cut_lineage
from quarrylake.sources import weather_api
from quarrylake.sources.sinks import read_model, replace_table

SITE_DAY = ["mine_id", "date"]
#: What may move a mine's daily production.
DRIVERS = ["precipitation_sum", "temperature_2m_mean", "equipment_utilization"]
MICROS_PER_HOUR = 3_600_000_000


def assignment_periods(assignments: DataFrame) -> DataFrame:
    """Per machine, the mine it works at from ``since`` until the day before ``until``.

    The latest assignment on or before a day decides, of several from one day that with the
    greatest id. The periods of a machine don't overlap; the last one has no end.
    """
    current = latest_per_key(assignments, NATURAL_KEYS["equipment_assignments"])
    starts = current.groupBy("equipment_id", F.col("assigned_from").alias("since")) \
        .agg(F.max_by("mine_id", "assignment_id").alias("mine_id"))
    following = Window.partitionBy("equipment_id").orderBy("since")
    return starts.withColumn("until", F.lead("since").over(following))


def at_their_site(machine_days: DataFrame, periods: DataFrame) -> DataFrame:
    """Machine-days with the mine that the machine is at; those at no mine are left out."""
    day = F.col("date")
    return machine_days.join(periods, "equipment_id").where(
        (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until"))))


def machines_by_site(de: DataFrame, periods: DataFrame) -> DataFrame:
    """Per site and day, mean use and fuel of the machines then working there."""
    machine = de.select("date", "equipment_id", "active_rate", "avg_fuel_consumption")
    return at_their_site(machine, periods).groupBy(*SITE_DAY).agg(
        F.avg("active_rate").alias("equipment_utilization"),
        F.avg("avg_fuel_consumption").alias("equipment_avg_fuel_consumption"))


def site_metrics(site_weather: DataFrame, mine_days: DataFrame, machines: DataFrame) -> DataFrame:
    """One row per site and day of weather; what a site lacks that day is NULL."""
    production = mine_days.select(*SITE_DAY, F.col("total_tons_extracted").alias("total_production_daily"),
                                  F.col("avg_quality_grade").alias("average_quality_grade"), "has_anomaly")
    spine = site_weather.select(*SITE_DAY, "temperature_2m_mean", "precipitation_sum")
    return align_on_spine(spine, SITE_DAY, machines, production).select(
        *SITE_DAY, "temperature_2m_mean", "precipitation_sum", "equipment_utilization",
        "equipment_avg_fuel_consumption", "total_production_daily", "average_quality_grade", "has_anomaly")


def _site_metrics(m: ModelSet) -> DataFrame:
    return site_metrics(weather_api.weather_by_site_daily(m.staging("weather_responses")), m.mine_day_rollup,
                        machines_by_site(m.daily_equipment, assignment_periods(m.staging("equipment_assignments"))))


def weather_spine_by_site(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the stored table of site metrics (in ``warehouse``, or a run's own folder) and return it."""
    rows = _site_metrics(ModelSet(spark, root, RunContext.at()))
    path = f"{warehouse or run_folder(spark, 'sites')}/weather_spine_by_site"
    replace_table(spark, rows, path, SITE_DAY, "date", "date")
    return read_model(spark, path)


def production_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Per mine: tons a day that go with a unit of rain, temperature and machine use, the others held fixed."""
    return linear_effects(_site_metrics(ModelSet(spark, root, RunContext.at())), ["mine_id"],
                          "total_production_daily", DRIVERS)


# ------------------------------------------------------------------ complete weather
def site_places(responses: DataFrame) -> DataFrame:
    """Where each site lies, by its latest request, whether or not that was answered."""
    latest = F.max_by(F.struct("latitude", "longitude"), F.struct("requested_at", "request_id"))
    return responses.groupBy("mine_id").agg(latest.alias("_p")).select("mine_id", "_p.latitude", "_p.longitude")


def complete_site_weather(spark: SparkSession, root: str) -> DataFrame:
    """Weather of every site on every day between the first and last known ones of all sites.

    What a site lacks comes from the nearest site that has it that day; ``temperature_from`` and
    ``precipitation_from`` name the site measured.
    """
    responses = ModelSet(spark, root, RunContext.at()).staging("weather_responses")
    known = cut_lineage(weather_api.weather_by_site_daily(responses).drop("request_id"))
    first, last = known.agg(F.min("date"), F.max("date")).first()
    calendar = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    spine = site_places(responses).join(known.select("mine_id").distinct(), "mine_id", "left_semi") \
        .withColumn("date", F.explode(calendar))
    filled = fill_from_nearest(align_on_spine(spine, SITE_DAY, known), "date", "mine_id", [
        ("temperature_2m_mean", "temperature_from"), ("precipitation_sum", "precipitation_from")])
    return filled.select(*SITE_DAY, "temperature_2m_mean", "precipitation_sum", "temperature_from", "precipitation_from")


# ------------------------------------------------------------------ fuel
def fuel_burned(cur_sensors: DataFrame) -> DataFrame:
    """Litres per machine and day, NULL if no reading of the day knows the rate.

    A reading's rate (litres an hour) holds until the machine's next reading, at most until midnight; readings
    of one instant count as one with their mean rate. No window outgrows a machine's day.
    """
    readings = cur_sensors.select("equipment_id", sensor_day().alias("date"), nan_to_null("fuel_consumption").alias("rate"),
                                  F.col("timestamp").try_cast("timestamp_ntz").alias("at"))
    day = Window.partitionBy("equipment_id", "date").orderBy("at")
    mean, following = F.avg("rate").over(day.rangeBetween(Window.currentRow, Window.currentRow)), F.lead("at").over(day)
    timed = readings.where(F.col("date").isNotNull() & F.col("at").isNotNull()) \
        .select("equipment_id", "date", "at", mean.alias("rate"), following.alias("following"))
    until = F.coalesce("following", F.date_add("date", 1).cast("timestamp_ntz"))
    hours = F.timestamp_diff("MICROSECOND", F.col("at"), until) / MICROS_PER_HOUR
    # of one instant's readings only the last is followed by another instant
    return timed.where(F.col("following").isNull() | (F.col("following") > F.col("at"))) \
        .withColumn("litres", F.col("rate") * hours).groupBy("equipment_id", "date").agg(F.sum("litres").alias("litres"))


def fuel_per_ton_by_mine(spark: SparkSession, root: str) -> DataFrame:
    """Per mine and month: litres burned by the machines there, tons mined, and their ratio."""
    m = ModelSet(spark, root, RunContext.at())
    burned = at_their_site(fuel_burned(m.current_dated_sensors), assignment_periods(m.staging("equipment_assignments"))) \
        .groupBy("mine_id", month_key("date").alias("month")).agg(F.sum("litres").alias("litres"))
    mined = monthly_mine_production(spark, root).select("mine_id", "month", "total_tons")
    return burned.join(mined, ["mine_id", "month"], "full").select(
        "mine_id", "month", "litres", "total_tons", safe_ratio("litres", "total_tons").alias("litres_per_ton"))
