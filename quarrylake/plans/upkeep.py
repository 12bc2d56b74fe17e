"""Stored models kept up to date by differences, without reading staged history again.

Beside the models the warehouse keeps the current row of every record, and sums and counts per
mine-day and machine-day. These are split by load instant, so a superseded row is subtracted from
where it was added and even the newest load time of a day can be taken back. A change is a set of
current rows that go and a set that come; everything else follows from it:

1. the sums of the days on which those rows were or are;
2. the models of those days. A machine's fuel reading also fills later days without one, so an
   index of each machine's months says how far a change reaches and what fuel it starts from;
3. the daily gold rows of the days that changed, and their months.

All new rows are computed before the first table is written. A run that stopped is completed by
repeating it under the same id, and gives the same list of restated figures.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarrylake.functions.scalar import clamp_non_negative, month_key, nan_to_null
from quarrylake.operators.dedup import latest_per_key
from quarrylake.plans.models import ACTIVE_STATUS, daily_production_metrics, daily_weather, monthly_rainy_metrics, \
    sensor_day
from quarrylake.plans.refresh import MODEL_LAYOUT, changed_rows, differs, run_folder
from quarrylake.schemas import NATURAL_KEYS, STAGING_SCHEMAS
from quarrylake.session import RunContext
from quarrylake.sources.sinks import COMPRESSION, PARTITION_COL, finish_write, in_partitions, partition_expr, \
    partition_values, put_in_place, read_model, read_stored, replace_key_set, replace_staging, table_exists
from quarrylake.sources.tables import read_table, table_path

SOURCES = ("mines", "production_logs", "equipment_sensors", "weather")
#: Ids per partition of a table keyed by a number.
ID_RANGE = 1_000_000
#: Rows of a partition that one file of current rows holds, more or less.
ROWS_PER_FILE = 250_000
#: Tables that are written at the same time.
WRITERS = 6
MINE_DAY, MACHINE_DAY, MACHINE_MONTH = ["date", "mine_id"], ["date", "equipment_id"], ["equipment_id", "month"]


def _text_month(column: str) -> Column:
    return month_key(F.try_to_date(F.substring(column, 1, 10)))


#: Keys of each table that only this module reads, and its partition, which follows from the key.
STATE = {
    "current/mines": (NATURAL_KEYS["mines"], lambda: F.floor(F.col("mine_id") / ID_RANGE)),
    "current/production_logs": (NATURAL_KEYS["production_logs"], lambda: F.floor(F.col("log_id") / ID_RANGE)),
    "current/equipment_sensors": (NATURAL_KEYS["equipment_sensors"], lambda: _text_month("timestamp")),
    "current/weather": (NATURAL_KEYS["weather"], lambda: _text_month("time")),
    "sums/mine_days": (MINE_DAY, lambda: month_key("date")),
    "sums/machine_days": (MACHINE_DAY, lambda: month_key("date")),
    "sums/machine_months": (MACHINE_MONTH, lambda: partition_expr("month", "month")),
}
#: What deals a partition's current rows out to its files, where that isn't the whole key: readings of a
#: machine's day stay together, so they are summed up before they are shuffled.
SPREAD = {"equipment_sensors": lambda: [sensor_day(), F.col("equipment_id")]}


def layout(table: str) -> tuple[list[str], Column]:
    """Keys of a stored table and its partition."""
    if table in STATE:
        keys, part = STATE[table]
        return list(keys), part()
    keys, column, kind = MODEL_LAYOUT[table]
    return keys, partition_expr(column, kind)


def mine_day_sums() -> dict[str, Column]:
    """What a log adds to the figures of its mine-day."""
    tons, graded = clamp_non_negative("tons_extracted"), F.col("quality_grade") * clamp_non_negative("tons_extracted")
    return {"logs": F.lit(1), "known": F.col("tons_extracted").isNotNull().cast("long"),
            "negative": F.coalesce(F.col("tons_extracted") < 0, F.lit(False)).cast("long"),
            "tons": F.coalesce(tons, F.lit(0)).cast("decimal(28,2)"), "graded": graded.isNotNull().cast("long"),
            "weighted": F.coalesce(graded, F.lit(0)).cast("decimal(28,3)")}


def machine_day_sums() -> dict[str, Column]:
    """What a reading adds to the figures of its machine-day."""
    fuel = nan_to_null("fuel_consumption")
    return {"readings": F.lit(1), "active": F.coalesce(F.col("status") == ACTIVE_STATUS, F.lit(False)).cast("long"),
            "fuelled": fuel.isNotNull().cast("long"), "fuel": F.coalesce(fuel, F.lit(0.0))}


def differences(gone: DataFrame, come: DataFrame, keys: list[str], sums: Mapping[str, Column]) -> DataFrame:
    """Per key and load instant, by how much the sums grow when rows ``gone`` are replaced by ``come``."""
    signed = gone.withColumn("sign", F.lit(-1)).unionByName(come.withColumn("sign", F.lit(1)))
    return added_up(signed.select(*keys, "ingested_at", *[(F.col("sign") * c).alias(n) for n, c in sums.items()]),
                    keys, list(sums))


def added_up(parts: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Sums per key and load instant in the types of ``parts``."""
    kinds = {n: "decimal(28,%d)" % (3 if n == "weighted" else 2) if t.startswith("decimal") else t
             for n, t in parts.dtypes}
    kinds = {n: "long" if t == "int" else t for n, t in kinds.items()}
    return parts.groupBy(*keys, "ingested_at").agg(*[F.sum(n).cast(kinds[n]).alias(n) for n in sums])


def mine_days_of(sums: DataFrame, mines: DataFrame, run: RunContext) -> DataFrame:
    """The rows of ``daily_mine_production`` that the sums stand for."""
    day = sums.groupBy(*MINE_DAY).agg(*[F.sum(n).alias(n) for n in ("known", "negative", "tons", "graded", "weighted")],
                                      F.max("ingested_at").alias("ingested_at"))
    tons, known = F.col("tons").cast("double"), F.col("known") > 0
    return day.join(mines.select("mine_id", "mine_code", "mine_name"), "mine_id", "left").select(
        *MINE_DAY, "mine_code", "mine_name", F.when(known, tons).alias("total_tons_extracted"),
        F.when(known, F.col("negative") > 0).alias("has_anomaly"),
        F.when((F.col("graded") > 0) & (tons != 0), F.col("weighted").cast("double") / tons).alias("avg_quality_grade"),
        "ingested_at", run.version_col().alias("version"))


def machine_days_of(sums: DataFrame) -> DataFrame:
    """Reading counts of each machine-day and its mean ``fuel``, NULL if no reading tells it."""
    day = sums.groupBy(*MACHINE_DAY).agg(*[F.sum(n).alias(n) for n in ("readings", "active", "fuelled", "fuel")],
                                         F.max("ingested_at").alias("ingested_at"))
    return day.withColumn("fuel", F.when(F.col("fuelled") > 0, F.col("fuel") / F.col("fuelled")))


def reached_months(months: DataFrame) -> DataFrame:
    """Machine-months that a change reaches, with the fuel that was last known before them.

    ``months`` has (equipment_id, month, fuel last known in it or NULL, touched). A change reaches
    its own month and later ones up to the next month in which fuel is known.
    """
    before = Window.partitionBy("equipment_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    last = lambda value: F.last(value, ignorenulls=True).over(before)
    touched, known = last(F.when(F.col("touched"), F.col("month"))), last(F.when(F.col("fuel").isNotNull(), F.col("month")))
    return months.select(*MACHINE_MONTH, last(F.col("fuel")).alias("carried"),
                         (F.col("touched") | (touched.isNotNull() & (known.isNull() | (known <= touched)))).alias("reached")) \
        .where("reached").drop("reached")


class Upkeep:
    """Models in ``warehouse`` and the state that keeps them current.

    One job at a time may change a warehouse. A new folder is an empty warehouse.
    """

    def __init__(self, spark: SparkSession, warehouse: str, run: RunContext | None = None):
        self.spark, self.warehouse, self.run = spark, warehouse.rstrip("/"), run or RunContext.at()

    def read(self, name: str) -> DataFrame:
        return read_model(self.spark, f"{self.warehouse}/{name}")

    # ------------------------------------------------------------------ changes
    def apply(self, loads: Mapping[str, DataFrame], run_id: str | None = None) -> DataFrame:
        """Take in newly staged rows by table; list the daily figures that this restates.

        Rows may come late, correct earlier ones or repeat them. Returns (date, measure,
        old_value, new_value) for the figures of ``daily_production_metrics``.
        """
        return self._run(run_id, loads, lambda work, name: work.merge(name, loads[name], loads[name]))

    def withdraw(self, staging: str, version: int, run_id: str | None = None) -> DataFrame:
        """Take the load ``version`` back; list the daily figures that this restates.

        Staging is only read, and only for the records of that load: what was staged of them before
        or after is current again. :func:`withdraw_load` removes the rows from staging too.
        """
        def change(work: "_Run", name: str) -> tuple[DataFrame, DataFrame]:
            keys, _ = layout(f"current/{name}")
            rows, bad = read_table(self.spark, staging, name), F.col("version") == F.lit(version)
            named = work.kept(f"withdrawn/{name}", rows.where(bad).select(*keys).distinct())
            return work.merge(name, rows.where(~bad).join(named, keys, "left_semi"), named, version)
        return self._run(run_id, SOURCES, change)

    def _run(self, run_id: str | None, sources: Iterable[str], change) -> DataFrame:
        note = f"{self.warehouse}/runs/{run_id or uuid.uuid4().hex}"
        if not table_exists(self.spark, f"{note}/computed"):
            work = _Run(self)
            tables = work.compute(sources, lambda name: change(work, name))
            self.spark.createDataFrame([(work.folder, tables)], "folder string, tables array<string>").coalesce(1) \
                .write.mode("overwrite").parquet(f"{note}/computed")
        folder, tables = self.spark.read.parquet(f"{note}/computed").first()
        if not table_exists(self.spark, f"{note}/written"):
            with ThreadPoolExecutor(WRITERS) as pool:
                list(pool.map(lambda name: self._write(name, folder), tables))
            self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{note}/written")
        return self.spark.read.parquet(f"{folder}/restated")

    def _write(self, name: str, folder: str) -> None:
        keys, part = layout(name)
        if name.startswith("current/"):
            path, none = f"{self.warehouse}/{name}", f"{folder}/{name}/none"
            schema = self.spark.read.parquet(none).schema
            merged = self.spark.read.schema(schema).parquet(f"{folder}/{name}/rows")
            if touched := partition_values(merged):
                finish_write(self.spark, path)
                left = not merged.where("not gone").isEmpty()
                put_in_place(self.spark, path, keys, f"{folder}/{name}/rows/gone=false" if left else none, schema,
                             touched if table_exists(self.spark, path) else None)
            return
        gone, come = (self.spark.read.parquet(f"{folder}/{name}/{side}") for side in ("gone", "come")) \
            if name in STATE else replaced(self.spark.read.parquet(f"{folder}/{name}/changes"), keys, self.run)
        affected = gone.select(*keys).unionByName(come.select(*keys)).distinct()
        replace_key_set(self.spark, f"{self.warehouse}/{name}", keys, part, affected.withColumn(PARTITION_COL, part), come)


def replaced(changes: DataFrame, keys: list[str], run: RunContext) -> tuple[DataFrame, DataFrame]:
    """Keys of a model's changed rows, and the rows that take their place."""
    return changes.select(*keys), changes.where(F.col("new").isNotNull()).select(
        *keys, "new.*", run.version_col().alias("version"))


class _Run:
    """New rows of one change, computed from stored tables that stay as they are until it is complete."""

    def __init__(self, upkeep: Upkeep):
        self.spark, self.run, self.warehouse = upkeep.spark, upkeep.run, upkeep.warehouse
        self.folder, self.new = run_folder(self.spark, "upkeep"), {}

    def kept(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}", compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def parts(self, name: str, parts: list, like: DataFrame) -> DataFrame:
        """Stored rows in the listed partitions; a table not yet there has none, in the columns of ``like``."""
        path = f"{self.warehouse}/{name}"
        if not table_exists(self.spark, path):
            return like.drop(PARTITION_COL).limit(0)
        return read_stored(self.spark, path).where(in_partitions(parts)).drop(PARTITION_COL)

    def stored(self, name: str, keyed: DataFrame, like: DataFrame) -> DataFrame:
        """Stored rows of the keys in ``keyed``, which has their partition too."""
        keys, _ = layout(name)
        return self.parts(name, partition_values(keyed), like).join(keyed.select(*keys).distinct(), keys, "left_semi")

    def replace(self, name: str, gone: DataFrame, come: DataFrame) -> tuple[DataFrame, DataFrame]:
        """From now on the table's rows of the keys in both are ``come``; returns both, computed."""
        self.new[name] = self.kept(f"{name}/gone", gone), self.kept(f"{name}/come", come)
        return self.new[name]

    def merge(self, name: str, rows: DataFrame, named: DataFrame, withdrawn: int | None = None
              ) -> tuple[DataFrame, DataFrame]:
        """Let staged ``rows`` compete with the stored current ones; return the current rows that go and that come.

        ``named`` has the keys that may change. Rows of the version ``withdrawn`` lose against all
        others and are never current. One shuffle of the named partitions gives their new content too.
        """
        table = f"current/{name}"
        keys, part = layout(table)
        sizes = dict(named.groupBy(part.alias(PARTITION_COL)).count().collect())
        stored = self.parts(table, list(sizes), rows).select(*rows.columns)
        both = rows.withColumn("stored", F.lit(False)).unionByName(stored.withColumn("stored", F.lit(True))) \
            .withColumn(PARTITION_COL, part).withColumn("valid", ~F.col("version").eqNullSafe(F.lit(withdrawn))
                                                        if withdrawn is not None else F.lit(True))
        files = 1 + max(sizes.values(), default=0) // ROWS_PER_FILE
        both = both.withColumn("file", F.pmod(F.xxhash64(*SPREAD.get(name, lambda: keys)()), F.lit(files)))
        # of equal rows the stored one stays
        ranked = latest_per_key(both.select(*rows.columns, PARTITION_COL, "file", "valid", "stored"), keys,
                                ("valid", "version", "ingested_at"), [F.col(PARTITION_COL), F.col("file")], mark="current")
        holds = F.col("current") & F.col("valid")
        merged = ranked.where(holds | F.col("stored")).select(
            *rows.columns, (holds & ~F.col("stored")).alias("fresh"), (~holds).alias("gone"), PARTITION_COL)
        path = f"{self.folder}/{table}/rows"
        merged.write.partitionBy("gone", PARTITION_COL).parquet(path, compression=COMPRESSION)
        found = self.spark.read.schema(merged.schema).parquet(path)
        self.spark.createDataFrame([], found.select(*rows.columns, PARTITION_COL).schema).write.parquet(f"{self.folder}/{table}/none")
        self.new[table] = found.where("gone").select(*rows.columns), found.where("fresh").select(*rows.columns)
        return self.new[table]

    def after(self, name: str, parts: list, like: DataFrame) -> DataFrame:
        """The table's rows in the listed partitions once this run is written."""
        old = self.parts(name, parts, like)
        if name not in self.new:
            return old
        (keys, part), (gone, come) = layout(name), self.new[name]
        here = come.withColumn(PARTITION_COL, part).where(in_partitions(parts)).drop(PARTITION_COL)
        return old.join(gone.select(*keys).unionByName(come.select(*keys)), keys, "left_anti") \
            .unionByName(here.select(*old.columns))

    def update(self, name: str, scope: DataFrame, on: list[str], parts: list, model: DataFrame) -> DataFrame:
        """Replace what differs between ``model`` and the stored rows that match ``scope``; return the changes."""
        keys, _ = layout(name)
        old = self.parts(name, parts, model).join(scope, on, "left_semi")
        changes = self.kept(f"{name}/changes", changed_rows(old, model, keys))
        self.new[name] = replaced(changes, keys, self.run)
        return changes

    # ------------------------------------------------------------------ models
    def compute(self, sources: Iterable[str], change) -> list[str]:
        """Compute all tables that the changed current rows touch; return their names in the order of writing.

        ``change`` gives the current rows of a source that go and those that come.
        """
        with ThreadPoolExecutor(WRITERS) as pool:
            changed = dict(zip(sources, pool.map(change, sources)))
            days = []
            if "production_logs" in changed or "mines" in changed:
                none = self._none("production_logs")
                days.append(pool.submit(self.mine_days, *changed.get("production_logs", (none, none)), "mines" in changed))
            if "equipment_sensors" in changed:
                days.append(pool.submit(self.machine_days, *changed["equipment_sensors"]))
            if "weather" in changed:
                days.append(pool.submit(self.weather_days, *changed["weather"]))
            days = [found.result() for found in days]
        self.gold(days)
        return list(self.new)

    def _sums(self, name: str, gone: DataFrame, come: DataFrame, sums: Mapping[str, Column]) -> DataFrame:
        """Update the sums of the days on which rows go or come; return those days with their month."""
        keys, part = layout(name)
        grown = self.kept(f"{name}/gone", differences(gone, come, keys, sums))
        days = grown.select(*keys).distinct().withColumn(PARTITION_COL, part)
        rows = grown
        if table_exists(self.spark, f"{self.warehouse}/{name}"):
            rows = added_up(self.stored(name, days, grown).unionByName(grown), keys, list(sums))
        rows = rows.where(F.col(next(iter(sums))) != 0)
        self.new[name] = grown, self.kept(f"{name}/come", rows)
        return days

    def mine_days(self, gone: DataFrame, come: DataFrame, renamed: bool) -> DataFrame:
        touched = self._sums("sums/mine_days", gone, come, mine_day_sums())
        like = self.spark.createDataFrame([], STAGING_SCHEMAS["mines"])
        path = f"{self.warehouse}/current/mines"
        mines = read_stored(self.spark, path).drop(PARTITION_COL) if table_exists(self.spark, path) else like
        if renamed:
            gone, come = self.new["current/mines"]
            names = ["mine_id", "mine_code", "mine_name"]
            other = come.select(*names).exceptAll(gone.select(*names)).select("mine_id").unionByName(
                gone.join(come, "mine_id", "left_anti").select("mine_id"))
            mines = mines.join(gone, "mine_id", "left_anti").join(come, "mine_id", "left_anti").unionByName(come)
            if not other.isEmpty() and table_exists(self.spark, f"{self.warehouse}/daily_mine_production"):
                days = read_model(self.spark, f"{self.warehouse}/daily_mine_production").join(other, "mine_id", "left_semi")
                touched = touched.unionByName(days.select(*MINE_DAY).withColumn(PARTITION_COL, month_key("date"))).distinct()
        months = partition_values(touched)
        sums = self.after("sums/mine_days", months, self.new["sums/mine_days"][1]).join(touched, MINE_DAY, "left_semi")
        return self.update("daily_mine_production", touched, MINE_DAY, months, mine_days_of(sums, mines, self.run))

    def machine_days(self, gone: DataFrame, come: DataFrame) -> DataFrame:
        dated = lambda df: df.withColumn("date", sensor_day()).where(F.col("date").isNotNull())
        touched = self._sums("sums/machine_days", dated(gone), dated(come), machine_day_sums())
        sums = lambda months: self.after("sums/machine_days", months, self.new["sums/machine_days"][1]) \
            .withColumn("month", month_key("date"))
        # the last known fuel of each touched machine-month; without readings it has no row
        own = touched.select("equipment_id", F.col(PARTITION_COL).alias("month")).distinct()
        days = machine_days_of(sums(partition_values(touched)).join(own, MACHINE_MONTH, "left_semi"))
        fuel = days.groupBy("equipment_id", month_key("date").alias("month")).agg(
            F.max_by("fuel", F.when(F.col("fuel").isNotNull(), F.col("date"))).alias("fuel"))
        fuel = self.replace("sums/machine_months", own, fuel)[1]
        path = f"{self.warehouse}/sums/machine_months"
        others = read_stored(self.spark, path).drop(PARTITION_COL) if table_exists(self.spark, path) else fuel.limit(0)
        months = others.join(own.select("equipment_id").distinct(), "equipment_id", "left_semi") \
            .join(own, MACHINE_MONTH, "left_anti").withColumn("touched", F.lit(False)) \
            .unionByName(own.join(fuel, MACHINE_MONTH, "left").withColumn("touched", F.lit(True)))
        reached = self.kept("reached", reached_months(months))
        parts = partition_values(reached.select(F.col("month").alias(PARTITION_COL)))
        days = machine_days_of(sums(parts).join(reached, MACHINE_MONTH, "left_semi")).withColumn("month", month_key("date"))
        so_far = Window.partitionBy(*MACHINE_MONTH).orderBy("date")
        filled = F.coalesce(F.last("fuel", ignorenulls=True).over(so_far), F.col("carried"))
        model = days.join(reached, MACHINE_MONTH).select(
            *MACHINE_DAY, F.col("active").alias("active_count"), F.col("readings").alias("total_count"),
            (F.col("active") / F.col("readings")).cast("double").alias("active_rate"),
            filled.alias("avg_fuel_consumption"), "ingested_at", self.run.version_col().alias("version"))
        scope = reached.select("equipment_id", F.col("month").alias("_month"))
        old = self.parts("daily_equipment", parts, model)
        keyed = old.join(scope, (old["equipment_id"] == scope["equipment_id"]) & (month_key(old["date"]) == scope["_month"]),
                         "left_semi")
        return self.update("daily_equipment", keyed.select(*MACHINE_DAY), MACHINE_DAY, parts, model)

    def weather_days(self, gone: DataFrame, come: DataFrame) -> DataFrame:
        day = F.try_to_date(F.substring("time", 1, 10)).alias("date")
        days = gone.select(day).unionByName(come.select(day)).where(F.col("date").isNotNull()).distinct()
        months = partition_values(days.select(month_key("date").alias(PARTITION_COL)))
        rows = self.after("current/weather", months, come).withColumn("date", day).join(days, "date", "left_semi")
        return self.update("daily_weather", days, ["date"], months, daily_weather(rows.drop("date"), self.run))

    def gold(self, changed: list[DataFrame]) -> None:
        """Daily and monthly gold rows of the days on which some silver row changed."""
        if not changed:
            return
        days = changed[0].select("date")
        for more in changed[1:]:
            days = days.unionByName(more.select("date"))
        days = self.kept("days", days.distinct())
        months = partition_values(days.select(month_key("date").alias(PARTITION_COL)))
        empty = {"daily_weather": daily_weather(self._none("weather"), self.run),
                 "daily_mine_production": mine_days_of(
                     differences(*[self._none("production_logs")] * 2, MINE_DAY, mine_day_sums()), self._none("mines"), self.run),
                 "daily_equipment": self._none("equipment_sensors").select(
                     sensor_day().alias("date"), "equipment_id", F.lit(0.0).alias("active_rate"),
                     F.lit(0.0).alias("avg_fuel_consumption"))}
        silver = [self.after(name, months, like).join(days, "date", "left_semi") for name, like in empty.items()]
        changes = self.update("daily_production_metrics", days, ["date"], months,
                              daily_production_metrics(*silver, self.run))
        figures = F.array(*[F.struct(F.lit(n).alias("measure"), F.col("old")[n].alias("old_value"), F.col("new")[n].alias("new_value"))
                            for n, t in changes.select("new.*").dtypes if t == "double"])
        self.kept("restated", changes.select("date", F.explode(figures).alias("f")).select("date", "f.*")
                  .where(differs(F.col("old_value"), F.col("new_value"), "double")))
        own = changes.select(month_key("date").alias("month")).distinct()
        months = partition_values(own.select(F.col("month").alias(PARTITION_COL)))
        monthly = monthly_rainy_metrics(self.after("daily_production_metrics", months, self.new["daily_production_metrics"][1]),
                                        self.run)
        years = partition_values(own.select(partition_expr("month", "month").alias(PARTITION_COL)))
        self.update("monthly_rainy_metrics", own, ["month"], years, monthly)

    def _none(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], STAGING_SCHEMAS[table])


def withdraw_load(spark: SparkSession, staging: str, warehouse: str, version: int, run_id: str | None = None) -> DataFrame:
    """Take one load out of the stored models, then out of staging; list the restated daily figures.

    Repeat a run that stopped under the same ``run_id``: staging loses the rows only after the models are right.
    """
    restated = Upkeep(spark, warehouse).withdraw(staging, version, run_id)
    for name in SOURCES:
        rows = read_table(spark, staging, name)
        if not rows.where(F.col("version") == version).isEmpty():
            replace_staging(spark, rows.where(F.col("version") != version), table_path(staging, name))
    return restated
