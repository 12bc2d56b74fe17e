"""Refresh jobs: the daily run, a full rebuild, and incremental model writes.

Layout: a staging folder holds the versioned source tables; a warehouse folder
holds the published models (``<warehouse>/<model>``), the forecast and the check
report. Silver and monthly models are upserted by key, the daily gold table and
the forecast are replaced in full.

The daily run is a list of named, idempotent steps:

1. append the source loads to staging (a load whose version is already staged
   is skipped, so a rerun never stages a row twice);
2. publish the current-state views;
3. compute the silver models once, into a run folder under the checkpoint
   directory (this cuts the lineage the later steps would otherwise recompute);
4. upsert the silver tables; 5. replace the daily gold table; 6. upsert the
   monthly table; 7. replace the forecast; 8. write the check report;
9. fail the run when no forecast could be fitted or a check has violations.

Rerunning with the same ``run_ts`` after a stop at any step recomputes or skips
each step and ends in the state of one clean run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarrylake.operators import forecast as FC
from quarrylake.operators import quality as Q
from quarrylake.plans import forecasting
from quarrylake.plans.models import (
    ModelSet, daily_equipment, daily_mine_production, daily_production_metrics, daily_weather,
    monthly_rainy_metrics,
)
from quarrylake.plans.warehouse_queries import quality_checks
from quarrylake.schemas import STAGING_SCHEMAS
from quarrylake.session import RunContext, cut_lineage, shared_checkpoint_dir
from quarrylake.sources.sinks import (
    PARTITION_COL, append_staging, finish_write, partition_expr, publish_view, read_model, replace_key_set,
    replace_table, table_exists, upsert_by_key,
)
from quarrylake.sources.tables import table_path

#: Published models: key columns, the key column that sets the partition, its kind.
MODEL_LAYOUT = {
    "daily_mine_production": (["date", "mine_id"], "date", "date"),
    "daily_equipment": (["date", "equipment_id"], "date", "date"),
    "daily_weather": (["date"], "date", "date"),
    "daily_production_metrics": (["date"], "date", "date"),
    "monthly_rainy_metrics": (["month"], "month", "month"),
    "production_forecast": (["date", "label"], "date", "date"),
}

SILVER = ("daily_mine_production", "daily_equipment", "daily_weather")
REPORT_TABLE = "data_quality_report"


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint directory."""
    base = shared_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def write_model(spark: SparkSession, df: DataFrame, warehouse: str, name: str,
                mode: str) -> None:
    keys, key_col, kind = MODEL_LAYOUT[name]
    path = f"{warehouse.rstrip('/')}/{name}"
    if mode == "upsert":
        upsert_by_key(spark, df, path, keys, key_col, kind)
    else:
        replace_table(spark, df, path, keys, key_col, kind)


def read_published(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return read_model(spark, f"{warehouse.rstrip('/')}/{name}")


@dataclass
class Load:
    """Rows to append to one staging table in this run."""

    table: str
    rows: DataFrame


@dataclass
class DailyRefresh:
    """One daily run over a staging folder and a warehouse folder."""

    spark: SparkSession
    staging: str
    warehouse: str
    run: RunContext
    loads: list[Load] = field(default_factory=list)
    appended: dict[str, int] = field(default_factory=dict)
    scratch: str | None = None
    #: Why the run could not renew the forecast.
    forecast_fault: str | None = None

    def _scratch(self) -> str:
        # A fresh folder per job object; a rerun recomputes the silver results into its own.
        if self.scratch is None:
            self.scratch = run_folder(self.spark, f"refresh-{self.run.version}")
        return self.scratch

    def models(self) -> ModelSet:
        return ModelSet(self.spark, self.staging, self.run)

    # -------------------------------------------------------------- steps
    def append_loads(self) -> None:
        for load in self.loads:
            path = table_path(self.staging, load.table)
            self.appended[load.table] = append_staging(
                self.spark, load.rows, path, load.table, STAGING_SCHEMAS.get(load.table),
                self.run.version)

    def publish_current_views(self) -> None:
        m = self.models()
        publish_view(m.current_mines, "bronze_mines")
        publish_view(m.current_production_logs, "bronze_production_logs")
        publish_view(m.current_equipment_sensors, "bronze_equipment_sensors")
        publish_view(m.current_weather, "bronze_weather")

    def compute_silver(self) -> None:
        m = self.models()
        silver = {
            "daily_mine_production": daily_mine_production(
                m.current_production_logs, m.current_mines, self.run),
            "daily_equipment": daily_equipment(m.current_dated_sensors, self.run),
            "daily_weather": daily_weather(m.current_weather, self.run),
        }
        for name, df in silver.items():
            df.write.mode("errorifexists").parquet(f"{self._scratch()}/{name}")

    def _silver_result(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._scratch()}/{name}")

    def upsert_silver(self) -> None:
        for name in SILVER:
            write_model(self.spark, self._silver_result(name), self.warehouse, name, "upsert")

    def replace_gold(self) -> None:
        gold = daily_production_metrics(self._silver_result("daily_weather"),
                                        self._silver_result("daily_mine_production"),
                                        self._silver_result("daily_equipment"), self.run)
        write_model(self.spark, gold, self.warehouse, "daily_production_metrics", "replace")

    def upsert_monthly(self) -> None:
        gold = read_published(self.spark, self.warehouse, "daily_production_metrics")
        write_model(self.spark, monthly_rainy_metrics(gold, self.run), self.warehouse,
                    "monthly_rainy_metrics", "upsert")

    def publish_forecast(self) -> None:
        """Replace the forecast; where none can be fitted, keep the last one and note why."""
        gold = read_published(self.spark, self.warehouse, "daily_production_metrics")
        frame = cut_lineage(forecasting.daily_training_frame(gold))
        params = cut_lineage(FC.fit_parameters(frame, [forecasting.REGRESSOR]))
        fit = params.select("status", "message").first()  # one series, so one row at most
        status, message = fit or (FC.STATUS_TOO_SHORT, None)
        self.forecast_fault = None
        if status not in (FC.STATUS_OK, FC.STATUS_NOT_CONVERGED):
            self.forecast_fault = f"{status}: {message}" if message else status
            if table_exists(self.spark, f"{self.warehouse.rstrip('/')}/production_forecast"):
                return
        out = forecasting.publish_forecast(frame, params, [], "total_production_daily")
        write_model(self.spark, out, self.warehouse, "production_forecast", "replace")

    def write_report(self) -> None:
        gold = read_published(self.spark, self.warehouse, "daily_production_metrics")
        checks = quality_checks(gold, self._silver_result("daily_mine_production"),
                                self._silver_result("daily_weather"))
        report = Q.check_report(self.spark, checks)
        report.coalesce(1).write.mode("overwrite").parquet(
            f"{self.warehouse.rstrip('/')}/{REPORT_TABLE}")

    def report(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.warehouse.rstrip('/')}/{REPORT_TABLE}")

    def fail_on_violations(self) -> None:
        Q.raise_on_failures(self.report().collect())

    def steps(self) -> list[tuple[str, Callable[[], None]]]:
        return [
            ("append_loads", self.append_loads),
            ("publish_current_views", self.publish_current_views),
            ("compute_silver", self.compute_silver),
            ("upsert_silver", self.upsert_silver),
            ("replace_gold", self.replace_gold),
            ("upsert_monthly", self.upsert_monthly),
            ("publish_forecast", self.publish_forecast),
            ("write_report", self.write_report),
        ]

    def execute(self, fail_on_violations: bool = True) -> DataFrame:
        """Run every step; the report is written before a failing check or forecast raises."""
        for _, step in self.steps():
            step()
        if fail_on_violations:
            fault = FC.ForecastFailed(f"forecast not renewed: {self.forecast_fault}") if self.forecast_fault else None
            try:
                self.fail_on_violations()
            except Q.DataCheckFailed as failed:
                raise failed from fault
            if fault:
                raise fault
        return self.report()


# ------------------------------------------------------------------ full rebuild
def rebuild_all(spark: SparkSession, staging: str, warehouse: str,
                run: RunContext, models: ModelSet | None = None) -> dict[str, int]:
    """Overwrite every silver and gold table from all staged rows; staging is only read.

    With ``models`` given, the tables hold those instead.
    """
    m = models or ModelSet(spark, staging, run)
    counts: dict[str, int] = {}
    scratch = run_folder(spark, "rebuild")
    silver = {
        "daily_mine_production": m.daily_mine_production,
        "daily_equipment": m.daily_equipment,
        "daily_weather": m.daily_weather,
    }
    for name, df in silver.items():
        df.write.mode("errorifexists").parquet(f"{scratch}/{name}")
        write_model(spark, spark.read.parquet(f"{scratch}/{name}"), warehouse, name, "replace")
    gold = daily_production_metrics(*(spark.read.parquet(f"{scratch}/{n}") for n in
                                      ("daily_weather", "daily_mine_production",
                                       "daily_equipment")), run)
    write_model(spark, gold, warehouse, "daily_production_metrics", "replace")
    monthly = monthly_rainy_metrics(read_published(spark, warehouse, "daily_production_metrics"),
                                    run)
    write_model(spark, monthly, warehouse, "monthly_rainy_metrics", "replace")
    for name in (*SILVER, "daily_production_metrics", "monthly_rainy_metrics"):
        counts[name] = read_published(spark, warehouse, name).count()
    return counts


def full_refresh(spark: SparkSession, staging: str, warehouse: str | None = None,
                 run_ts=None) -> DataFrame:
    """Rebuild every model in full; one row per table with its row count."""
    run = RunContext.at(run_ts)
    target = warehouse or run_folder(spark, "warehouse")
    counts = rebuild_all(spark, staging, target, run)
    rows = [(name, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# ------------------------------------------------------------------ incremental writes
def upsert_model(spark: SparkSession, stored_path: str, new: DataFrame, name: str) -> DataFrame:
    """Upsert ``new`` into the stored model at ``stored_path``; return the table after."""
    keys, key_col, kind = MODEL_LAYOUT[name]
    upsert_by_key(spark, new, stored_path, keys, key_col, kind)
    return read_model(spark, stored_path)


#: Relative difference up to which two computed figures count as the same: sums of
#: doubles depend on the order in which tasks add them up.
SAME_WITHIN = 1e-9


def differs(old: Column, new: Column, kind: str) -> Column:
    """True where two values of a column differ, NULL being equal to NULL."""
    same = old.eqNullSafe(new)
    if kind == "double":
        near = F.abs(old - new) <= SAME_WITHIN * F.greatest(F.abs(old), F.abs(new))
        same = same | F.coalesce(near, F.lit(False))
    return ~same


def changed_rows(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose row was added, removed or changed, with the ``old`` and the ``new`` values.

    The run's ``version`` is not compared.
    """
    values = {n: t for n, t in new.dtypes if n not in (*keys, "version")}
    side = lambda df, name: df.select(*keys, F.struct(*values).alias(name))
    both = side(stored, "old").join(side(new, "new"), keys, "full_outer")
    changed = F.col("old").isNull() | F.col("new").isNull()
    for name, kind in values.items():
        changed = changed | differs(F.col("old")[name], F.col("new")[name], kind)
    return both.where(changed)


def update_models(spark: SparkSession, staging: str, warehouse: str, run: RunContext) -> DataFrame:
    """Bring the stored silver and gold tables up to date with staging; list the restated daily figures.

    The models are computed from staging, which finds late rows, corrections and moved logs
    wherever they fall. Only rows that differ from the stored ones are replaced, so months without
    a change are not written. A run that stopped is completed by running again. Where re-reading
    staging is too much, :class:`IncrementalRefresh` keeps the current rows instead.

    Returns (date, measure, old_value, new_value) for the figures of ``daily_production_metrics``.
    """
    m, scratch = ModelSet(spark, staging, run), run_folder(spark, "update")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{scratch}/{name}")
        return spark.read.schema(df.schema).parquet(f"{scratch}/{name}")

    def update(name: str, model: DataFrame) -> tuple[DataFrame, DataFrame]:
        keys, key_col, kind = MODEL_LAYOUT[name]
        path, part = f"{warehouse.rstrip('/')}/{name}", partition_expr(key_col, kind)
        finish_write(spark, path)
        new = written(model, name)
        changes = written(changed_rows(read_model(spark, path), new, keys), f"{name}-changes")
        replace_key_set(spark, path, keys, part, changes.select(*keys, part.alias(PARTITION_COL)),
                        new.join(changes.select(*keys), keys, "left_semi"))
        return new, changes

    mine_days, _ = update("daily_mine_production", m.daily_mine_production)
    machine_days, _ = update("daily_equipment", m.daily_equipment)
    weather_days, _ = update("daily_weather", m.daily_weather)
    gold, changes = update("daily_production_metrics",
                           daily_production_metrics(weather_days, mine_days, machine_days, run))
    update("monthly_rainy_metrics", monthly_rainy_metrics(gold, run))
    figures = F.array(*[F.struct(F.lit(n).alias("measure"), F.col("old")[n].alias("old_value"),
                                 F.col("new")[n].alias("new_value")) for n, t in gold.dtypes if t == "double"])
    return changes.select("date", F.explode(figures).alias("f")).select("date", "f.*") \
        .where(differs(F.col("old_value"), F.col("new_value"), "double"))


def stale_keys(stored: DataFrame, current: DataFrame, keys: list[str],
               columns: list[str]) -> DataFrame:
    """Stored rows whose key the current result no longer holds."""
    return stored.join(current.select(*keys), keys, "left_anti").select(*keys, *columns)


def models_before(spark: SparkSession, staging: str, cut, run: RunContext,
                  tables: Mapping[str, DataFrame] | None = None) -> ModelSet:
    """Models over the staged rows loaded before instant ``cut``."""
    base = ModelSet(spark, staging, run)
    cut_col = F.lit(cut).cast("timestamp")
    staged = {name: base.staging(name).where(F.col("ingested_at") < cut_col)
              for name in ("mines", "production_logs", "equipment_sensors", "weather")}
    staged.update(tables or {})
    return ModelSet(spark, staging, run, staging=staged)


# ------------------------------------------------------------------ incremental daily run
class IncrementalRefresh:
    """A daily run that touches only what the day's loads change.

    The day's staged rows are merged into maintained current tables by the same
    merges the streaming jobs use; only the mine-days, machine-days and days they
    touch are recomputed, the gold rows of those days rewritten, and the months of
    those days upserted into the monthly table. After any sequence of loads the
    tables equal a full rebuild over all rows staged so far, without re-reading
    the staged history.
    """

    def __init__(self, spark: SparkSession, warehouse: str, mines: DataFrame,
                 run: RunContext | None = None):
        from quarrylake.streaming.jobs import DailyMetricsMaintainer
        self.spark = spark
        self.warehouse = warehouse
        self.run = run or RunContext.at()
        self.job = DailyMetricsMaintainer(spark, warehouse, mines, self.run)

    def apply(self, logs: DataFrame | None = None, sensors: DataFrame | None = None,
              weather: DataFrame | None = None, load_id: str | None = None) -> None:
        """Merge one day's loads (any of the three may be absent).

        A caller that reruns a load that stopped part-way gives it the same ``load_id``,
        which no other loads may have.
        """
        load_id = load_id or uuid.uuid4().hex
        if logs is not None:
            self.job.on_logs(logs, load_id)
        if sensors is not None:
            self.job.on_sensors(sensors, load_id)
        if weather is not None:
            self.job.on_weather(weather, load_id)
        if self.job.gold.exists():
            write_model(self.spark, monthly_rainy_metrics(self.job.gold.read(), self.run),
                        self.warehouse, "monthly_rainy_metrics", "replace")

    def daily_production_metrics(self) -> DataFrame:
        return self.job.gold.read()

    def monthly_rainy_metrics(self) -> DataFrame:
        return read_published(self.spark, self.warehouse, "monthly_rainy_metrics")
