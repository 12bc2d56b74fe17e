"""Monthly production as it was known at every later month start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarrylake.functions.scalar import clamp_non_negative, month_key
from quarrylake.sources.tables import read_table


def reported_months(logs: DataFrame) -> DataFrame:
    """Per month and later month start: the logs then known, their tons, and the share of the latest figure.

    A log counts with the row that was current at the time. Each row is added at the month start from
    which it was current and taken back at that at which another replaced it, so the table is grouped
    once however many month starts there are.
    """
    known_from = F.add_months(F.trunc("ingested_at", "month"), 1)
    rest = [c for c in logs.columns if c not in ("log_id", "version", "ingested_at")]
    newest = F.max(F.struct("version", "ingested_at", *rest)).alias("row")
    arrived = logs.groupBy("log_id", known_from.alias("since")).agg(newest)
    in_order = Window.partitionBy("log_id").orderBy("since")
    current = arrived.withColumn("row", F.max("row").over(in_order)).withColumn("until", F.lead("since").over(in_order))
    month = F.trunc("row.date", "month")
    held = current.select(month.alias("first_day"), F.greatest("since", F.add_months(month, 1)).alias("since"), "until",
                          F.col("row.tons_extracted").alias("tons")).where(F.col("until").isNull() | (F.col("since") < F.col("until")))
    step = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("sign"))
    changes = held.select("first_day", "tons", F.explode(F.array(step("since", 1), step("until", -1))).alias("s")) \
        .where(F.col("s.at").isNotNull()).groupBy("first_day", F.col("s.at").alias("as_of")).agg(
        F.sum("s.sign").alias("logs"), F.sum(F.when(F.col("tons").isNotNull(), F.col("s.sign"))).alias("known"),
        F.sum(clamp_non_negative("tons") * F.col("s.sign")).alias("tons"))
    last = arrived.agg(F.max("since").alias("last"))
    months = changes.select("first_day").distinct().crossJoin(F.broadcast(last)).where(F.add_months("first_day", 1) <= F.col("last"))
    grid = months.select("first_day", F.explode(F.expr("sequence(add_months(first_day, 1), last, interval 1 month)")).alias("as_of"))
    so_far = Window.partitionBy("first_day").orderBy("as_of")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    figures = grid.join(changes, ["first_day", "as_of"], "left").select(
        "first_day", "as_of", total("logs").cast("long").alias("logs"),
        F.when(total("known") > 0, total("tons").cast("double")).alias("total_tons")).where("logs > 0")
    latest = F.max(F.when(F.col("as_of") == F.col("last"), F.col("total_tons"))).over(Window.partitionBy("first_day"))
    return figures.crossJoin(F.broadcast(last)).withColumn("latest", latest).select(
        month_key("first_day").alias("month"), "as_of", "logs", "total_tons",
        F.when(F.col("latest") != 0, F.col("total_tons") / F.col("latest")).alias("share_of_latest"))


def production_as_reported(spark: SparkSession, root: str) -> DataFrame:
    return reported_months(read_table(spark, root, "production_logs"))
