"""Readings stored so that a lookup by day or by machine opens few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarrylake.plans.models import ModelSet
from quarrylake.plans.refresh import run_folder
from quarrylake.session import RunContext

#: Bits of a value's place on each axis of the curve.
BITS = 4
#: Rows that a file should hold, and the fewest files.
FILE_ROWS, FEWEST = 4_000_000, 64


def place(df: DataFrame, column: str) -> Column:
    """Which of 2 ** BITS ranges of about equally many rows a value lies in."""
    ranges = df.select(column).repartitionByRange(1 << BITS, column).groupBy(F.spark_partition_id()).agg(F.min(column))
    begins = [F.lit(row[1]) for row in ranges.collect()]
    return F.size(F.filter(F.array(*begins), lambda begin: begin <= F.col(column))) if begins else F.lit(0)


def interleaved(a: Column, b: Column) -> Column:
    """Place on a curve that keeps neighbours on both axes together: the bits of both in turn."""
    out = F.lit(0)
    for i in range(BITS + 1):
        for axis, value in enumerate((a, b)):
            out = out.bitwiseOR(F.shiftleft(F.shiftright(value, i).bitwiseAND(F.lit(1)), 2 * i + axis))
    return out


def write_for_lookups(df: DataFrame, path: str, columns: tuple[str, str], files: int | None = None) -> None:
    """Write a new table in files along a space-filling curve over two columns."""
    files = files or max(FEWEST, -(-df.count() // FILE_ROWS))
    df.withColumn("_curve", interleaved(*[place(df, c) for c in columns])) \
        .repartitionByRange(files, "_curve", *columns).sortWithinPartitions(*columns).drop("_curve").write.parquet(path)


def files_to_open(table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Per lookup and value: rows found, files written, and files whose smallest and largest value span it.

    ``columns`` names the column of each lookup. Ranges are counted as those that begin up to a value less those that end
    before it, so no value meets every file.
    """
    read = table.withColumn("_file", F.col("_metadata.file_path"))
    spans = read.groupBy("_file").agg(*[f(c).alias(f"{n}_{c}") for c in columns.values()
                                        for n, f in (("low", F.min), ("high", F.max))])
    event = lambda name, value, order, opened, rows: F.struct(
        F.lit(name).alias("lookup"), F.col(value).alias("value"), F.lit(order).alias("order"),
        F.lit(opened).alias("opened"), rows.cast("long").alias("rows"))
    edges = spans.select(F.explode(F.array(*[event(n, f"{side}_{c}", order, opened, F.lit(None)) for n, c in columns.items()
                                            for side, order, opened in (("low", 0, 1), ("high", 2, -1))])).alias("e"))
    values = None
    for name, column in columns.items():
        found = table.groupBy(column).agg(F.count(F.lit(1)).alias("n")).select(event(name, column, 1, 0, F.col("n")).alias("e"))
        values = found if values is None else values.unionByName(found)
    order = Window.partitionBy("lookup").orderBy("value", "order").rowsBetween(Window.unboundedPreceding, 0)
    return edges.unionByName(values).select("e.*").withColumn("files_read", F.sum("opened").over(order)) \
        .where(F.col("rows").isNotNull()).crossJoin(F.broadcast(spans.agg(F.count(F.lit(1)).alias("files")))) \
        .select("lookup", "value", "rows", "files", F.col("files_read").cast("long").alias("files_read"))


def sensor_lookup_layout(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the current readings for lookups, and report how many files each day and machine needs."""
    folder = run_folder(spark, "lookups")
    path = f"{warehouse or folder}/sensor_lookups"
    # the layout reads the readings several times: which of them are current is settled once
    current = ModelSet(spark, root, RunContext.at()).current_equipment_sensors
    current.write.parquet(f"{folder}/current")
    readings = spark.read.schema(current.schema).parquet(f"{folder}/current")
    write_for_lookups(readings, path, ("timestamp", "equipment_id"))
    stored = spark.read.parquet(path).withColumn("day", F.substring("timestamp", 1, 10))
    return files_to_open(stored, {"day": "day", "machine": "equipment_id"})
