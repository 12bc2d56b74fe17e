"""Loads and stream batches that stop part-way and run again."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarrylake.schemas import PRODUCTION_LOGS
from quarrylake.sources import sinks, tables
from quarrylake.sources.sinks import append_staging, read_stored, write_sorted, partition_expr

T0 = dt.datetime(2024, 3, 1)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="quarrylake-test-", dir="/tmp")


def log(log_id, day, tons, version=7):
    from decimal import Decimal
    return (log_id, day, 1, "Day", Decimal(tons), Decimal("4.0"), T0, version)


def test_two_loads_of_one_second_both_land(spark):
    path = os.path.join(scratch(), "logs")
    first = spark.createDataFrame([log(1, dt.date(2024, 1, 1), 5), log(1, dt.date(2024, 1, 1), 5)], PRODUCTION_LOGS)
    second = spark.createDataFrame([log(2, dt.date(2024, 1, 1), 6)], PRODUCTION_LOGS)
    stage = lambda rows: append_staging(spark, rows, path, "production_logs", PRODUCTION_LOGS, 7)
    assert [stage(first), stage(second), stage(first), stage(second)] == [2, 1, 0, 0]
    # a load of which one row landed before it stopped
    assert stage(second.unionByName(spark.createDataFrame([log(3, dt.date(2024, 1, 1), 1)], PRODUCTION_LOGS))) == 1
    assert spark.read.parquet(path).count() == 4


def test_large_month_is_written_by_many_tasks(spark):
    rows = spark.range(200_000).select(F.lit(dt.date(2024, 1, 1)).alias("date"), F.col("id").alias("mine_id"))
    path = os.path.join(scratch(), "t")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_sorted(rows, path, ["date", "mine_id"], partition_expr("date", "date"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = read_stored(spark, path)
    assert len(stored.inputFiles()) > 1 and stored.count() == 200_000


def test_one_path_for_writing_and_reading(spark):
    root = "file://" + scratch()
    spark.range(3).write.parquet(tables.table_path(root, "numbers"))
    assert tables.read_table(spark, root, "numbers").count() == 3


def day_rows(spark, rows):
    return spark.createDataFrame(rows, "date date, mine_id long, tons double")


def stored_days(spark, path):
    return sorted(((r["date"], r["mine_id"], r["tons"]) for r in sinks.read_model(spark, path).collect()), key=str)


@pytest.mark.parametrize("replaced", ["nothing", "deleted", "all"])
def test_stopped_table_write_is_completed(spark, monkeypatch, replaced):
    """The upsert stops before, while and after it replaces the files of January."""
    path, keys = os.path.join(scratch(), "t"), ["date", "mine_id"]
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    sinks.replace_table(spark, day_rows(spark, [(jan, 1, 1.0), (jan, 2, 2.0), (feb, 1, 3.0)]), path, keys, "date", "date")
    real = sinks._replace_files

    def stopping(session, target, *args):
        if replaced == "deleted":
            session.createDataFrame([], "mine_id long").write.mode("overwrite").parquet(f"{target}/part=202401")
        elif replaced == "all":
            real(session, target, *args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "_replace_files", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        sinks.upsert_by_key(spark, day_rows(spark, [(jan, 1, 9.0)]), path, keys, "date", "date")
    monkeypatch.undo()
    sinks.upsert_by_key(spark, day_rows(spark, [(feb, 2, 4.0)]), path, keys, "date", "date")
    assert stored_days(spark, path) == [(jan, 1, 9.0), (jan, 2, 2.0), (feb, 1, 3.0), (feb, 2, 4.0)]


def test_failed_computation_leaves_the_old_table(spark):
    path, keys = os.path.join(scratch(), "t"), ["date", "mine_id"]
    old = [(dt.date(2024, 1, 1), 1, 1.0)]
    sinks.replace_table(spark, day_rows(spark, old), path, keys, "date", "date")
    failing = day_rows(spark, old).withColumn("tons", F.raise_error(F.lit("no result")).cast("double"))
    with pytest.raises(Exception, match="no result"):
        sinks.replace_table(spark, failing, path, keys, "date", "date")
    assert stored_days(spark, path) == old


def test_emptied_and_undated_partitions(spark):
    """Deleting a month's last row leaves other files alone; rows without a date keep their own partition."""
    path, keys = os.path.join(scratch(), "t"), ["mine_id"]
    jan, feb, part = dt.date(2024, 1, 1), dt.date(2024, 2, 1), partition_expr("date", "date")
    sinks.replace_table(spark, day_rows(spark, [(jan, 1, 1.0), (feb, 2, 2.0), (None, 3, 3.0), (None, 4, 4.0)]),
                        path, keys, "date", "date")
    untouched = {f for f in read_stored(spark, path).inputFiles() if "part=202402" in f}
    gone = day_rows(spark, [(jan, 1, None), (None, 3, None)]).select("mine_id", part.alias("part"))
    sinks.replace_key_set(spark, path, keys, part, gone, day_rows(spark, []))
    assert stored_days(spark, path) == [(None, 4, 4.0), (feb, 2, 2.0)]
    assert untouched <= set(read_stored(spark, path).inputFiles())


def stopped_replacement(monkeypatch, lost):
    """Make the next replacement lose the files that ``lost`` names before it stops."""
    def replace(spark, path, copy, schema, keys, emptied):
        for folder in lost:
            columns = [f for f in schema.fields if not folder or f.name != sinks.PARTITION_COL]
            spark.createDataFrame([], type(schema)(columns)).write.mode("overwrite").parquet(os.path.join(path, folder))
        raise RuntimeError("stopped")
    monkeypatch.setattr(sinks, "_replace_files", replace)


def test_staging_is_readable_while_replaced(spark, monkeypatch):
    root, day = scratch(), dt.date(2024, 1, 1)
    path = tables.table_path(root, "production_logs")
    spark.createDataFrame([log(1, day, 5), log(1, day, 6, 8)], PRODUCTION_LOGS).write.parquet(path)
    stopped_replacement(monkeypatch, [""])
    with pytest.raises(RuntimeError, match="stopped"):
        sinks.replace_staging(spark, spark.createDataFrame([log(1, day, 6, 8)], PRODUCTION_LOGS), path)
    assert [r["version"] for r in tables.read_table(spark, root, "production_logs").collect()] == [8]


def test_model_is_readable_while_some_months_are_replaced(spark, monkeypatch):
    path, months = os.path.join(scratch(), "model"), [dt.date(2024, m, 1) for m in (1, 2, 3)]
    rows = lambda days: spark.createDataFrame([(d, t) for d, t in days], "date date, tons int")
    sinks.replace_table(spark, rows([(d, 1) for d in months]), path, ["date"], "date", "date")
    stopped_replacement(monkeypatch, ["part=202402"])
    with pytest.raises(RuntimeError, match="stopped"):
        sinks.upsert_by_key(spark, rows([(months[1], 2)]), path, ["date"], "date", "date")
    read = lambda: sorted(tuple(r) for r in sinks.read_model(spark, path).select("date", "tons").collect())
    want = [(months[0], 1), (months[1], 2), (months[2], 1)]
    assert read() == want
    monkeypatch.undo()
    sinks.finish_write(spark, path)
    assert read() == want
