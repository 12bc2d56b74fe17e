"""Column functions: calendar keys, clamps, NaN handling and zone-independent time text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarrylake import functions as QF


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_calendar_keys_and_day_text(spark):
    row = one(spark, QF.month_key(F.lit(dt.date(2024, 7, 31))).alias("m"),
              QF.to_day(F.lit("2024-07-31 23:59:59.500")).alias("d"),
              QF.format_day(F.lit(dt.date(2024, 1, 2))).alias("t"))
    assert (row["m"], row["d"], row["t"]) == (202407, dt.date(2024, 7, 31), "2024-01-02")


def test_clamp_nan_and_ratio(spark):
    row = one(spark,
              QF.clamp_non_negative(F.lit(-3.0)).alias("neg"),
              QF.clamp_non_negative(F.lit(None).cast("double")).alias("null"),
              QF.nan_to_null(F.lit(float("nan"))).alias("nan"),
              QF.safe_ratio(F.lit(1.0), F.lit(0.0)).alias("div0"),
              QF.safe_ratio(F.lit(1), F.lit(4)).alias("q"),
              QF.is_rainy(F.lit(0.1)).alias("rain"),
              QF.is_rainy(F.lit(0.09)).alias("dry"),
              QF.is_rainy(F.lit(None).cast("double")).alias("unknown"),
              QF.same_value(F.lit(float("nan")), F.lit(float("nan"))).alias("nan_eq"))
    assert row["neg"] == 0 and row["null"] is None and row["nan"] is None
    assert row["div0"] is None and row["q"] == 0.25
    assert row["rain"] is True and row["dry"] is False and row["unknown"] is None
    assert row["nan_eq"] is True


def test_zone_text_ignores_the_session_zone(spark):
    instant = dt.datetime(2024, 1, 1, 20, 30, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            ts = F.timestamp_micros(F.lit(int(instant.timestamp() * 1_000_000)))
            row = one(spark, QF.wall_clock_text(ts, "Asia/Jakarta").alias("j"),
                      QF.utc_date(ts).alias("d"), QF.epoch_seconds(ts).alias("s"))
            results.append((row["j"], row["d"], row["s"]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results == [("2024-01-02 03:30:00", dt.date(2024, 1, 1), int(instant.timestamp()))] * 3
