"""Declared schemas and natural keys of the staging tables and published models."""

from __future__ import annotations

from pyspark.sql import types as T

AUDIT_FIELDS = [
    T.StructField("ingested_at", T.TimestampType(), True),
    T.StructField("version", T.LongType(), True),
]

MINES = T.StructType([
    T.StructField("mine_id", T.LongType(), True),
    T.StructField("mine_code", T.StringType(), True),
    T.StructField("mine_name", T.StringType(), True),
    T.StructField("location", T.StringType(), True),
    T.StructField("operational_status", T.StringType(), True),
    *AUDIT_FIELDS,
])

PRODUCTION_LOGS = T.StructType([
    T.StructField("log_id", T.LongType(), True),
    T.StructField("date", T.DateType(), True),
    T.StructField("mine_id", T.LongType(), True),
    T.StructField("shift", T.StringType(), True),
    T.StructField("tons_extracted", T.DecimalType(10, 2), True),
    T.StructField("quality_grade", T.DecimalType(3, 1), True),
    *AUDIT_FIELDS,
])

EQUIPMENT_SENSORS = T.StructType([
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("equipment_id", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("fuel_consumption", T.DoubleType(), True),
    *AUDIT_FIELDS,
])

WEATHER = T.StructType([
    T.StructField("time", T.StringType(), True),
    T.StructField("temperature_2m_mean", T.DoubleType(), True),
    T.StructField("precipitation_sum", T.DoubleType(), True),
    *AUDIT_FIELDS,
])

WEATHER_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("mine_id", T.LongType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
    T.StructField("start_date", T.StringType(), True),
    T.StructField("end_date", T.StringType(), True),
    T.StructField("timezone", T.StringType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("status_code", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])

SITE_WEATHER = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("mine_id", T.LongType(), True),
    T.StructField("time", T.StringType(), True),
    T.StructField("temperature_2m_mean", T.DoubleType(), True),
    T.StructField("precipitation_sum", T.DoubleType(), True),
    *AUDIT_FIELDS,
])

EQUIPMENT_ASSIGNMENTS = T.StructType([
    T.StructField("assignment_id", T.LongType(), True),
    T.StructField("equipment_id", T.StringType(), True),
    T.StructField("mine_id", T.LongType(), True),
    T.StructField("assigned_from", T.DateType(), True),
    *AUDIT_FIELDS,
])

SOURCE_COLUMNS = T.StructType([
    T.StructField("table_name", T.StringType(), True),
    T.StructField("ordinal", T.IntegerType(), True),
    T.StructField("column_name", T.StringType(), True),
    T.StructField("column_type", T.StringType(), True),
    T.StructField("is_nullable", T.StringType(), True),
    T.StructField("column_key", T.StringType(), True),
    T.StructField("column_default", T.StringType(), True),
    T.StructField("extra", T.StringType(), True),
])

#: The response body of the daily weather service: parallel arrays under ``daily``.
#: Elements are read as JSON text, so a value of an unexpected type makes that
#: value NULL rather than the whole array.
WEATHER_BODY = T.StructType([
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType()), True),
        T.StructField("temperature_2m_mean", T.ArrayType(T.StringType()), True),
        T.StructField("precipitation_sum", T.ArrayType(T.StringType()), True),
    ]), True),
])

STAGING_SCHEMAS = {
    "mines": MINES,
    "production_logs": PRODUCTION_LOGS,
    "equipment_sensors": EQUIPMENT_SENSORS,
    "weather": WEATHER,
    "equipment_assignments": EQUIPMENT_ASSIGNMENTS,
    "weather_responses": WEATHER_RESPONSES,
    "source_columns": SOURCE_COLUMNS,
    "site_weather": SITE_WEATHER,
}

#: Natural key of each versioned staging table.
NATURAL_KEYS = {
    "mines": ["mine_id"],
    "production_logs": ["log_id"],
    "equipment_sensors": ["timestamp", "equipment_id"],
    "weather": ["time"],
    "equipment_assignments": ["assignment_id"],
    "site_weather": ["request_id", "time"],
}

#: Keys of the stored silver and gold models.
MODEL_KEYS = {
    "daily_mine_production": ["date", "mine_id"],
    "daily_equipment": ["date", "equipment_id"],
    "daily_weather": ["date"],
    "daily_production_metrics": ["date"],
    "monthly_rainy_metrics": ["month"],
}
