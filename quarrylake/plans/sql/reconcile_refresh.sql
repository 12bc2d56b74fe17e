-- uses: current_production_logs, current_equipment_sensors, current_weather, daily_weather
-- Per staging table, its rows by what became of them.
WITH days AS (
  SELECT 'production_logs' AS table_name, date FROM current_production_logs
  UNION ALL SELECT 'equipment_sensors', TRY_CAST(substr(timestamp, 1, 10) AS DATE) FROM current_equipment_sensors
  UNION ALL SELECT 'weather', TRY_CAST(substr(time, 1, 10) AS DATE) FROM current_weather
), staged AS (
  SELECT 'production_logs' AS table_name, count(*) AS staged_rows FROM production_logs
  UNION ALL SELECT 'equipment_sensors', count(*) FROM equipment_sensors
  UNION ALL SELECT 'weather', count(*) FROM weather
), found AS (
  SELECT table_name, count(*) AS current_rows, count(*) FILTER (WHERE date IS NULL) AS undated_rows,
         count(*) FILTER (WHERE date IN (SELECT date FROM daily_weather)) AS in_gold_rows
  FROM days GROUP BY table_name
)
SELECT table_name, staged_rows, staged_rows - coalesce(current_rows, 0) AS superseded_rows,
       coalesce(undated_rows, 0) AS undated_rows,
       coalesce(current_rows - undated_rows - in_gold_rows, 0) AS without_weather_rows,
       coalesce(in_gold_rows, 0) AS in_gold_rows
FROM staged LEFT JOIN found USING (table_name)
