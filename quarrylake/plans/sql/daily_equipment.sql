-- Per machine and day over current readings, mean fuel filled from the machine's last known day.
WITH cur AS (
  SELECT * FROM equipment_sensors
  QUALIFY row_number() OVER (
    PARTITION BY timestamp, equipment_id
    ORDER BY version DESC, ingested_at DESC, status DESC NULLS LAST,
             fuel_consumption DESC NULLS LAST) = 1
), readings AS (
  SELECT TRY_CAST(substr(timestamp, 1, 10) AS DATE) AS date, equipment_id, status,
         CASE WHEN isnan(fuel_consumption) THEN NULL ELSE fuel_consumption END AS fuel,
         ingested_at
  FROM cur
), agg AS (
  SELECT date, equipment_id,
         count(*) FILTER (WHERE status = 'active') AS active_count,
         count(*) AS total_count, avg(fuel) AS raw_fuel, max(ingested_at) AS ingested_at
  FROM readings WHERE date IS NOT NULL GROUP BY date, equipment_id
)
SELECT date, equipment_id, CAST(active_count AS BIGINT) AS active_count,
       CAST(total_count AS BIGINT) AS total_count,
       CAST(active_count AS DOUBLE) / total_count AS active_rate,
       coalesce(raw_fuel, last_value(raw_fuel IGNORE NULLS) OVER (
         PARTITION BY equipment_id ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS avg_fuel_consumption,
       ingested_at
FROM agg
