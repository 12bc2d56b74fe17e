-- uses: current_equipment_sensors
-- Per machine and day: share of observed time in the exact 'active' status.
WITH r AS (
  SELECT TRY_CAST(substr(timestamp, 1, 10) AS DATE) AS date, equipment_id, status,
         epoch_us(TRY_CAST(timestamp AS TIMESTAMP)) AS t
  FROM current_equipment_sensors
), s AS (
  SELECT *, (coalesce(lead(t) OVER (PARTITION BY equipment_id, date ORDER BY t),
                      epoch_us(CAST(date + 1 AS TIMESTAMP))) - t) / 1000000.0 AS held
  FROM r WHERE date IS NOT NULL AND t IS NOT NULL
), a AS (
  SELECT date, equipment_id, count(*) AS readings, sum(held) AS observed_seconds,
         sum(CASE WHEN status = 'active' THEN held ELSE 0.0 END) AS active_seconds
  FROM s GROUP BY date, equipment_id
)
SELECT *, CASE WHEN observed_seconds > 0 THEN active_seconds / observed_seconds END
  AS active_time_share
FROM a
