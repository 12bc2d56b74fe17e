-- uses: daily_equipment
-- Per machine: runs of missing days between consecutive reporting days.
WITH d AS (
  SELECT equipment_id, date, lag(date) OVER (PARTITION BY equipment_id ORDER BY date) AS prev
  FROM daily_equipment
)
SELECT equipment_id, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end,
       CAST(date - prev - 1 AS INTEGER) AS days
FROM d WHERE date - prev > 1
