-- uses: daily_weather
-- Runs of missing weather days between consecutive weather days.
WITH d AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev FROM daily_weather)
SELECT CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end,
       CAST(date - prev - 1 AS INTEGER) AS days
FROM d WHERE date - prev > 1
