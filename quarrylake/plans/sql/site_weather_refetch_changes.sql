-- uses: weather_response_days
-- Site-days in several accepted responses, and whether their values disagree.
WITH d AS (
  SELECT mine_id, TRY_CAST(substr(time, 1, 10) AS DATE) AS date, request_id,
         temperature_2m_mean, precipitation_sum
  FROM weather_response_days WHERE reason IS NULL AND pos IS NOT NULL
)
SELECT mine_id, date, count(DISTINCT request_id) AS responses,
       count(DISTINCT (coalesce(CAST(temperature_2m_mean AS VARCHAR), '<null>'),
                       coalesce(CAST(precipitation_sum AS VARCHAR), '<null>'))) > 1 AS values_differ
FROM d WHERE date IS NOT NULL GROUP BY mine_id, date HAVING count(DISTINCT request_id) > 1
