-- uses: weather_response_days
-- Per site and day: values of the latest accepted response holding the day.
SELECT mine_id, TRY_CAST(substr(time, 1, 10) AS DATE) AS date, temperature_2m_mean,
       precipitation_sum, request_id
FROM weather_response_days
WHERE reason IS NULL AND pos IS NOT NULL AND TRY_CAST(substr(time, 1, 10) AS DATE) IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY mine_id, TRY_CAST(substr(time, 1, 10) AS DATE)
  ORDER BY requested_at DESC, request_id DESC, temperature_2m_mean DESC NULLS LAST,
           precipitation_sum DESC NULLS LAST, time DESC) = 1
