-- Per day over current weather: mean temperature and total rain, NaN read as NULL.
WITH cur AS (
  SELECT * FROM weather
  QUALIFY row_number() OVER (
    PARTITION BY time
    ORDER BY version DESC, ingested_at DESC, temperature_2m_mean DESC NULLS LAST,
             precipitation_sum DESC NULLS LAST) = 1
)
SELECT TRY_CAST(substr(time, 1, 10) AS DATE) AS date,
       avg(CASE WHEN isnan(temperature_2m_mean) THEN NULL ELSE temperature_2m_mean END)
         AS temperature_2m_mean,
       sum(CASE WHEN isnan(precipitation_sum) THEN NULL ELSE precipitation_sum END)
         AS precipitation_sum,
       max(ingested_at) AS ingested_at
FROM cur WHERE TRY_CAST(substr(time, 1, 10) AS DATE) IS NOT NULL
GROUP BY 1
