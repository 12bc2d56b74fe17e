-- uses: current_weather
-- Weather days fetched in several versions: first versus current precipitation.
WITH firsts AS (
  SELECT * FROM weather
  QUALIFY row_number() OVER (
    PARTITION BY time
    ORDER BY version, ingested_at, temperature_2m_mean NULLS FIRST, precipitation_sum NULLS FIRST) = 1
), counts AS (
  SELECT time, count(DISTINCT version) AS fetches FROM weather GROUP BY time
)
SELECT c.time, CAST(c.fetches AS BIGINT) AS fetches, f.precipitation_sum AS first_precipitation,
       l.precipitation_sum AS current_precipitation,
       NOT ((f.precipitation_sum IS NULL AND l.precipitation_sum IS NULL)
            OR (isnan(f.precipitation_sum) AND isnan(l.precipitation_sum))
            OR coalesce(f.precipitation_sum = l.precipitation_sum, false)) AS precipitation_changed
FROM counts c JOIN firsts f USING (time) JOIN current_weather l USING (time)
WHERE c.fetches >= 2
