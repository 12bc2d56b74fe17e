-- uses: weather_by_site_daily
-- Per site and day of all sites' span: its weather, or that of the nearest site with a value that day.
WITH places AS (
  SELECT mine_id, radians(latitude) AS lat, radians(longitude) AS lon FROM weather_responses
  WHERE mine_id IN (SELECT mine_id FROM weather_by_site_daily)
  QUALIFY row_number() OVER (PARTITION BY mine_id ORDER BY requested_at DESC, request_id DESC) = 1
), far AS (
  SELECT a.mine_id, b.mine_id AS other,
         2 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) AS angle
  FROM places a, places b
), days AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM weather_by_site_daily
), found AS (
  SELECT f.mine_id, w.date,
         arg_min(w.temperature_2m_mean, (f.mine_id <> f.other, f.angle, f.other)) FILTER (WHERE w.temperature_2m_mean IS NOT NULL) AS t,
         arg_min(f.other, (f.mine_id <> f.other, f.angle, f.other)) FILTER (WHERE w.temperature_2m_mean IS NOT NULL) AS t_from,
         arg_min(w.precipitation_sum, (f.mine_id <> f.other, f.angle, f.other)) FILTER (WHERE w.precipitation_sum IS NOT NULL) AS p,
         arg_min(f.other, (f.mine_id <> f.other, f.angle, f.other)) FILTER (WHERE w.precipitation_sum IS NOT NULL) AS p_from
  FROM far f JOIN weather_by_site_daily w ON w.mine_id = f.other GROUP BY 1, 2
)
SELECT s.mine_id, d.date, f.t AS temperature_2m_mean, f.p AS precipitation_sum,
       f.t_from AS temperature_from, f.p_from AS precipitation_from
FROM places s CROSS JOIN days d LEFT JOIN found f ON f.mine_id = s.mine_id AND f.date = d.date
