-- uses: weather_by_site_daily
SELECT mine_id, CAST(year(date) * 100 + month(date) AS INTEGER) AS month,
       count(*) FILTER (WHERE precipitation_sum >= 0.1) AS rainy_days,
       count(*) FILTER (WHERE precipitation_sum < 0.1) AS dry_days,
       count(*) FILTER (WHERE precipitation_sum IS NULL) AS unknown_days,
       sum(precipitation_sum) AS total_precipitation
FROM weather_by_site_daily GROUP BY 1, 2
