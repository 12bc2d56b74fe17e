-- uses: daily_production_metrics
-- Per month: mean daily production on rainy days (>= 0.1 mm) and on dry days.
SELECT CAST(year(date) * 100 + month(date) AS INTEGER) AS month,
       avg(CASE WHEN precipitation_sum >= 0.1 THEN total_production_daily END) AS rainy_days_production,
       avg(CASE WHEN precipitation_sum < 0.1 THEN total_production_daily END) AS non_rainy_days_production,
       max(ingested_at) AS ingested_at
FROM daily_production_metrics GROUP BY 1
