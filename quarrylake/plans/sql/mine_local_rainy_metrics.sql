-- uses: daily_mine_production, weather_by_site_daily
SELECT p.mine_id, CAST(year(p.date) * 100 + month(p.date) AS INTEGER) AS month,
       avg(CASE WHEN w.precipitation_sum >= 0.1 THEN p.total_tons_extracted END) AS rainy_days_production,
       avg(CASE WHEN w.precipitation_sum < 0.1 THEN p.total_tons_extracted END) AS non_rainy_days_production
FROM daily_mine_production p LEFT JOIN weather_by_site_daily w USING (mine_id, date)
GROUP BY 1, 2
