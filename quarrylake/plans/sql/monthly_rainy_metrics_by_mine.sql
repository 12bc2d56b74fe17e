-- uses: daily_mine_production, daily_weather
-- Per mine and month: mean daily tons on rainy and dry days at the central weather station.
SELECT p.mine_id, CAST(year(p.date) * 100 + month(p.date) AS INTEGER) AS month,
       avg(CASE WHEN w.precipitation_sum >= 0.1 THEN p.total_tons_extracted END) AS rainy_days_production,
       avg(CASE WHEN w.precipitation_sum < 0.1 THEN p.total_tons_extracted END) AS non_rainy_days_production
FROM daily_mine_production p LEFT JOIN daily_weather w USING (date)
GROUP BY 1, 2
