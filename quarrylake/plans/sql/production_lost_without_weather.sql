-- uses: daily_mine_production, daily_weather
-- Per date without weather: mine-days and tons that drop out of the gold table.
SELECT date, count(*) AS mine_days, sum(total_tons_extracted) AS total_tons
FROM daily_mine_production p
WHERE NOT EXISTS (SELECT 1 FROM daily_weather w WHERE w.date = p.date)
GROUP BY date
