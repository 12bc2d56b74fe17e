-- uses: daily_mine_production, daily_weather
-- Mine-days with production but no weather row for the date.
SELECT p.date, p.mine_id FROM daily_mine_production p
WHERE NOT EXISTS (SELECT 1 FROM daily_weather w WHERE w.date = p.date)
