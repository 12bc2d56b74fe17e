-- uses: daily_production_metrics
SELECT * FROM daily_production_metrics WHERE total_production_daily < 0
