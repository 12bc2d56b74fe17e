-- uses: daily_production_metrics
SELECT * FROM daily_production_metrics
WHERE equipment_utilization < 0 OR equipment_utilization > 1
