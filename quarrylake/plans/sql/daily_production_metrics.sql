-- uses: daily_weather, daily_mine_production, daily_equipment
-- One row per weather day with production, quality, anomaly, utilization and fuel.
WITH prod AS (
  SELECT date, sum(total_tons_extracted) AS total_production_daily,
         sum(avg_quality_grade * CASE WHEN total_tons_extracted < 0 THEN 0 ELSE total_tons_extracted END) AS qw,
         sum(CASE WHEN total_tons_extracted < 0 THEN 0 ELSE total_tons_extracted END) AS w,
         bool_or(has_anomaly) AS has_anomaly
  FROM daily_mine_production GROUP BY date
), equip AS (
  SELECT date, avg(active_rate) AS equipment_utilization,
         avg(avg_fuel_consumption) AS equipment_avg_fuel_consumption
  FROM daily_equipment GROUP BY date
)
SELECT w.date, w.temperature_2m_mean, w.precipitation_sum, e.equipment_utilization,
       e.equipment_avg_fuel_consumption, p.total_production_daily,
       CASE WHEN p.w = 0 THEN NULL ELSE p.qw / p.w END AS average_quality_grade,
       p.has_anomaly, w.ingested_at
FROM daily_weather w LEFT JOIN prod p USING (date) LEFT JOIN equip e USING (date)
