-- uses: weather_by_site_daily, daily_mine_production, daily_equipment
-- Per mine site and day of its own weather: production, and use and fuel of the machines there.
WITH assigned AS (
  SELECT * FROM equipment_assignments
  QUALIFY row_number() OVER (
    PARTITION BY assignment_id
    ORDER BY version DESC, ingested_at DESC, equipment_id DESC, mine_id DESC, assigned_from DESC) = 1
), placed AS (
  SELECT e.date, e.active_rate, e.avg_fuel_consumption,
         (SELECT a.mine_id FROM assigned a
          WHERE a.equipment_id = e.equipment_id AND a.assigned_from <= e.date
          ORDER BY a.assigned_from DESC, a.assignment_id DESC LIMIT 1) AS mine_id
  FROM daily_equipment e
), machines AS (
  SELECT mine_id, date, avg(active_rate) AS use, avg(avg_fuel_consumption) AS fuel
  FROM placed GROUP BY mine_id, date
)
SELECT w.mine_id, w.date, w.temperature_2m_mean, w.precipitation_sum, m.use AS equipment_utilization,
       m.fuel AS equipment_avg_fuel_consumption, p.total_tons_extracted AS total_production_daily,
       p.avg_quality_grade AS average_quality_grade, p.has_anomaly
FROM weather_by_site_daily w
LEFT JOIN machines m ON m.mine_id = w.mine_id AND m.date = w.date
LEFT JOIN daily_mine_production p ON p.mine_id = w.mine_id AND p.date = w.date
