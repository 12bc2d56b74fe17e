-- uses: daily_equipment
-- Per machine and month: days reported, mean daily active rate and mean daily fuel.
SELECT equipment_id, CAST(year(date) * 100 + month(date) AS INTEGER) AS month,
       count(*) AS machine_days, avg(active_rate) AS mean_active_rate,
       avg(avg_fuel_consumption) AS mean_fuel
FROM daily_equipment GROUP BY 1, 2
