-- uses: current_equipment_sensors
-- Per machine and month: current readings with negative fuel.
SELECT equipment_id,
       CAST(year(TRY_CAST(substr(timestamp, 1, 10) AS DATE)) * 100
            + month(TRY_CAST(substr(timestamp, 1, 10) AS DATE)) AS INTEGER) AS month,
       count(*) AS readings, min(fuel_consumption) AS lowest_fuel
FROM current_equipment_sensors
WHERE fuel_consumption < 0 AND NOT isnan(fuel_consumption)
GROUP BY 1, 2
