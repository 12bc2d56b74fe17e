-- uses: current_equipment_sensors
-- Raw status texts of current readings, and which count as active.
SELECT status, count(*) AS readings, coalesce(status = 'active', false) AS counts_as_active
FROM current_equipment_sensors GROUP BY status
