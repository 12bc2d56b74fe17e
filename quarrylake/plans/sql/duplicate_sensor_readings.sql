-- Reading keys staged more than once, and whether the copies disagree.
SELECT timestamp, equipment_id, count(*) AS copies, count(DISTINCT version) AS versions,
       count(DISTINCT (coalesce(status, '<null>'), coalesce(CAST(fuel_consumption AS VARCHAR), '<null>'))) > 1
         AS values_differ
FROM equipment_sensors GROUP BY timestamp, equipment_id HAVING count(*) > 1
