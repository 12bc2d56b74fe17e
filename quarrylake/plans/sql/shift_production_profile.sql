-- uses: current_production_logs
-- Per mine, month and normalised shift: logs, clamped tons, negative logs.
SELECT mine_id, CAST(year(date) * 100 + month(date) AS INTEGER) AS month,
       lower(trim(shift)) AS shift, count(*) AS logs,
       CAST(sum(CASE WHEN tons_extracted < 0 THEN 0 ELSE tons_extracted END) AS DOUBLE) AS total_tons,
       count(*) FILTER (WHERE tons_extracted < 0) AS negative_logs
FROM current_production_logs GROUP BY 1, 2, 3
