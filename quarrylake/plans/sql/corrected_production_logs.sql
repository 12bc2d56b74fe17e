-- uses: current_production_logs
-- Logs staged in more than one version: version count, first and current tons.
WITH firsts AS (
  SELECT * FROM production_logs
  QUALIFY row_number() OVER (
    PARTITION BY log_id
    ORDER BY version, ingested_at, date NULLS FIRST, mine_id NULLS FIRST, shift NULLS FIRST,
             tons_extracted NULLS FIRST, quality_grade NULLS FIRST) = 1
), counts AS (
  SELECT log_id, count(DISTINCT version) AS versions FROM production_logs GROUP BY log_id
)
SELECT c.log_id, CAST(c.versions AS BIGINT) AS versions, f.tons_extracted AS first_tons,
       l.tons_extracted AS current_tons, f.date IS DISTINCT FROM l.date AS date_changed
FROM counts c JOIN firsts f USING (log_id) JOIN current_production_logs l USING (log_id)
WHERE c.versions >= 2
