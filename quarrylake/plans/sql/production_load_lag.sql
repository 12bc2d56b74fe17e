-- Logs by days between production date and the UTC date of their first load.
WITH firsts AS (
  SELECT * FROM production_logs
  QUALIFY row_number() OVER (
    PARTITION BY log_id
    ORDER BY version, ingested_at, date NULLS FIRST, mine_id NULLS FIRST, shift NULLS FIRST,
             tons_extracted NULLS FIRST, quality_grade NULLS FIRST) = 1
)
SELECT CAST(CAST(timezone('UTC', ingested_at) AS DATE) - date AS INTEGER) AS lag_days,
       count(*) AS logs
FROM firsts GROUP BY 1
