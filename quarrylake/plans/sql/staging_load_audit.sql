-- Per staging table and load version: rows, distinct records, first load time in Jakarta.
WITH a AS (
  SELECT 'mines' AS table_name, version, count(*) AS rows, count(DISTINCT mine_id) AS distinct_keys,
         min(ingested_at) AS first_ingested_at FROM mines GROUP BY version
  UNION ALL
  SELECT 'production_logs', version, count(*), count(DISTINCT log_id), min(ingested_at)
  FROM production_logs GROUP BY version
  UNION ALL
  SELECT 'equipment_sensors', version, count(*), count(DISTINCT (timestamp, equipment_id)),
         min(ingested_at) FROM equipment_sensors GROUP BY version
  UNION ALL
  SELECT 'weather', version, count(*), count(DISTINCT time), min(ingested_at)
  FROM weather GROUP BY version
)
SELECT table_name, version, rows, distinct_keys, first_ingested_at,
       strftime(timezone('Asia/Jakarta', first_ingested_at), '%Y-%m-%d %H:%M:%S') AS loaded_at_local
FROM a
