-- Per mine and day over current logs: clamped tons, anomaly flag, tonnage-weighted quality.
WITH cur_logs AS (
  SELECT * FROM production_logs
  QUALIFY row_number() OVER (
    PARTITION BY log_id
    ORDER BY version DESC, ingested_at DESC, date DESC NULLS LAST, mine_id DESC NULLS LAST,
             shift DESC NULLS LAST, tons_extracted DESC NULLS LAST, quality_grade DESC NULLS LAST) = 1
), cur_mines AS (
  SELECT * FROM mines
  QUALIFY row_number() OVER (
    PARTITION BY mine_id
    ORDER BY version DESC, ingested_at DESC, mine_code DESC NULLS LAST, mine_name DESC NULLS LAST,
             location DESC NULLS LAST, operational_status DESC NULLS LAST) = 1
), clamped AS (
  SELECT date, mine_id, tons_extracted, quality_grade, ingested_at,
         CASE WHEN tons_extracted < 0 THEN 0 ELSE tons_extracted END AS c
  FROM cur_logs
), agg AS (
  SELECT date, mine_id, sum(c) AS tons, bool_or(tons_extracted < 0) AS has_anomaly,
         sum(quality_grade * c) AS qw, max(ingested_at) AS ingested_at
  FROM clamped GROUP BY date, mine_id
)
SELECT a.date, a.mine_id, m.mine_code, m.mine_name,
       CAST(a.tons AS DOUBLE) AS total_tons_extracted, a.has_anomaly,
       CASE WHEN a.tons = 0 THEN NULL ELSE CAST(a.qw AS DOUBLE) / CAST(a.tons AS DOUBLE) END
         AS avg_quality_grade,
       a.ingested_at
FROM agg a LEFT JOIN cur_mines m USING (mine_id)
