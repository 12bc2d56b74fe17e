WITH bounds AS (
    SELECT date_trunc('month', min(ingested_at)) AS first_load,
           date_trunc('month', max(ingested_at)) + INTERVAL 1 MONTH AS last_as_of
    FROM production_logs),
starts AS (
    SELECT unnest(generate_series(first_load, last_as_of, INTERVAL 1 MONTH)) AS as_of FROM bounds),
known AS (
    SELECT s.as_of, l.*, row_number() OVER (
        PARTITION BY s.as_of, l.log_id
        ORDER BY l.version DESC, l.ingested_at DESC, l.date DESC, l.mine_id DESC, l.shift DESC,
                 l.tons_extracted DESC NULLS LAST, l.quality_grade DESC NULLS LAST) AS place
    FROM starts s JOIN production_logs l ON l.ingested_at < s.as_of),
figures AS (
    SELECT year(date) * 100 + month(date) AS month, CAST(as_of AS DATE) AS as_of, count(*) AS logs,
           CAST(sum(greatest(tons_extracted, 0)) FILTER (tons_extracted IS NOT NULL) AS DOUBLE) AS total_tons
    FROM known WHERE place = 1 AND date_trunc('month', date) < as_of
    GROUP BY ALL)
SELECT f.month, f.as_of, f.logs, f.total_tons,
       CASE WHEN l.total_tons <> 0 THEN f.total_tons / l.total_tons END AS share_of_latest
FROM figures f LEFT JOIN (SELECT * FROM figures WHERE as_of = (SELECT CAST(last_as_of AS DATE) FROM bounds)) l USING (month)
