-- uses: daily_mine_production
-- Per mine and month: mine-days, anomaly days, tons and tonnage-weighted quality.
SELECT mine_id, CAST(year(date) * 100 + month(date) AS INTEGER) AS month,
       count(*) AS production_days, count(*) FILTER (WHERE has_anomaly) AS anomaly_days,
       sum(total_tons_extracted) AS total_tons,
       CASE WHEN sum(CASE WHEN total_tons_extracted < 0 THEN 0 ELSE total_tons_extracted END) = 0 THEN NULL
            ELSE sum(avg_quality_grade * CASE WHEN total_tons_extracted < 0 THEN 0 ELSE total_tons_extracted END)
                 / sum(CASE WHEN total_tons_extracted < 0 THEN 0 ELSE total_tons_extracted END) END
         AS avg_quality_grade
FROM daily_mine_production GROUP BY 1, 2
