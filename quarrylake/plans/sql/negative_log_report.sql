-- uses: enriched_production_logs
-- Current logs with negative tonnage.
SELECT log_id, date, mine_id, mine_code, shift, tons_extracted
FROM enriched_production_logs WHERE tons_extracted < 0
