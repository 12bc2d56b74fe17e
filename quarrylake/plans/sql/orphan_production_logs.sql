-- uses: current_production_logs
-- Current logs whose mine_id never occurs in mines.
SELECT log_id, date, mine_id, tons_extracted
FROM current_production_logs l
WHERE NOT EXISTS (SELECT 1 FROM mines m WHERE m.mine_id = l.mine_id)
