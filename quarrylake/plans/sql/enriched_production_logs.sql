-- uses: current_production_logs, current_mines
-- Each current log with its current mine's code, name and status.
SELECT l.log_id, l.date, l.mine_id, l.shift, l.tons_extracted, l.quality_grade,
       m.mine_code, m.mine_name, m.operational_status
FROM current_production_logs l LEFT JOIN current_mines m USING (mine_id)
