-- uses: current_mines
-- Per mine: staged loads, distinct statuses, current status.
SELECT m.mine_id, count(DISTINCT m.version) AS loads,
       count(DISTINCT m.operational_status) AS statuses,
       any_value(c.operational_status) AS current_status
FROM mines m LEFT JOIN current_mines c USING (mine_id) GROUP BY m.mine_id
