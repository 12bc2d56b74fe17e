-- uses: weather_response_days
SELECT DISTINCT request_id, mine_id, status_code, reason FROM weather_response_days
WHERE reason IS NOT NULL
