-- Validation of each weather response and its day rows (shared by the weather queries).
WITH r AS (
  SELECT *,
    CASE WHEN status_code IS NULL OR status_code <> 200 THEN 'http_status'
         WHEN body IS NULL OR NOT coalesce(json_valid(body), false)
              OR json_type(body) <> 'OBJECT'
              OR coalesce(json_type(body, '$.daily.time'), '') <> 'ARRAY'
              OR coalesce(json_type(body, '$.daily.temperature_2m_mean'), '') <> 'ARRAY'
              OR coalesce(json_type(body, '$.daily.precipitation_sum'), '') <> 'ARRAY' THEN 'malformed'
         WHEN json_array_length(body, '$.daily.time') <> json_array_length(body, '$.daily.temperature_2m_mean')
              OR json_array_length(body, '$.daily.time') <> json_array_length(body, '$.daily.precipitation_sum')
              THEN 'unequal_arrays'
    END AS reason
  FROM weather_responses
)
SELECT r.request_id, r.mine_id, r.requested_at, r.status_code, r.reason, i.pos,
       json_extract_string(r.body, '$.daily.time[' || i.pos || ']') AS time,
       TRY_CAST(json_extract(r.body, '$.daily.temperature_2m_mean[' || i.pos || ']') AS DOUBLE) AS temperature_2m_mean,
       TRY_CAST(json_extract(r.body, '$.daily.precipitation_sum[' || i.pos || ']') AS DOUBLE) AS precipitation_sum
FROM r LEFT JOIN LATERAL (
  SELECT unnest(range(CAST(json_array_length(r.body, '$.daily.time') AS BIGINT))) AS pos
  WHERE r.reason IS NULL
) i ON true
