-- Newest staged row per mine_id; ties by ingested_at, then the other columns (NULL lowest).
SELECT mine_id, mine_code, mine_name, location, operational_status, ingested_at, version
FROM mines
QUALIFY row_number() OVER (
  PARTITION BY mine_id
  ORDER BY version DESC, ingested_at DESC, mine_code DESC NULLS LAST, mine_name DESC NULLS LAST,
           location DESC NULLS LAST, operational_status DESC NULLS LAST) = 1
