-- Stored Spark type and nullability of each source column.
WITH c AS (
  SELECT DISTINCT table_name, column_name, column_type, is_nullable FROM source_columns
), b AS (
  SELECT *, upper(regexp_extract(column_type, '^([^( ]*)', 1)) AS base,
         contains(lower(column_type), 'unsigned') AS unsigned,
         regexp_extract(column_type, '\(\s*(\d+)', 1) AS p,
         regexp_extract(column_type, '\(\s*\d+\s*,\s*(\d+)\s*\)', 1) AS s
  FROM c
)
SELECT table_name, column_name,
  CASE
    WHEN base IN ('DECIMAL', 'NUMERIC') THEN
      CASE WHEN p = '' THEN 'decimal(10,0)'
           ELSE 'decimal(' || p || ',' || CASE WHEN s = '' THEN '0' ELSE s END || ')' END
    WHEN base = 'TINYINT' THEN CASE WHEN unsigned THEN 'smallint' ELSE 'tinyint' END
    WHEN base = 'SMALLINT' THEN CASE WHEN unsigned THEN 'int' ELSE 'smallint' END
    WHEN base IN ('MEDIUMINT', 'INT', 'INTEGER') THEN CASE WHEN unsigned THEN 'bigint' ELSE 'int' END
    WHEN base = 'BIGINT' THEN CASE WHEN unsigned THEN 'decimal(20,0)' ELSE 'bigint' END
    WHEN base = 'FLOAT' THEN 'float'
    WHEN base = 'DOUBLE' THEN 'double'
    WHEN base = 'DATE' THEN 'date'
    WHEN base = 'DATETIME' THEN 'timestamp_ntz'
    WHEN base = 'TIMESTAMP' THEN 'timestamp'
    WHEN base = 'YEAR' THEN 'int'
    WHEN base = 'BOOLEAN' THEN 'boolean'
    WHEN base IN ('BINARY', 'VARBINARY', 'TINYBLOB', 'BLOB', 'MEDIUMBLOB', 'LONGBLOB', 'BIT') THEN 'binary'
    ELSE 'string' END AS spark_type,
  is_nullable = 'YES' AS nullable
FROM b
