"""Reference SQL for the table listing (DuckDB, views named after the tables)."""

TABLE_SCHEMA_LISTING_SQL = """
WITH cols AS (
  SELECT table_name, column_index AS position, column_name, lower(data_type) AS data_type
  FROM duckdb_columns()
  WHERE table_name IN ('webextract', 'boroughs', 'cuisine', 'violations', 'venues', 'advertising',
                       'flowers', 'passes')
),
counts AS (
  SELECT 'webextract' AS t, count(*) AS n FROM webextract UNION ALL
  SELECT 'boroughs', count(*) FROM boroughs UNION ALL
  SELECT 'cuisine', count(*) FROM cuisine UNION ALL
  SELECT 'violations', count(*) FROM violations UNION ALL
  SELECT 'venues', count(*) FROM venues UNION ALL
  SELECT 'advertising', count(*) FROM advertising UNION ALL
  SELECT 'flowers', count(*) FROM flowers UNION ALL
  SELECT 'passes', count(*) FROM passes
)
SELECT c.table_name, c.position::INTEGER AS position, c.column_name,
       CASE c.data_type
         WHEN 'varchar' THEN 'string' WHEN 'integer' THEN 'int' WHEN 'timestamp' THEN 'timestamp_ntz'
         WHEN 'varchar[]' THEN 'array<string>' ELSE c.data_type END AS data_type,
       n.n::BIGINT AS rows
FROM cols c JOIN counts n ON n.t = c.table_name
"""
