"""Reference SQL for the flower jobs (DuckDB, views named after the input
tables)."""

FLOWER_FOLD_ASSIGNMENT_SQL = """
WITH r AS (
  SELECT id, species, row_number() OVER (PARTITION BY species ORDER BY id) - 1 AS i,
         count(*) OVER (PARTITION BY species) AS m
  FROM flowers
), q AS (SELECT *, m // 10 AS q, m % 10 AS r FROM r)
SELECT id, species,
       CASE WHEN i < (q + 1) * r THEN i // (q + 1) ELSE r + (i - (q + 1) * r) // q END::INTEGER AS fold
FROM q
"""
