"""Reference SQL for the incremental latest-score jobs (DuckDB, views named
after the input tables): once every delivery is in, the result equals each
restaurant's latest scored inspection computed over the whole extract."""

LATEST_SCORE_SQL = """
WITH d AS (SELECT DISTINCT * FROM webextract WHERE score IS NOT NULL),
mx AS (SELECT camis, max(inspdate) AS latest_date FROM d GROUP BY camis)
SELECT d.camis, mx.latest_date, avg(d.score) AS score, count(*)::BIGINT AS n_rows
FROM d JOIN mx ON d.camis = mx.camis AND d.inspdate = mx.latest_date
GROUP BY d.camis, mx.latest_date
"""
