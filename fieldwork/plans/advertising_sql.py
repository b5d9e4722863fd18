"""Reference SQL for the advertising jobs (DuckDB, views named after the
input tables)."""

ADVERTISING_SUMMARY_SQL = """
SELECT c AS column_name, count(*)::BIGINT AS table_rows, 5 AS table_columns,
       count(v)::BIGINT AS n, (count(*) - count(v))::BIGINT AS nulls, sum(v) AS total,
       avg(v) AS mean, min(v) AS min_value, max(v) AS max_value
FROM (
  SELECT 'tv' AS c, tv AS v FROM advertising UNION ALL
  SELECT 'radio', radio FROM advertising UNION ALL
  SELECT 'newspaper', newspaper FROM advertising UNION ALL
  SELECT 'sales', sales FROM advertising
) GROUP BY c
"""

ADVERTISING_HEAD_TAIL_SQL = """
SELECT 'head' AS part, row_number() OVER (ORDER BY id)::INTEGER AS rank, id, tv, radio, newspaper, sales
FROM (SELECT * FROM advertising ORDER BY id LIMIT 5)
UNION ALL
SELECT 'tail', row_number() OVER (ORDER BY id)::INTEGER, id, tv, radio, newspaper, sales
FROM (SELECT * FROM advertising ORDER BY id DESC LIMIT 5)
"""

ADVERTISING_PAIRWISE_TRENDS_SQL = """
SELECT feature, regr_count(sales, x)::BIGINT AS n, regr_slope(sales, x) AS slope,
       regr_intercept(sales, x) AS intercept, corr(sales, x) AS cor, corr(sales, x) ^ 2 AS r2
FROM (
  SELECT 'tv' AS feature, tv AS x, sales FROM advertising UNION ALL
  SELECT 'radio', radio, sales FROM advertising UNION ALL
  SELECT 'newspaper', newspaper, sales FROM advertising
) GROUP BY feature
"""
