"""Reference SQL for the inspection jobs, written independently of the Spark
plans. Each constant runs in DuckDB over views named after the input tables
and states what the matching job in :mod:`fieldwork.plans.inspections`
returns; the tests compare the two."""

# Distinct rows; cleaned extract = distinct rows minus wholly unscored inspections.
_CLEANED = """
d AS (SELECT DISTINCT * FROM webextract),
unscored AS (SELECT camis, inspdate FROM d GROUP BY camis, inspdate HAVING count(score) = 0),
cleaned AS (
  SELECT d.* FROM d
  WHERE NOT EXISTS (SELECT 1 FROM unscored u WHERE u.camis = d.camis AND u.inspdate = d.inspdate)
)
"""

# Latest scored inspection day per restaurant and the mean of its scored rows.
_LATEST = """
d AS (SELECT DISTINCT * FROM webextract),
s AS (SELECT * FROM d WHERE score IS NOT NULL),
mx AS (SELECT camis, max(inspdate) AS latest_date FROM s GROUP BY camis),
latest AS (
  SELECT s.camis, mx.latest_date, avg(s.score) AS score, count(*)::BIGINT AS n_rows,
         max(s.zipcode) AS zipcode, max(s.boro) AS boro
  FROM s JOIN mx ON s.camis = mx.camis AND s.inspdate = mx.latest_date
  GROUP BY s.camis, mx.latest_date
)
"""

UNSCORED_INSPECTIONS_SQL = """
SELECT camis, inspdate, count(*)::BIGINT AS n_rows
FROM (SELECT DISTINCT * FROM webextract)
GROUP BY camis, inspdate
HAVING count(score) = 0
"""

NULL_SCORE_SUMMARY_SQL = """
WITH i AS (
  SELECT camis, inspdate, count(*) AS r, count(score) AS s FROM webextract GROUP BY camis, inspdate
)
SELECT (SELECT count(*) FROM webextract WHERE score IS NULL)::BIGINT AS null_score_rows,
       count(*) FILTER (WHERE r > s AND s > 0)::BIGINT AS partly_scored_inspections,
       count(*) FILTER (WHERE s = 0)::BIGINT AS unscored_inspections,
       count(*)::BIGINT AS total_inspections
FROM i
"""

RESTAURANT_LATEST_INSPECTION_SQL = f"""
WITH {_LATEST}
SELECT camis, latest_date, score, n_rows, zipcode FROM latest
"""

ZIP_SCORE_REPORT_SQL = f"""
WITH {_LATEST}
SELECT zipcode, avg(score) AS mean_score, count(*)::BIGINT AS restaurants
FROM latest WHERE zipcode IS NOT NULL
GROUP BY zipcode HAVING count(*) > 100
ORDER BY mean_score, zipcode
"""

BOROUGH_SCORE_REPORT_SQL = f"""
WITH {_LATEST}
SELECT upper(b.name) AS borough, avg(l.score) AS mean_score, count(*)::BIGINT AS restaurants
FROM latest l JOIN boroughs b ON l.boro = b.id
GROUP BY upper(b.name)
ORDER BY mean_score, borough
"""

ZIP_SCORE_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM webextract WHERE score IS NOT NULL),
insp AS (SELECT camis, inspdate, avg(score) AS score FROM s GROUP BY camis, inspdate),
rest AS (
  SELECT i.camis, avg(i.score) AS score, (SELECT max(zipcode) FROM s WHERE s.camis = i.camis) AS zipcode
  FROM insp i GROUP BY i.camis
)
SELECT zipcode, avg(score) AS mean_score, count(*)::BIGINT AS restaurants
FROM rest WHERE zipcode IS NOT NULL
GROUP BY zipcode HAVING count(*) > 100
ORDER BY mean_score, zipcode
"""

RESTAURANT_SCORE_BANDS_SQL = f"""
WITH {_LATEST}
SELECT camis, zipcode, score,
       CASE WHEN score < 14 THEN 'low' WHEN score >= 28 THEN 'high' ELSE 'middling' END AS band
FROM latest
"""

RESTAURANT_ACTIVITY_SPAN_SQL = f"""
WITH {_CLEANED}
SELECT camis,
       count(DISTINCT inspdate)::BIGINT AS inspections,
       count(violcode)::BIGINT AS violations,
       min(inspdate) AS first_date,
       max(inspdate) AS last_date,
       (epoch_us(max(inspdate)) - epoch_us(min(inspdate))) / 86400000000.0 AS span_days
FROM cleaned GROUP BY camis
"""

DUPLICATE_ENTRY_REPORT_SQL = """
SELECT camis, dba, boro, building, street, zipcode, phone, cuisinecode, inspdate, action,
       violcode, score, currentgrade, gradedate, recorddate, count(*)::BIGINT AS copies
FROM webextract
GROUP BY ALL
HAVING count(*) > 1
"""

CURRENT_VIOLATION_CODES_SQL = """
SELECT violationcode, violationdesc, startdate, enddate
FROM violations
WHERE enddate > TIMESTAMP '2014-01-01 00:00:00'
QUALIFY row_number() OVER (
  PARTITION BY violationcode ORDER BY startdate DESC, enddate DESC, violationdesc ASC
) = 1
"""

CUISINE_VIOLATION_RATE_SQL = f"""
WITH {_CLEANED},
r AS (
  SELECT camis, count(violcode) AS violations,
         greatest((epoch_us(max(inspdate)) - epoch_us(min(inspdate))) / 86400000000.0, 30.0) AS exposure,
         arg_max(cuisinecode, (inspdate, cuisinecode)) FILTER (WHERE cuisinecode IS NOT NULL) AS cuisinecode
  FROM cleaned GROUP BY camis
),
g AS (
  SELECT cuisinecode, count(*)::BIGINT AS restaurants, sum(violations)::BIGINT AS violations,
         sum(exposure) / 365.0 AS restaurant_years
  FROM r WHERE cuisinecode IS NOT NULL GROUP BY cuisinecode
)
SELECT g.cuisinecode, c.codedesc, g.restaurants, g.violations, g.restaurant_years,
       g.violations / g.restaurant_years AS rate
FROM g LEFT JOIN cuisine c ON g.cuisinecode = c.cuisinecode
WHERE g.violations >= 100
ORDER BY rate, g.cuisinecode
"""

CUISINE_VIOLATION_LIFT_SQL = f"""
WITH {_CLEANED},
codes AS (
  SELECT DISTINCT violationcode FROM violations WHERE enddate > TIMESTAMP '2014-01-01 00:00:00'
),
rows_ AS (
  SELECT cuisinecode, violcode FROM cleaned
  WHERE cuisinecode IS NOT NULL AND violcode IN (SELECT violationcode FROM codes)
),
pairs AS (SELECT cuisinecode, violcode, count(*) AS n FROM rows_ GROUP BY cuisinecode, violcode),
ng AS (SELECT cuisinecode, count(*) AS n FROM rows_ GROUP BY cuisinecode),
ni AS (SELECT violcode, count(*) AS n FROM rows_ GROUP BY violcode),
tot AS (SELECT count(*) AS n FROM rows_)
SELECT p.cuisinecode, c.codedesc, p.violcode, p.n::BIGINT AS pair_count,
       (p.n / ng.n) / (ni.n / tot.n) AS lift
FROM pairs p JOIN ng USING (cuisinecode) JOIN ni USING (violcode) CROSS JOIN tot
LEFT JOIN cuisine c ON c.cuisinecode = p.cuisinecode
WHERE p.n > 100
ORDER BY lift DESC, p.cuisinecode, p.violcode
LIMIT 20
"""

CUISINE_CONDITIONAL_FREQUENCY_SQL = f"""
WITH {_CLEANED},
p AS (
  SELECT cuisinecode, violcode, count(*) AS n FROM cleaned
  WHERE cuisinecode IS NOT NULL GROUP BY cuisinecode, violcode
)
SELECT cuisinecode, violcode, n::BIGINT AS n, n / sum(n) OVER (PARTITION BY cuisinecode) AS share
FROM p
"""

CUISINE_SCORE_REPORT_SQL = """
WITH s AS (SELECT DISTINCT * FROM webextract WHERE score IS NOT NULL),
mx AS (SELECT camis, max(inspdate) AS latest_date FROM s GROUP BY camis),
latest AS (
  SELECT s.camis, avg(s.score) AS score, max(s.cuisinecode) AS cuisinecode
  FROM s JOIN mx ON s.camis = mx.camis AND s.inspdate = mx.latest_date
  GROUP BY s.camis
)
SELECT l.cuisinecode, c.codedesc, avg(l.score) AS mean_score, count(*)::BIGINT AS restaurants
FROM latest l LEFT JOIN cuisine c ON c.cuisinecode = l.cuisinecode
WHERE l.cuisinecode IS NOT NULL
GROUP BY l.cuisinecode, c.codedesc
ORDER BY mean_score, l.cuisinecode
"""

CUISINE_RATE_WITH_FLOOR_SENSITIVITY_SQL = f"""
WITH {_CLEANED},
r AS (
  SELECT count(violcode) AS violations, (epoch_us(max(inspdate)) - epoch_us(min(inspdate))) / 86400000000.0 AS span,
         arg_max(cuisinecode, (inspdate, cuisinecode)) FILTER (WHERE cuisinecode IS NOT NULL) AS cuisinecode
  FROM cleaned GROUP BY camis
)
SELECT r.cuisinecode, any_value(codedesc) AS codedesc, count(*)::BIGINT AS restaurants, sum(violations)::BIGINT AS violations,
       sum(violations) / nullif(sum(span) / 365, 0) AS rate_0, sum(violations) / (sum(greatest(span, 30)) / 365) AS rate_30,
       sum(violations) / (sum(greatest(span, 90)) / 365) AS rate_90, sum(violations) / (sum(greatest(span, 365)) / 365) AS rate_365
FROM r LEFT JOIN cuisine c ON r.cuisinecode = c.cuisinecode
WHERE r.cuisinecode IS NOT NULL GROUP BY r.cuisinecode HAVING sum(violations) >= 100
"""
