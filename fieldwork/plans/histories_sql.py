"""Reference SQL for :mod:`fieldwork.plans.histories`, for DuckDB over views named after the input tables."""

_CLEANED = """
d AS (SELECT DISTINCT * FROM webextract),
cleaned AS (SELECT d.* FROM d SEMI JOIN (SELECT camis, inspdate FROM d GROUP BY ALL HAVING count(score) > 0) s USING (camis, inspdate))
"""

RESTAURANT_GRADE_HISTORY_SQL = f"""
WITH {_CLEANED},
g AS (SELECT DISTINCT camis, gradedate, currentgrade FROM cleaned WHERE gradedate IS NOT NULL AND currentgrade IS NOT NULL)
SELECT camis, (row_number() OVER w)::INT AS position, gradedate, currentgrade, lag(currentgrade) OVER w AS previous_grade,
       currentgrade <> lag(currentgrade) OVER w AS changed
FROM g WINDOW w AS (PARTITION BY camis ORDER BY gradedate, currentgrade)
"""

VIOLATION_RECURRENCE_REPORT_SQL = f"""
WITH {_CLEANED},
i AS (SELECT camis, inspdate, lead(inspdate) OVER (PARTITION BY camis ORDER BY inspdate) AS following
      FROM (SELECT DISTINCT camis, inspdate FROM cleaned)),
cited AS (SELECT DISTINCT camis, inspdate, violcode FROM cleaned),
codes AS (SELECT violationcode, first(violationdesc ORDER BY startdate DESC, enddate DESC, violationdesc) AS violationdesc
          FROM violations WHERE enddate > TIMESTAMP '2014-01-01' GROUP BY ALL)
SELECT c.violcode, codes.violationdesc, count(*)::BIGINT AS citations, count(n.violcode)::BIGINT AS repeated,
       count(n.violcode) / count(*) AS recurrence_rate
FROM cited c JOIN i USING (camis, inspdate) JOIN codes ON c.violcode = codes.violationcode
LEFT JOIN cited n ON n.camis = c.camis AND n.inspdate = i.following AND n.violcode = c.violcode
WHERE i.following IS NOT NULL GROUP BY ALL
"""

INSPECTION_KNOWN_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT * FROM webextract WHERE score IS NOT NULL),
i AS (SELECT camis, inspdate, avg(score) AS score, max(recorddate) AS recorded FROM s GROUP BY ALL),
earlier AS (SELECT i.camis, i.inspdate, s.inspdate AS before, avg(s.score) AS score
            FROM i JOIN s ON s.camis = i.camis AND s.inspdate < i.inspdate AND s.recorddate < i.inspdate GROUP BY ALL),
past AS (SELECT camis, inspdate, count(*) AS known, arg_max(score, before) AS last_score, avg(score) AS mean_score, max(before) AS latest
         FROM earlier GROUP BY ALL)
SELECT i.camis, i.inspdate, i.score, i.recorded, coalesce(known, 0)::BIGINT AS known, last_score, mean_score,
       (epoch_us(i.inspdate) - epoch_us(latest)) / 86400000000.0 AS days_since
FROM i LEFT JOIN past USING (camis, inspdate)
"""
