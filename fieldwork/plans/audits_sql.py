"""Reference SQL for :mod:`fieldwork.plans.audits`, for DuckDB over views named after the input tables."""

INSPECTION_EXTRACT_AUDIT_SQL = """
WITH s AS (SELECT camis, inspdate FROM webextract GROUP BY ALL HAVING min(score) <> max(score))
SELECT 'repeated' AS rule, count(*)::BIGINT AS checked, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM webextract)))::BIGINT AS failed FROM webextract
UNION ALL SELECT 'borough', count(boro), count(*) FILTER (WHERE boro IS NOT NULL AND boro NOT IN (SELECT id FROM boroughs WHERE id IS NOT NULL)) FROM webextract
UNION ALL SELECT 'cuisine', count(cuisinecode), count(*) FILTER (WHERE cuisinecode NOT IN (SELECT cuisinecode FROM cuisine WHERE cuisinecode IS NOT NULL)) FROM webextract
UNION ALL SELECT 'violation', count(violcode), count(*) FILTER (WHERE violcode NOT IN (SELECT violationcode FROM violations WHERE violationcode IS NOT NULL)) FROM webextract
UNION ALL SELECT 'wording', count(*), count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM violations v WHERE v.violationcode = w.violcode AND v.startdate <= w.inspdate AND w.inspdate <= v.enddate))
  FROM webextract w WHERE violcode IN (SELECT violationcode FROM violations)
UNION ALL SELECT 'recorded', count(*), count(*) FILTER (WHERE recorddate < inspdate) FROM webextract
UNION ALL SELECT 'score', count(score), count(*) FILTER (WHERE score IS NOT NULL AND (camis, inspdate) IN (SELECT (camis, inspdate) FROM s)) FROM webextract
"""
