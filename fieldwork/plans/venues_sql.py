"""Reference SQL for the venue jobs (DuckDB, views named after the input
tables)."""

CITY_STAR_MEANS_SQL = """
SELECT city, count(*)::BIGINT AS venues, avg(stars) AS mean_stars
FROM venues WHERE city IS NOT NULL GROUP BY city
"""

CITY_MEAN_MODEL_SQL = """
WITH m AS (SELECT city, avg(stars) AS mean_stars FROM venues WHERE city IS NOT NULL GROUP BY city)
SELECT v.business_id, coalesce(m.mean_stars, (SELECT avg(mean_stars) FROM m)) AS prediction
FROM venues v LEFT JOIN m ON v.city = m.city
"""

CATEGORY_INDICATORS_SQL = """
SELECT business_id,
       map_from_entries(list_transform(list_distinct(list_filter(coalesce(categories, []),
                                                                 lambda c: c IS NOT NULL)),
                                       lambda c: {'k': c, 'v': 1.0::DOUBLE})) AS indicators
FROM venues
"""

CATEGORY_TFIDF_SQL = """
WITH c AS (
  SELECT DISTINCT business_id, unnest(categories) AS category FROM venues
),
c2 AS (SELECT * FROM c WHERE category IS NOT NULL),
df AS (SELECT category, count(*) AS df FROM c2 GROUP BY category),
n AS (SELECT count(*) AS n FROM venues),
w AS (SELECT c2.business_id, c2.category, ln((1 + n.n) / (1 + df.df)) + 1 AS idf
      FROM c2 JOIN df USING (category) CROSS JOIN n)
SELECT business_id, category, idf, idf / sqrt(sum(idf * idf) OVER (PARTITION BY business_id)) AS weight
FROM w
"""

STAR_ROLLING_MEAN_SQL = """
SELECT business_id, row_number() OVER (ORDER BY business_id)::BIGINT AS position,
       CASE WHEN row_number() OVER (ORDER BY business_id) >= 1000
            THEN avg(stars) OVER (ORDER BY business_id ROWS BETWEEN 999 PRECEDING AND CURRENT ROW) END
       AS rolling_mean
FROM venues
"""

VENUE_KNN_STARS_SQL = """
WITH v AS (
  SELECT business_id, latitude, longitude, stars FROM venues
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
d AS (
  SELECT a.business_id, b.stars,
         row_number() OVER (
           PARTITION BY a.business_id
           ORDER BY (a.latitude - b.latitude) * (a.latitude - b.latitude)
                    + (a.longitude - b.longitude) * (a.longitude - b.longitude), b.business_id
         ) AS r
  FROM v a, v b
),
p AS (SELECT business_id, avg(stars) AS prediction FROM d WHERE r <= 27 GROUP BY business_id)
SELECT venues.business_id, p.prediction FROM venues LEFT JOIN p USING (business_id)
"""

VENUE_CATEGORY_VOCABULARY_SQL = """
SELECT category, count(*)::BIGINT AS venues, avg(stars) AS mean_stars
FROM (SELECT stars, unnest(list_distinct(categories)) AS category FROM venues)
WHERE category IS NOT NULL GROUP BY category
"""

VENUE_LOCAL_COMPETITION_SQL = """
WITH listed AS (
    SELECT DISTINCT business_id, latitude, longitude, open, stars, category
    FROM (SELECT *, unnest(categories) AS category FROM venues)
    WHERE category IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT a.business_id, a.category, count(b.business_id) AS rivals, avg(b.stars) AS rival_stars
FROM listed a LEFT JOIN listed b
    ON a.category = b.category AND a.business_id <> b.business_id AND b.open
    AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 1
GROUP BY a.business_id, a.category
"""
