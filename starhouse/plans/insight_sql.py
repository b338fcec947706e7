"""Reference SQL (DuckDB dialect) for the analyses, in their plain join form."""

from __future__ import annotations

from starhouse.operators.warehouse_sql import TRIMMED_WAREHOUSE_CTES, WAREHOUSE_CTES

REVIEW_RESPONSE_LAG = f"""
WITH {WAREHOUSE_CTES},
piece AS (SELECT business_id, trim(unnest(string_split(date, ',')), E' \\t\\n\\r') AS t FROM checkins),
visit AS (SELECT business_id, CASE WHEN regexp_full_match(t, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
                                   THEN try_cast(t AS TIMESTAMP)::date END AS day FROM piece),
lag AS (SELECT v.business_id, v.day,
               (SELECT min(r.date) FROM review r WHERE r.business_id = v.business_id AND r.date >= v.day) - v.day AS days
        FROM visit v)
SELECT business_id, count(day) AS checkins, count(*) - count(day) AS unreadable, count(days) AS followed,
       avg(days) AS mean_days, median(days) AS median_days
FROM lag GROUP BY business_id
"""

REVIEW_WORD_RATINGS = f"""
WITH {WAREHOUSE_CTES},
used AS (SELECT DISTINCT review_id, stars, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM review)
SELECT word, count(*) AS reviews, avg(stars) AS rating FROM used GROUP BY word
"""

BUSINESS_RANKING = f"""
WITH {TRIMMED_WAREHOUSE_CTES},
listed AS (
  SELECT b.business_id, b.state, c.category_name, t.r4
  FROM business b JOIN business_category bc ON bc.business_id = b.business_id
  JOIN category c ON c.category_id = bc.category_id JOIN tendency_full t ON t.business_id = b.business_id)
SELECT business_id, state, category_name, r4 / 10000.0::double AS rating,
       CASE WHEN r4 IS NOT NULL THEN rank() OVER (PARTITION BY state, category_name ORDER BY r4 DESC NULLS LAST) END AS place,
       count(r4) OVER (PARTITION BY state, category_name) AS rated
FROM listed
"""

BUSINESS_RATING_TREND = f"""
WITH {WAREHOUSE_CTES},
point AS (SELECT b.business_id, b.name, r.date, r.date - DATE '2000-01-01' AS x, r.stars AS y
          FROM review r JOIN business b ON b.business_id = r.business_id
          WHERE r.stars IS NOT NULL AND r.date IS NOT NULL),
line AS (SELECT business_id, name, count(*) AS n, min(date) AS first_date, max(date) AS last_date,
                (count(*) * sum(x * y) - sum(x) * sum(y)) * 36525 AS rise,
                (count(*) * sum(x * x) - sum(x) * sum(x)) * 100 AS run
         FROM point GROUP BY business_id, name)
SELECT business_id, name AS business_name, n AS reviews, first_date, last_date,
       CASE WHEN run > 0 THEN sign(rise) * ((2 * abs(rise) * 10000 + run) // (2 * run))::double / 10000 END AS stars_per_year
FROM line
"""

BUSINESS_RATING_SHIFT = f"""
WITH {WAREHOUSE_CTES},
point AS (SELECT b.business_id, date_trunc('month', r.date)::date AS month, r.stars
          FROM review r JOIN business b ON b.business_id = r.business_id
          WHERE r.stars IS NOT NULL AND r.date IS NOT NULL),
whole AS (SELECT business_id, count(*)::hugeint AS n, sum(stars)::hugeint AS s FROM point GROUP BY business_id),
part AS (SELECT m.business_id, m.month, w.n, w.s, count(*)::hugeint AS n1, sum(p.stars)::hugeint AS s1
         FROM (SELECT DISTINCT business_id, month FROM point) m JOIN whole w ON w.business_id = m.business_id
         JOIN point p ON p.business_id = m.business_id AND p.month < m.month
         GROUP BY m.business_id, m.month, w.n, w.s),
split AS (SELECT *, (s1 * n - s * n1) * (s1 * n - s * n1) AS gain, n1 * (n - n1) AS size FROM part),
best AS (SELECT * FROM split a WHERE gain > 0 AND NOT EXISTS (
           SELECT 1 FROM split b WHERE b.business_id = a.business_id AND (b.gain * a.size > a.gain * b.size
                  OR (b.gain * a.size = a.gain * b.size AND b.month < a.month))))
SELECT w.business_id, w.n::bigint AS reviews, b.month AS changed_from,
       b.s1::double / b.n1::double AS stars_before, (b.s - b.s1)::double / (b.n - b.n1)::double AS stars_after
FROM whole w LEFT JOIN best b ON b.business_id = w.business_id
"""

RATING_BY_CATEGORY_GROUP = f"""
WITH RECURSIVE {TRIMMED_WAREHOUSE_CTES},
under AS (
  SELECT category_name AS label, category_name AS category_group FROM category_parents WHERE parent_name IS NULL
  UNION
  SELECT p.category_name, u.category_group FROM category_parents p JOIN under u ON u.label = p.parent_name),
member AS (
  SELECT DISTINCT bc.business_id, u.category_group
  FROM business_category bc JOIN category c ON c.category_id = bc.category_id JOIN under u ON u.label = c.category_name)
SELECT m.category_group, count(*) AS businesses, avg(t.r4) / 10000 AS rating
FROM tendency_full t LEFT JOIN member m ON m.business_id = t.business_id
GROUP BY m.category_group
"""
