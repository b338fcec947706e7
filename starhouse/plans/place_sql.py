"""Reference SQL (DuckDB dialect) for the analyses of places, times and reach, in their plain join form."""

from __future__ import annotations

from starhouse.operators.warehouse_sql import TRIMMED_WAREHOUSE_CTES

ELITE_REACH = f"""
WITH {TRIMMED_WAREHOUSE_CTES},
listed AS (SELECT bc.business_id, c.category_name FROM business_category bc JOIN category c ON c.category_id = bc.category_id),
member AS (
  SELECT 'all' AS level, NULL AS state, NULL AS category_name, business_id FROM business
  UNION ALL SELECT 'state', state, NULL, business_id FROM business
  UNION ALL SELECT 'category', NULL, l.category_name, b.business_id FROM business b JOIN listed l ON l.business_id = b.business_id
  UNION ALL SELECT 'state_category', b.state, l.category_name, b.business_id FROM business b JOIN listed l ON l.business_id = b.business_id)
SELECT m.level, m.state, m.category_name, count(DISTINCT m.business_id) AS businesses, count(DISTINCT e.user_id) AS elite_authors
FROM member m LEFT JOIN review r ON r.business_id = m.business_id LEFT JOIN elite e ON e.user_id = r.user_id
GROUP BY m.level, m.state, m.category_name
"""

OPEN_BUSINESSES = """
WITH day(n, weekday) AS (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')),
listed AS (
  SELECT business_id, state, unnest([hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday, hours.Friday, hours.Saturday, hours.Sunday]) AS text,
         unnest(range(7)) AS n
  FROM businesses WHERE is_open = 1),
parsed AS (SELECT business_id, state, n, string_split(replace(text, '-', ':'), ':')::int[] AS t FROM listed
           WHERE regexp_full_match(text, '([01]?[0-9]|2[0-3]):[0-5]?[0-9]-([01]?[0-9]|2[0-3]):[0-5]?[0-9]')),
times AS (SELECT business_id, state, n * 1440 + t[1] * 60 + t[2] AS a,
                 n * 1440 + t[3] * 60 + t[4] + CASE WHEN t[3] * 60 + t[4] > t[1] * 60 + t[2] THEN 0 ELSE 1440 END AS b FROM parsed),
minute_open AS (SELECT DISTINCT business_id, state, unnest(range(a, b)) % 10080 AS minute FROM times),
counted AS (
  SELECT s.state, m.minute, count(o.business_id) AS businesses
  FROM (SELECT DISTINCT state FROM businesses WHERE is_open = 1) s CROSS JOIN (SELECT unnest(range(10080)) AS minute) m
  LEFT JOIN minute_open o ON o.state IS NOT DISTINCT FROM s.state AND o.minute = m.minute
  GROUP BY s.state, m.minute),
marked AS (SELECT *, CASE WHEN minute % 1440 = 0 OR businesses <> lag(businesses) OVER (PARTITION BY state ORDER BY minute) THEN 1 ELSE 0 END AS starts FROM counted),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY state ORDER BY minute) AS run FROM marked)
SELECT r.state, d.weekday, (min(r.minute) % 1440)::int AS from_minute, (max(r.minute) % 1440 + 1)::int AS to_minute, any_value(r.businesses) AS businesses
FROM runs r JOIN day d ON d.n = r.minute // 1440
GROUP BY r.state, d.weekday, r.run
"""

NEARBY_COMPETITORS = """
WITH place AS (
  SELECT business_id, stars, radians(latitude) AS lat, radians(longitude) AS lon,
         list_filter(list_transform(string_split(categories, ','), lambda x: trim(x, E' \\t\\n\\r')), lambda x: x <> '') AS labels
  FROM businesses WHERE is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pair AS (
  SELECT a.business_id, b.business_id AS other_id, b.stars,
         round(2 * 6371000 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))))::bigint AS m
  FROM place a JOIN place b ON a.business_id <> b.business_id AND list_has_any(a.labels, b.labels))
SELECT p.business_id, count(*) FILTER (m <= 100000) AS competitors, avg(q.stars) FILTER (m <= 100000) AS competitor_stars,
       arg_min(other_id, (m, other_id)) AS nearest_id, min(m) AS nearest_m
FROM place p LEFT JOIN pair q ON q.business_id = p.business_id
GROUP BY p.business_id
"""
