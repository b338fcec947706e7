"""Reference SQL (DuckDB dialect) for the reports, in the plain join form of the dashboard
queries, with exact arithmetic for the means.

``r4`` is the stored 4-decimal rating in 1e-4 units, computed exactly from the review
sums. A mean of ``r4`` rounded half away from zero to k decimals is
``(2·Σr4·10^k + n·10^4) // (2·n·10^4) / 10^k``.

Parameterised reports are templates with ``{state}``, ``{business_name}`` or
``{category}`` placeholders; :func:`bind` fills them with quoted literals.
"""

from __future__ import annotations

from starhouse.operators.warehouse_sql import TRIMMED_WAREHOUSE_CTES, WAREHOUSE_CTES
from starhouse.plans.jobs import DEFAULT_BUSINESS_NAME, DEFAULT_CATEGORY, DEFAULT_STATE
from starhouse.sources.schemas import RESTAURANT_FLAGS


def sql_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def bind(template: str, **params: str) -> str:
    """Fill a report template's placeholders with SQL string literals."""
    return template.format(**{k: sql_literal(v) for k, v in params.items()})


def _mean_r4(expr: str, count: str, digits: int | None) -> str:
    """Mean of r4 values given their sum and count, optionally rounded."""
    if digits is None:
        return f"CASE WHEN {count} > 0 THEN ({expr})::double / ({count} * 10000) END"
    scale = 10**digits
    return (
        f"CASE WHEN {count} > 0 THEN "
        f"((2 * ({expr}) * {scale} + {count} * 10000) // (2 * {count} * 10000))::double / {scale} END"
    )


def _whole(expr: str) -> str:
    return f"cast((2 * {expr} + 10000) // 20000 AS INTEGER)"


def _q(body: str) -> str:
    # Braces in the shared CTEs are literal; only the body may carry placeholders.
    return "WITH " + WAREHOUSE_CTES.replace("{", "{{").replace("}", "}}") + "\n" + body + "\n"


CARD_ACCEPTANCE_BY_RATING = _q(f"""
SELECT {_whole('t.r4')} AS rating,
       count(CASE WHEN s.BusinessAcceptsCreditCards THEN 1 END) AS accepts,
       count(CASE WHEN NOT s.BusinessAcceptsCreditCards THEN 1 END) AS refuses
FROM tendency_full t JOIN service s ON s.service_id = t.service_id
GROUP BY 1 ORDER BY 1 ASC NULLS LAST""")

RATING_BY_CATEGORY = _q(f"""
SELECT c.category_name, cast({_mean_r4('sum(t.r4)', 'count(t.r4)', 0)} AS INTEGER) AS rating
FROM tendency_full t
JOIN business b ON b.business_id = t.business_id
JOIN business_category bc ON bc.business_id = b.business_id
JOIN category c ON c.category_id = bc.category_id
GROUP BY c.category_name ORDER BY rating DESC NULLS FIRST, c.category_name""")

_CATEGORY_RATING_POINTS = _q(f"""
SELECT DISTINCT {_whole('t.r4')} AS rating, t.review_count
FROM tendency_full t
WHERE t.business_id IN (
  SELECT bc.business_id FROM business_category bc JOIN category c ON c.category_id = bc.category_id
  WHERE c.category_name = {{category}})
ORDER BY rating ASC NULLS LAST, t.review_count""")

CATEGORY_RATING_POINTS_ALL = _q(f"""
SELECT DISTINCT c.category_id, c.category_name, {_whole('t.r4')} AS rating, t.review_count
FROM tendency_full t
JOIN business_category bc ON bc.business_id = t.business_id
JOIN category c ON c.category_id = bc.category_id""")

RATING_BY_STATE = _q(f"""
SELECT b.state, {_mean_r4('sum(t.r4)', 'count(t.r4)', 1)} AS rating
FROM tendency_full t JOIN business b ON b.business_id = t.business_id
GROUP BY b.state ORDER BY rating DESC NULLS FIRST, b.state ASC NULLS LAST""")

_STATE_BUSINESS_COUNT = _q("""
SELECT count(t.business_id) AS businesses
FROM tendency t JOIN business b ON b.business_id = t.business_id
WHERE b.state = {state}""")

_STATE_AVG_REVIEW_COUNT = _q("""
SELECT CASE WHEN count(t.review_count) > 0 THEN sum(t.review_count)::double / count(t.review_count) END AS avg_reviews
FROM tendency t JOIN business b ON b.business_id = t.business_id
WHERE b.state = {state}""")

_STATE_ELITE_MEMBERS = _q("""
SELECT count(t.business_id) AS businesses,
       CASE WHEN count(t.elite_count) > 0 THEN sum(t.elite_count)::double / count(t.elite_count) END
         AS avg_elite_members
FROM tendency t JOIN business b ON b.business_id = t.business_id
WHERE b.state = {state}""")

STATE_DRILLDOWN = _q("""
SELECT b.state, count(*) AS businesses,
       sum(t.review_count)::double / count(t.review_count) AS avg_reviews,
       sum(t.elite_count)::double / count(t.elite_count) AS avg_elite_members
FROM tendency t JOIN business b ON b.business_id = t.business_id
WHERE b.state IS NOT NULL GROUP BY b.state""")

_MONTHLY_MEAN = (
    "CASE WHEN count(r.stars) > 0 THEN "
    "((2 * sum(r.stars) * 100 + count(r.stars)) // (2 * count(r.stars)))::double / 100 END"
)

_MONTHLY_RATING = _q(f"""
SELECT t.business_id, t.business_name,
       cast(extract(year FROM r.date) AS INTEGER) AS year, cast(extract(month FROM r.date) AS INTEGER) AS month,
       {_MONTHLY_MEAN} AS rating
FROM tendency t JOIN review r ON r.business_id = t.business_id
WHERE t.business_name = {{business_name}}
GROUP BY ALL ORDER BY t.business_id ASC NULLS LAST, year ASC NULLS LAST, month ASC NULLS LAST""")

MONTHLY_RATING_ALL = _q(f"""
SELECT t.business_id, t.business_name,
       cast(extract(year FROM r.date) AS INTEGER) AS year, cast(extract(month FROM r.date) AS INTEGER) AS month,
       {_MONTHLY_MEAN} AS rating
FROM tendency t JOIN review r ON r.business_id = t.business_id
GROUP BY ALL""")

_STARS4 = "cast(cast(b.stars AS decimal(19,4)) * 10000 AS BIGINT)"
RATING_BY_WHEELCHAIR_ACCESS = _q(f"""
SELECT cast({_mean_r4(f'sum(CASE WHEN a.WheelchairAccessible THEN {_STARS4} END)',
                      'count(CASE WHEN a.WheelchairAccessible THEN b.stars END)', 0)} AS INTEGER) AS accessible,
       cast({_mean_r4(f'sum(CASE WHEN coalesce(a.WheelchairAccessible, false) = false THEN {_STARS4} END)',
                      'count(CASE WHEN coalesce(a.WheelchairAccessible, false) = false THEN b.stars END)', 0)}
            AS INTEGER) AS not_accessible
FROM business b LEFT JOIN accessibility a ON b.business_id = a.business_id""")

RATING_BY_SERVICE_COUNT = _q(f"""
SELECT services, {_mean_r4('sum(r4)', 'count(r4)', None)} AS rating
FROM (SELECT t.business_id,
             cast(s.ByAppointmentOnly AS INTEGER) + cast(s.OutdoorSeating AS INTEGER)
               + cast(s.BusinessAcceptsCreditCards AS INTEGER) AS services,
             t.r4
      FROM tendency_full t JOIN service s ON t.business_id = s.business_id) services_tendency
GROUP BY services ORDER BY services DESC""")

RATING_BY_WIFI = _q(f"""
SELECT s.Wifi AS wifi, {_mean_r4('sum(t.r4)', 'count(t.r4)', None)} AS rating
FROM service s JOIN business b ON b.business_id = s.business_id
JOIN tendency_full t ON t.business_id = b.business_id
WHERE s.Wifi IN ('paid', 'no', 'free') GROUP BY s.Wifi""")

REVIEWS_BY_WIFI = _q("""
SELECT s.Wifi AS wifi,
       cast((2 * sum(t.review_count) + count(t.review_count)) // (2 * count(t.review_count)) AS BIGINT) AS avg_reviews
FROM service s JOIN business b ON b.business_id = s.business_id
JOIN tendency t ON t.business_id = b.business_id
WHERE s.Wifi IN ('paid', 'no', 'free') GROUP BY s.Wifi""")

_ANY_RESTAURANT = " OR ".join(f"r.{f} = true" for f in RESTAURANT_FLAGS)
_NO_RESTAURANT = " AND ".join(f"r.{f} = false" for f in RESTAURANT_FLAGS)

RATING_BY_BUSINESS_TYPE = _q(f"""
SELECT 'Restaurant' AS business_type, {_mean_r4('sum(t.r4)', 'count(t.r4)', 1)} AS rating
FROM business b JOIN restaurant r ON b.business_id = r.business_id
JOIN tendency_full t ON b.business_id = t.business_id
WHERE {_ANY_RESTAURANT}
UNION ALL
SELECT 'Non-Restaurant' AS business_type, {_mean_r4('sum(t.r4)', 'count(t.r4)', 1)} AS rating
FROM business b JOIN restaurant r ON b.business_id = r.business_id
JOIN tendency_full t ON b.business_id = t.business_id
WHERE {_NO_RESTAURANT}""")

REVIEWS_BY_BUSINESS_TYPE = _q(f"""
SELECT 'Restaurant' AS business_type,
       CASE WHEN count(*) > 0 THEN sum(t.review_count)::double / count(t.review_count) END AS avg_reviews
FROM business b JOIN restaurant r ON b.business_id = r.business_id
JOIN tendency t ON b.business_id = t.business_id
WHERE {_ANY_RESTAURANT}
UNION ALL
SELECT 'Non-Restaurant' AS business_type,
       CASE WHEN count(*) > 0 THEN sum(t.review_count)::double / count(t.review_count) END AS avg_reviews
FROM business b JOIN restaurant r ON b.business_id = r.business_id
JOIN tendency t ON b.business_id = t.business_id
WHERE {_NO_RESTAURANT}""")


def _weekend(label: str, where: str) -> str:
    return (
        f"SELECT '{label}' AS weekend, {_mean_r4('sum(t.r4)', 'count(t.r4)', 1)} AS rating "
        f"FROM tendency_full t JOIN business b ON b.business_id = t.business_id WHERE {where}"
    )


RATING_BY_WEEKEND_OPENING = _q(
    "\nUNION ALL\n".join(
        [
            _weekend("Ouvert", "b.Saturday IS NOT NULL AND b.Sunday IS NOT NULL"),
            _weekend("Fermé", "b.Saturday IS NULL AND b.Sunday IS NULL"),
            _weekend("Samedi Seulement", "b.Saturday IS NOT NULL AND b.Sunday IS NULL"),
        ]
    )
)

_YEARLY_REVIEWS = _q("""
SELECT count(r.review_id) AS reviews, cast(extract(year FROM r.date) AS INTEGER) AS year, b.state AS state
FROM review r JOIN business b ON r.business_id = b.business_id
WHERE b.state = {state}
GROUP BY 2, b.state ORDER BY 2 ASC NULLS LAST""")

YEARLY_REVIEWS_BY_STATE = _q("""
SELECT b.state, cast(extract(year FROM r.date) AS INTEGER) AS year, count(r.review_id) AS reviews
FROM review r JOIN business b ON r.business_id = b.business_id
WHERE b.state IS NOT NULL GROUP BY 1, 2""")

_FANOUT = """
FROM business b
LEFT JOIN tendency_full t ON b.business_id = t.business_id
LEFT JOIN review r ON b.business_id = r.business_id
LEFT JOIN elite e ON r.user_id = e.user_id"""


def _elite_mean(useful: int) -> str:
    cond = f"e.user_id IS NOT NULL AND r.useful = {useful}"
    return (
        f"CASE WHEN count(CASE WHEN {cond} THEN r.stars END) > 0 THEN "
        f"sum(CASE WHEN {cond} THEN r.stars END)::double / count(CASE WHEN {cond} THEN r.stars END) END"
    )


ELITE_RATING_BY_STATE = _q(f"""
SELECT b.state AS state,
       {_mean_r4('sum(t.r4)', 'count(t.r4)', None)} AS business_rating,
       {_elite_mean(1)} AS useful_rating,
       {_elite_mean(0)} AS not_useful_rating
{_FANOUT}
WHERE b.state IS NOT NULL GROUP BY b.state""")

ELITE_REVIEWS_BY_STATE = _q(f"""
SELECT b.state AS state,
       count(t.review_count) AS joined_rows,
       count(CASE WHEN e.user_id IS NOT NULL AND r.useful = 1 THEN r.review_id END) AS useful_reviews,
       count(CASE WHEN e.user_id IS NOT NULL AND r.useful = 0 THEN r.review_id END) AS not_useful_reviews
{_FANOUT}
GROUP BY b.state
HAVING count(r.review_id) > 0 AND
       (count(CASE WHEN e.user_id IS NOT NULL AND r.useful = 1 THEN r.review_id END) > 0 OR
        count(CASE WHEN e.user_id IS NOT NULL AND r.useful = 0 THEN r.review_id END) > 0)""")

BUSINESS_REVIEW_SUMMARY = _q("""
SELECT b.state AS state,
       count(t.review_count) AS joined_rows,
       cast(sum(CASE WHEN e.user_id IS NOT NULL AND r.useful = 1 THEN 1 ELSE 0 END) AS BIGINT) AS useful_reviews,
       cast(sum(CASE WHEN e.user_id IS NOT NULL AND r.useful = 0 THEN 1 ELSE 0 END) AS BIGINT) AS not_useful_reviews,
       count(r.review_id) AS total_reviews
FROM business b
INNER JOIN tendency t ON b.business_id = t.business_id
LEFT JOIN review r ON b.business_id = r.business_id
LEFT JOIN elite e ON r.user_id = e.user_id
GROUP BY b.state""")

STATE_CATEGORY_CUBE = _q(f"""
SELECT coalesce(b.state, 'Total') AS state,
       coalesce(c.category_name, 'All Categories') AS category,
       {_mean_r4(f'sum({_STARS4})', 'count(b.stars)', None)} AS average_stars
FROM business b
JOIN business_category bc ON b.business_id = bc.business_id
JOIN category c ON bc.category_id = c.category_id
GROUP BY CUBE (b.state, c.category_name)""")

CHECKIN_ACTIVITY = """
SELECT c.business_id, cast(extract(year FROM ts) AS INTEGER) AS year, cast(extract(month FROM ts) AS INTEGER) AS month,
       count(*) AS checkins
FROM (SELECT business_id, try_strptime(trim(unnest(string_split(date, ','))), '%Y-%m-%d %H:%M:%S') AS ts
      FROM checkins) c
WHERE c.business_id IS NOT NULL
  AND c.business_id IN (SELECT business_id FROM businesses)
GROUP BY 1, 2, 3
"""

ELITE_YEAR_ACTIVITY = _q("""
SELECT m.year, count(DISTINCT m.user_id) AS elite_members, count(r.review_id) AS reviews,
       CASE WHEN count(r.stars) > 0
            THEN ((2 * sum(r.stars) * 100 + count(r.stars)) // (2 * count(r.stars)))::double / 100 END AS rating
FROM (SELECT DISTINCT user_id, year FROM elite) m
LEFT JOIN review r ON r.user_id = m.user_id AND extract(year FROM r.date) = m.year
GROUP BY m.year""")

CATEGORY_SHARE_BY_STATE = "WITH " + TRIMMED_WAREHOUSE_CTES + """
SELECT b.state, c.category_name AS category, count(*) AS businesses,
       count(*)::double / (SELECT count(*) FROM business b2 WHERE b2.state = b.state) AS share
FROM business b
JOIN business_category bc ON bc.business_id = b.business_id
JOIN category c ON c.category_id = bc.category_id
WHERE b.state IS NOT NULL
GROUP BY b.state, c.category_name
"""

CHECKIN_REVIEW_RATIO = _q("""
SELECT coalesce(v.business_id, r.business_id) AS business_id, coalesce(v.year, r.year) AS year,
       coalesce(v.month, r.month) AS month, coalesce(v.checkins, 0) AS checkins, coalesce(r.reviews, 0) AS reviews
FROM (
  SELECT c.business_id, cast(extract(year FROM ts) AS INTEGER) AS year,
         cast(extract(month FROM ts) AS INTEGER) AS month, count(*) AS checkins
  FROM (SELECT business_id, try_strptime(trim(unnest(string_split(date, ','))), '%Y-%m-%d %H:%M:%S') AS ts
        FROM checkins) c
  WHERE c.business_id IN (SELECT business_id FROM business)
  GROUP BY 1, 2, 3) v
FULL JOIN (
  SELECT r.business_id, cast(extract(year FROM r.date) AS INTEGER) AS year,
         cast(extract(month FROM r.date) AS INTEGER) AS month, count(*) AS reviews
  FROM review r
  WHERE r.date IS NOT NULL AND r.business_id IN (SELECT business_id FROM business)
  GROUP BY 1, 2, 3) r
ON v.business_id = r.business_id AND v.year = r.year AND v.month = r.month""")

CATEGORY_RATING_POINTS = bind(_CATEGORY_RATING_POINTS, category=DEFAULT_CATEGORY)
STATE_BUSINESS_COUNT = bind(_STATE_BUSINESS_COUNT, state=DEFAULT_STATE)
STATE_AVG_REVIEW_COUNT = bind(_STATE_AVG_REVIEW_COUNT, state=DEFAULT_STATE)
STATE_ELITE_MEMBERS = bind(_STATE_ELITE_MEMBERS, state=DEFAULT_STATE)
MONTHLY_RATING = bind(_MONTHLY_RATING, business_name=DEFAULT_BUSINESS_NAME)
YEARLY_REVIEWS = bind(_YEARLY_REVIEWS, state=DEFAULT_STATE)
