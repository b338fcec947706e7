"""Reference SQL (DuckDB dialect) for the warehouse tables and the jobs built on them.

Each constant is a complete query over the raw inputs registered as views named
``businesses``, ``checkins``, ``reviewers``, ``elite_years`` and ``reviews``. The SQL is
written in the plain join form (every review joined to every elite row of its author),
so comparing it with the pre-aggregated Spark jobs checks the aggregation rewrite as well
as the results. Means use exact integer or decimal sums and one final division, like the
Spark code, so results agree bit for bit.
"""

from __future__ import annotations

from starhouse.sources.schemas import (
    ACCESSIBILITY_FLAGS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    RESTAURANT_FLAGS,
    SERVICE_FLAGS,
    WAREHOUSE_TABLES,
    WEEKDAYS,
)


def _key(expr: str, namespace: str) -> str:
    """60-bit MD5 surrogate key, as in ``starhouse.functions.keys``."""
    return f"cast(('0x' || substr(md5('{namespace}:' || {expr}), 1, 15)) as bigint)"


_WS = r"'^\s+|\s+$'"


def _flag(expr: str) -> str:
    word = f"lower(regexp_replace({expr}, {_WS}, '', 'g'))"
    return (
        f"CASE WHEN {word} IN ('true', 't', 'yes', 'y', '1') THEN true "
        f"WHEN {word} IN ('false', 'f', 'no', 'n', '0') THEN false END"
    )


def _wifi(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL THEN 'undefined' ELSE regexp_extract({expr}, '^(?:u'')?''?([^'']*)''?$', 1) END"


def _labels(trim: bool) -> str:
    label = "regexp_replace(l, " + _WS + ", '', 'g')" if trim else "l"
    return (
        "labels AS (SELECT business_id, " + label + " AS category_name FROM "
        "(SELECT business_id, unnest(string_split(categories, ',')) AS l FROM businesses))"
    )


_WEEKDAYS = WEEKDAYS
_SERVICE = SERVICE_FLAGS
_ACCESS = ACCESSIBILITY_FLAGS
_RESTAURANT = RESTAURANT_FLAGS


def _warehouse_ctes(trim: bool = False, weighted: bool = True) -> str:
    hours = ", ".join(f"hours.{d} AS {d}" for d in _WEEKDAYS)
    service_flags = ", ".join(f"coalesce({_flag('attributes.' + n)}, false) AS {n}" for n in _SERVICE)
    access_flags = ", ".join(f"coalesce({_flag('attributes.' + n)}, false) AS {n}" for n in _ACCESS)
    restaurant_flags = ", ".join(f"{_flag('attributes.' + n)} AS {n}" for n in _RESTAURANT)
    cleaned = "regexp_replace(r.text, '[^a-zA-Z]', ' ', 'g')"
    order = ", ".join(
        f"{c} ASC NULLS LAST" for c in ("user_id", "year", "business_id", "stars", "useful", "text", "date")
    )
    if weighted:
        # every review joined to every elite row of its author
        fanout = (
            "review_fanout AS (SELECT r.business_id, r.user_id, r.stars, r.useful, "
            "e.user_id AS elite_user, e.average_stars AS elite_average "
            "FROM review r LEFT JOIN elite e ON e.user_id = r.user_id)"
        )
        useful = "br.useful_sum * greatest(coalesce(cc.c, 0), 1)"
    else:
        fanout = (
            "review_fanout AS (SELECT r.business_id, r.user_id, r.stars, r.useful, "
            "a.user_id AS elite_user, a.average_stars AS elite_average FROM review r "
            "LEFT JOIN (SELECT user_id, max(average_stars) AS average_stars FROM elite GROUP BY user_id) a "
            "ON a.user_id = r.user_id)"
        )
        useful = "br.useful_sum"
    return f"""
business AS (
  SELECT business_id, name, address, city, state, postal_code, review_count, stars, is_open,
         latitude, longitude, {hours}
  FROM businesses),
{_labels(trim)},
category AS (SELECT DISTINCT {_key('category_name', 'category')} AS category_id, category_name FROM labels),
business_category AS (
  SELECT DISTINCT business_id, {_key('category_name', 'category')} AS category_id
  FROM labels WHERE business_id IS NOT NULL),
service AS (
  SELECT business_id, {service_flags}, {_wifi('attributes.WiFi')} AS Wifi,
         {_key('business_id', 'service')} AS service_id
  FROM businesses),
accessibility AS (
  SELECT business_id, {access_flags}, {_key('business_id', 'accessibility')} AS accessibility_id
  FROM businesses),
restaurant AS (
  SELECT business_id, {restaurant_flags}, {_key('business_id', 'restaurant')} AS restaurant_id
  FROM businesses),
elite AS (
  SELECT e.user_id, e.year, u.average_stars, u.useful
  FROM elite_years e JOIN reviewers u ON u.user_id = e.user_id),
first_year AS (SELECT user_id, min(year) AS year FROM elite_years GROUP BY user_id),
review_candidate AS (
  SELECT r.review_id, r.user_id, f.year, r.business_id, r.stars, r.useful,
         {cleaned} AS text, cast(r.date AS date) AS date
  FROM reviews r JOIN first_year f ON f.user_id = r.user_id
  WHERE r.text IS NOT NULL AND length({cleaned}) < 4000),
review AS (
  SELECT review_id, user_id, year, business_id, stars, useful, text, date
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY {order}) AS rn FROM review_candidate)
  WHERE rn = 1),
{fanout},
business_reviews AS (
  SELECT business_id,
         sum(stars) AS star_sum, count(stars) AS star_weight, sum(useful) AS useful_sum,
         sum(cast(elite_average AS decimal(18,8))) AS elite_sum, count(elite_average) AS elite_weight,
         count(DISTINCT elite_user) AS elite_count
  FROM review_fanout GROUP BY business_id),
category_counts AS (SELECT business_id, count(DISTINCT category_id) AS c FROM business_category GROUP BY business_id),
tendency_full AS (
  SELECT b.business_id, b.name AS business_name, b.review_count, b.stars AS business_stars,
         {_key('b.business_id', 'service')} AS service_id,
         {_key('b.business_id', 'restaurant')} AS restaurant_id,
         {_key('b.business_id', 'accessibility')} AS accessibility_id,
         CASE WHEN br.star_weight > 0 THEN br.star_sum::double / br.star_weight END AS average_stars,
         cast({useful} AS bigint) AS useful_reviews,
         cast(coalesce(cc.c, 0) AS bigint) AS category_count,
         CASE WHEN br.elite_weight > 0 THEN br.elite_sum::double / br.elite_weight END AS elite_average_stars,
         cast(coalesce(br.elite_count, 0) AS bigint) AS elite_count,
         CASE WHEN br.star_weight > 0
              THEN (2 * br.star_sum * 10000 + br.star_weight) // (2 * br.star_weight) END AS r4
  FROM business b
  LEFT JOIN business_reviews br ON br.business_id = b.business_id
  LEFT JOIN category_counts cc ON cc.business_id = b.business_id),
tendency AS (
  SELECT business_id, business_name, review_count, business_stars, service_id, restaurant_id,
         accessibility_id, average_stars, useful_reviews, category_count, elite_average_stars, elite_count
  FROM tendency_full)"""


WAREHOUSE_CTES = _warehouse_ctes()
TRIMMED_WAREHOUSE_CTES = _warehouse_ctes(trim=True)
UNWEIGHTED_WAREHOUSE_CTES = _warehouse_ctes(weighted=False)


def _select(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}\n"


DIM_BUSINESS = _select(WAREHOUSE_CTES, "SELECT * FROM business")
DIM_CATEGORY = _select(WAREHOUSE_CTES, "SELECT category_id, category_name FROM category")
BRIDGE_BUSINESS_CATEGORY = _select(WAREHOUSE_CTES, "SELECT business_id, category_id FROM business_category")
DIM_CATEGORY_TRIMMED = _select(TRIMMED_WAREHOUSE_CTES, "SELECT category_id, category_name FROM category")
BRIDGE_BUSINESS_CATEGORY_TRIMMED = _select(
    TRIMMED_WAREHOUSE_CTES, "SELECT business_id, category_id FROM business_category"
)
DIM_SERVICE = _select(WAREHOUSE_CTES, "SELECT * FROM service")
DIM_ACCESSIBILITY = _select(WAREHOUSE_CTES, "SELECT * FROM accessibility")
DIM_RESTAURANT = _select(WAREHOUSE_CTES, "SELECT * FROM restaurant")
DIM_ELITE = _select(WAREHOUSE_CTES, "SELECT user_id, year, average_stars, useful FROM elite")
DIM_REVIEW = _select(WAREHOUSE_CTES, "SELECT * FROM review")
FACT_TENDENCY = _select(WAREHOUSE_CTES, "SELECT * FROM tendency")
FACT_TENDENCY_UNWEIGHTED = _select(UNWEIGHTED_WAREHOUSE_CTES, "SELECT * FROM tendency")

_PK = PRIMARY_KEYS
_FK = FOREIGN_KEYS


def _pk_check(table: str, cols: tuple[str, ...]) -> str:
    keys = ", ".join(cols)
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    all_set = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (
        f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_columns, "
        f"(SELECT count(*) FROM {table} WHERE {any_null}) AS null_rows, "
        f"(SELECT count(*) FROM (SELECT {keys} FROM {table} WHERE {all_set} GROUP BY {keys} HAVING count(*) > 1)) "
        f"AS duplicate_keys"
    )


def _fk_check(child: str, col: str, parent: str) -> str:
    return (
        f"SELECT '{child}' AS child, '{col}' AS key_column, '{parent}' AS parent, "
        f"(SELECT count(*) FROM {child} c WHERE c.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{col} = c.{col})) AS orphan_rows"
    )


AUDIT_PRIMARY_KEYS = _select(WAREHOUSE_CTES, "\nUNION ALL\n".join(_pk_check(t, c) for t, c in _PK))
AUDIT_FOREIGN_KEYS = _select(WAREHOUSE_CTES, "\nUNION ALL\n".join(_fk_check(*fk) for fk in _FK))


def _pk_violations(table: str, cols: tuple[str, ...]) -> str:
    keys = ", ".join(cols)
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    all_set = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (
        f"SELECT '{table}' AS table_name, 'primary' AS kind, '{','.join(cols)}' AS key_columns, "
        f"CAST(NULL AS VARCHAR) AS parent, "
        f"(SELECT count(*) FROM {table} WHERE {any_null}) + "
        f"(SELECT count(*) - count(DISTINCT ({keys})) FROM {table} WHERE {all_set}) AS violations"
    )


def _fk_violations(child: str, col: str, parent: str) -> str:
    return (
        f"SELECT '{child}' AS table_name, 'foreign' AS kind, '{col}' AS key_columns, '{parent}' AS parent, "
        f"(SELECT count(*) FROM {child} c WHERE c.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{col} = c.{col})) AS violations"
    )


DECLARE_WAREHOUSE_KEYS = _select(
    WAREHOUSE_CTES,
    "\nUNION ALL\n".join([_pk_violations(t, c) for t, c in _PK] + [_fk_violations(*fk) for fk in _FK]),
)

WAREHOUSE_LOAD = _select(
    WAREHOUSE_CTES,
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
        for t in WAREHOUSE_TABLES
    ),
)

CLUSTERED_LOOKUP = DIM_REVIEW

_REJECT_ORDER = ", ".join(
    f"{c} ASC NULLS LAST" for c in ("user_id", "year", "business_id", "stars", "useful", "text", "date")
)
REVIEW_REJECTIONS = f"""
WITH first_year AS (SELECT user_id, min(year) AS year FROM elite_years GROUP BY user_id),
classified AS (
  SELECT r.review_id, r.user_id, r.business_id, f.year, r.stars, r.useful,
         regexp_replace(r.text, '[^a-zA-Z]', ' ', 'g') AS text, cast(r.date AS date) AS date,
         CASE WHEN f.user_id IS NULL THEN 'not_elite'
              WHEN r.text IS NULL THEN 'null_text'
              WHEN length(regexp_replace(r.text, '[^a-zA-Z]', ' ', 'g')) >= 4000 THEN 'too_long'
         END AS reason
  FROM reviews r LEFT JOIN first_year f ON f.user_id = r.user_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY {_REJECT_ORDER}) AS rn
  FROM classified WHERE reason IS NULL)
SELECT review_id, user_id, business_id, reason FROM classified WHERE reason IS NOT NULL
UNION ALL
SELECT review_id, user_id, business_id, 'duplicate_id' AS reason FROM ranked WHERE rn > 1
"""

_PROFILE_ARMS = []
for _name in _SERVICE + ("WiFi",) + _ACCESS + _RESTAURANT:
    _parsed = _wifi("attributes.WiFi") if _name == "WiFi" else f"CAST({_flag('attributes.' + _name)} AS VARCHAR)"
    _PROFILE_ARMS.append(
        f"SELECT '{_name}' AS attribute, attributes.{_name} AS raw_value, {_parsed} AS parsed, "
        f"count(*) AS businesses FROM businesses GROUP BY ALL"
    )
BUSINESS_ATTRIBUTE_PROFILE = "\nUNION ALL\n".join(_PROFILE_ARMS) + "\n"

SOURCE_CHECKIN_JSON = "SELECT business_id, date FROM checkins\n"
SOURCE_REVIEWER_TABLE = "SELECT user_id, average_stars, useful FROM reviewers\n"
SOURCE_ELITE_TABLE = "SELECT user_id, year FROM elite_years\n"
SOURCE_REVIEW_TABLE = (
    "SELECT review_id, user_id, business_id, stars, useful, text, cast(date AS date) AS date FROM reviews\n"
)
SINK_TABLE_OVERWRITE = "SELECT business_id, name, state, stars, review_count FROM businesses\n"
SINK_CONFORM_TYPES = _select(
    WAREHOUSE_CTES,
    "SELECT business_id, name, address, city, state, postal_code, review_count, "
    "cast(cast(stars AS VARCHAR) AS decimal(19,4)) AS stars, is_open, "
    "cast(cast(latitude AS VARCHAR) AS decimal(19,4)) AS latitude, "
    "cast(cast(longitude AS VARCHAR) AS decimal(19,4)) AS longitude, "
    + ", ".join(_WEEKDAYS)
    + " FROM business",
)
