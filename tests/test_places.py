"""Competitors nearby, opening times and elite reach on made-up businesses."""

import math
import random

import pytest

from starhouse.plans import nearby
from starhouse.plans.opening import open_businesses
from starhouse.plans.reach import count_authors, elite_bitmaps, elite_reach, store_elite_authors
from starhouse.plans.warehouse import Warehouse
from starhouse.sources.schemas import WEEKDAYS
from tests.fixture import golden_sources

PLACES = "business_id string, is_open bigint, latitude double, longitude double, stars double, categories string"


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))) + 0.5)


@pytest.mark.parametrize("radius_km", [3, 500])
def test_competitors_match_brute_force(spark, scratch, radius_km):
    """Places crowd around a city, the date line and a pole; some are alone with their label."""
    rng = random.Random(radius_km)
    centres = [(40.0, -75.0)] * 4 + [(10.0, 180.0), (10.0, -180.0), (90.0, 0.0), (-33.0, 18.0)]
    rows = []
    for i in range(260):
        lat, lon = rng.choice(centres)
        lat, lon = min(90.0, lat + rng.uniform(-0.2, 0.2)), lon + rng.uniform(-0.2, 0.2)
        lon = lon - 360 if lon > 180 else lon + 360 if lon < -180 else lon
        labels = ", ".join(rng.choice(["Food", " Food", "Bars", "Shops", "", f"Only {i % 90}"]) for _ in range(rng.randrange(1, 4)))
        rows.append((f"b{i}", 1, lat, lon, rng.choice([None, 1.0, 3.5, 5.0]), labels))
    rows += [(f"c{i}", 1, 40.0, -75.0, 4.0, "Food") for i in range(40)]  # one address
    odd = [("x1", 0, 40.0, -75.0, 1.0, "Food"), ("x2", 1, None, -75.0, 1.0, "Food"), ("x3", 1, 91.0, 0.0, 1.0, "Food"), ("x4", 1, float("nan"), 0.0, 1.0, "Food")]
    rows.append(("alone", 1, 0.0, 0.0, 2.0, None))
    expected = {}
    names = lambda text: {t.strip() for t in (text or "").split(",")} - {""}
    for one, _, lat, lon, _, labels in rows:
        others = [(metres((lat, lon), r[2:4]), r[0], r[4]) for r in rows if r[0] != one and names(labels) & names(r[5])]
        near = [s for m, _, s in others if m <= radius_km * 1000]
        stars = [s for s in near if s is not None]
        expected[one] = (len(near), round(sum(stars) / len(stars), 9) if stars else None, *(min(others)[1::-1] if others else (None, None)))
    found = nearby.nearby_competitors(spark.createDataFrame(rows + odd, PLACES), scratch, radius_km).collect()
    got = {r.business_id: (r.competitors, r.competitor_stars and round(r.competitor_stars, 9), r.nearest_id, r.nearest_m) for r in found}
    assert got == expected and len(found) == len(rows)


def test_open_times_past_midnight_and_overlapping(spark):
    hours = {"a": {"Monday": "17:0-2:0", "Tuesday": "1:0-3:30", "Sunday": "22:0-1:0"}, "b": {"Monday": "0:0-0:0"}, "c": {"Monday": "24:0-1:0", "Friday": "x9:0-10:0"}, "d": {}}
    rows = [(k, None if k == "d" else "AZ", 1, *(own.get(d) for d in WEEKDAYS)) for k, own in hours.items()] + [("e", "NV", 0, *["0:0-0:0"] * 7)]
    business = spark.createDataFrame(rows, "business_id string, state string, is_open bigint, " + ", ".join(f"{d} string" for d in WEEKDAYS))
    got = {}
    for r in sorted(open_businesses(business).collect(), key=lambda r: r.from_minute):
        got.setdefault((r.state, r.weekday), []).append((r.from_minute, r.to_minute, r.businesses))
    assert got["AZ", "Monday"] == [(0, 60, 2), (60, 1020, 1), (1020, 1440, 2)]
    assert got["AZ", "Tuesday"] == [(0, 210, 1), (210, 1440, 0)]
    assert got["AZ", "Sunday"] == [(0, 1320, 0), (1320, 1440, 1)]
    assert got["AZ", "Friday"] == got[None, "Monday"] == [(0, 1440, 0)]
    assert len(got) == 14


def test_reach_of_any_group_from_the_stored_authors(spark, scratch):
    sources = golden_sources(spark)
    wh = Warehouse.from_sources(sources)
    stored = store_elite_authors(wh, scratch)
    levels = {(r.level, r.state, r.category_name): (r.businesses, r.elite_authors) for r in elite_reach(sources.businesses, wh, stored).collect()}
    pairs = {(r.business_id, r.user_id) for r in wh.review.join(wh.elite, "user_id", "left_semi").select("business_id", "user_id").collect()}
    assert levels["all", None, None] == (4, len({u for b, u in pairs if b in {"b1", "b2", "b3", "b4"}}))
    chosen = spark.createDataFrame([("b1", "mine"), ("b2", "mine"), ("b4", "other")], "business_id string, grp string")
    got = {r.grp: r.elite_authors for r in count_authors(elite_bitmaps(stored, chosen, "grp"), "grp").collect()}
    assert got["mine"] == len({u for b, u in pairs if b in {"b1", "b2"}})
