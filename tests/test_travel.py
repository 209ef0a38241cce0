"""Jobs for planning travel and watching trends, against plain Python over the same rows. All rows are made up or the odd table copy."""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from citylake.plans import jobs
from conftest import data_dir, rows_of


def distance_km(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1, math.sqrt(h))), 3)


def places():
    rng = np.random.default_rng(3)
    spots = [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 60), rng.uniform(-180, 180, 60))]
    spots += [(48 + float(a), 2 + float(b)) for a, b in rng.uniform(0, 0.01, (60, 2))]  # crowded
    spots += [(10.0, 20.0)] * 25 + [(0.0, 180.0), (0.0, -180.0), (0.0, 179.9), (0.0, -179.9), (90.0, 0.0), (90.0, 120.0), (-90.0, 5.0)]
    return [(i, f"c{i}", *p) for i, p in enumerate(spots)]


def test_where_to_go_by_month(spark):
    tables = data_dir("odd")
    climate = {(r.city_key, r.month_number): r.feels for r in jobs.city_climate_matrix(spark, tables).collect()}
    profiles = {r.city_key: r for r in jobs.city_profile_latest(spark, tables).collect()}
    scores = {(r.url, r.fetched_at, r.label): r.description for r in jobs.extract_scores(spark, tables).collect()}
    by_month = defaultdict(list)
    for (city, month), text in climate.items():
        number = re.search(r"(-?\d+(\.\d+)?)\s*°C", text or "")
        if number and 18 <= float(number[1]) <= 28:
            by_month[month].append((profiles[city].rank, city, float(number[1])))
    expected = []
    for month, cities in by_month.items():
        for pos, (rank, city, feels) in enumerate(sorted(cities)[:10], 1):
            p = profiles[city]
            expected.append((month, pos, city, p.name, p.country, rank, feels, *(scores.get((p.url, p.fetched_at, s)) for s in ("Cost", "Internet"))))
    assert expected and rows_of(jobs.where_to_go_by_month(spark, tables)) == sorted(expected, key=repr)
