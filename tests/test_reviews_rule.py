"""The review append rule against a plain Python walk, with one very hot city.

Pages and stored reviews are made up here; one city holds most of the pages,
fetched across many hours so the walk crosses many time buckets.
"""

from __future__ import annotations

import datetime as dt
import random

from citylake.plans import jobs
from conftest import rows_of
from tables_fixture import write_tables
from test_round_trip import _record, _render


def _date(text):
    parts = text.split("-")
    if len(parts) == 3 and all(p.isdigit() for p in parts):
        return dt.date(int(parts[0]), int(parts[1]), int(parts[2]))
    return None


def test_append_rule_matches_a_python_walk(spark):
    rnd = random.Random(99)
    cities = ["Hot Town", "Cold Bay", "Mid Vale"]
    base = dt.datetime(2026, 3, 1)
    pages, recs = [], []
    for i in range(150):
        city = cities[0] if rnd.random() < 0.7 else rnd.choice(cities[1:])
        r = _record(i, rnd)
        r["city"] = city
        r["tabs"] = list(dict.fromkeys(r["tabs"] + ["Reviews"]))
        r["reviews"] = [(f"r{i}.{k}", rnd.choice(["2026-1-5", "2026-2-1", "2026-3-9", "2025-12-31", "n/a",
                                                   f"2026-{rnd.randint(1, 6)}-{rnd.randint(1, 28)}"]))
                        for k in range(rnd.randrange(4))]
        at = base + dt.timedelta(minutes=rnd.randrange(60 * 24 * 10))
        url = f"https://atlas.example/{city.lower().replace(' ', '-')}?v={i % 3}"
        pages.append((url, 200, at, _render(r)))
        recs.append((url, at, r))
    stored_cities = [(1, "Hot Town", 1, None, None, None, None, None, None, None, base, None),
                     (2, "Cold Bay", 2, None, None, None, None, None, None, None, base, None)]
    stored_reviews = [(1, "old", dt.date(2026, 2, 1), base), (1, "older", dt.date(2025, 5, 1), base)]
    folder = write_tables(spark, {"city_pages": pages, "stored_cities": stored_cities,
                                  "stored_reviews": stored_reviews})

    marks = {"hot town": dt.date(2026, 2, 1)}
    want = []
    for url, at, r in sorted(recs, key=lambda x: (x[1], x[0])):
        key = r["city"].lower()
        mark = marks.get(key)
        dates = [_date(d) for _, d in r["reviews"]]
        for pos, ((text, _), d) in enumerate(zip(r["reviews"], dates)):
            if d is not None and (mark is None or d > mark):
                want.append((key, url, at, pos, text, d))
        readable = [d for d in dates if d is not None]
        if readable:
            marks[key] = max([m for m in (mark,) if m] + readable)
    got = jobs.append_new_reviews(spark, folder)
    assert rows_of(got) == rows_of(spark.createDataFrame(want, got.schema))


def test_rank_and_attribute_histories_match_a_python_walk(spark):
    rnd = random.Random(7)
    cities = ["Hot Town", "Cold Bay"]
    base = dt.datetime(2026, 3, 1)
    pages, recs = [], []
    for i in range(80):
        city = cities[0] if rnd.random() < 0.75 else cities[1]
        r = _record(i, rnd)
        r["city"] = city
        r["tabs"] = list(dict.fromkeys(r["tabs"] + ["Scores", "Cost of Living"]))
        rank = rnd.choice([3, 3, 4, 9])
        first = (r["scores"][0][0], f"{rnd.choice([1, 2])} pts (Rank #{rank})", rnd.choice(["width:50%", None]))
        r["scores"] = [first] + r["scores"][1:]
        r["costs"] = [("Coffee", rnd.choice(["$2", "$3"]))]
        at = base + dt.timedelta(minutes=rnd.randrange(60 * 24 * 6))
        url = f"https://atlas.example/{city.lower().replace(' ', '-')}"
        pages.append((url, 200, at, _render(r)))
        recs.append((url, at, r, rank))
    stored_cities = [(1, "Hot Town", 4, None, None, None, None, None, None, None, base, None)]
    stored_attrs = [(1, "Cost of Living", "Coffee", None, "$2", None, base, None)]
    folder = write_tables(spark, {"city_pages": pages, "stored_cities": stored_cities,
                                  "stored_attributes": stored_attrs})

    ranks = {"hot town": 4}
    coffee = {"hot town": (None, "$2", None)}
    want_rank, want_coffee = [], []
    for url, at, r, rank in sorted(recs, key=lambda x: (x[1], x[0])):
        key = r["city"].lower()
        if ranks.get(key, "absent") != rank:
            want_rank.append((key, url, at, None if ranks.get(key, "absent") == "absent" else ranks[key], rank))
        ranks[key] = rank
        new = (None, r["costs"][0][1], None)
        if coffee.get(key) != new:
            old = coffee.get(key, (None, None, None))
            want_coffee.append((key, "Cost of Living", "coffee", url, at, old[0], new[0], old[1], new[1],
                                old[2], new[2]))
        coffee[key] = new

    got_rank = jobs.rank_history(spark, folder)
    assert rows_of(got_rank) == rows_of(spark.createDataFrame(want_rank, got_rank.schema))
    log = jobs.attribute_change_log(spark, folder)
    got_coffee = log.filter((log.tab == "Cost of Living") & (log.label_key == "coffee"))
    assert rows_of(got_coffee) == rows_of(spark.createDataFrame(want_coffee, log.schema))


def test_city_merge_matches_a_python_walk(spark):
    import json
    import unicodedata

    def key(name):
        s = name.replace("\xa0", " ").strip().lower()
        return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))

    rnd = random.Random(3)
    spellings = ["São Vale", "sao vale", " Sao Vale ", "Nord", "Port Alba"]
    base = dt.datetime(2026, 3, 1)
    pages, recs = [], []
    for i in range(40):
        r = _record(i, rnd)
        r["city"] = rnd.choice(spellings)
        r["country"] = rnd.choice(["Land A", "Land B"])
        r["near"] = [rnd.choice(["Port\xa0Alba", "Far Away", "FAR AWAY"])]
        r["next"], r["similar"] = [], []
        r["tabs"] = list(dict.fromkeys(r["tabs"] + ["Near"]))
        at = base + dt.timedelta(minutes=rnd.randrange(60 * 24 * 3))
        url = f"https://atlas.example/p{i}"
        pages.append((url, 200, at, _render(r)))
        recs.append((url, at, r, i + 1))
    lookup = [{"city_name": "sao vale", "iata_code": "SAV", "latitude": "1.5", "longitude": "x",
               "timezone": "Z", "gmt": "-2.5", "geoname_id": "7"},
              {"city_name": "Nord", "iata_code": "NRD", "latitude": None, "longitude": "3",
               "timezone": None, "gmt": "1", "geoname_id": None}]
    api = [("cities", base, json.dumps({"pagination": {"offset": 0, "count": 2, "total": 2}, "data": lookup}))]
    stored = [(5, "Nord", 50, None, "OLD", 9.0, 9.0, "T", 3, 1, base, None),
              (6, "Elsewhere", 60, None, None, None, None, None, None, None, base, None)]
    folder = write_tables(spark, {"city_pages": pages, "api_pages": api, "stored_cities": stored})

    by_name = {rec["city_name"]: rec for rec in lookup}
    last = {}
    for url, at, r, rank in sorted(recs, key=lambda x: (x[1], x[0])):
        last[key(r["city"])] = (r["city"], rank, r["country"])
    want = {"elsewhere": ("Elsewhere", 60, None, None, None, None, None, None, None)}
    for k, (name, rank, country) in last.items():
        rec = by_name.get(name)
        gmt = None if rec is None else {"-2.5": -3, "1": 1}[rec["gmt"]]
        lat = None if rec is None or rec["latitude"] is None else float(rec["latitude"])
        lon = None if rec is None or rec["longitude"] in (None, "x") else float(rec["longitude"])
        want[k] = (name, rank, country, rec and rec["iata_code"], lat, lon, rec and rec["timezone"], gmt,
                   None if rec is None or rec["geoname_id"] is None else int(rec["geoname_id"]))
    if "nord" not in last:
        want["nord"] = ("Nord", 50, None, "OLD", 9.0, 9.0, "T", 3, 1)
    got = {r["name_key"]: tuple(r)[1:10] for r in jobs.merge_cities(spark, folder).collect()}
    assert got == want
    stubs = {r["name_key"]: r["name"] for r in jobs.stub_cities(spark, folder).collect()}
    assert set(stubs) == ({"far away"} | ({"port alba"} - set(last)))


def test_country_and_currency_merges_match_a_python_walk(spark):
    import json

    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 1)
    pages, recs = [], []
    for i in range(30):
        r = _record(i, rnd)
        r["country"] = rnd.choice(["Land A", "land a", "Land B", "Land C"])
        r["continent"] = rnd.choice(["Europe", "Asia"])
        at = base + dt.timedelta(minutes=rnd.randrange(60 * 24 * 3))
        pages.append((f"https://atlas.example/q{i}", 200, at, _render(r)))
        recs.append((f"https://atlas.example/q{i}", at, r))
    countries = [{"country_name": "Land A", "country_iso2": "LA", "country_iso3": "LAA", "country_iso_numeric": "12",
                  "population": "99", "currency_name": "Crown", "currency_code": "CRW", "fips_code": "LA",
                  "phone_prefix": "+1"},
                 {"country_name": "land a", "country_iso2": "la", "country_iso3": "laa", "country_iso_numeric": "x",
                  "population": None, "currency_name": None, "currency_code": "CRW", "fips_code": None,
                  "phone_prefix": None},
                 {"country_name": "Land B", "country_iso2": "LB", "country_iso3": "LBB", "country_iso_numeric": "13",
                  "population": "5", "currency_name": "Crown", "currency_code": "CRW", "fips_code": None,
                  "phone_prefix": None}]
    api = [("countries", base, json.dumps({"pagination": {"offset": 0, "count": 3, "total": 3}, "data": countries}))]
    stored = [(1, "Land C", "Asia", "LC", "LCC", 14, 7, "OLD", "Old (Land C)", "F", "+9", base, None),
              (2, "Land D", "Africa", "LD", "LDD", 15, 8, "DDD", "Dee (Land D)", None, None, base, None)]
    folder = write_tables(spark, {"city_pages": pages, "api_pages": api, "stored_countries": stored})

    lk = {c["country_name"]: c for c in countries}
    first = {}
    for url, at, r in sorted(recs, key=lambda x: (x[1], x[0])):
        first.setdefault(r["country"].lower(), (r["country"], r["continent"], (at, url)))
    stored_rows = {"land c": ("Land C", "Asia", "LC", "LCC", 14, 7, "OLD", "F", "+9"),
                   "land d": ("Land D", "Africa", "LD", "LDD", 15, 8, "DDD", None, None)}
    want = dict(stored_rows)
    offers = {}
    for k, (name, continent, seq) in first.items():
        old = stored_rows.get(k, (None,) * 9)
        rec = lk.get(name)
        if rec is None:
            want[k] = (name, continent, old[2], old[3], old[4], old[5], None, old[7], old[8])
        else:
            num = int(rec["country_iso_numeric"]) if rec["country_iso_numeric"].isdigit() else None
            pop = int(rec["population"]) if rec["population"] else None
            want[k] = (name, continent, rec["country_iso2"], rec["country_iso3"], num, pop, rec["currency_code"],
                       rec["fips_code"], rec["phone_prefix"])
            if rec["currency_code"]:
                label = f"{rec['currency_name']} ({name})" if rec["currency_name"] else None
                if rec["currency_code"] not in offers or offers[rec["currency_code"]][0] < seq:
                    offers[rec["currency_code"]] = (seq, label)
    got = {r["name_key"]: tuple(r)[1:10] for r in jobs.merge_countries(spark, folder).collect()}
    assert got == want
    cur = {r["code"]: r["name"] for r in jobs.merge_currencies(spark, folder).collect()}
    want_cur = {"OLD": "Old (Land C)", "DDD": "Dee (Land D)", **{c: lab for c, (_, lab) in offers.items()}}
    assert cur == want_cur


def test_attribute_merge_and_registry_match_a_python_walk(spark):
    rnd = random.Random(21)
    base = dt.datetime(2026, 3, 1)
    pages, recs = [], []
    for i in range(30):
        r = _record(i, rnd)
        r["city"] = rnd.choice(["Hot Town", "Cold Bay"])
        r["tabs"] = list(dict.fromkeys(r["tabs"] + ["Cost of Living"]))
        r["costs"] = [(rnd.choice(["Coffee", "coffee", "Beer"]), rnd.choice(["$1", "$2"]))]
        at = base + dt.timedelta(minutes=rnd.randrange(60 * 24 * 3))
        pages.append((f"https://atlas.example/a{i}", 200, at, _render(r)))
        recs.append((f"https://atlas.example/a{i}", at, r))
    stored_cities = [(1, "Hot Town", 1, None, None, None, None, None, None, None, base, None),
                     (2, "Gone", 2, None, None, None, None, None, None, None, base, None)]
    stored_attrs = [(1, "Cost of Living", "Coffee", None, "$9", "/x", base, None),
                    (2, "Cost of Living", "Tea", None, "$5", None, base, None),
                    (2, "Cost of Living", "Tea", None, "$5", None, base, None)]
    folder = write_tables(spark, {"city_pages": pages, "stored_cities": stored_cities,
                                  "stored_attributes": stored_attrs})

    state = {("hot town", "coffee"): ("$9", "/x"), ("gone", "tea"): ("$5", None)}
    spelled = {"coffee": "Coffee", "tea": "Tea"}
    for url, at, r in sorted(recs, key=lambda x: (x[1], x[0])):
        if "Cost of Living" not in r["tabs"]:
            continue
        for label, (pos, row) in _last_wins_by_key(r["costs"]).items():
            state[(r["city"].lower(), label)] = (row[1], None)
            spelled.setdefault(label, row[0])
    got = {(r["city_key"], r["label_key"]): (r["description"], r["link"])
           for r in jobs.merge_city_attributes(spark, folder).collect() if r["tab"] == "Cost of Living"}
    assert got == state
    reg = {r["label_key"]: r["label"] for r in jobs.register_attributes(spark, folder).collect()
           if r["tab"] == "Cost of Living"}
    assert reg == spelled


def _last_wins_by_key(rows):
    """Rows of one page keyed by folded label: the last row of each key wins."""
    out = {}
    for pos, row in enumerate(rows):
        out[row[0].lower()] = (pos, row)
    return out


def test_insert_and_weather_merges_match_a_python_walk(spark):
    rnd = random.Random(31)
    base = dt.datetime(2026, 3, 1)
    pages, recs = [], []
    for i in range(30):
        r = _record(i, rnd)
        r["city"] = rnd.choice(["Hot Town", "Cold Bay"])
        r["photos"] = [rnd.choice(["/A.jpg", "/a.jpg ", "/b.jpg"]) for _ in range(rnd.randrange(3))]
        r["pros"] = [rnd.choice(["Safe", "safe", "Sunny"]) for _ in range(rnd.randrange(3))]
        at = base + dt.timedelta(minutes=rnd.randrange(60 * 24 * 3))
        pages.append((f"https://atlas.example/w{i}", 200, at, _render(r)))
        recs.append((f"https://atlas.example/w{i}", at, r))
    folder = write_tables(spark, {"city_pages": pages})

    photos, pros, edges, cells = {}, {}, set(), {}
    for url, at, r in sorted(recs, key=lambda x: (x[1], x[0])):
        city, listed = r["city"].lower(), set(r["tabs"])
        if "Photos" in listed and not r["no_src"]:
            for src in r["photos"]:
                photos.setdefault((city, src.strip().lower()), src)
        if "Pros and Cons" in listed and not r["third_div"]:
            for p in r["pros"]:
                pros.setdefault((city, "P", p.strip().lower()), p.strip())
            for c in r["cons"]:
                pros.setdefault((city, "C", c.strip().lower()), c.strip())
        for rel, t in (("near", 0), ("next", 1), ("similar", 2)):
            if rel.title() in listed:
                edges |= {(city, n.replace("\xa0", " ").lower(), t) for n in r[rel]}
        if "Weather" in listed:
            for label, row in r["weather"].items():
                for m, (v, d) in enumerate(row, start=1):
                    cells[(city, label.lower(), m)] = (v, d if label != "Remote workers" else None)
    got_ph = {(x["city_key"], x["src_key"]): x["src"] for x in jobs.merge_photos(spark, folder).collect()}
    assert got_ph == photos
    got_pc = {(x["city_key"], x["type"], x["description_key"]): x["description"]
              for x in jobs.merge_pros_cons(spark, folder).collect()}
    assert got_pc == pros
    got_e = {(x["city_key"], x["related_key"], x["type"]) for x in jobs.merge_city_edges(spark, folder).collect()}
    assert got_e == edges
    got_w = {(x["city_key"], x["label_key"], x["month_number"]): (x["value"], x["description"])
             for x in jobs.merge_weather(spark, folder).collect()}
    assert got_w == cells
    matrix = {(x["city_key"], x["month_number"]): (x["feels"], x["rain"], x["remote_workers"])
              for x in jobs.city_climate_matrix(spark, folder).collect()}
    want_m = {}
    for (city, label, m), (v, _) in cells.items():
        cur = list(want_m.get((city, m), (None, None, None)))
        cur[["feels", "rain", "remote workers"].index(label)] = v
        want_m[(city, m)] = tuple(cur)
    assert matrix == want_m
