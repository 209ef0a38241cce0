"""Pages rendered from known records, extracted again by the jobs: an exact round trip.

The records are generated here (all names and values are made up) and include
odd rows: no-break spaces in labels, repeated labels, bar styles without a
number, missing tabs, an unreadable Pros and Cons tab and photos without a source.
"""

from __future__ import annotations

import datetime as dt
import html as htmlesc
import random

from citylake.plans import jobs
from conftest import rows_of
from tables_fixture import write_tables

TABS = ["Scores", "Digital Nomad Guide", "Cost of Living", "Pros and Cons", "Reviews", "Weather",
        "Photos", "Near", "Next", "Similar"]
EMOJI = ["⭐", "\U0001f4b5", "\U0001f4e1", "\U0001f600", "\U0001f46e"]


def _record(i: int, rnd: random.Random) -> dict:
    labels = ["Overall Score", "Cost", "Internet", "Fun", "Safety", "Family Safety"]
    scores = []
    for j, label in enumerate(labels[: rnd.randint(2, 6)]):
        pct = rnd.randrange(101)
        style = rnd.choice([f"width:{pct}%", f"width:{pct}%", "width:", f"width:{pct}%;", None])
        scores.append((label, f"{pct} pts" + (f" (Rank #{i + 1})" if j == 0 else ""), style))
    if rnd.random() < 0.2:
        scores.append((scores[-1][0], "repeat", "width:5%"))
    costs = [(c, f"${rnd.randrange(100, 3000):,}") for c in ["Coffee", "Rent studio", "Beer"]]
    if rnd.random() < 0.3:
        costs.append(("Coffee", "$1"))
    months = ["Jan", "Feb", "Mar"]
    return {
        "city": f"City {i}", "country": f"Land {i % 4}", "continent": ["Europe", "Asia"][i % 2],
        "tabs": [t for t in TABS if rnd.random() < 0.9 or t in ("Scores", "Digital Nomad Guide")],
        "scores": scores, "costs": costs,
        "pros": [f"pro {k}" for k in range(rnd.randrange(3))],
        "cons": [f"con {k}" for k in range(rnd.randrange(3))],
        "third_div": rnd.random() < 0.15,
        "reviews": [(f"text {i}.{k} & more", rnd.choice(["2026-1-5", "2025-12-31", "n/a"]))
                    for k in range(rnd.randrange(4))],
        "weather": {"Feels": [(f"{rnd.randrange(40)}°C", "mild") for _ in months],
                    "Rain": [(f"{rnd.randrange(99)}mm", "wet") for _ in months],
                    "Remote workers": [(str(rnd.randrange(500)), None) for _ in months]},
        "photos": [f"/p/{i}/{k}.jpg" for k in range(rnd.randrange(3))],
        "no_src": rnd.random() < 0.15,
        "near": [f"Near\xa0{k}" for k in range(rnd.randrange(3))],
        "next": [], "similar": [f"Sim {k}" for k in range(rnd.randrange(2))],
    }


def _e(t):
    return htmlesc.escape(t, quote=False)


def _kv_rows(rows, value_html):
    out = []
    for j, row in enumerate(rows):
        sep = "&nbsp;" if j % 2 else " "
        out.append(f'<tr><td class="key">{EMOJI[j % len(EMOJI)]}{sep}{_e(row[0])}</td>'
                   f'<td class="value">{value_html(row)}</td></tr>')
    return "".join(out)


def _render(r: dict) -> str:
    menu = "".join(f'<h2 class="li"><a>{t}</a></h2>' for t in r["tabs"] + ["Chat"])
    bar = (lambda row: f'<div><div class="filling"{"" if row[2] is None else f" style={chr(34)}{row[2]}{chr(34)}"}>'
           f'{_e(row[1])}</div></div>')
    pc_extra = "<div>x</div>" if r["third_div"] else ""
    photos = "".join(f'<img class="lazyload" data-src="{p}">' for p in r["photos"])
    if r["no_src"]:
        photos += '<img class="lazyload">'
    weather = '<tr><td></td><td>Jan</td><td>Feb</td><td>Mar</td></tr>'
    for label, cells in r["weather"].items():
        if label == "Feels":
            tds = "".join(f'<td><span class="metric">{v}</span><span>{d}</span></td>' for v, d in cells)
        elif label == "Rain":
            tds = "".join(f"<td><span>{d}<br>{v}</span></td>" for v, d in cells)
        else:
            tds = "".join(f"<td><span>{v}</span></td>" for v, _ in cells)
        weather += f"<tr><td>{label}</td>{tds}</tr>"

    def grid(names):
        return "".join(f'<li data-type="city"><div class="text"><h3><a>{_e(n)}</a></h3></div></li>' for n in names)

    return (f'<html><body><div class="text"><h1>{r["city"]}</h1><h2>{r["country"]}</h2></div>'
            f'<div class="tabs"><div class="ul">{menu}</div></div>'
            '<div class="tab-scroller-container"><div class="tab-scroller">'
            f'<div class="tab tab-ranking show"><table class="details">{_kv_rows(r["scores"], bar)}</table></div>'
            '<div class="tab tab-digital-nomad-guide"><table class="details">'
            f'<tr><td class="key">\U0001f30d Continent</td><td class="value"><a href="/c">{r["continent"]}</a></td></tr>'
            '</table></div>'
            '<div class="tab editable tab-cost-of-living double-width"><table class="details">'
            f'{_kv_rows(r["costs"], lambda row: _e(row[1]))}</table></div>'
            '<div class="tab tab-pros-cons"><div>' + "".join(f"<p> {p} </p>" for p in r["pros"]) + "</div><div>"
            + "".join(f"<p>{c}</p>" for c in r["cons"]) + f"{pc_extra}</div></div>"
            '<div class="tab tab-reviews">' + "".join(
                f'<div class="review" itemprop="review"><meta itemprop="datePublished" content="{d}">'
                f'<div class="review-text">{_e(t)}</div></div>' for t, d in r["reviews"]) + "</div>"
            f'<div class="tab tab-weather"><table class="climate">{weather}</table></div>'
            f'<div class="tab tab-photos">{photos}</div>'
            f'<div class="tab tab-near"><div class="details grid show">{grid(r["near"])}</div></div>'
            f'<div class="tab tab-next"><div class="details grid show">{grid(r["next"])}</div></div>'
            f'<div class="tab tab-similar"><div class="details grid show">{grid(r["similar"])}</div></div>'
            "</div></div></body></html>")


def _fraction(style):
    if style and style.startswith("width:") and style.endswith("%") and style[6:-1].isdigit():
        return int(style[6:-1]) / 100
    return None


def _last_wins(rows):
    out = {}
    for pos, row in enumerate(rows):
        out.pop(row[0], None)
        out[row[0]] = (pos, row)
    return out


def _date(text):
    y, m, d = text.split("-") if text.count("-") == 2 else (None, None, None)
    return dt.date(int(y), int(m), int(d)) if y and y.isdigit() else None


def test_round_trip(spark):
    rnd = random.Random(2026)
    records = [_record(i, rnd) for i in range(60)]
    base = dt.datetime(2026, 3, 1)
    pages = [(f"https://atlas.example/c{i}", 200, base + dt.timedelta(hours=i), _render(r))
             for i, r in enumerate(records)]
    folder = write_tables(spark, {"city_pages": pages})
    key = {f"https://atlas.example/c{i}": r for i, r in enumerate(records)}

    want_scores, want_costs, want_pc, want_rev, want_photos, want_rel, want_weather = [], [], [], [], [], [], []
    for (url, _, at, _), r in zip(pages, records):
        listed = set(r["tabs"])
        if "Scores" in listed:
            for label, (pos, row) in _last_wins(r["scores"]).items():
                want_scores.append((url, at, pos, label, row[1], _fraction(row[2])))
        if "Cost of Living" in listed:
            for label, (pos, row) in _last_wins(r["costs"]).items():
                want_costs.append((url, at, pos, label, row[1], None))
        if "Pros and Cons" in listed and not r["third_div"]:
            want_pc += [(url, at, "P", k, p) for k, p in enumerate(r["pros"])]
            want_pc += [(url, at, "C", k, c) for k, c in enumerate(r["cons"])]
        if "Reviews" in listed:
            want_rev += [(url, at, k, t, d, _date(d)) for k, (t, d) in enumerate(r["reviews"])]
        if "Photos" in listed and not r["no_src"]:
            want_photos += [(url, at, k, p) for k, p in enumerate(r["photos"])]
        for rel in ("near", "next", "similar"):
            if rel.title() in listed:
                want_rel += [(url, at, rel, k, n.replace("\xa0", " ")) for k, n in enumerate(r[rel])]
        if "Weather" in listed:
            for label, cells in r["weather"].items():
                for m, (v, d) in enumerate(cells, start=1):
                    want_weather.append((url, at, label, m, v, d if label != "Remote workers" else None))

    def check(name, rows):
        df = getattr(jobs, name)(spark, folder)
        assert rows_of(df) == rows_of(spark.createDataFrame(rows, df.schema)), name

    check("extract_scores", want_scores)
    check("extract_cost_of_living", want_costs)
    check("extract_pros_cons", want_pc)
    check("extract_reviews", want_rev)
    check("extract_photos", want_photos)
    check("extract_related", want_rel)
    check("extract_weather", want_weather)
    check("extract_header", [(u, a, key[u]["city"], key[u]["country"]) for u, _, a, _ in pages])
    check("extract_rank", [(u, a, i + 1) for i, (u, _, a, _) in enumerate(pages)])


def test_listing_jobs_on_the_golden_listing(spark):
    from pages_fixture import LISTING

    folder = write_tables(spark, {"listing_pages": [("https://atlas.example/?sort=rank&page=1",
                                                     dt.datetime(2026, 3, 1), LISTING)]})
    tiles = jobs.extract_listing(spark, folder).orderBy("pos").collect()
    assert [(t["pos"], t["slug"], t["href"]) for t in tiles] == [
        (0, "{slugName}", "/{slugName}"), (1, "alba", " /alba "), (2, "no-link", None), (3, "brio", "/brio")]
    valid = jobs.valid_city_links(spark, folder).orderBy("pos").collect()
    assert [t["slug"] for t in valid] == ["alba", "brio"]
    urls = jobs.discover_city_urls(spark, folder, base="https://example.com").orderBy("pos").collect()
    assert [u["url"] for u in urls] == ["https://example.com/alba", "https://example.com/brio"]
    two = jobs.discover_city_urls(spark, folder, base="https://example.com", n=2).collect()
    assert [u["url"] for u in two] == ["https://example.com/alba"]
    assert jobs.first_tiles(spark, folder, n=0).count() == 0
    import pytest

    with pytest.raises(ValueError):
        jobs.first_tiles(spark, folder, n=-1)
