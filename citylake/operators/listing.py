"""Listing pages: city tiles, the crawl quota and the URLs to crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake import schemas
from citylake.functions import text as tx
from citylake.operators.pages import spread
from citylake.session import ensure_package_on_executors

DEFAULT_BASE = "https://atlas.example"
# A slug that still holds a template placeholder such as {slugName}.
PLACEHOLDER = r"(?U)\{\w+\}"


def _tile_batches(batches):
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    from citylake import schemas as sch
    from citylake.functions.city_page import read_listing_page

    out_schema = to_arrow_schema(sch.LISTING_TILES)
    for batch in batches:
        urls = batch.column("url").to_pylist()
        fetched = batch.column("fetched_at")
        htmls = batch.column("html").to_pylist()
        rows, take = {n: [] for n in ("pos", "slug", "href", "has_link")}, []
        for i, html in enumerate(htmls):
            for pos, tile in enumerate(read_listing_page(html)):
                take.append(i)
                rows["pos"].append(pos)
                rows["slug"].append(tile["slug"])
                rows["href"].append(tile["href"])
                rows["has_link"].append(tile["has_link"])
        idx = pa.array(take, type=pa.int64())
        arrays = [pa.array(urls, type=pa.string()).take(idx), fetched.take(idx),
                  pa.array(rows["pos"], type=pa.int32()), pa.array(rows["slug"], type=pa.string()),
                  pa.array(rows["href"], type=pa.string()), pa.array(rows["has_link"], type=pa.bool_())]
        yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)


def extract_listing(listings: DataFrame) -> DataFrame:
    """Every ``li`` with ``data-type="city"`` of every listing fetch, numbered in
    document order from 0, with its ``data-slug`` and first link's ``href``.

    Output: listing_url, fetched_at, pos, slug, href, has_link.
    """
    ensure_package_on_executors(listings.sparkSession)
    src = spread(listings).select("url", F.col("fetched_at").cast("timestamp_ntz"), "html")
    return src.mapInArrow(_tile_batches, schemas.LISTING_TILES)


def first_tiles(tiles: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` tiles of each listing fetch, counted before any filtering.
    ``None`` keeps every tile; a negative ``n`` is an error."""
    if n is None:
        return tiles
    if n < 0:
        raise ValueError("n must not be negative")
    return tiles.filter(F.col("pos") < F.lit(n))


def valid_city_links(tiles: DataFrame) -> DataFrame:
    """Tiles worth crawling: they have a link and a slug with no placeholder."""
    return tiles.filter(F.col("has_link") & F.col("slug").isNotNull()
                        & ~F.col("slug").rlike(PLACEHOLDER))


def discover_city_urls(tiles: DataFrame, base: str = DEFAULT_BASE, n: int | None = None) -> DataFrame:
    """Detail-page URLs to crawl: the first ``n`` tiles per listing fetch, valid
    tiles only, as base + trimmed href. Repeats are kept (one row per tile)."""
    kept = valid_city_links(first_tiles(tiles, n))
    return kept.select("listing_url", "fetched_at", "pos", "slug",
                       tx.city_url(base, F.col("href")).alias("url"))
