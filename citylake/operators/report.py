"""The ranked city report over the stored tables.

cities ⋈ countries (with continent) ⋈ headline Scores attributes, pivoted to one
row per city, sorted by one of nine keys and cut to the first ``n``.

Scale notes: the stored attributes table is the large side; the join to cities
and countries is on their ids and left to adaptive execution (broadcast when the
measured side is small). The pivot groups by city, so its groups are bounded by
the attributes of one city. A top-n report uses ``TakeOrderedAndProject`` (a
per-partition top-n, no global sort); a full report numbers rows with a
range-partitioned sort plus per-partition offsets, never a single-task window.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions import text as tx

# The report's five headline scores: (column, attribute-name ending).
HEADLINES = [("overall_score", "Overall Score"), ("cost", "Cost"), ("internet", "Internet"),
             ("fun", "Fun"), ("safety", "Safety")]
# Display headers of the report, in column order.
HEADERS = ["Rank", "City", "Country", "Continent", "Overall Score", "Cost", "Internet",
           "Fun", "Safety"]
REPORT_COLUMNS = ["rank", "city", "country", "continent", "overall_score", "cost",
                  "internet", "fun", "safety"]
SORT_KEYS = ["rank", "name", "country", "continent", "overall score", "fun", "cost",
             "internet", "safety"]


def _ends_with(attr: Column, ending: str) -> Column:
    return F.lower(attr).endswith(ending.lower())


def is_headline(attr: Column) -> Column:
    cond = None
    for _, ending in HEADLINES:
        c = _ends_with(attr, ending)
        cond = c if cond is None else (cond | c)
    return cond


def headline_attributes(stored_attributes: DataFrame) -> DataFrame:
    """Scores attributes whose name ends with one of the five headline names
    (case ignored; 'Family Safety' counts as Safety)."""
    return (stored_attributes.filter((F.col("tab") == "Scores") & is_headline(F.col("attribute")))
            .select("id_city", "attribute", "attribute_value", "description"))


def sum_scores(stored_attributes: DataFrame) -> DataFrame:
    """Per city with a Scores row: summed bar fractions of Overall Score and of
    Fun attributes (NULL when no non-NULL value matches)."""
    a = stored_attributes.filter(F.col("tab") == "Scores")
    attr = F.col("attribute")
    return a.groupBy("id_city").agg(
        F.sum(F.when(_ends_with(attr, "Overall Score"), F.col("attribute_value"))).alias("overall_value"),
        F.sum(F.when(_ends_with(attr, "Fun"), F.col("attribute_value"))).alias("fun_value"))


def cities_with_country(stored_cities: DataFrame, stored_countries: DataFrame) -> DataFrame:
    """Stored cities whose id_country is a stored country, with its name and continent."""
    countries = stored_countries.select(F.col("id").alias("id_country"),
                                        F.col("name").alias("country"), "continent")
    return (stored_cities.select("id", "name", "city_rank", "id_country")
            .join(countries, "id_country", "inner")
            .select("id", "name", "city_rank", "country", "continent"))


def filter_cities(stored_cities: DataFrame, stored_countries: DataFrame, country: str | None = None,
                  continent: str | None = None, rank_from: int | None = None,
                  rank_to: int | None = None) -> DataFrame:
    """Stored cities matching the given filters. Country and continent compare by
    name key; ranks are inclusive; empty, 0 or None means no filter, and a city
    without rank fails any rank filter. Filter values are literals, never SQL."""
    df = cities_with_country(stored_cities, stored_countries)
    return apply_filters(df, country, continent, rank_from, rank_to, rank_col="city_rank")


def apply_filters(df: DataFrame, country, continent, rank_from, rank_to, rank_col: str) -> DataFrame:
    if country:
        df = df.filter(tx.name_key("country") == tx.name_key(F.lit(country)))
    if continent:
        df = df.filter(tx.name_key("continent") == tx.name_key(F.lit(continent)))
    if rank_from:
        df = df.filter(F.col(rank_col) >= F.lit(int(rank_from)))
    if rank_to:
        df = df.filter(F.col(rank_col) <= F.lit(int(rank_to)))
    return df


def snowflake_join(stored_cities: DataFrame, stored_countries: DataFrame,
                   stored_attributes: DataFrame) -> DataFrame:
    """One row per headline attribute of a city that has a stored country with a
    continent. Stub cities and cities without headline attributes drop out."""
    return join_headlines(cities_with_country(stored_cities, stored_countries), stored_attributes)


def join_headlines(cities_with_countries: DataFrame, stored_attributes: DataFrame) -> DataFrame:
    """Headline attributes of the given cities (id, name, city_rank, country,
    continent); cities without a continent drop out."""
    cities = cities_with_countries.filter(F.col("continent").isNotNull())
    attrs = headline_attributes(stored_attributes)
    return (attrs.join(cities, attrs["id_city"] == cities["id"], "inner")
            .select("id_city", F.col("name").alias("city"), "city_rank", "country", "continent",
                    "attribute", "attribute_value", "description"))


def pivot_scores(joined: DataFrame) -> DataFrame:
    """Per city: each headline column joins with ',' the non-NULL descriptions of
    the matching attributes, ordered by attribute name key; NULL if none.
    overall_value and fun_value sum the matching bar fractions."""
    j = joined.withColumn("attr_key", tx.name_key("attribute"))
    aggs = []
    for col_name, ending in HEADLINES:
        aggs.append(F.expr(
            f"listagg(CASE WHEN endswith(lower(attribute), '{ending.lower()}') THEN description END, ',')"
            " WITHIN GROUP (ORDER BY attr_key, attribute, description)").alias(col_name))
    aggs.append(F.sum(F.when(_ends_with(F.col("attribute"), "Overall Score"),
                             F.col("attribute_value"))).alias("overall_value"))
    aggs.append(F.sum(F.when(_ends_with(F.col("attribute"), "Fun"),
                             F.col("attribute_value"))).alias("fun_value"))
    out = j.groupBy("id_city", "city", "city_rank", "country", "continent").agg(*aggs)
    return out.select("id_city", F.col("city_rank").alias("rank"), "city", "country", "continent",
                      *[c for c, _ in HEADLINES], "overall_value", "fun_value")


def sort_columns(sorted_by: str | None, order: str | None) -> list[Column]:
    """Sort expressions for one of the nine report keys. Unknown keys sort by
    rank. Numeric keys sort as numbers, the rest as folded text; NULLs come first
    ascending and last descending; ties go to the city name key, then id."""
    key = (sorted_by or "rank").strip().lower()
    desc = (order or "asc").strip().lower() == "desc"
    numeric = {"rank": "rank", "overall score": "overall_value", "fun": "fun_value"}
    textual = {"name": "city", "country": "country", "continent": "continent",
               "cost": "cost", "internet": "internet", "safety": "safety"}
    if key in numeric:
        c = F.col(numeric[key])
    elif key in textual:
        c = tx.name_key(textual[key])
    else:
        c = F.col("rank")
    first = c.desc_nulls_last() if desc else c.asc_nulls_first()
    return [first, tx.name_key("city").asc_nulls_first(), F.col("id_city").asc_nulls_first()]


def number_rows(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without moving all rows to one task.

    A range-partitioned sort puts each slice of the order in its own partition;
    each row's position is its partition's offset (the sizes of the earlier
    partitions, a table with one row per partition) plus its index within the
    partition. The sorted rows are checkpointed to the shared folder first, so
    the sizes and the rows come from the same materialised partitions and the
    input is computed once.
    """
    from citylake.session import shared_dir

    shared_dir(df.sparkSession)
    sorted_df = (df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())).checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (sorted_df.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + within + 1).cast("int"))
            .drop("_pid", "_mid", "_off"))


def sort_cities(pivoted: DataFrame, sorted_by: str | None = None, order: str | None = None) -> DataFrame:
    """All pivoted rows with their position in the chosen order."""
    return number_rows(pivoted, sort_columns(sorted_by, order))


def top_cities(pivoted: DataFrame, sorted_by: str | None = None, order: str | None = None,
               n: int | None = None) -> DataFrame:
    """The first ``n`` rows in the chosen order (0 or None: all), numbered from 1.

    With ``n`` set this is a top-n: each partition keeps its best ``n`` and only
    those are merged, so no global sort happens."""
    order_cols = sort_columns(sorted_by, order)
    if not n:
        return sort_cities(pivoted, sorted_by, order)
    top = pivoted.orderBy(*order_cols).limit(int(n))
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def city_report(stored_cities: DataFrame, stored_countries: DataFrame, stored_attributes: DataFrame,
                country: str | None = None, continent: str | None = None,
                rank_from: int | None = None, rank_to: int | None = None,
                sorted_by: str | None = "rank", order: str | None = "asc",
                n: int | None = 0) -> DataFrame:
    """The ranked city report: pos, rank, city, country, continent and the five
    headline score texts, filtered, sorted and cut to the first ``n`` rows."""
    cities = apply_filters(cities_with_country(stored_cities, stored_countries),
                           country, continent, rank_from, rank_to, rank_col="city_rank")
    joined = join_headlines(cities, stored_attributes)
    ranked = top_cities(pivot_scores(joined), sorted_by, order, n)
    return ranked.select("pos", *REPORT_COLUMNS)


def report_json_lines(report: DataFrame) -> DataFrame:
    """(pos, line): one JSON object per report row keyed by display header,
    every key present and NULL written as null."""
    obj = F.struct(*[F.col(c).alias(h) for c, h in zip(REPORT_COLUMNS, HEADERS)])
    return report.select("pos", F.to_json(obj, {"ignoreNullFields": "false"}).alias("line"))


def _csv_field(c: Column) -> Column:
    s = c.cast("string")
    needs_quotes = s.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(s, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(s), F.lit(""))


def report_csv_lines(report: DataFrame) -> DataFrame:
    """(pos, line): a header line at pos 0, then one CSV line per report row.
    Fields with a comma, quote or line break are quoted (inner quotes doubled);
    NULL is an empty field."""
    spark = report.sparkSession
    header = spark.createDataFrame([(0, ",".join(HEADERS))], "pos int, line string")
    rows = report.select("pos", F.concat_ws(",", *[_csv_field(F.col(c)) for c in REPORT_COLUMNS])
                         .alias("line"))
    return header.unionByName(rows)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write (pos, line) rows as a text file in pos order; part files sort in
    the same order, so their concatenation is the whole file."""
    lines.orderBy("pos").select("line").write.mode("errorifexists").text(path)


def compare_reports(old: DataFrame, new: DataFrame, values: Collection[str]) -> DataFrame:
    """Cities that only one of two reports has, or whose ``values`` differ, with the values of both.

    Cities match by name key. NULL equals NULL; another spelling of the city or place in the
    report is no change.
    """
    def side(report: DataFrame, name: str) -> DataFrame:
        rows = report.filter("city is not null and country is not null")
        return rows.select(tx.name_key("city").alias("city_key"), F.struct(*values).alias(name))

    both = side(old, "old").join(side(new, "new"), "city_key", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "city_key", change.alias("change"), *[F.col(f"{side}.{v}").alias(f"{side}_{v}") for v in values for side in ("old", "new")])
