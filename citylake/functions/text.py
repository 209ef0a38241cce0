"""Column expressions for names, labels, numbers and dates.

All are native Spark expressions (no Python per row), so they stay inside
whole-stage code generation and reach the Parquet scan where they filter.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\xa0"
# White space at either end, as Java regular expressions see it.
OUTER_SPACE = r"^\s+|\s+$"


def _accent_table() -> tuple[str, str]:
    """Letters with Latin accents and their plain letters, built by rule.

    Every letter of the Latin-1 Supplement, Latin Extended-A/B and Latin Extended
    Additional blocks whose canonical decomposition is one plain letter followed by
    combining marks maps to that letter (é -> e, Ã -> A, ş -> s).
    """
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch)
                       if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, PLAIN = _accent_table()


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_spaces(c) -> Column:
    """No-break spaces become plain spaces."""
    return F.translate(col(c), NBSP, " ")


def strip_outer(c) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(col(c), OUTER_SPACE, "")


def fold_accents(c) -> Column:
    return F.translate(col(c), ACCENTED, PLAIN)


def name_key(c) -> Column:
    """Comparison key of a name: no-break spaces as spaces, trimmed, lower case,
    Latin accents removed. Spellings that differ only in those ways share a key,
    and the key of a key is itself."""
    return fold_accents(F.lower(strip_outer(clean_spaces(c))))


def strip_label(c) -> Column:
    """Drop everything up to and including the first space (normally an emoji);
    a single word stays whole."""
    return F.element_at(F.split(clean_spaces(c), " ", 2), -1)


def bar_fraction(c) -> Column:
    """'width:85%' -> 0.85; a missing style, empty width or other form -> NULL."""
    n = F.regexp_extract(col(c), r"^width:([0-9]+(\.[0-9]+)?)%\z", 1)
    return F.when(n != "", n.try_cast("double") / 100)


def last_per_label(rows) -> Column:
    """An array of structs without those whose ``label`` a later one repeats."""
    rows = col(rows)
    labels = F.transform(rows, lambda r: r["label"])
    unrepeated = F.filter(rows, lambda r, i: ~F.array_contains(F.slice(labels, i + 2, F.size(labels)), r["label"]))
    return F.when(F.size(F.array_distinct(labels)) < F.size(labels), unrepeated).otherwise(rows)


def labelled_values(rows) -> Column:
    """Label, shown text, bar fraction and link of each raw table row."""
    return F.transform(col(rows), lambda r: F.struct(
        r["pos"].alias("pos"), strip_label(r["label"]).alias("label"), r["description"].alias("description"),
        bar_fraction(r["style"]).alias("value"), r["url"].alias("url")))


def city_url(base: str, href) -> Column:
    """Base URL followed by the link with outer white space removed; NULL without a link."""
    return F.concat(F.lit(base), strip_outer(href))


def currency_label(currency_name, country) -> Column:
    """'<currency_name> (<country>)'; NULL when the currency name is NULL."""
    return F.when(col(currency_name).isNotNull(),
                  F.concat(col(currency_name), F.lit(" ("), col(country), F.lit(")")))


def review_date(c) -> Column:
    """Year-month-day with one- or two-digit month and day; anything else NULL."""
    s = col(c)
    ok = s.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    return F.when(ok, F.try_to_date(s, "y-M-d"))


def to_int(c, type_name: str = "int") -> Column:
    """A whole number written as text; NULL when it is not one."""
    s = strip_outer(col(c))
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast(type_name))


def to_double(c) -> Column:
    return strip_outer(col(c)).try_cast("double")


def round_half_away(c, type_name: str = "smallint") -> Column:
    """A decimal text rounded half away from zero to a whole number ('5.5' -> 6)."""
    d = strip_outer(col(c)).try_cast("decimal(38,10)")
    return F.round(d, 0).try_cast(type_name)
