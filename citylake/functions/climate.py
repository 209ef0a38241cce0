"""Column expressions that read the cells of a page's climate table.

A cell holds spans, and the row's label says how to read them:

* felt and real temperatures have one span per unit and an unmarked span with a word;
* indexes have one span with a word, a line break and the reading;
* any other measure has one span with the reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citylake.functions.text import last_per_label

TEMPERATURES = ("Feels", "Real")
INDEXES = ("Humidity", "Rain", "Cloud", "Air quality", "Sun")
# White space of any script at either end.
ENDS = r"(?U)^\s+|\s+\z"


def _reading(label: Column, cell: Column) -> Column:
    temperature, index = label.isin(*TEMPERATURES), label.isin(*INDEXES)
    value = (F.when(temperature, F.regexp_replace(cell["metric"], ENDS, "")).when(index, F.get(cell["parts"], F.lit(2)))
             .otherwise(F.array_join(cell["parts"], "")))
    word = F.when(temperature, F.regexp_replace(cell["plain"], ENDS, "")).when(index, F.get(cell["parts"], F.lit(0)))
    return F.struct(cell["month"].alias("month"), value.alias("value"), word.alias("description"))


def readings(rows) -> Column:
    """Month, value and description of every cell of the raw climate rows; the last row of
    a repeated label stays."""
    return F.transform(last_per_label(rows), lambda r: F.struct(
        r["pos"].alias("pos"), r["label"].alias("label"),
        F.transform(r["cells"], lambda cell: _reading(r["label"], cell)).alias("cells")))
