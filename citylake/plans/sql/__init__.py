"""DuckDB SQL that states what some jobs return, used to check them.

Each ``<job>.sql`` file in this folder computes the same rows as the job of that
name (with its default parameters) over the same tables, registered as views
under their table names.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def oracle_queries() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
