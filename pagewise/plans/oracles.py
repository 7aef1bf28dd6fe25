"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same rows as the query of that
name, over the input tables registered as views under their own names
(DuckDB dialect).  Tests compare the Spark results with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("pagewise.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
