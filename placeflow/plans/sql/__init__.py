"""Reference SQL for queries whose result SQL can state.

Each ``<query>.sql`` file in this folder is a DuckDB statement over the input
tables, registered as views under their table names, that computes the same
rows as the query of that name with its default parameters.  The tests run
both and compare them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
