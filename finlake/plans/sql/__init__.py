"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``<report>.sql`` file computes the same result as the job of that name, written
independently as plain SQL over the landed tables (registered as views under their table
names). The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
