"""DuckDB statements that state independently what some jobs return.

Each statement reads the raw tables registered as views under their own names
and is used by the tests to check the Spark job of the same name.  The
statements live in `.sql` files beside this module, one per job.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out


REFERENCE_SQL: dict[str, str] = _load()
