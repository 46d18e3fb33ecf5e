"""Reference SQL (DuckDB dialect) stating what some queries return, used as tests.

Each ``<name>.sql`` file beside this module computes the query of the same name over
the input tables registered as views (``sale_feed``, ``feed_pages``, ``zip_views``).
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
