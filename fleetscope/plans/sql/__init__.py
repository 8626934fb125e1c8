"""DuckDB SQL stating what each report returns, one ``<report>.sql`` file per report.

The SQL runs over the fleet tables registered as views under their own names; the tests
compare each Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def report_sql() -> dict[str, str]:
    """All report SQL texts, by report name."""
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
