"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``NAME.sql`` file computes the result of the job ``NAME`` directly from
the source tables, registered as views under their table names.  The tests
compare every job with its file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
