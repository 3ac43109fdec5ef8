"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file computes the result of the query of the same name over
the warehouse tables registered as views under their own names. Tests run both
and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
