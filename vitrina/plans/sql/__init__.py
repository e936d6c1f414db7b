"""Reference SQL (DuckDB dialect) stating what table-level queries return.

Each ``<query>.sql`` file reads the input tables registered as views under
their own names and returns the same rows as the Spark query of that name. They
are a check of the Spark jobs, not part of them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
