"""SQL statements of what the queries return.

Each ``<query>.sql`` file beside a query's code states its result in DuckDB
SQL over the raw tables registered as views under their own names. They are
independent descriptions of the results, used to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("marketlens.operators", "marketlens.sources")


def _files():
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                yield entry.name[:-4], entry


def statement(name: str) -> str:
    """The SQL of query ``name``."""
    for found, entry in _files():
        if found == name:
            return entry.read_text()
    raise KeyError(name)


def statement_names() -> list[str]:
    """Queries that have a SQL statement."""
    return sorted(name for name, _ in _files())
