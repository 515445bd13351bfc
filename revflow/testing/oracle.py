"""Test SQL (DuckDB dialect) stating what each job returns.

Each ``<name>.sql`` file beside the operators (``revflow/operators/sql``)
is one model written as a plain SELECT over the raw tables and other
models.  A file may start with ``-- needs: a, b`` naming the models it
reads; ``oracle_query(name)`` inlines those as common table expressions so
each statement runs alone over views named after the raw tables.
"""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

_SQL_PACKAGE = "revflow.operators.sql"


@lru_cache(maxsize=None)
def _files() -> dict[str, str]:
    root = resources.files(_SQL_PACKAGE)
    return {p.name[:-4]: p.read_text() for p in root.iterdir() if p.name.endswith(".sql")}


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- needs:"):
        return [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    return []


def _body(text: str) -> str:
    return text.strip().rstrip(";")


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"
