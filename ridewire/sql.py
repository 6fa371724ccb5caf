"""Loader for the SQL statements that restate query results for cross-checking.

Each ``*.sql`` file below ``operators/sql`` and ``plans/sql`` is plain DuckDB SQL over
tables registered as views under their own names (``ride_samples``,
``activity_files``, ``riders``). A file may name another file's statement as
``$name``, which is inlined as a subquery, and parameters as ``$day`` or ``$year``.
"""

from __future__ import annotations

import string
from pathlib import Path

_ROOTS = (Path(__file__).parent / "operators" / "sql", Path(__file__).parent / "plans" / "sql")


def _find(name: str) -> Path:
    for root in _ROOTS:
        p = root / f"{name}.sql"
        if p.exists():
            return p
    raise KeyError(name)


def statement(name: str, **params: object) -> str:
    """The SQL text of ``name`` with shared statements and parameters filled in."""
    text = _find(name).read_text()
    template = string.Template(text)
    values: dict[str, str] = {}
    for ident in template.get_identifiers():
        if ident in params:
            values[ident] = str(params[ident])
        else:
            values[ident] = "(" + statement(ident, **params) + ")"
    return template.substitute(values)


def names() -> list[str]:
    """All statement names."""
    return sorted(p.stem for root in _ROOTS for p in root.glob("*.sql"))
