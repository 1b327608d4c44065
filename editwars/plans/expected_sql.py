"""DuckDB SQL stating what some queries return: ``<query>.sql`` files beside
the plan modules of this folder.

Shared steps live in the fragments ``_edits.sql``, ``_articles.sql`` and
``_text.sql`` (comma-terminated common table expressions); a query file is
its final SELECT, optionally preceded by its own CTEs. Each statement reads
the raw tables as views named after them (``history_stubs``,
``article_xml``, ...); the tests compare the Spark result with it.
"""

from __future__ import annotations

import re
from importlib import resources

FRAGMENTS = ("_edits.sql", "_articles.sql", "_text.sql")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def sql_for(name: str) -> str:
    """The complete statement for query ``name``."""
    body = _strip_comments(_read(f"{name}.sql")).strip()
    shared = "\n".join(_strip_comments(_read(f)).strip() for f in FRAGMENTS)
    if re.match(r"(?is)^select\b", body):
        shared = shared.rstrip().rstrip(",")
    return f"WITH\n{shared}\n{body}\n"


def all_sql() -> dict[str, str]:
    names = [e.name[:-4] for e in resources.files(__package__).iterdir()
             if e.name.endswith(".sql") and not e.name.startswith("_")]
    return {n: sql_for(n) for n in sorted(names)}
