"""Reference SQL (DuckDB dialect) for the queries, used to test the Spark plans.

Each ``sql/NAME.sql`` file states what query NAME returns, as one SELECT over
the raw tables (fund_master, nav_history, ...) and over other queries by
name.  ``reference_sql`` turns each file into a standalone statement by
prepending the queries it names as common table expressions, in dependency
order.  The Spark plans never use these files; they exist so tests can
compare the distributed plans with an independent, plain-SQL statement of
the same result.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources


@lru_cache(maxsize=1)
def _files() -> dict[str, str]:
    folder = resources.files("fundlytics.plans") / "sql"
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in folder.iterdir()
        if p.name.endswith(".sql")
    }


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _deps(name: str, files: dict[str, str]) -> list[str]:
    text = _body(files[name])
    return [other for other in files if other != name and re.search(rf"\b{re.escape(other)}\b", text)]


def _ordered(name: str, files: dict[str, str], seen: list[str]) -> None:
    for dep in _deps(name, files):
        if dep not in seen:
            _ordered(dep, files, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """Standalone SQL for query ``name``."""
    files = _files()
    order: list[str] = []
    _ordered(name, files, order)
    body = _body(files[name])
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_body(files[dep])}\n)" for dep in order)
    if re.match(r"(?i)^with\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def reference_sql() -> dict[str, str]:
    return {name: statement(name) for name in sorted(_files())}
