"""Independent SQL formulations of the jobs, for checking them with DuckDB.

Each ``<job>.sql`` states what the job of that name returns over the raw
tables, registered as views under their table names.  A first line
``-- uses: a, b`` names other jobs whose results the statement reads; they
are prefixed as common table expressions, in dependency order.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def sql_names() -> list[str]:
    """Jobs with an SQL formulation."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _order(name: str, seen: list[str], visiting: set[str]) -> None:
    if name in seen:
        return
    if name in visiting:
        raise ValueError(f"cyclic SQL dependency at {name}")
    visiting.add(name)
    for dep in _uses((SQL_DIR / f"{name}.sql").read_text()):
        _order(dep, seen, visiting)
    visiting.discard(name)
    seen.append(name)


def composed_sql(name: str) -> str:
    """The statement of job ``name`` with the jobs it reads prefixed as CTEs."""
    order: list[str] = []
    _order(name, order, set())
    deps = order[:-1]
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(
        f"{d} AS (\n{(SQL_DIR / f'{d}.sql').read_text().strip().rstrip(';')}\n)" for d in deps
    )
    if body.lstrip().upper().startswith("WITH") or _starts_with_with(body):
        return f"WITH {ctes},\n{_strip_with(body)}"
    return f"WITH {ctes}\n{body}"


def _code_lines(text: str) -> list[str]:
    return [ln for ln in text.splitlines() if ln.strip() and not ln.strip().startswith("--")]


def _starts_with_with(body: str) -> bool:
    lines = _code_lines(body)
    return bool(lines) and lines[0].lstrip().upper().startswith("WITH ")


def _strip_with(body: str) -> str:
    lines = body.splitlines()
    for i, ln in enumerate(lines):
        if ln.strip() and not ln.strip().startswith("--"):
            lines[i] = ln.lstrip()[len("WITH "):]
            break
    return "\n".join(lines)
