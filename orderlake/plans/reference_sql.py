"""Reference SQL for checking the DataFrame programs with DuckDB.

Each ``sql/<name>.sql`` file states what one table or report holds, as plain
SQL over the raw tables.  A file may start with ``-- uses: a, b`` naming other
files it reads as tables; :func:`reference_sql` puts those in a ``WITH``
clause, dependencies first, so the result is one self-contained query.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

_USES = "-- uses:"


@cache
def _text(name: str) -> str:
    return resources.files("orderlake.plans").joinpath("sql", f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    first = _text(name).splitlines()[0]
    if not first.startswith(_USES):
        return []
    return [u.strip() for u in first[len(_USES):].split(",") if u.strip()]


def available() -> list[str]:
    """Names of every reference query."""
    folder = resources.files("orderlake.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """One self-contained DuckDB query for ``name``."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = "\n".join(line for line in _text(name).strip().rstrip(";").splitlines()
                     if not line.lstrip().startswith("--"))
    if not order:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_text(n).strip().rstrip(';')}\n)" for n in order)
    if body.lstrip().upper().startswith("WITH "):
        # The query has its own WITH clause: extend it rather than nest a second one.
        return f"WITH {ctes},\n{body.lstrip()[5:]}"
    return f"WITH {ctes}\n{body}"
