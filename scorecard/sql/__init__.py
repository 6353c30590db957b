"""Reference SQL (DuckDB dialect) stating what each product returns, used to test the Spark jobs.

Each ``<name>.sql`` file holds one SELECT over the input tables (registered as views under
their names) and over other products, which it lists on a first line ``-- needs: a, b``.
:func:`query_sql` expands those dependencies into one ``WITH`` query.
"""

from __future__ import annotations

from functools import cache
from importlib import resources


@cache
def _body(name: str) -> tuple[tuple[str, ...], str]:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    needs: tuple[str, ...] = ()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- needs:"):
        needs = tuple(n.strip() for n in first[len("-- needs:"):].split(",") if n.strip())
    return needs, text


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def query_sql(name: str) -> str:
    """``name``'s SQL with every product it depends on inlined as a common table expression."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _body(n)[0]:
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(n)[1].strip().rstrip(';')}\n)" for n in order]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
