"""Plain-SQL (DuckDB dialect) statements of what some jobs return, over the
raw tables registered as views under their names.  ``statement`` reads one
and, for statements over a derived table, inlines that table's statement as
a common table expression.  A file that several statements begin with holds
their common steps; a line ``-- after <file>`` puts them in front."""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def read(name: str) -> str:
    with open(os.path.join(HERE, name)) as f:
        return f.read()


def _body(sql: str) -> str:
    lines = sql.strip().splitlines()
    body = "\n".join(ln for ln in lines if not ln.lstrip().startswith("--")).strip()
    for steps in [ln[9:].strip() for ln in lines if ln.startswith("-- after ")]:
        more = body[:4].upper() == "WITH"
        body = _body(read(steps)) + (",\n" + body[4:].lstrip() if more else "\n" + body)
    return body


def statement(name: str, over: dict[str, str] | None = None) -> str:
    """The statement in ``name``; ``over`` maps a view name used by it to
    the file that computes that view."""
    body = _body(read(name))
    if not over:
        return body
    ctes = ", ".join(f"{view} AS ({_body(read(src))})" for view, src in over.items())
    if body[:4].upper() == "WITH":
        return f"WITH {ctes}, {body[4:].lstrip()}"
    return f"WITH {ctes} {body}"
