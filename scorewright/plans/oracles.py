"""SQL statements, runnable in DuckDB over the bank tables, that state what some jobs return.

Each ``sql/<job>.sql`` file computes the same rows as the job of that name, written
the plain way (global windows, correlated subqueries). They document the jobs'
semantics and serve as independent checks of the distributed plans.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """``job name -> SQL text`` for every statement shipped with the package.

    A statement may use another one as a derived table by writing its name in braces,
    as in ``WITH f AS ({build_loan_features})``; the text is substituted here.
    """
    folder = resources.files("scorewright.plans") / "sql"
    raw = {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
    out = {}
    for name, text in raw.items():
        changed = True
        while changed:
            changed = False
            for other, body in raw.items():
                marker = "{" + other + "}"
                if marker in text:
                    text = text.replace(marker, _strip_comments(body))
                    changed = True
        out[name] = text
    return out


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
