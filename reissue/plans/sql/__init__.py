"""What the plans return, stated a second time as DuckDB SQL over a snapshot's tables. The tests compare the two.

``NAME.sql`` lies beside the plan of that name. The files here are the definitions that several plans share: each is a
named subquery or, if it has the placeholder ``$1``, a macro with one argument.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent
_COMMENT_PATTERN = re.compile(r"^--.*", re.MULTILINE)
_MACRO_ARGUMENT_PATTERN = r"\(((?:[^()]|\([^()]*\))*)\)"


def names() -> list[str]:
    """The plans that have SQL."""
    return sorted(_load_sql_templates(shared=False))


def statement(name: str) -> str:
    """The plan's SQL as one statement, with the shared definitions that it needs."""
    subqueries: dict[str, str] = {}
    body = _resolve_template(_load_sql_templates(shared=False)[name], subqueries)
    definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{text}\n)" for alias, text in subqueries.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{body}\n)" if subqueries else body


@cache
def _load_sql_templates(shared: bool) -> dict[str, str]:
    paths = (
        path
        for path in _SHARED_SQL_DIR.parent.glob("*/*.sql")
        if (path.parent == _SHARED_SQL_DIR) == shared
    )
    return {
        path.stem: _COMMENT_PATTERN.sub("", path.read_text("utf-8")).strip()
        for path in paths
    }


def _resolve_template(text: str, subqueries: dict[str, str]) -> str:
    """Fill in the text's macros, and add the subqueries that it reads to ``subqueries``, each after its own."""
    shared = _load_sql_templates(shared=True)
    macro_call = re.compile(
        rf"\b({'|'.join(name for name, body in shared.items() if '$1' in body)}){_MACRO_ARGUMENT_PATTERN}"
    )
    while macro_call.search(text):
        text = macro_call.sub(
            lambda call: f"({shared[call[1]].replace('$1', call[2])})", text
        )
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
        if name in shared and name not in subqueries:
            subqueries[name] = _resolve_template(shared[name], subqueries)
    return text
