"""DuckDB reference SQL for the queries, used to test the Spark jobs.

Each query's SQL is a ``<query>.sql`` file beside the code that implements
it; shared steps are ``<step>.cte.sql`` files holding common table
expressions.  A file names the steps it builds on in a first-line comment
``-- needs: a, b``.  :func:`reference_sql` joins the needed steps in
dependency order into one ``WITH`` query and expands a few shorthands for
expressions that would otherwise be repeated everywhere:

* ``STRIP(x)``: strip surrounding Unicode white space;
* ``NORM(x)``: ``STRIP`` and turn placeholder words into NULL;
* ``PARSE_DATE(x)``, ``PARSE_NUMBER(x)``: the lenient parsers;
* ``EXACT_SUM(x)``: exact sum of a double column as a double, 0 when empty;
* ``LAG_DAYS(d, ts)``: whole days from date ``d`` at 00:00 UTC to ``ts``.

The SQL runs against views named like the extracts (``erp_orders`` ...).
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

from salesmart.functions.parse import DECIMAL_PATTERN, ISO_DATE_PATTERN
from salesmart.functions.text import NULL_TOKENS, STRIP_CHARACTERS

PACKAGE = Path(__file__).resolve().parent
SQL_FOLDERS = [PACKAGE / "operators" / "sql", PACKAGE / "plans" / "sql", PACKAGE / "sources" / "sql", PACKAGE / "streaming" / "sql"]


def _sql_string(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _strip_chars() -> str:
    return " || ".join(f"chr({ord(c)})" for c in STRIP_CHARACTERS)


def _anchored(pattern: str) -> str:
    return pattern.removeprefix("^").removesuffix("$")


MACROS = {
    "STRIP": lambda x: f"trim({x}, {_strip_chars()})",
    "NORM": lambda x: (
        f"(CASE WHEN STRIP({x}) IN ({', '.join(_sql_string(t) for t in NULL_TOKENS)}) THEN NULL ELSE STRIP({x}) END)"
    ),
    "PARSE_DATE": lambda x: (
        f"(CASE WHEN regexp_full_match(NORM({x}), {_sql_string(_anchored(ISO_DATE_PATTERN))}) "
        f"AND year(try_cast(NORM({x}) AS DATE)) >= 1 THEN try_cast(NORM({x}) AS DATE) END)"
    ),
    "PARSE_NUMBER": lambda x: (
        f"(CASE WHEN regexp_full_match(NORM({x}), {_sql_string(_anchored(DECIMAL_PATTERN))}) "
        f"THEN try_cast(NORM({x}) AS DOUBLE) END)"
    ),
    "EXACT_SUM": lambda x: f"coalesce(CAST(sum(CAST({x} AS DECIMAL(38, 18))) AS DOUBLE), CAST(0 AS DOUBLE))",
    "LAG_DAYS": lambda d, ts: (
        f"CAST(floor((epoch_us({ts}) - epoch_us(CAST({d} AS TIMESTAMP))) / 86400000000) AS INTEGER)"
    ),
}


def _split_args(text: str) -> list[str]:
    args, depth, start, quoted = [], 0, 0, False
    for i, ch in enumerate(text):
        if ch == "'":
            quoted = not quoted
        elif not quoted and ch == "(":
            depth += 1
        elif not quoted and ch == ")":
            depth -= 1
        elif not quoted and ch == "," and depth == 0:
            args.append(text[start:i].strip())
            start = i + 1
    args.append(text[start:].strip())
    return args


def expand(sql: str) -> str:
    """Expand the shorthands, innermost first, until none is left."""
    pattern = re.compile(r"\b(" + "|".join(MACROS) + r")\(")
    while True:
        match = pattern.search(sql)
        if match is None:
            return sql
        depth, end = 1, match.end()
        while depth:
            depth += {"(": 1, ")": -1}.get(sql[end], 0)
            end += 1
        args = _split_args(sql[match.end() : end - 1])
        sql = sql[: match.start()] + MACROS[match.group(1)](*args) + sql[end:]


def _files() -> dict[str, Path]:
    found = {}
    for folder in SQL_FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            found[path.name.removesuffix(".sql")] = path
    return found


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- needs:"):
        return [n.strip() for n in first.removeprefix("-- needs:").split(",") if n.strip()]
    return []


@lru_cache(maxsize=None)
def reference_sql(query: str) -> str:
    """The complete DuckDB SQL of one query."""
    return compose(_files()[query].read_text())


def compose(body: str) -> str:
    """Complete SQL for ``body``, a final query whose first line may name the steps it needs."""
    files = _files()
    order: list[str] = []

    def visit(step: str) -> None:
        if step in order:
            return
        text = files[f"{step}.cte"].read_text()
        for dep in _needs(text):
            visit(dep)
        order.append(step)

    for step in _needs(body):
        visit(step)
    ctes = [files[f"{s}.cte"].read_text().strip() for s in order]
    ctes = ["\n".join(line for line in c.splitlines() if not line.startswith("--")) for c in ctes]
    final = "\n".join(line for line in body.splitlines() if not line.startswith("--")).strip()
    sql = (f"WITH\n{',\n'.join(ctes)}\n{final}") if ctes else final
    return expand(sql)


def available() -> list[str]:
    return sorted(name for name in _files() if not name.endswith(".cte"))


ORACLE_SQL = {name: reference_sql(name) for name in available()}
