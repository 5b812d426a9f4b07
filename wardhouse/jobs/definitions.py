"""Reference SQL definitions of job outputs, used as documentation and in tests.

The files in ``sql/`` are DuckDB queries over an extract's tables, written for clarity rather than
scale. A query can select from another by its file name, and the ``instant(text)`` macro parses an
ISO 8601 timestamp. All timestamps in the results are UTC.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

_PARSE_TIMESTAMP_SQL = r"""
CASE WHEN {text} >= '0001' AND regexp_full_match({text},
    '\d\d\d\d(-\d\d(-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?)?)?')
THEN timezone('UTC', TRY_CAST(
    left(left({text}, 10) || '-01-01', 10) || ' '
    || left(regexp_extract({text}, '[T ]([\d:]+)', 1)
            || IF(length({text}) > 10, '', '00') || ':00:00', 8)
    || regexp_extract({text}, '\.\d\d?\d?\d?\d?\d?')
    || coalesce(nullif(regexp_extract({text}, ':.*([+-][\d:]+)', 1), ''), '+00') AS TIMESTAMPTZ))
END"""


def has_definition(name: str) -> bool:
    """Check whether a SQL definition exists for ``name``."""
    return (_SQL_DIR / f"{name}.sql").exists()


def definition_sql(name: str) -> str:
    """Return the definition as a self-contained query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_with_dependencies(name, ctes)
    ctes_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    query = f"WITH {ctes_sql}\nSELECT * FROM {name}"
    return re.sub(
        r"\binstant\(([^()]+)\)",
        lambda match: _PARSE_TIMESTAMP_SQL.format(text=match[1]),
        query,
    )


def _collect_with_dependencies(name: str, ctes: dict[str, str]) -> None:
    """Add a definition to ``ctes`` after recursively adding its dependencies."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if source not in ctes and has_definition(source):
            _collect_with_dependencies(source, ctes)
    ctes[name] = sql
