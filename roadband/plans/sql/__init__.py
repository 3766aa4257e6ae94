"""DuckDB SQL reference implementations of the runs, independent of the Spark code, used as test oracles.

``NAME.sql`` implements the run of that name over views named after the data directory's tables. Shared CTEs live in
``views/``; a file declares its dependencies in a first-line directive such as ``-- uses: a, b AS c``. A macro call in
braces, such as ``{band(p[1])}``, expands to the matching expression in ``SQL_MACROS``.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent
USES_DIRECTIVE_PATTERN = re.compile(r"\A-- uses: (.*)\n")
MACRO_CALL_PATTERN = re.compile(r"\{(\w+)\((.*?)\)\}")

SQL_MACROS = {
    "band": "CASE WHEN $1 < 0.3 THEN 'LOW' WHEN $1 < 0.7 THEN 'MEDIUM' WHEN $1 >= 0.7 THEN 'HIGH' ELSE 'ERROR' END",
    # Check for NaN explicitly: DuckDB evaluates range predicates against Parquet statistics, which exclude NaN.
    "located": "coalesce(NOT isnan($1 + $2) AND abs($1) <= 90 AND abs($2) <= 180, false)",
    "number": (
        r"CASE WHEN regexp_full_match($1, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
        " AND isfinite(TRY_CAST(trim($1) AS DOUBLE)) THEN TRY_CAST(trim($1) AS DOUBLE) END"
    ),
    "time": (
        r"CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?')"
        " AND $1 >= '0001' THEN TRY_CAST(left($1, 26) AS TIMESTAMP) END"
    ),
    "uuid": (
        "[h[1:8] || '-' || h[9:12] || '-5' || h[14:16] || '-' || '89ab'[('0x' || h[17])::INT % 4 + 1] || h[18:20]"
        " || '-' || h[21:32] FOR h IN [sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode($1))]][1]"
    ),
    "metres": (
        "2 * 6371000 * asin(least(1, sqrt(sin(radians($3 - $1) / 2) ** 2"
        " + cos(radians($1)) * cos(radians($3)) * sin(radians($4 - $2) / 2) ** 2)))"
    ),
}


def names() -> list[str]:
    return sorted(path.stem for path in SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load the named run's SQL as a single self-contained statement."""
    return render_sql((SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def render_sql(template: str) -> str:
    """Prepend the views a statement depends on as CTEs and expand its macros."""
    views: dict[str, str] = {}
    body = _collect_views(template, views)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{view_sql})" for name, view_sql in views.items()
    )
    return MACRO_CALL_PATTERN.sub(
        _expand_macro, f"WITH {ctes}\nSELECT * FROM (\n{body})" if views else body
    )


def _collect_views(template: str, views: dict[str, str]) -> str:
    directive = USES_DIRECTIVE_PATTERN.match(template)
    for dependency in directive[1].split(", ") if directive else ():
        view_name, _, alias = dependency.partition(" AS ")
        view_sql = _collect_views(
            (SQL_DIR / "views" / f"{view_name}.sql").read_text(encoding="utf-8"), views
        )
        views.setdefault(alias or view_name, view_sql)
    return USES_DIRECTIVE_PATTERN.sub("", template)


def _expand_macro(macro_call: re.Match) -> str:
    arguments = macro_call[2].split(", ")
    return re.sub(
        r"\$(\d)",
        lambda placeholder: f"({arguments[int(placeholder[1]) - 1]})",
        SQL_MACROS[macro_call[1]],
    )
