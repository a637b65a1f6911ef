"""Reference implementations of the queries in DuckDB SQL.

These statements favour readability over scalability, and the tests compare the Spark results
against them. Each file is a single ``SELECT`` over the tables in a data directory and over other
SQL files, which it references as tables. A file may call the macros in ``MACROS``.
"""

import re
from functools import cache
from importlib.resources import files

_WHITESPACE_PATTERN = r"[\t-\r ]*"
_UNICODE_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"

# Each macro takes one column, except json_text (a column and a key) and exact_ratio (two columns).
MACROS = {
    "as_integer": (
        f"CASE WHEN regexp_full_match($1, '{_WHITESPACE_PATTERN}[+-]?[0-9]+{_WHITESPACE_PATTERN}') "
        "THEN try_cast($1 AS BIGINT) END"
    ),
    "as_decimal": (
        f"CASE WHEN regexp_full_match($1, '{_WHITESPACE_PATTERN}[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
        f"([eE][+-]?[0-9]+)?{_WHITESPACE_PATTERN}') THEN try_cast($1 AS DECIMAL(38, 9)) END"
    ),
    "as_trimmed": f"regexp_replace($1, '^{_UNICODE_WHITESPACE_PATTERN}|{_UNICODE_WHITESPACE_PATTERN}$', '', 'g')",
    "as_label": r"regexp_replace(lower(as_trimmed($1)), '[ \t\n\f\r]+', ' ', 'g')",
    "json_text": (
        "CASE WHEN json_valid($1) THEN CASE WHEN json_type($1, '$.' || $2) "
        "NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string($1, '$.' || $2) END END"
    ),
    # DuckDB divides decimals as doubles, so exact division uses integers scaled by 1e9.
    "billionths": "CAST(replace(CAST($1 AS VARCHAR), '.', '') AS HUGEINT)",
    "exact_ratio": (
        "CAST(sign($1) * sign($2) * ((2000000000 * abs(billionths($1)) + abs(billionths($2))) "
        "// nullif(2 * abs(billionths($2)), 0)) AS DECIMAL(38, 0)) * 0.000000001"
    ),
    "denoised": "CASE WHEN abs($1) < 1e-9 THEN 0 ELSE $1 END",
}

_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(MACROS)})\(([^()]*)\)")
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_OVERRIDE_PATTERN = re.compile(r"^-- with (\w+) from (\w+)$", re.MULTILINE)


@cache
def names() -> frozenset[str]:
    """Return the names of all SQL statements."""
    entries = files(__name__).iterdir()
    return frozenset(
        e.name.removesuffix(".sql") for e in entries if e.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies inlined as CTEs.

    A ``-- with A from B`` line in a file makes all its dependencies read ``B`` instead of ``A``.
    """
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> str:
        for relation in _RELATION_PATTERN.findall(sql):
            if relation in names() and relation not in ctes:
                has_overrides = _OVERRIDE_PATTERN.search(_read_sql_file(relation))
                body = (
                    build_statement(relation)
                    if has_overrides
                    else resolve_dependencies(_read_sql_file(relation))
                )
                ctes[relation] = body
        return _expand_macros(sql)

    for original, replacement in _OVERRIDE_PATTERN.findall(_read_sql_file(name)):
        ctes[original] = resolve_dependencies(f"SELECT * FROM {replacement}\n")
    query = resolve_dependencies(_read_sql_file(name))
    cte_sql = ",\n".join(f"{relation} AS (\n{body})" for relation, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if cte_sql else query


def _read_sql_file(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _expand_macros(sql: str) -> str:
    def expand_call(match: re.Match) -> str:
        expansion = MACROS[match[1]]
        for position, argument in enumerate(match[2].split(","), start=1):
            expansion = expansion.replace(f"${position}", argument.strip())
        return f"({_expand_macros(expansion)})"

    return _MACRO_CALL_PATTERN.sub(expand_call, sql)
