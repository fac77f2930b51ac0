"""SQL text for literal-heavy expressions.

Lookup lists with hundreds of entries are cheaper to hand to Spark as one
SQL expression than as hundreds of literal Columns built one call at a
time; the analyzer turns ``x IN (...)`` into a hash-set lookup either way.
"""

from __future__ import annotations


def sql_str(s: str) -> str:
    """A Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_str_list(values) -> str:
    return ", ".join(sql_str(v) for v in values)


def sql_double_list(values) -> str:
    return ", ".join(f"CAST({float(v)!r} AS DOUBLE)" for v in values)


def sql_in(var: str, values) -> str:
    """``var IN (...)``, or FALSE for an empty list."""
    values = list(values)
    return f"{var} IN ({sql_str_list(values)})" if values else "FALSE"


def sql_map(keys, values_sql: str) -> str:
    return f"map_from_arrays(array({sql_str_list(keys)}), array({values_sql}))"
