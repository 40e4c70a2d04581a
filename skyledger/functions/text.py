"""Strict casts from strings to the schema's data types.

Spark's built-in casts are too permissive (``1e3``, ``2025-3``) and truncate fractions when casting to integers,
so the format is validated first. Arguments are column names or SQL expressions.
"""

from collections.abc import Iterable

from skyledger.schema import TIMESTAMP_TYPE

_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"


def try_cast_sql(expr: str, data_type: str) -> str:
    """Return SQL that casts a string to ``data_type``, yielding null if it is malformed or out of range.

    Integer and decimal types are rounded half away from zero to the type's scale.
    """
    if data_type == "string":
        return expr
    if data_type == "double":
        return f"try_cast({expr} AS double)"
    if data_type == TIMESTAMP_TYPE:
        return f"IF({expr} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({expr} AS {TIMESTAMP_TYPE}), NULL)"
    decimal_type = data_type if data_type.startswith("decimal") else "decimal(19,0)"
    return f"IF({expr} RLIKE r'{_NUMBER_PATTERN}', try_cast(try_cast(trim({expr}) AS {decimal_type}) AS {data_type}), NULL)"


def cast_fails_sql(expr: str, data_type: str) -> str:
    """Return a SQL predicate that is true when ``try_cast_sql`` yields null for a non-null input."""
    return f"({expr} IS NOT NULL AND {try_cast_sql(expr, data_type)} IS NULL)"


def literal_list_sql(values: Iterable[str]) -> str:
    """Format strings as a parenthesised list of SQL literals for ``IN`` and ``array``. Values are not escaped."""
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"
