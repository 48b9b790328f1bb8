"""Build SQL strings for identifiers, literals and expressions.

Expressions that span every column of a table or every input of a model are written as SQL: Spark parses them
in one call, whereas composing them from ``Column`` objects takes hundreds of calls.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    FractionalType,
    NumericType,
    StringType,
    StructField,
)


def quoted(name: str) -> str:
    """Quote an identifier that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_expr(expression: str, name: str) -> str:
    """Alias an expression as ``name``.

    Redundant aliases are omitted because each alias can double the number of constraints the optimizer tracks.
    """
    return (
        expression if expression == quoted(name) else f"{expression} AS {quoted(name)}"
    )


def text_literal(text: str) -> str:
    """Return a string literal, hex-encoded so that quotes, backslashes and ``${...}`` are not interpreted."""
    return f"string(X'{text.encode().hex()}')"


def double_array_literal(values: Iterable[float]) -> str:
    """Return an array literal of finite doubles at full precision."""
    return f"CAST(array({', '.join(f'{float(value)!r}D' for value in values)}) AS array<double>)"


def is_floating(field: StructField) -> bool:
    """Return whether the column has a floating-point type and can therefore contain NaN."""
    return isinstance(field.dataType, FloatType | DoubleType)


def nan_to_null_expr(field: StructField) -> str:
    """Return an expression that replaces NaN in the column with null."""
    name = quoted(field.name)
    return f"nanvl({name}, NULL)" if is_floating(field) else name


def is_empty(field: StructField) -> str:
    """Return a predicate matching empty values: null, NaN, numeric 0 or ''. False and whitespace are not empty."""
    value = nan_to_null_expr(field)
    if isinstance(field.dataType, NumericType):
        return f"coalesce({value} = 0, true)"
    if isinstance(field.dataType, StringType):
        return f"coalesce({value} = '', true)"
    return f"({value} IS NULL)"


def category_expr(field: StructField) -> str:
    """Return an expression that casts the column to a categorical string.

    Integral values render the same for every type ('1', not '1.0'), so feature names stay stable.
    """
    value = nan_to_null_expr(field)
    if isinstance(field.dataType, BooleanType):
        return f"string(int({value}))"
    if isinstance(field.dataType, FractionalType):
        bigint_value = f"try_cast({value} AS bigint)"
        return f"if({value} = {bigint_value}, string({bigint_value}), string({value}))"
    return value if isinstance(field.dataType, StringType) else f"string({value})"
