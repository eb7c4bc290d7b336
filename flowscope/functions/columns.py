"""Helpers for building columns and literals from SQL strings and Python values."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``: ``aliased_exprs(flow_count="count(*)")``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def not_null(*columns: str) -> str:
    """Build a not-null predicate that, unlike ``dropna``, is pushed down to Parquet."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns) or "true"


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def double_literal(number: float) -> str:
    """Format ``number`` as a SQL double; a bare ``0.1`` would be parsed as a decimal."""
    return f"double('{float(number)!r}')"


def int_array_literal(numbers: Iterable[int]) -> str:
    """Format a small collection of integers as a SQL array."""
    return f"array({', '.join(str(int(number)) for number in numbers)})"


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested column that Spark constant-folds into one literal, regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)
