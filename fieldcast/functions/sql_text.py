"""Helpers for rendering identifiers and numeric literals in Spark SQL.

Expressions that are repeated for every feature or bound are built as SQL strings: a single call
parses the whole expression, whereas the Column API makes a separate JVM call per operator.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name, which may contain spaces, dots or backticks, as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(number: float) -> str:
    """Return a SQL constant that evaluates to exactly this double, including infinities."""
    return f"double('{float(number)!r}')"


def double_array(numbers: Iterable[float]) -> Column:
    """Build a constant array column of doubles with no loss of precision."""
    return expr(f"array({', '.join(map(double, numbers))})")


def finite(name: str) -> str:
    """Return SQL that casts a column to double, replacing NaN and infinite values with null."""
    value = f"double({quoted(name)})"
    return f"if(abs({value}) < double('inf'), {value}, NULL)"
