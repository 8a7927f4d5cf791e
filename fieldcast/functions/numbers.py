"""Numeric expressions for missing values, floating-point comparison, parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from fieldcast.functions.sql_text import finite, quoted

# Sums of doubles accumulate rounding error, so a value this close to a bound is treated as equal.
TOLERANCE = 1e-9

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null. Spark orders NaN above all numbers, so it would pass any threshold."""
    return expr(f"nanvl({quoted(col_name)}, NULL)")


def finite_or_null(col_name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    return expr(finite(col_name))


def clip_negative_to_zero(value: Column) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def as_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def total(count_col: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(count_col), lit(0))


def double_to_sortable_long(col_name: str) -> Column:
    """Encode a finite double as a long, preserving ordering and equality."""
    magnitude = f"abs({quoted(col_name)})"
    nearest_power = f"greatest(rint(log2({magnitude})), -1021)"
    exponent = f"({nearest_power} - int({magnitude} < pow(2, {nearest_power})))"
    significand = f"bigint({magnitude} / pow(2, {exponent}) * {1 << 52})"
    magnitude_bits = f"bigint({exponent} + 1022) * {1 << 52} + {significand}"
    return expr(f"bigint(sign({quoted(col_name)})) * ({magnitude_bits})")


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; anything else, even ``NaN``, is null."""
    return when(text.rlike(_DECIMAL_PATTERN), text.cast("double"))


def format_decimal(col_name: str) -> Column:
    """Format a finite double as its shortest round-trip decimal, such as ``-3.0`` or ``0.0005``."""
    # Adding zero normalizes -0.0 to 0.0, so that equal numbers format identically.
    value = f"({quoted(col_name)} + 0D)"
    # When a cast to string uses scientific notation, it may also emit a redundant digit.
    candidates = [
        f"format_string('%.{precision}E', {value})" for precision in (14, 15, 16)
    ]
    shortest = f"CASE {' '.join(f'WHEN double({c}) = {value} THEN {c}' for c in candidates)} END"
    digits = f"regexp_replace({shortest}, '[-.]|0*E.*', '')"
    exponent = f"int(substring_index({shortest}, 'E', -1))"
    small = f"'0.' || repeat('0', -{exponent} - 1) || {digits}"
    padded = f"{digits} || repeat('0', {exponent} + 2 - length({digits}))"
    large = f"overlay({padded}, '.', {exponent} + 2, 0)"
    fixed_point = f"if({value} < 0, '-', '') || if(abs({value}) < 1, {small}, {large})"
    has_exponent = f"{value} <> 0 AND (abs({value}) < 1e-3 OR abs({value}) >= 1e7)"
    return expr(f"if({has_exponent}, {fixed_point}, string({value}))")
