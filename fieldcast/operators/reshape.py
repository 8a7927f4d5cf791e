"""Row-wise reshaping that needs no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct


def unpivot_variants(
    df: DataFrame,
    variants: Iterable[Mapping[str, object]],
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Unpivot each row into one row per variant, a mapping of output names to columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    ]
    return df.select(*keep, inline(array(*structs)))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines an ordinary column's expression into every filter pushed past it.
    Producing the column with a generator blocks that pushdown.
    """
    return df.withColumn(name, explode(array(expr)))


def union_all_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
