"""Parse unquoted CSV lines into typed panel rows, using the ``header`` of each line's ``file``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    lower,
    octet_length,
    replace,
    split,
)

from fieldcast.functions.dates import parse_date
from fieldcast.functions.numbers import parse_decimal
from fieldcast.schema import LOCATION, MEASURES


def _matches_header_field_count() -> Column:
    def count_commas(col_name: str) -> Column:
        return octet_length(col_name) - octet_length(replace(col_name, lit(",")))

    return count_commas("line") == count_commas("header")


def parse_panel_lines(lines: DataFrame) -> DataFrame:
    """Parse the seven panel columns, matching header names case-insensitively.

    Missing columns and unparseable values become null.
    """

    def get_field(name: str) -> Column:
        return get("fields", array_position("names", name).cast("int") - 1)

    return (
        lines.filter(_matches_header_field_count() & (col("line") != col("header")))
        .withColumns(
            {"names": split(lower("header"), ","), "fields": split("line", ",")}
        )
        .withColumn("date", get_field("date"))
        .select(
            "file",
            parse_date("date").alias("date"),
            *(
                parse_decimal(get_field(name)).alias(name)
                for name in (*LOCATION, *MEASURES)
            ),
        )
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return non-blank lines whose field count differs from their header's."""
    return lines.filter(~_matches_header_field_count() & col("line").rlike(r"\S"))
