"""Data quality checks for cleaned panels. All operators expect one row per location and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from fieldcast.functions.series import last_rows
from fieldcast.operators.features import with_year
from fieldcast.operators.reshape import unpivot_variants
from fieldcast.schema import FILL_VALUE, KEY, LOCATION, MEASURES

# Physically valid (min, max) bounds for each measure.
VALID_RANGES = {
    "allsky_sfc_sw_dwn": (0.0, float("inf")),
    "prectotcorr": (0.0, float("inf")),
    "rh2m": (0.0, 100.0),
    "t2m": (float("-inf"), float("inf")),
}

_FINGERPRINT_WORDS = 4


def find_date_gaps(panel: DataFrame) -> DataFrame:
    """Return the ranges of missing dates between each location's first and last date."""
    previous_date = lag("date").over(Window.partitionBy(*LOCATION).orderBy("date"))
    gaps = panel.withColumn("previous", previous_date).select(
        *LOCATION,
        date_add("previous", 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        (datediff("date", "previous") - 1).alias("missing_days"),
    )
    return gaps.filter(col("missing_days") > 0)


def audit_fill_values(panel: DataFrame, window_rows: int = 7) -> DataFrame:
    """Count fill values, out-of-range values and affected windows per location and measure."""
    is_invalid = {
        name: (col(name) == FILL_VALUE) | ~col(name).between(*bounds)
        for name, bounds in VALID_RANGES.items()
    }
    flagged = with_year(panel).withColumns(
        {
            f"{name}_spoiled": F.max(is_invalid[name]).over(last_rows(window_rows))
            for name in is_invalid
        }
    )
    per_measure = [
        {
            "measure": name,
            "fill": col(name) == FILL_VALUE,
            "bad": is_invalid[name],
            "spoiled": col(f"{name}_spoiled"),
        }
        for name in is_invalid
    ]
    invalid_value_date = when(col("bad"), col("date"))
    return (
        unpivot_variants(flagged, per_measure, keep=KEY)
        .filter("spoiled")
        .groupBy(*LOCATION, "measure")
        .agg(
            count_if("fill").alias("n_fill"),
            count_if(col("bad") & ~col("fill")).alias("n_impossible"),
            count("*").alias("n_spoiled"),
            F.min(invalid_value_date).alias("first_date"),
            F.max(invalid_value_date).alias("last_date"),
        )
    )


def group_identical_series(panel: DataFrame) -> DataFrame:
    """Group locations with identical series, using the minimum location as each group's leader.

    Each series is identified by a 256-bit fingerprint, the XOR of seeded hashes of its rows. XOR is
    order-independent, so it can be partially aggregated without shuffling the series themselves.
    """
    hashes = [
        bit_xor(xxhash64(lit(seed), "date", *MEASURES))
        for seed in range(_FINGERPRINT_WORDS)
    ]
    fingerprints = panel.groupBy(*LOCATION).agg(
        count("*").alias("n_days"), array(*hashes).alias("fingerprint")
    )
    groups = fingerprints.groupBy("n_days", "fingerprint").agg(
        count("*").alias("group_size"), F.min(struct(*LOCATION)).alias("leader")
    )
    leader_cols = [col("leader")[name].alias(f"leader_{name}") for name in LOCATION]
    # The join key must differ from the grouping key so adaptive execution can split skewed groups.
    members = fingerprints.join(groups.drop("n_days"), "fingerprint")
    return members.select(*LOCATION, "n_days", "group_size", *leader_cols)
