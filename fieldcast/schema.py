"""Column names and table schemas shared by all pipeline stages."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

LOCATION = ("latitude", "longitude")
KEY = ("date", *LOCATION)
PANEL_ORDER = (*LOCATION, "date")

# Weather service names for solar radiation (MJ/m^2/day), precipitation (mm), relative humidity (%)
# and mean temperature (Celsius). Panels store them as lowercase measure columns.
VARIABLES = ("ALLSKY_SFC_SW_DWN", "PRECTOTCORR", "RH2M", "T2M")
MEASURES = tuple(variable.lower() for variable in VARIABLES)
PANEL_COLUMNS = (*KEY, *MEASURES)

# Sentinel the weather service returns for missing values.
FILL_VALUE = -999.0

# File name template for a single location's download.
POINT_FILE_NAME = "PowerData_Lat_{latitude}_Lon_{longitude}.json"


@dataclass(frozen=True)
class Target:
    """A prediction target, with its label column and its action and no-action messages."""

    kind: str
    label: str
    act: str
    wait: str

    @property
    def prob(self) -> str:
        return f"{self.kind}_prob"

    @property
    def recommendation(self) -> str:
        return f"{self.kind}_recommendation"


PLANTING = Target("planting", "planting_window", "Consider planting this week", "Hold")
IRRIGATION = Target(
    "irrigation", "irrigation_flag", "Plan irrigation soon", "No action"
)
TARGETS = (PLANTING, IRRIGATION)
LABELS = tuple(target.label for target in TARGETS)
PROBS = tuple(target.prob for target in TARGETS)
RECOMMENDATIONS = tuple(target.recommendation for target in TARGETS)
ADVICE_COLUMNS = (*KEY, *PROBS, *RECOMMENDATIONS)

# Feature columns of the default training table, in order, between the key and label columns.
MODEL_FEATURES = (
    *MEASURES,
    "t2m_7d_avg",
    "t2m_30d_avg",
    "prectotcorr_7d_sum",
    "prectotcorr_30d_sum",
    "gdd",
    "year",
    "cumulative_gdd_year",
    "cumulative_gdd",
    "allsky_7d_avg",
    "rh2m_7d_avg",
    "prectotcorr_7d_sum_recalc",
    "t2m_7d_avg_recalc",
    "rain_3d_sum",
    "et0_7d_sum",
)
# Extra columns included when the training table is built with agronomic features.
OPTIONAL_FEATURES = ("vpd_kpa", "et0_mm", "rain_14d_sum", "vpd_7d_avg")
DERIVED_FEATURES = frozenset((*MODEL_FEATURES, *OPTIONAL_FEATURES)).difference(MEASURES)

# Data type of every column passed between pipeline stages.
STAGE_TYPES = {
    "date": "date",
    **dict.fromkeys((*LOCATION, *MEASURES, *DERIVED_FEATURES, *PROBS), "double"),
    **dict.fromkeys(("year", *LABELS), "int"),
    **dict.fromkeys(RECOMMENDATIONS, "string"),
}

# Maps measure and feature columns to headers for consumers expecting the weather service's casing.
SERVICE_HEADERS = {
    header.lower(): header
    for header in (
        *VARIABLES,
        "T2M_7d_avg",
        "T2M_30d_avg",
        "T2M_7d_avg_recalc",
        "PRECTOTCORR_7d_sum",
        "PRECTOTCORR_30d_sum",
        "PRECTOTCORR_7d_sum_recalc",
        "GDD",
        "Cumulative_GDD_year",
        "Cumulative_GDD",
        "ALLSKY_7d_avg",
        "RH2M_7d_avg",
        "Rain_3d_sum",
        "Rain_14d_sum",
        "VPD_kPa",
        "VPD_7d_avg",
        "ET0_mm",
        "ET0_7d_sum",
    )
}


def stage_schema(columns: Iterable[str]) -> str:
    """Return the DDL schema string for the given stage columns."""
    return ", ".join(f"{name} {STAGE_TYPES[name]}" for name in columns)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing any missing ``columns``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"the input lacks these columns: {', '.join(missing_cols)}")
    return df
