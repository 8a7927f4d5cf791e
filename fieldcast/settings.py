"""Configurable pipeline parameters and their defaults."""

from __future__ import annotations

from dataclasses import dataclass

# Probability thresholds for recommending an action and for computing F1 during validation.
ADVICE_THRESHOLD = 0.6
VALIDATION_THRESHOLD = 0.5


@dataclass(frozen=True)
class RequestDefaults:
    """Default endpoint and query parameters for download requests."""

    endpoint: str = "https://weather.example/api/temporal/daily/point"
    community: str = "AG"
    start_date: str = "20150101"
    end_date: str = "20251231"
    variables: tuple[str, ...] = ("T2M", "PRECTOTCORR", "RH2M", "ALLSKY_SFC_SW_DWN")


@dataclass(frozen=True)
class Grid:
    """Latitudes and longitudes of the grid points to download, in degrees."""

    latitudes: tuple[float, ...] = (40.33, 40.38, 40.43, 40.48, 40.53)
    longitudes: tuple[float, ...] = (-87.0, -86.95, -86.9, -86.85, -86.8)


@dataclass(frozen=True)
class PlantingRule:
    """Bounds on year-to-date GDD, 7-day mean temperature (Celsius) and 7- and 3-day rain (mm)."""

    gdd_min: float = 50.0
    gdd_max: float = 300.0
    t7_min: float = 8.0
    t7_max: float = 28.0
    rain7_min: float = 0.0
    rain7_max: float = 40.0
    rain3_max: float = 20.0


@dataclass(frozen=True)
class IrrigationRule:
    """Weekly thresholds for the irrigation label.

    Rainfall and water deficit are in mm, temperature is in Celsius, and solar radiation is a
    per-location quantile.
    """

    dry_rain7_max: float = 20.0
    warm_t7_min: float = 15.0
    sun_quantile: float = 0.5
    deficit_min: float = 4.0


@dataclass(frozen=True)
class Thresholds:
    """Minimum probability at which each action is recommended."""

    planting: float = ADVICE_THRESHOLD
    irrigation: float = ADVICE_THRESHOLD


@dataclass(frozen=True)
class ThresholdGrid:
    """Evenly spaced candidate decision thresholds."""

    low: float = 0.3
    high: float = 0.8
    count: int = 26

    def __post_init__(self) -> None:
        if self.count < 2 or self.low >= self.high:
            raise ValueError("a threshold grid needs two or more rising thresholds")

    @property
    def values(self) -> list[float]:
        spacing = (self.high - self.low) / (self.count - 1)
        return [step * spacing + self.low for step in range(self.count)]


@dataclass(frozen=True)
class FoldSettings:
    """Settings for splitting training data into validation and calibration folds."""

    location_folds: int = 5
    min_train_years: int = 2
    test_years: int = 2
    calibration_folds: int = 5


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for logistic regression (the first two fields) and random forest.

    ``inverse_penalty`` is the inverse L2 regularization strength, C. The random forest trains on
    at most ``max_fit_rows`` labeled rows, sampled evenly from both classes; logistic regression
    uses all rows.
    """

    max_iterations: int = 2000
    inverse_penalty: float = 1.0
    trees: int = 300
    min_leaf_rows: int = 2
    seed: int = 42
    max_fit_rows: int = 3_000

    def __post_init__(self) -> None:
        if (
            min(
                self.inverse_penalty,
                self.trees,
                self.min_leaf_rows,
                self.max_fit_rows - 1,
            )
            <= 0
        ):
            raise ValueError(
                "the penalty and all sizes must be positive, and a fit needs two rows"
            )
