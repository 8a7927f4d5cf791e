"""Jobs that incrementally update stored tables from a batch of readings."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from fieldcast.operators.features import add_weather_features
from fieldcast.operators.ordering import LOCATION_SORT_KEYS, with_location_sort_keys
from fieldcast.operators.readings import (
    READING_KEY,
    TOTAL_COLUMNS,
    daily_totals,
    latest_readings,
)
from fieldcast.schema import KEY, LOCATION, MEASURES, PANEL_ORDER, stage_schema
from fieldcast.sources.incremental import BUCKET_COLUMN, IncrementalTable
from fieldcast.sources.scratch import cached

log = logging.getLogger(__name__)

STORED_FEATURES = (
    *MEASURES,
    "t2m_7d_avg",
    "t2m_30d_avg",
    "prectotcorr_7d_sum",
    "prectotcorr_30d_sum",
    "gdd",
    "cumulative_gdd_year",
)


class CurrentReadings:
    """Incremental table of the latest reading per date, location and variable."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            f"{stage_schema(KEY)}, variable string, value double, fetch_id bigint, "
            "fetched_at timestamp_ntz"
        )
        self._table = IncrementalTable(spark, path, schema, key=READING_KEY)

    def merge(self, readings: DataFrame) -> None:
        """Upsert the latest reading per key. Batches may arrive out of order or be replayed."""
        batch_id = self._table.last_batch() + 1
        if batch_id == 0:
            self._table.commit(latest_readings(readings), batch_id)
            return
        with cached(latest_readings(readings)) as incoming:
            new = incoming.alias("new")
            old = self._table.read(incoming.select(*READING_KEY)).alias("old")
            new_version, old_version = (
                struct(f"{alias}.fetched_at", f"{alias}.fetch_id")
                for alias in ("new", "old")
            )
            keys_match = [
                col(f"new.{name}") == col(f"old.{name}") for name in READING_KEY
            ]
            upserts = new.join(
                old, [*keys_match, old_version >= new_version], "left_anti"
            )
            self._table.commit(upserts, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class FeatureStore:
    """Daily features, updated incrementally from new, revised and late-arriving readings.

    Each row also stores the sum and count of every measure, so revisions don't require rereading
    earlier readings. Days with a missing measure are stored without features until complete.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        totals_ddl = ", ".join(
            f"{name}_total double, {name}_count bigint" for name in MEASURES
        )
        schema = f"{stage_schema([*KEY, *STORED_FEATURES])}, complete_since bigint, {totals_ddl}"
        self._table = IncrementalTable(spark, path, schema, key=PANEL_ORDER)

    def refresh(self, readings: DataFrame, batch_id: int) -> None:
        """Apply a batch of readings, skipping it if ``batch_id`` was already committed.

        Only the locations in the batch are recomputed, and only changed rows are written. A new
        batch with a lower ID than the latest raises ``ValueError``; resubmit it with a higher ID.
        """
        if self._table.has_batch(batch_id):
            log.info("skipping batch %d, which has been applied before", batch_id)
            return
        if self._table.last_batch() < 0:
            totals = with_location_sort_keys(
                self._table.in_buckets(daily_totals(readings))
            )
            totals = totals.withColumn("complete_since", lit(None))
            self._table.commit(_with_features(totals, batch_id), batch_id)
            return
        with cached(daily_totals(readings)) as incoming:
            existing = self._table.read(
                incoming.select(*LOCATION), stored=_hash_features()
            )
            combined = existing.unionByName(
                incoming.withColumn("has_news", lit(True)), allowMissingColumns=True
            )
            metadata_columns = ("stored", "complete_since", "has_news")
            bucketed = self._table.in_buckets(combined)
            totals = bucketed.groupBy(BUCKET_COLUMN, *KEY).agg(
                *(expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS),
                *(expr(f"max({name}) AS {name}") for name in metadata_columns),
            )
            refreshed = _with_features(with_location_sort_keys(totals), batch_id)
            has_changed = col("has_news") | (_hash_features() != col("stored"))
            self._table.commit(refreshed.filter(has_changed), batch_id)

    def read(self) -> DataFrame:
        """Return complete days with their features and the ID of the batch that completed them."""
        complete_days = self._table.read().filter(isnotnull("complete_since"))
        return complete_days.drop(*TOTAL_COLUMNS)


def _hash_features() -> Column:
    """Return a 64-bit hash of a day's features, to detect changes without shuffling them."""
    return xxhash64(*STORED_FEATURES, *map(isnull, STORED_FEATURES))


def _with_features(totals: DataFrame, batch_id: int) -> DataFrame:
    is_complete = least(*(f"{name}_count" for name in MEASURES)) > 0
    means = {
        name: when(is_complete, col(f"{name}_total") / col(f"{name}_count"))
        for name in MEASURES
    }
    complete_since = when(
        is_complete, coalesce("complete_since", lit(batch_id)).cast("bigint")
    )
    panel = totals.withColumns(
        means | {"complete": is_complete, "complete_since": complete_since}
    )
    return add_weather_features(
        panel, by=[BUCKET_COLUMN, *LOCATION_SORT_KEYS, "complete"]
    )
