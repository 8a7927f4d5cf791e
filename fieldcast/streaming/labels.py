"""Streaming planting labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, struct
from pyspark.sql.streaming import DataStreamWriter

from fieldcast.operators.features import ensure_features, with_year
from fieldcast.operators.labels import label_planting
from fieldcast.operators.ordering import LOCATION_SORT_KEYS, with_location_sort_keys
from fieldcast.schema import (
    KEY,
    LOCATION,
    PANEL_COLUMNS,
    PANEL_ORDER,
    PLANTING,
    stage_schema,
)
from fieldcast.sources.incremental import IncrementalTable
from fieldcast.streaming.job import StreamingJob

LABEL_COLUMNS = (
    "t2m_7d_avg",
    "prectotcorr_7d_sum",
    "rain_3d_sum",
    "cumulative_gdd_year",
    PLANTING.label,
)


class PlantingLabels(StreamingJob):
    """Labels and upserts clean daily records, which may arrive out of order.

    A late record changes the rolling windows and cumulative degree days of later dates, so each
    batch relabels the affected locations from their history and writes only new or changed rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = stage_schema([*PANEL_COLUMNS, *LABEL_COLUMNS])
        self.days = IncrementalTable(spark, self.path("days"), schema, key=PANEL_ORDER)

    def writer(self, daily_df: DataFrame) -> DataStreamWriter:
        return daily_df.select(*PANEL_COLUMNS).writeStream.foreachBatch(self._relabel)

    def result(self) -> DataFrame:
        return self.days.read().select(*KEY, *LABEL_COLUMNS)

    def _relabel(self, batch_df: DataFrame, batch_id: int) -> None:
        labels = struct(*LABEL_COLUMNS)
        stored_labels = col("stored")
        affected_df = self.days.read(batch_df.select(*LOCATION))
        history_df = affected_df.select(*PANEL_COLUMNS, labels.alias("stored"))
        versions_df = with_location_sort_keys(
            batch_df.unionByName(history_df, allowMissingColumns=True)
        )
        incoming_first = Window.partitionBy(
            *LOCATION_SORT_KEYS, "year", "date"
        ).orderBy(stored_labels.isNotNull())
        deduplicated_df = (
            with_year(versions_df.repartition(*LOCATION_SORT_KEYS))
            .withColumn("version", row_number().over(incoming_first))
            .filter(col("version") == 1)
        )
        relabeled_df = label_planting(
            ensure_features(deduplicated_df, by=LOCATION_SORT_KEYS)
        )
        self.days.commit(
            relabeled_df.filter(~labels.eqNullSafe(stored_labels)), batch_id
        )
