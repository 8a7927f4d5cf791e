"""Streaming ingestion of point files, readings and panel rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnotnull, least
from pyspark.sql.streaming import DataStreamWriter

from fieldcast.operators.cleaning import drop_null_rows, parse_panel
from fieldcast.operators.documents import (
    flatten_point_json,
    parse_point_files,
    unsound_files,
)
from fieldcast.operators.readings import pivot_mean
from fieldcast.schema import MEASURES, PANEL_COLUMNS, PANEL_ORDER, stage_schema
from fieldcast.sources.incremental import IncrementalTable
from fieldcast.sources.scratch import cached
from fieldcast.streaming.job import StreamingJob, write_stream_to_table


class PointFileIngest(StreamingJob):
    """Appends readings from incoming files to a long-format table and quarantines invalid files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        readings_schema = (
            "file_id string, variable string, day_key string, date date, value double, "
            "latitude double, longitude double"
        )
        quarantine_schema = (
            "file_id string, file_name string, status string, body string"
        )
        self.readings = IncrementalTable(spark, self.path("readings"), readings_schema)
        self.quarantine = IncrementalTable(
            spark, self.path("quarantine"), quarantine_schema
        )

    def writer(self, files_df: DataFrame) -> DataStreamWriter:
        normalized_df = files_df.withColumn("file_id", col("file_id").cast("string"))
        return normalized_df.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.readings.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_point_files(batch_df)) as parsed_df:
            self.readings.commit(flatten_point_json(parsed_df), batch_id)
            self.quarantine.commit(unsound_files(parsed_df).hint("rebalance"), batch_id)


class DailyPanel(StreamingJob):
    """Updates the daily mean of each measure as readings arrive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{stage_schema(PANEL_COLUMNS)}, n_readings bigint, complete boolean"
        self.panel = IncrementalTable(
            spark, self.path("panel"), schema, key=PANEL_ORDER
        )

    def writer(self, readings_df: DataFrame) -> DataStreamWriter:
        daily_df = pivot_mean(readings_df, count_as="n_readings")
        is_complete = least(*map(isnotnull, MEASURES))
        return write_stream_to_table(
            self.panel, daily_df.withColumn("complete", is_complete)
        )

    def result(self) -> DataFrame:
        return self.panel.read()


class CleanRows(StreamingJob):
    """Drops incomplete panel rows and deduplicates the rest, however late duplicates arrive.

    Uses an aggregation because streaming ``dropDuplicates`` sends every copy of a row to one task.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.clean = IncrementalTable(
            spark, self.path("clean"), stage_schema(PANEL_COLUMNS)
        )

    def writer(self, panel_df: DataFrame) -> DataStreamWriter:
        # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
        timestamped_df = drop_null_rows(parse_panel(panel_df)).withColumn(
            "seen", current_timestamp()
        )
        is_new = (F.min("seen") == F.max("seen")).alias("is_new")
        return write_stream_to_table(
            self.clean,
            timestamped_df.groupBy(*PANEL_COLUMNS).agg(is_new).filter("is_new"),
        )

    def result(self) -> DataFrame:
        return self.clean.read()
