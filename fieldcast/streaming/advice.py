"""Streaming jobs that generate advice, summarize it, and evaluate it against labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, trunc
from pyspark.sql.streaming import DataStreamWriter

from fieldcast.functions.numbers import total
from fieldcast.functions.scores import f1_score
from fieldcast.models.classifiers import LogisticClassifier
from fieldcast.models.store import has_model
from fieldcast.operators.advice import (
    should_recommend,
    recommend,
    yearly_action_summary,
)
from fieldcast.operators.reshape import unpivot_variants
from fieldcast.schema import (
    ADVICE_COLUMNS,
    KEY,
    LABELS,
    LOCATION,
    PANEL_ORDER,
    TARGETS,
    Target,
    stage_schema,
)
from fieldcast.settings import Thresholds
from fieldcast.sources.incremental import IncrementalTable
from fieldcast.sources.scratch import cached
from fieldcast.streaming.job import StreamingJob, write_stream_to_table

_CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
_COUNT_COLUMNS = ("n_scores", *(f"{target.kind}_advised" for target in TARGETS))


class ModelScoring(StreamingJob):
    """Generates advice for incoming feature rows using the logistic models in ``model_dir``.

    The first run pins the models by copying them into the job's folder. A resumed job keeps
    using that copy, even if newer models have been saved since.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_dir: str,
        thresholds: Thresholds = Thresholds(),
    ) -> None:
        super().__init__(spark, folder)
        self.model_dir = model_dir
        self.thresholds = thresholds
        self.advice = IncrementalTable(
            spark, self.path("advice"), stage_schema(ADVICE_COLUMNS)
        )

    def writer(self, features_df: DataFrame) -> DataStreamWriter:
        pinned_model_dir = self.path("model")
        if not has_model(self.spark, pinned_model_dir):
            LogisticClassifier.load(self.spark, self.model_dir).save(
                self.spark, pinned_model_dir
            )
        scored_df = LogisticClassifier.load(self.spark, pinned_model_dir).score(
            features_df
        )
        return write_stream_to_table(self.advice, recommend(scored_df, self.thresholds))

    def result(self) -> DataFrame:
        return self.advice.read()


class AdviceSummary(StreamingJob):
    """Maintains yearly planting and irrigation summaries for each location."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "kind string, latitude double, longitude double, year int, first_date date, "
            "last_date date, num_days bigint, max_prob double"
        )
        key = [*LOCATION, "kind", "year"]
        self.summary = IncrementalTable(spark, self.path("summary"), schema, key)

    def writer(self, advice_df: DataFrame) -> DataStreamWriter:
        return write_stream_to_table(
            self.summary, yearly_action_summary(advice_df.filter(isnotnull("date")))
        )

    def result(self) -> DataFrame:
        return self.summary.read()


class ScoreMonitor(StreamingJob):
    """Matches streaming scores with streaming labels, and tracks the advice's monthly F1.

    The ledger table holds one row per day and location, with its score counts and any labels
    received. Unlike stream-stream join state, it does not grow when a day is scored again. Each
    batch updates the monthly confusion counts by the delta between its new and old ledger rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, thresholds: Thresholds = Thresholds()
    ) -> None:
        super().__init__(spark, folder)
        self.thresholds = thresholds
        ledger_schema = (
            f"{stage_schema([*KEY, *LABELS])}, {_counts_schema(_COUNT_COLUMNS)}"
        )
        monthly_schema = f"label string, month_start date, {_counts_schema(_CONFUSION_COLUMNS)}, f1 double"
        self.ledger = IncrementalTable(
            spark, self.path("ledger"), ledger_schema, PANEL_ORDER
        )
        self.months = IncrementalTable(
            spark, self.path("months"), monthly_schema, ["label", "month_start"]
        )

    def writer(self, scores_df: DataFrame, labels_df: DataFrame) -> DataStreamWriter:
        advice_flags = [
            should_recommend(target, self.thresholds).cast("int") for target in TARGETS
        ]
        counts_df = scores_df.select(*KEY, lit(1), *advice_flags).toDF(
            *KEY, *_COUNT_COLUMNS
        )
        updates_df = counts_df.unionByName(
            labels_df.select(*KEY, *LABELS), allowMissingColumns=True
        )
        return updates_df.na.drop(subset=KEY).writeStream.foreachBatch(self._book)

    def result(self) -> DataFrame:
        return self.months.read()

    def _book(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the monthly metrics and the ledger.

        The ledger is committed last, so a retry still reads its pre-batch state.
        """
        if batch_id <= self.ledger.last_batch():
            return
        old_df = self.ledger.read(batch_df.select(*KEY))
        with cached(old_df), cached(
            _aggregate_by_day(batch_df.unionByName(old_df))
        ) as new_df:
            deltas_df = _compute_confusion_deltas(new_df, sign=1).unionByName(
                _compute_confusion_deltas(old_df, sign=-1)
            )
            tp, fp, fn = map(col, _CONFUSION_COLUMNS[:3])
            monthly_df = (
                deltas_df.unionByName(self.months.read().drop("f1"))
                .groupBy("label", "month_start")
                .agg(*(F.sum(name).alias(name) for name in _CONFUSION_COLUMNS))
                .withColumn("f1", f1_score(tp, tp + fp, tp + fn))
            )
            self.months.commit(monthly_df, batch_id)
            self.ledger.commit(new_df, batch_id)


def _counts_schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _aggregate_by_day(df: DataFrame) -> DataFrame:
    label_aggs = [F.max(label).alias(label) for label in LABELS]
    return df.groupBy(*KEY).agg(
        *label_aggs, *(total(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _compute_confusion_deltas(ledger_df: DataFrame, sign: int) -> DataFrame:
    """Return the month and signed per-label confusion counts for each scored, labeled row."""

    def build_confusion_columns(target: Target) -> dict[str, str | Column]:
        truth = col(target.label)
        predicted_positive = col(f"{target.kind}_advised") * sign
        predicted_negative = col("n_scores") * sign - predicted_positive
        return {
            "label": target.label,
            "tp": predicted_positive * truth,
            "fp": predicted_positive * (1 - truth),
            "fn": predicted_negative * truth,
            "tn": predicted_negative * (1 - truth),
        }

    matched_df = ledger_df.filter(col("n_scores") > 0).na.drop(subset=LABELS)
    return unpivot_variants(
        matched_df,
        map(build_confusion_columns, TARGETS),
        [trunc("date", "month").alias("month_start")],
    )
