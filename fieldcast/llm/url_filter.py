"""URL filtering with allow/block rules, falling back to two character-level language models."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract,
    shiftright,
    sort_array,
    struct,
    translate,
    when,
)

from fieldcast.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
)
from fieldcast.llm.fitting import Calibration, fit_calibration, uniform
from fieldcast.llm.tasks import (
    Fields,
    map_chunks,
    unique_column_name,
    store,
    stored,
    text_or_empty,
    with_computed_columns,
)
from fieldcast.llm.words import get_bytes_and_offsets
from fieldcast.sources.scratch import materialize

# Start and end sentinels for each URL. Neither byte occurs in valid UTF-8.
_START, _END = 0xFE, 0xFF
_HOST_PATH_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on a host or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MarkovModel:
    """A variable-order Markov model over UTF-8 bytes, with Witten-Bell smoothing.

    Each n-gram is packed into one integer: a marker bit, the context bytes and the next byte. Its
    probability is its ``share`` plus the context's backoff weight times the lower-order
    probability. Unseen contexts back off entirely, so the effective order varies by position.
    """

    max_order: int
    grams: np.ndarray
    shares: np.ndarray

    def log_probabilities(self, max_order_ngrams: np.ndarray) -> np.ndarray:
        context_offsets = run_offsets(self.grams >> 8)
        contexts = self.grams[context_offsets[:-1]] >> 8
        backoff_weights = 1 - reduce_lists(np.add, self.shares, context_offsets)
        probability = np.full(len(max_order_ngrams), 1 / 256)
        for marker in _ngram_marker_bits(self.max_order):
            ngrams = max_order_ngrams & (marker - 1) | marker
            probability *= lookup_sorted(contexts, backoff_weights, ngrams >> 8, 1.0)
            probability += lookup_sorted(self.grams, self.shares, ngrams, 0.0)
        return np.log(probability)


@dataclass(frozen=True)
class UrlModel:
    """Language models for accepted and rejected URLs, with a calibrated likelihood ratio."""

    accepted: MarkovModel
    rejected: MarkovModel
    calibration: Calibration = Calibration()

    def log_ratios(self, urls: pa.Array) -> Fields:
        """Return each URL's per-byte log-likelihood ratio of rejected to accepted."""
        if not len(self.accepted.grams) or not len(self.rejected.grams):
            return (np.zeros(len(urls)),)
        ngrams, offsets = _extract_max_order_ngrams(urls, self.accepted.max_order)
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        ratios = self.rejected.log_probabilities(unique_ngrams)
        ratios -= self.accepted.log_probabilities(unique_ngrams)
        return (reduce_lists(np.add, ratios[inverse], offsets) / np.diff(offsets),)

    def with_log_ratios(self, pages: DataFrame) -> DataFrame:
        return with_computed_columns(
            pages, self.log_ratios, "log_ratio double", text_or_empty("url")
        )


@dataclass(frozen=True)
class DistributedUrlModel:
    """A URL model too large to broadcast, stored as ``rejected``, ``gram`` and ``share`` rows."""

    max_order: int
    shares: DataFrame
    calibration: Calibration = Calibration()

    def with_log_ratios(self, pages: DataFrame) -> DataFrame:
        join_key = unique_column_name(pages, "whole_url")
        keyed_df = pages.drop("log_ratio").withColumn(join_key, text_or_empty("url"))
        urls_df = (
            keyed_df.select(join_key)
            .distinct()
            .withColumn("id", monotonically_increasing_id())
        )
        urls_df = store(urls_df, "urls")
        exploded_df = map_chunks(
            urls_df,
            partial(_explode_ngrams, self.max_order),
            "id bigint, longest bigint",
        )
        with stored(exploded_df, "steps") as ngrams_df:
            ratios_df = store(
                self._ratios(ngrams_df.select("longest").distinct()), "ratios"
            )
            means_df = (
                ngrams_df.join(ratios_df, "longest")
                .groupBy("id")
                .agg(avg("ratio").alias("ratio"))
            )
            scores_df = store(
                urls_df.join(means_df, "id").selectExpr(join_key, "ratio AS log_ratio"),
                "scores",
            )
        return keyed_df.join(scores_df, join_key, "left").drop(join_key)

    def _ratios(self, max_order_ngrams: DataFrame) -> DataFrame:
        """Compute the log-likelihood ``ratio`` of each max-order n-gram."""
        context = shiftright("gram", 8).alias("context")
        backoff_weight = (1 - F.sum("share")).alias("left_over")
        contexts_df = self.shares.groupBy("rejected", context).agg(backoff_weight)
        backoff_chain = sort_array(collect_list(struct("gram", "left_over", "share")))
        probability = aggregate(
            backoff_chain, lit(1 / 256), lambda acc, x: acc * x.left_over + x.share
        )
        return (
            _with_backoff_ngrams(max_order_ngrams, self.max_order)
            .select("*", context, explode(lit([False, True])).alias("rejected"))
            .join(self.shares, ["rejected", "gram"], "left")
            .join(contexts_df, ["rejected", "context"], "left")
            .fillna({"left_over": 1.0, "share": 0.0})
            .groupBy("longest", "rejected")
            .agg(log(probability).alias("log"))
            .groupBy("longest")
            .agg(expr("sum(if(rejected, log, -log)) AS ratio"))
        )


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the longest matching ``rule`` and its ``verdict``.

    Host and path are empty if the URL is null or lacks ``://``. Rule and verdict are null if no
    rule matches. Block rules take precedence among matches of equal length.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.allow, rule.name)
    )

    def matches_rule(rule: UrlRule) -> Column:
        in_domain = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
        return in_domain & col("path").startswith(rule.path)

    def select_first_match(values: list[str]) -> Column:
        return coalesce(
            *map(when, map(matches_rule, sorted_rules), values),
            lit(None).cast("string"),
        )

    rule_cols = {
        "rule": select_first_match([rule.name for rule in sorted_rules]),
        "verdict": select_first_match(
            ["allow" if rule.allow else "block" for rule in sorted_rules]
        ),
    }
    return pages.withColumns({"host": host, "path": path}).withColumns(rule_cols)


def train_url_model(
    examples: DataFrame,
    max_order: int = 4,
    min_share: float = 0.0,
    held_out: float = 0.2,
    max_sent_grams: int = 1_000_000,
) -> UrlModel | DistributedUrlModel:
    """Train both language models on distinct, non-null rows of ``url`` and boolean ``rejected``.

    Counts are exact, and all n-grams are kept by default. Above ``max_sent_grams`` n-grams in
    total, the models stay in a DataFrame and produce the same scores using joins. ``min_share``
    prunes n-grams with a lower relative frequency within their model; their probability mass backs
    off to shorter contexts. The ``held_out`` fraction of URLs is used only for calibration.
    """
    if not 0 <= max_order <= 6:
        raise ValueError("max_order must be from 0 to 6")
    labeled_df = examples.dropna(subset=["url", "rejected"])
    labeled_df = labeled_df.select(
        text_or_empty("url").alias("url"), "rejected"
    ).distinct()
    is_holdout = uniform("url") < held_out

    schema = "rejected boolean, longest bigint, n bigint"
    counts_df = map_chunks(
        labeled_df.filter(~is_holdout), partial(_count_ngrams, max_order), schema
    )
    counts_df = counts_df.groupBy("rejected", "longest").agg(F.sum("n").alias("n"))
    weights_df = materialize(
        _compute_ngram_weights(counts_df, max_order, min_share), "shares"
    )
    model_sizes = dict(weights_df.groupBy("rejected").count().collect())
    if len(model_sizes) < 2:
        # The likelihood ratio is undefined unless both classes are present.
        weights_df, model_sizes = weights_df.limit(0), {}
    if sum(model_sizes.values()) > max_sent_grams:
        model = DistributedUrlModel(max_order, weights_df)
    else:
        model = UrlModel(
            *(
                _collect_model(weights_df, rejected, max_order)
                for rejected in (False, True)
            )
        )
    scored_df = model.with_log_ratios(labeled_df.filter(is_holdout))
    return replace(
        model, calibration=fit_calibration(scored_df, col("log_ratio"), col("rejected"))
    )


def score_urls(pages: DataFrame, model: UrlModel | DistributedUrlModel) -> DataFrame:
    """Add the ``log_ratio`` of ``url`` and its calibrated ``block_probability``."""
    scored_df = model.with_log_ratios(pages)
    return scored_df.withColumn(
        "block_probability", model.calibration.probability(col("log_ratio"))
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | DistributedUrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Set each row's ``verdict`` from its matching rule, or else block it above ``threshold``.

    Adds the columns of :func:`apply_url_rules` and :func:`score_urls`. If ``model`` is omitted, one
    is trained on the rule-matched URLs to generalize the rules to unmatched ones. If either class
    is missing from those URLs, every probability is 0.5, which the default threshold allows. Null
    URLs are scored as empty strings. Duplicate rows are kept, but count once in training.
    """
    verdicts_df = apply_url_rules(pages, rules)
    if model is None:
        model = train_url_model(
            verdicts_df.withColumn("rejected", col("verdict") == "block")
        )
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return score_urls(verdicts_df, model).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )


def _ngram_marker_bits(max_order: int) -> list[int]:
    """Return the leading marker bit for each order from 0 to ``max_order``."""
    return [1 << 8 * (order + 1) for order in range(max_order + 1)]


def _extract_max_order_ngrams(
    urls: pa.Array, max_order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the max-order n-gram for every byte and end sentinel, and per-URL offsets."""
    data, offsets = get_bytes_and_offsets(urls)
    symbols = np.insert(data, offsets[1:], _END).astype(np.int64)
    lengths = np.diff(offsets) + 1
    positions = concat_ranges(0, lengths)
    ngrams = symbols.copy()
    for lag in range(1, max_order + 1):
        ngrams |= np.where(positions >= lag, np.roll(symbols, lag), _START) << 8 * lag
    return ngrams, lengths_to_offsets(lengths)


def _count_ngrams(max_order: int, urls: pa.Array, rejected: pa.Array) -> Fields:
    ngrams, offsets = _extract_max_order_ngrams(urls, max_order)
    labels = np.repeat(rejected.to_numpy(zero_copy_only=False), np.diff(offsets))
    packed_keys, counts = np.unique(ngrams << 1 | labels, return_counts=True)
    return packed_keys & 1 == 1, packed_keys >> 1, counts


def _explode_ngrams(max_order: int, urls: pa.Array, ids: pa.Array) -> Fields:
    ngrams, offsets = _extract_max_order_ngrams(urls, max_order)
    return ids.take(list_parent_indices(offsets)), ngrams


def _with_backoff_ngrams(df: DataFrame, max_order: int) -> DataFrame:
    """Explode ``longest`` into one row per order, with the suffix n-gram in ``gram``."""
    marker = col("marker")
    exploded_df = df.withColumn("marker", explode(lit(_ngram_marker_bits(max_order))))
    return exploded_df.withColumn(
        "gram", col("longest").bitwiseAND(marker - 1).bitwiseOR(marker)
    )


def _compute_ngram_weights(
    counts_df: DataFrame, max_order: int, min_share: float
) -> DataFrame:
    context_window = Window.partitionBy("rejected", shiftright("gram", 8))
    weight = col("n") / (
        F.sum("n").over(context_window) + count("n").over(context_window)
    )
    ngrams = _with_backoff_ngrams(counts_df, max_order).groupBy("rejected", "gram")
    ngrams = ngrams.agg(F.sum("n").alias("n")).withColumn("share", weight)
    if min_share:
        min_counts_df = counts_df.groupBy("rejected").agg(
            (min_share * F.sum("n")).alias("fewest")
        )
        ngrams = ngrams.join(broadcast(min_counts_df), "rejected").filter("n >= fewest")
    return ngrams.select("rejected", "gram", "share")


def _collect_model(
    weights_df: DataFrame, rejected: bool, max_order: int
) -> MarkovModel:
    weights = weights_df.filter(col("rejected") == rejected).toArrow().sort_by("gram")
    return MarkovModel(
        max_order, weights["gram"].to_numpy(), weights["share"].to_numpy()
    )
