"""Check that every query expressible in SQL returns the same result as its reference SQL."""

from pathlib import Path

import pytest

from fieldcast.queries import (
    advice,
    advice_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    panel,
    panel_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.sql_comparison import assert_matches_sql, connect

SQL_BY_QUERY = {
    ingest.download_manifest: ingest_sql.REQUESTS,
    ingest.pending_downloads: ingest_sql.PENDING_REQUESTS,
    ingest.validate_point_files: ingest_sql.FILE_STATUSES,
    ingest.flatten_point_files: ingest_sql.POINT_READINGS,
    ingest.pivot_readings: ingest_sql.PIVOTED_READINGS,
    ingest.upsert_latest_readings: ingest_sql.LATEST_READINGS,
    ingest.refresh_stored_features: ingest_sql.REFRESHED_FEATURES,
    ingest.variable_inventory: ingest_sql.VARIABLE_INVENTORY,
    ingest.reading_conflicts: ingest_sql.READING_CONFLICTS,
    ingest.coverage_by_year: ingest_sql.YEARLY_COVERAGE,
    panel.normalize_dates: panel_sql.NORMALIZED_DATES,
    panel.panel_profile: panel_sql.PANEL_PROFILE,
    panel.duplicate_report: panel_sql.DUPLICATE_REPORT,
    panel.clean_daily_panel: panel_sql.CLEAN_ROWS,
    panel.export_panel_csv: panel_sql.ORDERED_PANEL,
    panel.panel_preview: panel_sql.PANEL_PREVIEW,
    panel.date_gaps: panel_sql.DATE_GAPS,
    panel.fill_value_audit: panel_sql.FILL_VALUE_AUDIT,
    panel.identical_series: panel_sql.IDENTICAL_SERIES,
    panel.repair_requests: panel_sql.REPAIR_REQUESTS,
    features.build_features: features_sql.FEATURE_TABLE,
    features.agro_features: features_sql.AGRO_FEATURES,
    features.et0_from_temperature_range: features_sql.MEASURED_RANGE_ET0,
    features.calendar_window_features: features_sql.CALENDAR_WINDOWS,
    features.label_days: features_sql.LABELED_DAYS,
    features.label_feature_exports: features_sql.LABELED_EXPORTS,
    features.irrigation_with_deficit: features_sql.IRRIGATION_WITH_DEFICIT,
    features.sunny_cutoffs: features_sql.SUNNY_CUTOFFS,
    features.rule_set_comparison: features_sql.RULE_SET_COMPARISON,
    features.readings_to_planting_seasons: features_sql.PLANTING_SEASONS,
    features.planting_calendar: features_sql.PLANTING_CALENDAR,
    features.fill_value_impact: features_sql.FILL_VALUE_IMPACT,
    training.top_missing_features: training_sql.MISSING_FEATURES,
    training.complete_case_report: training_sql.COMPLETE_CASES,
    training.label_prevalence: training_sql.LABEL_PREVALENCE,
    training.label_positives: training_sql.LABEL_POSITIVES,
    training.prevalence_by_year: training_sql.YEARLY_PREVALENCE,
    training.training_cardinalities: training_sql.CARDINALITIES,
    training.feature_matrix: training_sql.FEATURE_MATRIX,
    training.impute_medians: training_sql.IMPUTED_FEATURES,
    training.standardize_features: training_sql.STANDARDIZED_FEATURES,
    training.balanced_class_weights: training_sql.CLASS_WEIGHTS,
    training.year_folds: training_sql.YEAR_FOLDS,
    training.usable_folds: training_sql.USABLE_FOLDS,
    training.stratified_folds: training_sql.STRATIFIED_FOLDS,
    scores.join_truth: scores_sql.SCORES_WITH_TRUTH,
    scores.score_quality: scores_sql.SCORE_QUALITY,
    scores.reliability_table: scores_sql.RELIABILITY,
    scores.threshold_sweep: scores_sql.THRESHOLD_SWEEP,
    scores.tune_thresholds: scores_sql.BEST_THRESHOLDS,
    scores.location_thresholds: scores_sql.LOCATION_THRESHOLDS,
    scores.retuned_recommendations: scores_sql.RETUNED_ADVICE,
    scores.fold_metrics: scores_sql.FOLD_METRICS,
    scores.fold_summary: scores_sql.FOLD_SUMMARY,
    scores.select_best_model: scores_sql.BEST_MODELS,
    advice.recommend_actions: advice_sql.RECOMMENDED_ACTIONS,
    advice.analyze_recommendations: advice_sql.ACTION_SUMMARY,
    advice.planting_summary: advice_sql.PLANTING_SUMMARY,
    advice.irrigation_summary: advice_sql.IRRIGATION_SUMMARY,
    advice.advice_details: advice_sql.ACTION_DETAILS,
    advice.advice_spells: advice_sql.ACTION_SPELLS,
    advice.recommendation_counts: advice_sql.RECOMMENDATION_COUNTS,
    advice.monthly_mean_probability: advice_sql.MONTHLY_MEANS,
    advice.latest_advice: advice_sql.LATEST_ADVICE,
    advice.top_days: advice_sql.TOP_DAYS,
    streams.stream_point_files: streams_sql.DELIVERED_READINGS,
    streams.stream_daily_panel: streams_sql.DAILY_PANEL,
    streams.stream_clean_rows: panel_sql.CLEAN_ROWS,
    streams.stream_planting_labels: streams_sql.PLANTING_LABELS,
    streams.stream_advice_summary: streams_sql.YEARLY_ACTION_SUMMARY,
    streams.stream_score_monitor: streams_sql.MONTHLY_CONFUSION,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, dirty_dir, query):
    assert_matches_sql(query(spark, dirty_dir), SQL_BY_QUERY[query], dirty_dir)


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    connection = connect(tiny_dir)
    for table_path in Path(tiny_dir).glob("*.parquet"):
        connection.view(table_path.stem).limit(0).write_parquet(
            str(output_dir / table_path.name)
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        ingest.upsert_latest_readings,
        panel.export_panel_csv,
        features.label_days,
        training.training_cardinalities,
        training.standardize_features,
        training.stratified_folds,
        scores.tune_thresholds,
        streams.stream_score_monitor,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), SQL_BY_QUERY[query], empty_dir)
