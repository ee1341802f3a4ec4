"""Every job expressible in SQL returns exactly the same rows as its DuckDB reference query."""

import pytest

from shelfcast.plans import (
    cleaning,
    cleaning_sql,
    diagnostics,
    diagnostics_sql,
    encoding,
    encoding_sql,
    ensembles,
    ensembles_sql,
    features,
    features_sql,
    inputs,
    inputs_sql,
    matrix,
    matrix_sql,
)
from shelfcast.streaming import deliveries, predictions, preparation, results_sql
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL_BY_JOB = {
    inputs.ingest_csv_deliveries: inputs_sql.DELIVERED_RECORDS,
    inputs.quarantine_csv_lines: inputs_sql.QUARANTINED_LINES,
    inputs.infer_csv_types: inputs_sql.INFERRED_COLUMN_TYPES,
    inputs.profile_input_columns: inputs_sql.INPUT_COLUMN_PROFILE,
    inputs.check_row_alignment: inputs_sql.ROW_ALIGNMENT,
    inputs.tagged_union: inputs_sql.TAGGED_UNION,
    cleaning.clean_rows: cleaning_sql.CLEANED_ROWS,
    cleaning.normalize_fat_labels: cleaning_sql.NORMALIZED_FAT_LABELS,
    cleaning.impute_weight_cascade: cleaning_sql.IMPUTED_WEIGHTS,
    cleaning.impute_zero_visibility: cleaning_sql.IMPUTED_VISIBILITIES,
    cleaning.first_known_outlet_size: cleaning_sql.FIRST_KNOWN_OUTLET_SIZES,
    cleaning.impute_outlet_size: cleaning_sql.IMPUTED_OUTLET_SIZES,
    features.build_feature_tables: matrix_sql.FEATURE_TABLES,
    features.outlet_and_item_codes: features_sql.OUTLET_AND_ITEM_CODES,
    features.price_interactions: features_sql.PRICE_INTERACTIONS,
    features.price_transforms: features_sql.PRICE_TRANSFORMS,
    features.group_mean_deviations: features_sql.GROUP_MEAN_DEVIATIONS,
    features.group_mean_ratios: features_sql.GROUP_MEAN_RATIOS,
    features.group_frequencies: features_sql.GROUP_FREQUENCIES,
    features.outlet_price_spread: features_sql.OUTLET_PRICE_SPREAD,
    features.item_price_stats: features_sql.ITEM_PRICE_STATISTICS,
    features.price_rank_in_outlet: features_sql.PRICE_RANKS_IN_OUTLET,
    features.price_deciles: features_sql.PRICE_DECILES,
    features.category_levels: features_sql.CATEGORY_LEVELS,
    features.one_hot_flags: features_sql.ONE_HOT_FLAGS,
    features.align_test_flags: features_sql.ALIGNED_TEST_FLAGS,
    matrix.model_matrix: matrix_sql.MODEL_MATRIX,
    encoding.assign_folds: encoding_sql.ASSIGNED_FOLDS,
    encoding.smoothed_target_encoding: encoding_sql.TEST_ROW_ENCODINGS,
    encoding.oof_target_encoding: encoding_sql.OUT_OF_FOLD_ENCODINGS,
    encoding.cross_target_encoding: encoding_sql.CROSS_ENCODING,
    encoding.label_statistics: encoding_sql.LABEL_STATISTICS,
    encoding.oof_label_statistics: encoding_sql.OUT_OF_FOLD_LABEL_STATISTICS,
    encoding.encoding_error_by_outlet_type: encoding_sql.ENCODING_ERROR_BY_OUTLET_TYPE,
    encoding.smoothing_sweep: encoding_sql.SMOOTHING_SWEEP,
    encoding.label_leakage_report: encoding_sql.LABEL_LEAKAGE,
    ensembles.model_scores_by_outlet: ensembles_sql.MODEL_SCORES_BY_OUTLET,
    ensembles.best_in_family: ensembles_sql.BEST_IN_FAMILY,
    ensembles.weighted_blend: ensembles_sql.WEIGHTED_BLEND,
    ensembles.score_blend_candidates: ensembles_sql.BLEND_CANDIDATE_SCORES,
    ensembles.write_submission: ensembles_sql.FILLED_SUBMISSIONS,
    ensembles.pseudo_label_union: ensembles_sql.PSEUDO_LABEL_UNION,
    diagnostics.target_histogram: diagnostics_sql.TARGET_HISTOGRAM,
    diagnostics.target_box: diagnostics_sql.TARGET_BOX,
    diagnostics.target_box_by_outlet_type: diagnostics_sql.TARGET_BOX_BY_OUTLET_TYPE,
    diagnostics.target_outliers: diagnostics_sql.TARGET_OUTLIERS,
    diagnostics.feature_correlations: diagnostics_sql.FEATURE_CORRELATIONS,
    diagnostics.price_target_points: diagnostics_sql.PRICE_TARGET_POINTS,
    diagnostics.blend_residuals: diagnostics_sql.BLEND_RESIDUALS,
    deliveries.stream_csv_deliveries: results_sql.DELIVERY_LEDGER,
    preparation.stream_target_encodings: results_sql.LEVEL_ENCODINGS,
    preparation.stream_prepare_test_rows: results_sql.PREPARED_TEST_ROWS,
    predictions.stream_model_scores: results_sql.RUNNING_MODEL_SCORES,
}
# Together, these jobs cover every operator that switches strategy for large inputs.
SIZE_SENSITIVE_JOBS = (
    inputs.ingest_csv_deliveries,
    matrix.model_matrix,
    encoding.oof_label_statistics,
    diagnostics.target_outliers,
)


def job_name(job):
    return job.__name__


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=job_name)
def test_matches_sql_on_supplied_tables(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, REFERENCE_SQL_BY_JOB[job]))


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=job_name)
def test_matches_sql_on_edge_cases(spark, odd_dir, job):
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, REFERENCE_SQL_BY_JOB[job]))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", SIZE_SENSITIVE_JOBS, ids=job_name)
def test_matches_sql_with_large_input_strategies(spark, odd_dir, job):
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, REFERENCE_SQL_BY_JOB[job]))
