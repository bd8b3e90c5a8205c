"""Every query that SQL can state exactly, compared with its reference SQL
on the smallest tables and on the copy with nulls, repeats and odd keys."""

import pytest
from compare import assert_matches_sql
from conftest import duck

from shopframe.plans import (blocks, catalog, curation, discovery, features, ml, rating_models, reports, reviews,
                             streams, suite)

CASES = [
    (reports.rating_report, reports.RATING_REPORT_SQL),
    (reports.category_rank_report, reports.CATEGORY_RANK_REPORT_SQL),
    (reports.related_price_report, reports.RELATED_PRICE_REPORT_SQL),
    (features.product_rating_features, features.RATING_FEATURES_SQL),
    (features.product_category_features, features.CATEGORY_FEATURES_SQL),
    (features.product_related_price_features, features.RELATED_PRICE_FEATURES_SQL),
    (features.product_related_rating_features, features.RELATED_RATING_FEATURES_SQL),
    (features.related_price_gap, features.RELATED_PRICE_GAP_SQL),
    (catalog.also_viewed_edges, catalog.ALSO_VIEWED_EDGES_SQL),
    (catalog.related_edges, catalog.RELATED_EDGES_SQL),
    (catalog.sales_rank_entries, catalog.SALES_RANK_ENTRIES_SQL),
    (catalog.category_paths, catalog.CATEGORY_PATHS_SQL),
    (catalog.also_viewed_in_degree, catalog.ALSO_VIEWED_IN_DEGREE_SQL),
    (catalog.mutual_also_viewed, catalog.MUTUAL_ALSO_VIEWED_SQL),
    (catalog.dangling_related_refs, catalog.DANGLING_RELATED_REFS_SQL),
    (catalog.nested_shape_audit, catalog.NESTED_SHAPE_AUDIT_SQL),
    (catalog.exact_price_median, catalog.EXACT_PRICE_MEDIAN_SQL),
    (catalog.product_column_profile, catalog.PRODUCT_COLUMN_PROFILE_SQL),
    (catalog.distinct_top_categories, catalog.DISTINCT_TOP_CATEGORIES_SQL),
    (catalog.category_product_counts, catalog.CATEGORY_PRODUCT_COUNTS_SQL),
    (catalog.sales_rank_by_category, catalog.SALES_RANK_BY_CATEGORY_SQL),
    (catalog.brand_rating_summary, catalog.BRAND_RATING_SUMMARY_SQL),
    (catalog.category_rating_summary, catalog.CATEGORY_RATING_SUMMARY_SQL),
    (catalog.top_rated_products, catalog.TOP_RATED_PRODUCTS_SQL),
    (catalog.unreviewed_products, catalog.UNREVIEWED_PRODUCTS_SQL),
    (catalog.orphan_review_products, catalog.ORPHAN_REVIEW_PRODUCTS_SQL),
    (catalog.approx_category_rating_quantiles, catalog.APPROX_CATEGORY_RATING_QUANTILES_SQL),
    (reviews.review_rating_stats, reviews.REVIEW_RATING_STATS_SQL),
    (reviews.rating_distribution, reviews.RATING_DISTRIBUTION_SQL),
    (reviews.reviewer_activity, reviews.REVIEWER_ACTIVITY_SQL),
    (reviews.monthly_rating_trend, reviews.MONTHLY_RATING_TREND_SQL),
    (reviews.late_arrival_audit, reviews.LATE_ARRIVAL_AUDIT_SQL),
    (reviews.duplicate_reviews, reviews.DUPLICATE_REVIEWS_SQL),
    (reviews.dedup_reviews, reviews.DEDUP_REVIEWS_SQL),
    (reviews.resubmitted_reviews, reviews.RESUBMITTED_REVIEWS_SQL),
    (reviews.approx_distinct_reviewers, reviews.APPROX_DISTINCT_REVIEWERS_SQL),
    (reviews.review_column_profile, reviews.REVIEW_COLUMN_PROFILE_SQL),
    (reviews.helpful_vote_shares, reviews.HELPFUL_VOTE_SHARES_SQL),
    (reviews.review_text_profile, reviews.REVIEW_TEXT_PROFILE_SQL),
    (reviews.reviewer_rating_bias, reviews.REVIEWER_RATING_BIAS_SQL),
    (reviews.product_rating_drift, reviews.PRODUCT_RATING_DRIFT_SQL),
    (rating_models.review_model_features, rating_models.REVIEW_MODEL_FEATURES_SQL),
    (discovery.co_reviewed_products, discovery.CO_REVIEWED_PRODUCTS_SQL),
    (discovery.category_tree_summary, discovery.CATEGORY_TREE_SUMMARY_SQL),
    (discovery.product_keywords, discovery.PRODUCT_KEYWORDS_SQL),
    (curation.review_quarantine, curation.REVIEW_QUARANTINE_SQL),
    (curation.product_rating_history, curation.PRODUCT_RATING_HISTORY_SQL),
    (ml.title_tokens, ml.TITLE_TOKENS_SQL),
    (ml.title_word_counts, ml.TITLE_WORD_COUNTS_SQL),
    (ml.category_index, ml.CATEGORY_INDEX_SQL),
    (ml.category_one_hot, ml.CATEGORY_ONE_HOT_SQL),
    (ml.category_shares, ml.CATEGORY_SHARES_SQL),
    (ml.baseline_rmse, ml.BASELINE_RMSE_SQL),
    (ml.mean_feature_vector, ml.MEAN_FEATURE_VECTOR_SQL),
    (streams.streaming_rating_aggregation, streams.STREAMING_RATING_AGGREGATION_SQL),
    (streams.streaming_daily_review_counts, streams.STREAMING_DAILY_REVIEW_COUNTS_SQL),
    (streams.streaming_review_dedup, streams.STREAMING_REVIEW_DEDUP_SQL),
    (streams.incremental_rating_features, streams.INCREMENTAL_RATING_FEATURES_SQL),
    (streams.review_upsert_merge, streams.REVIEW_UPSERT_MERGE_SQL),
    (suite.adapt_product, suite.ADAPT_INPUT_SQL),
    (suite.load_datasets, suite.LOAD_DATASETS_SQL),
    (suite.report_suite, suite.REPORT_SUITE_SQL),
    (features.product_feature_table, features.PRODUCT_FEATURE_TABLE_SQL),
    (blocks.save_report, blocks.SAVE_REPORT_SQL),
    (blocks.project_columns, blocks.PROJECT_COLUMNS_SQL),
    (blocks.derive_conditional, blocks.DERIVE_CONDITIONAL_SQL),
    (blocks.filter_nulls, blocks.FILTER_NULLS_SQL),
    (blocks.filter_equals, blocks.FILTER_EQUALS_SQL),
    (blocks.lookup_related, blocks.LOOKUP_RELATED_SQL),
    (blocks.group_mean_count, blocks.GROUP_MEAN_COUNT_SQL),
    (blocks.row_count, blocks.ROW_COUNT_SQL),
    (blocks.column_mean, blocks.COLUMN_MEAN_SQL),
    (blocks.column_variance, blocks.COLUMN_VARIANCE_SQL),
    (blocks.null_count, blocks.NULL_COUNT_SQL),
    (blocks.distinct_count, blocks.DISTINCT_COUNT_SQL),
    (blocks.value_count, blocks.VALUE_COUNT_SQL),
    (blocks.distinct_values, blocks.DISTINCT_VALUES_SQL),
    (blocks.first_nested, blocks.FIRST_NESTED_SQL),
    (blocks.empty_to_null, blocks.EMPTY_TO_NULL_SQL),
    (blocks.first_map_key, blocks.FIRST_MAP_KEY_SQL),
    (blocks.first_map_value, blocks.FIRST_MAP_VALUE_SQL),
    (blocks.map_lookup, blocks.MAP_LOOKUP_SQL),
    (blocks.size_or_null, blocks.SIZE_OR_NULL_SQL),
    (blocks.cast_float, blocks.CAST_FLOAT_SQL),
    (blocks.impute_mean, blocks.IMPUTE_MEAN_SQL),
    (blocks.impute_constant, blocks.IMPUTE_CONSTANT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), duck(data_dir), sql)
