"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flowlantern.queries import (
    datasets,
    detectors,
    features,
    packets,
    scores,
    streams,
    traffic,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    packets.conversation_totals: packets.CONVERSATION_TOTALS_SQL,
    packets.idle_sessions: packets.IDLE_SESSIONS_SQL,
    packets.assemble_flows: packets.ASSEMBLED_FLOWS_SQL,
    packets.assign_packets_to_flows: packets.PACKET_ASSIGNMENT_SQL,
    packets.flows_per_capture: packets.FLOWS_PER_CAPTURE_SQL,
    packets.tag_applications: packets.APPLICATION_TAGS_SQL,
    packets.packets_to_labelled_flows: packets.LABELLED_PACKET_FLOWS_SQL,
    traffic.fan_metrics: traffic.FAN_METRICS_SQL,
    traffic.approx_fan_metrics: traffic.TEN_MINUTE_FAN_METRICS_SQL,
    traffic.fan_window_sweep: traffic.FAN_WINDOW_SWEEP_SQL,
    traffic.host_fan_peaks: traffic.HOST_FAN_PEAKS_SQL,
    traffic.merge_flow_loads: traffic.MERGED_LOADS_SQL,
    traffic.label_flows: traffic.FLOW_LABELS_SQL,
    traffic.label_flows_by_address: traffic.ADDRESS_LABELS_SQL,
    traffic.truth_coverage: traffic.TRUTH_COVERAGE_SQL,
    traffic.preview_labelled_flows: traffic.LABELLED_PREVIEW_SQL,
    traffic.attack_profile: traffic.ATTACK_PROFILE_SQL,
    traffic.attack_host_groups: traffic.ATTACK_HOST_GROUPS_SQL,
    traffic.attack_chain_depth: traffic.ATTACK_CHAIN_DEPTH_SQL,
    features.encode_flow_categories: features.FLOW_CATEGORIES_SQL,
    features.standardize_flows: features.STANDARDIZED_FLOWS_SQL,
    features.rule_thresholds: features.RULE_THRESHOLDS_SQL,
    features.connection_features: features.CONNECTION_FEATURES_SQL,
    features.timing_features: features.TIMING_FEATURES_SQL,
    features.protocol_features: features.PROTOCOL_FEATURES_SQL,
    features.packet_features: features.PACKET_FEATURES_SQL,
    features.behavior_flags: features.BEHAVIOR_FLAGS_SQL,
    features.unscaled_flow_ratios: features.UNSCALED_RATIOS_SQL,
    features.build_flow_features: features.FLOW_FEATURES_SQL,
    datasets.rule_effectiveness: datasets.RULE_EFFECTIVENESS_SQL,
    datasets.stratified_split: datasets.STRATIFIED_SPLIT_SQL,
    datasets.split_sizes: datasets.SPLIT_SIZES_SQL,
    datasets.application_coverage: datasets.APPLICATION_COVERAGE_SQL,
    datasets.application_stratified_split: datasets.APPLICATION_SPLIT_SQL,
    datasets.stratified_folds: datasets.STRATIFIED_FOLDS_SQL,
    datasets.fold_training_sets: datasets.FOLD_TRAINING_SETS_SQL,
    datasets.class_balance: datasets.CLASS_BALANCE_SQL,
    datasets.encode_application: datasets.APPLICATION_CODES_SQL,
    datasets.standardize_from_train: datasets.TRAIN_STANDARDIZED_SQL,
    datasets.nonnegative_feature_matrix: datasets.NONNEGATIVE_MATRIX_SQL,
    detectors.knn_classify: detectors.NEIGHBOUR_VOTES_SQL,
    detectors.tune_knn: detectors.NEIGHBOUR_TUNING_SQL,
    detectors.naive_bayes_classify: detectors.NAIVE_BAYES_SCORES_SQL,
    detectors.tune_naive_bayes: detectors.SMOOTHING_TUNING_SQL,
    scores.confusion_counts: scores.CONFUSION_COUNTS_SQL,
    scores.binary_metrics: scores.BINARY_METRICS_SQL,
    scores.class_report: scores.CLASS_REPORT_SQL,
    scores.roc_points: scores.ROC_POINTS_SQL,
    scores.roc_auc: scores.ROC_AUC_SQL,
    scores.approx_roc_auc: scores.APPLICATION_AUC_SQL,
    scores.mean_roc: scores.MEAN_ROC_SQL,
    scores.recall_operating_points: scores.OPERATING_POINTS_SQL,
    scores.flag_anomalies: scores.ANOMALY_FLAGS_SQL,
    scores.score_histogram: scores.SCORE_HISTOGRAM_SQL,
    scores.fold_metrics: scores.FOLD_METRICS_SQL,
    scores.cv_summary: scores.CV_SUMMARY_SQL,
    scores.best_settings: scores.BEST_SETTINGS_SQL,
    scores.isolation_metric_grid: scores.ISOLATION_GRID_SQL,
    scores.rank_models: scores.MODEL_RANKS_SQL,
    scores.misclassified_flows: scores.MISCLASSIFIED_FLOWS_SQL,
    scores.application_error_report: scores.ERROR_REPORT_SQL,
    scores.top_error_applications: scores.TOP_ERROR_APPLICATIONS_SQL,
    scores.worst_applications_combined: scores.WORST_APPLICATIONS_SQL,
    streams.stream_fan_metrics: streams.TIMELY_FAN_METRICS_SQL,
    streams.stream_attack_counts: streams.ATTACKS_PER_MINUTE_SQL,
    streams.stream_truth_relabel: streams.FIRST_REPORTS_SQL,
    streams.stream_rule_alerts: streams.RULE_ALERTS_SQL,
    streams.stream_error_monitor: streams.ERROR_COUNTS_SQL,
    streams.stream_flow_assembly: packets.ASSEMBLED_FLOWS_SQL,
}


@pytest.fixture(scope="module")
def comparisons(spark, data_dir, request):
    """Run the selected comparisons concurrently, since each is too small to use all cores."""

    def compare(query):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    selected_queries = [test.callspec.params["query"] for test in module_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(compare, query) for query in selected_queries}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
