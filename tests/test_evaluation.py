import random

import pytest
from pyspark.sql.functions import col

from flowlantern.evaluation.roc import compute_classification_metrics
from flowlantern.functions.arithmetic import fraction_sort_key, percentage
from flowlantern.operators.relational import create_constant_table
from flowlantern.queries import scores
from flowlantern.schema import SCORE_SCHEMA
from tests.building import write_data_folder
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.test_queries_match_sql import SQL_BY_QUERY

SCORE_QUERIES = [query for query in SQL_BY_QUERY if query.__module__ == scores.__name__]


@pytest.fixture(scope="module")
def odd_log(spark, tmp_path_factory):
    """Write runs with a missing class or split, constant or tied scores, nulls and duplicates."""
    rng = random.Random(8)
    run_overrides = [
        {},
        {"score": [0.0, 1e-300, 0.25, 1.0, None], "prediction": [0, 1, None]},
        {"score": [0.5]},
        {"label": [0], "prediction": [0]},
        {"label": [1]},
        {"fold": [None]},
        {"fold": [3]},
        {"score": [None]},
        {},
    ]
    rows = []
    for run_id, overrides in enumerate(run_overrides):
        for flow_id in range(160):
            defaults = {
                "fold": [None, None, *range(5)],
                "label": [0, 0, 1],
                "prediction": [0, 1],
            }
            choices = defaults | {"score": [rng.random()]} | overrides
            name = [None, "", "a", "A", *"bcdefghij"][flow_id % 13]
            rows.append((flow_id, run_id, name, *map(rng.choice, choices.values())))
    runs = [(run_id, "isolation_forest", None, 100, 0.05) for run_id in (0, 3, 5, 7)]
    runs += [
        (1, "isolation_forest", None, None, 0.1),
        (2, "isolation_forest", None, 200, None),
    ]
    runs += [
        (4, "knn", 3, None, None),
        (6, "knn", 9, None, None),
        (99, "mlp", None, None, None),
    ]
    run_schema = "run_id long, model string, k int, trees int, contamination double"
    return write_data_folder(
        tmp_path_factory.mktemp("odd-log"),
        flow_scores=create_constant_table(spark, rows + rows[::7], SCORE_SCHEMA),
        model_runs=create_constant_table(spark, runs, run_schema),
    )


@pytest.mark.parametrize("query", SCORE_QUERIES, ids=lambda query: query.__name__)
def test_degenerate_runs_match_reference_sql(spark, odd_log, as_if_large, query):
    assert_matches_sql(query(spark, odd_log), SQL_BY_QUERY[query], odd_log)


def test_auc_counts_ties_as_half_and_rates_are_zero_without_positive_predictions(spark):
    rows = zip([0, 0, 1, 1, 0, 1], [0.1, 0.4, 0.4, 0.8, 0.7, 0.9], [0] * 6)
    scored_df = create_constant_table(
        spark, rows, "label int, score double, prediction int"
    )
    assert_rows_equal(
        compute_classification_metrics(scored_df),
        [(0, 0, 3, 3, 0.5, 0.0, 0.0, 0.0, 5 / 6)],
    )


def test_percentages_round_half_to_even(spark):
    expected = [
        (1, 800, 0.12),
        (3, 800, 0.38),
        (23, 4000, 0.58),
        (2, 3, 66.67),
        (0, 0, None),
    ]
    counts = create_constant_table(
        spark, [row[:2] for row in expected], "part long, whole long"
    )
    result = counts.select("*", percentage(col("part"), col("whole")))
    assert_rows_equal(result, expected, tolerance=0)


def test_error_rates_are_ranked_as_exact_fractions(spark):
    large_count = 10**17
    counts = [
        ("a", large_count, 3 * large_count + 1),
        ("c", 1, 3),
        ("b", large_count, 3 * large_count),
        (None, 2, 6),
    ]
    report = create_constant_table(
        spark, counts, "application_name string, errors long, flows long"
    )
    sort_key = fraction_sort_key(report.errors, report.flows).desc()
    ranked = report.orderBy(
        sort_key, report.application_name.asc_nulls_last()
    ).collect()
    assert [row.application_name for row in ranked] == ["b", "c", None, "a"]
