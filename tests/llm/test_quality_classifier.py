import numpy as np
import pyarrow as pa
import pytest

from flowlantern.llm.quality_classifier import (
    MIN_VARIANCE,
    QualityClassifier,
    compute_text_statistics,
)
from flowlantern.llm.queries import quality_scores
from flowlantern.operators.relational import create_constant_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    get_executed_plan,
    make_random_text,
    hash_bucket,
    read_sample_rows,
    with_extra_columns,
    make_documents_with_ids,
)


def good(seed, length=80):
    return make_random_text(seed, length).replace("7 ", "7. ")


def junk(seed, length=80):
    """Generate synthetic low-quality text that is either repetitive or symbol-heavy."""
    if seed % 2:
        return make_random_text(seed, length, vocabulary=3)
    return good(seed, length).replace(" ", "### ")


TRAINING_TEXTS = [good(seed, 20 + 9 * seed) for seed in range(30)] + [
    junk(seed) for seed in range(10)
]
QUALITY_LABELS = [1] * 30 + [0] * 10


def make_labels(spark, rows):
    return create_constant_table(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    return QualityClassifier.fit(
        make_documents(spark, TRAINING_TEXTS),
        make_labels(spark, enumerate(QUALITY_LABELS)),
    )


def reference_naive_bayes_scores(texts):
    x = compute_text_statistics(pa.array(TRAINING_TEXTS))
    y = np.array(QUALITY_LABELS)
    class_covs = [np.cov(x[y == label].T, bias=True) for label in (0, 1)]
    pooled_cov = 0.25 * class_covs[0] + 0.75 * class_covs[1]
    log_probs = []
    for label, prior in enumerate([0.25, 0.75]):
        cov = 0.95 * (class_covs[label] + pooled_cov) / 2 + 0.05 * np.diag(
            x.var(axis=0) + MIN_VARIANCE
        )
        centered = compute_text_statistics(pa.array(texts)) - x[y == label].mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(cov), centered
        )
        log_probs.append(
            np.log(prior) - (np.linalg.slogdet(cov)[1] + mahalanobis_sq) / 2
        )
    return np.exp(log_probs[1] - np.logaddexp(*log_probs)).tolist()


def test_scores_match_reference_on_edge_case_texts(spark, model):
    texts = [
        *ODD_TEXTS,
        *[f"{good(99, 60)} {junk(98, length)}" for length in range(0, 60, 2)],
    ]
    expected = reference_naive_bayes_scores(texts)
    assert any(0.01 < score < 0.99 for score in expected)
    scored_df = model.score(make_documents(spark, texts))
    assert "Exchange" not in get_executed_plan(scored_df)
    assert_rows_equal(
        scored_df.drop("text"),
        [(n, p, int(p >= 0.7)) for n, p in enumerate(expected)],
        1e-6,
    )


def test_scores_very_long_text_without_truncation(spark, model):
    texts = [good(1, 200), f"{good(1, 200)} {junk(2, 500_000)}"]
    assert [
        row.doc_id for row in model.keep_good(make_documents(spark, texts)).collect()
    ] == [0]


def test_fit_ignores_invalid_and_duplicate_labels_with_shuffle_join(
    spark, model, as_if_large
):
    rows = [*enumerate(QUALITY_LABELS), (0, 1), (1, None), (None, 0), (2, 7), (999, 0)]
    docs_df = make_documents_with_ids(
        spark, [*enumerate(TRAINING_TEXTS), (None, "unlabelled")]
    )
    refitted_model = QualityClassifier.fit(
        with_extra_columns(docs_df, "quality", "x"), make_labels(spark, rows)
    )
    for expected, actual in zip(model.densities, refitted_model.densities, strict=True):
        assert np.allclose(expected.mean, actual.mean) and np.allclose(
            expected.whitening, actual.whitening
        )


@pytest.mark.parametrize(
    ("rows", "score"),
    [([], 1.0), ([(0, 1)], 1.0), ([(0, 0)], 0.0), ([(0, 0), (0, 1)], 0.5)],
)
def test_handles_missing_or_conflicting_classes(spark, rows, score):
    docs_df = make_documents(spark, [good(0), None])
    scored_df = QualityClassifier.fit(docs_df, make_labels(spark, rows)).score(
        docs_df, threshold=1.0
    )
    assert_rows_equal(scored_df.select("score", "predicted"), [(score, int(score))] * 2)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, model):
    docs_df = with_extra_columns(
        make_documents_with_ids(spark, [(None, good(5))] * 2), "score"
    )
    assert_extra_columns_preserved(model.keep_good(docs_df).collect(), "score")
    assert [row.score > 0.9 for row in model.score(docs_df).collect()] == [True, True]
    assert model.score(make_documents(spark, [])).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = quality_scores(spark, data_dir).collect()
    assert len(predictions) == len(read_sample_rows(data_dir))
    assert all(row.held_out == (hash_bucket(row.doc_id, 4) == 2) for row in predictions)
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(data_dir, "labels")
    }
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        class_rows = [
            row
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= min_recall
