import pytest
from pyspark.sql.functions import col

from flowlantern.llm import quality_classifier
from flowlantern.llm.language_id import LanguageIdentifier
from flowlantern.llm.quality_classifier import QualityClassifier
from flowlantern.llm.suffix_tree import SuffixTreeModel
from flowlantern.runtime import scratch_scope
from tests.comparing import assert_rows_equal
from tests.llm.corpus import ODD_TEXTS, make_documents
from tests.llm.test_quality_classifier import good, junk

FIT_AND_APPLY = {
    QualityClassifier: (
        lambda df: QualityClassifier.fit(df, df),
        QualityClassifier.score,
    ),
    LanguageIdentifier: (LanguageIdentifier.fit, LanguageIdentifier.identify),
    SuffixTreeModel: (SuffixTreeModel.fit, SuffixTreeModel.score),
}


@pytest.mark.parametrize("examples", [0, 12])
@pytest.mark.parametrize("kind", FIT_AND_APPLY)
def test_save_load_round_trip_preserves_predictions(spark, tmp_path, kind, examples):
    fit, predict = FIT_AND_APPLY[kind]
    training_df = make_documents(
        spark,
        [make_text(n // 2) for n in range(examples) for make_text in (junk, good)],
    )
    parity = col("doc_id") % 2
    training_df = training_df.withColumns(
        {"quality": parity, "lang": parity.cast("string")}
    )
    test_df = make_documents(spark, [*ODD_TEXTS, good(1), good(99), junk(99)])
    with scratch_scope():
        model = fit(training_df)
        expected = [tuple(row) for row in predict(model, test_df).collect()]
        model.save(spark, str(tmp_path))
    assert_rows_equal(predict(kind.load(spark, str(tmp_path)), test_df), expected)


@pytest.mark.parametrize("kind", FIT_AND_APPLY)
def test_load_rejects_incomplete_save(spark, tmp_path, kind):
    (tmp_path / "version=1").mkdir()
    with pytest.raises(FileNotFoundError):
        kind.load(spark, str(tmp_path))


def test_loads_latest_classifier_and_rejects_feature_mismatch(
    spark, tmp_path, monkeypatch
):
    for score in (0.0, 1.0):
        QualityClassifier(constant_score=score).save(spark, str(tmp_path))
    assert QualityClassifier.load(spark, str(tmp_path)).constant_score == 1
    monkeypatch.setattr(
        quality_classifier, "STATISTICS", quality_classifier.STATISTICS[::-1]
    )
    with pytest.raises(ValueError, match="other statistics"):
        QualityClassifier.load(spark, str(tmp_path))
