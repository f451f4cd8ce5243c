import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from flowlantern.llm import language_id
from flowlantern.llm.language_id import (
    LANE_BYTES,
    LanguageIdentifier,
    build_automaton,
    count_phrases,
    normalize_to_bytes,
)
from flowlantern.llm.queries import predicted_languages
from flowlantern.operators.relational import create_constant_table
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    collect_sorted,
    hash_bucket,
    read_sample_rows,
    with_extra_columns,
    make_documents_with_ids,
)

# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "ka": ["ka", "ro", "mi"],
    "ak": ["ak", "or", "im"],
    "zh": ["語", "文", "字"],
}


def generate_text(language, length, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(length)
    )


def make_labelled_texts(spark, rows):
    return create_constant_table(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"ka": 400, "ak": 3, "zh": 10}
    rows = [
        (lang, generate_text(lang, 50, seed))
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    edge_cases = [
        (None, "unlabelled"),
        ("none", None),
        ("digits", "123"),
        ("tiny", "a"),
    ]
    return LanguageIdentifier.fit(
        with_extra_columns(
            make_labelled_texts(spark, rows + edge_cases), "draw", "texts"
        )
    )


def normalize_text(text):
    return normalize_to_bytes(pa.array([text], pa.string()))[0].tobytes()


def count_greedy_phrases(text, sample):
    phrase_count = 0
    while text:
        match_length = max(
            n for n in range(min(len(text), len(sample)) + 1) if text[:n] in sample
        )
        phrase_count, text = phrase_count + 1, text[max(1, match_length) :]
    return phrase_count


def test_normalizes_text_to_lowercase_words():
    assert normalize_text("  L'École,  42 fois!\n") == "l école fois ".encode()


@pytest.mark.parametrize(
    "sample", ["a", "abcbc abab bbb", generate_text("ka", 60), generate_text("zh", 20)]
)
def test_automaton_phrase_counts_match_naive_search(sample):
    automata = build_automaton(
        pa.table({"lang": ["x"], "draw": [0], "text": [sample]})
    ).to_pylist()
    texts = [
        *ODD_TEXTS,
        sample,
        "bcbcbab abc",
        *[generate_text(lang, 150, 1) for lang in SYLLABLES],
    ]
    expected = [
        count_greedy_phrases(normalize_text(text), normalize_text(sample))
        for text in texts
    ]
    assert count_phrases(pa.array(texts), automata).tolist() == [expected]


@pytest.mark.parametrize(
    ("sample", "text", "phrases"),
    [
        (generate_text("ka", 300), generate_text("ka", 300), 1),
        ("a" * 7, "a" * 7 * LANE_BYTES, LANE_BYTES),
    ],
    ids=["one long match", "parses that never fall into step"],
)
def test_phrases_end_only_at_match_boundaries(sample, text, phrases):
    automata = build_automaton(
        pa.table({"lang": ["x"], "draw": [0], "text": [sample]})
    ).to_pylist()
    assert count_phrases(pa.array([text, text]), automata).tolist() == [
        [phrases, phrases]
    ]


def test_identifies_low_resource_languages(spark, model):
    texts = [generate_text(lang, 8, seed=999).upper() for lang in SYLLABLES]
    predictions = collect_sorted(
        model.identify(make_documents(spark, texts)), "lang_pred", "score"
    )
    assert [lang for lang, _ in predictions] == list(SYLLABLES)
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_handles_edge_case_and_very_long_texts(spark, model):
    long_text = f"{generate_text('ka', 2000)} {generate_text('ak', 400_000)}"
    predictions_df = model.identify(make_documents(spark, [*ODD_TEXTS, long_text]))
    *edge_case_predictions, long_prediction = collect_sorted(
        predictions_df, "lang_pred", "score"
    )
    assert long_prediction == ("ak", 1.0)
    for text, (lang, score) in zip(ODD_TEXTS, edge_case_predictions, strict=True):
        if any(character.isalpha() for character in text or ""):
            assert lang in {*SYLLABLES, "tiny"} and 0 < score <= 1
        else:
            assert (lang, score) == ("und", 0.0)


def test_training_sample_is_bounded_and_ignores_row_order_and_duplicates(spark):
    rows = [("ka", generate_text("ka", 300, seed)) for seed in range(300)]
    baseline_model, reordered_model = (
        LanguageIdentifier.fit(
            make_labelled_texts(spark, training_rows), sample_texts=8, sample_bytes=800
        )
        for training_rows in (rows, rows[::-1] + rows[:1] * 200)
    )
    assert baseline_model == reordered_model
    assert 780 <= baseline_model.automata[0]["length"] <= 820


def test_breaks_ties_by_language_name(spark):
    tied_model = LanguageIdentifier.fit(
        make_labelled_texts(spark, [("b", "same text"), ("a", "same text")])
    )
    assert tied_model.identify(make_documents(spark, ["text"])).collect() == [
        (0, "text", "a", 0.5)
    ]


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 1)
    with pytest.raises(ValueError, match="languages"):
        LanguageIdentifier.fit(make_labelled_texts(spark, [("a", "a"), ("b", "b")]))


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, model):
    docs_df = with_extra_columns(
        make_documents_with_ids(spark, [(None, generate_text("ak", 9))] * 2),
        "lang",
        "found",
        "score",
    )
    rows = model.identify(docs_df).collect()
    assert_extra_columns_preserved(rows, "lang", "found")
    assert [row.lang_pred for row in rows] == ["ak", "ak"]
    assert model.identify(make_documents(spark, [])).collect() == []
    untrained_model = LanguageIdentifier.fit(make_labelled_texts(spark, []))
    assert (
        untrained_model.identify(docs_df).filter(col("lang_pred") == "und").count() == 2
    )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(data_dir)}
    predictions = predicted_languages(spark, data_dir).collect()
    assert len(predictions) == len(labels)
    assert all(row.held_out == (hash_bucket(row.doc_id, 5) == 0) for row in predictions)
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.96 * len(is_correct)
