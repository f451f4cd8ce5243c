import math
import random
from collections import Counter, defaultdict

import pytest

from flowlantern.llm import key_filter, parcels, suffix_tree
from flowlantern.llm.queries import language_model_scores
from flowlantern.llm.suffix_tree import SUFFIX_WEIGHT, SuffixTreeModel
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    ODD_TEXTS,
    make_documents,
    collect_sorted,
    ascii_lower,
    make_random_text,
    hash_bucket,
    read_sample_rows,
    with_extra_columns,
    make_documents_with_ids,
    words,
)


def tokenize(text):
    return [*words(ascii_lower(text)), None]


class ReferenceSuffixTree:
    """Dictionary-based reference for SuffixTreeModel. None marks the start and end of a text."""

    def __init__(self, texts, max_context=3, min_count=2):
        self.counts = Counter(token for text in texts for token in tokenize(text))
        self.total, self.nodes = self.counts.total(), {}
        penalty = math.log(
            1 + sum(count >= min_count for count in self.counts.values())
        )
        for length in range(1, max_context + 1):
            counts_by_context = defaultdict(Counter)
            for tokens in ([None, *tokenize(text)] for text in texts):
                for i in range(length, len(tokens)):
                    counts_by_context[tuple(tokens[i - length : i])][tokens[i]] += 1
            for context, next_counts in counts_by_context.items():
                if frequent_counts := {
                    token: count
                    for token, count in next_counts.items()
                    if count >= min_count
                }:
                    self._consider(
                        context, frequent_counts, next_counts.total(), penalty
                    )

    def _consider(self, context, frequent_counts, context_count, penalty):
        parent_probs = {
            token: self.probability(context[1:], token) for token in frequent_counts
        }
        probs = {
            token: (count + SUFFIX_WEIGHT * parent_probs[token])
            / (context_count + SUFFIX_WEIGHT)
            for token, count in frequent_counts.items()
        }
        backoff_weight = (1 - sum(probs.values())) / (1 - sum(parent_probs.values()))
        gain = sum(
            count * math.log(probs[token] / parent_probs[token])
            for token, count in frequent_counts.items()
        )
        if gain + (context_count - sum(frequent_counts.values())) * math.log(
            backoff_weight
        ) > penalty * len(frequent_counts):
            self.nodes[context] = probs, backoff_weight

    def probability(self, context, token):
        if not context:
            return (self.counts[token] + 0.1) / (
                self.total + 0.1 * (len(self.counts) + 1)
            )
        probs, backoff_weight = self.nodes.get(context, ({}, 1))
        return probs.get(token) or backoff_weight * self.probability(context[1:], token)

    def row(self, text):
        tokens = [None, *tokenize(text)]
        scores = [
            sum(
                math.log10(
                    self.probability(tuple(tokens[max(0, i - depth) : i]), tokens[i])
                )
                for i in range(1, len(tokens))
            )
            for depth in (0, 3)
        ]
        return (
            len(tokens) - 1,
            sum(token in self.counts for token in tokens[1:]),
            *scores,
        )


def phrases(seed, count=30):
    """Generate synthetic text in which each word depends on up to three preceding words."""
    choices = ["a b c d", "x b c y", "b z", "noise"]
    return " ".join(random.Random(seed).choices(choices, k=count)) + " stop"


TRAINING_TEXTS = [
    *map(phrases, range(60)),
    *[make_random_text(seed, 50, 300) for seed in range(20)],
    *ODD_TEXTS,
]


@pytest.fixture(scope="module")
def model(spark):
    return SuffixTreeModel.fit(make_documents(spark, TRAINING_TEXTS))


@pytest.mark.parametrize("common_share", [0, 0.01, 2])
def test_scores_match_reference_across_broadcast_thresholds(
    spark, model, monkeypatch, common_share
):
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", common_share)
    texts = [
        *ODD_TEXTS,
        phrases(999),
        make_random_text(999, 80, 600),
        "A B C D",
        phrases(7, 20_000),
    ]
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    expected = [(doc_id, *reference.row(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(model.score(make_documents(spark, texts)), expected)


def test_learns_rare_phrase_in_large_corpus(spark):
    phrase = "seldom said but said twice"
    training_texts = [*["a b " * 5000] * 210, phrase, phrase]
    large_model = SuffixTreeModel.fit(make_documents(spark, training_texts))
    reference = ReferenceSuffixTree(training_texts)
    assert large_model.train_tokens > 2_000_000 and ("seldom",) in reference.nodes
    texts = [phrase, "a b seldom twice", "b but said twice a"]
    expected = [(doc_id, *reference.row(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(large_model.score(make_documents(spark, texts)), expected)


def test_saturated_filters_and_shuffle_joins_preserve_scores(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(key_filter, "MOST_CELLS", 1)
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", 0.01)
    docs_df = make_documents(spark, TRAINING_TEXTS)
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    expected = [
        (doc_id, *reference.row(text)) for doc_id, text in enumerate(TRAINING_TEXTS)
    ]
    assert_rows_equal(SuffixTreeModel.fit(docs_df).score(docs_df), expected)


def test_many_small_buckets_preserve_scores(spark, monkeypatch):
    monkeypatch.setattr(parcels, "BUCKET_KEYS", 7)
    monkeypatch.setattr(key_filter, "_STRETCH", 4)
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", 0.01)
    docs_df = make_documents(spark, TRAINING_TEXTS)
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    expected = [
        (doc_id, *reference.row(text)) for doc_id, text in enumerate(TRAINING_TEXTS)
    ]
    assert_rows_equal(SuffixTreeModel.fit(docs_df).score(docs_df), expected)


def test_keys_are_shuffled_in_one_row_per_bucket(spark):
    keys_df = spark.range(50_000, numPartitions=1)
    packed_table = parcels.pack_table(
        keys_df, lambda columns: parcels.packed(columns, 5)
    ).toArrow()
    assert len(packed_table) == 5
    assert sorted(parcels.unpack_arrays(packed_table)[0]) == list(range(50_000))


def test_ngram_counts_are_stored_in_packed_rows(spark, monkeypatch):
    row_counts = []
    original_listings = suffix_tree._listings

    def listings_spy(counts_df, *args):
        listings_df = original_listings(counts_df, *args)
        row_counts.append((counts_df.count(), listings_df.count()))
        return listings_df

    monkeypatch.setattr(suffix_tree, "_listings", listings_spy)
    text = " ".join(f"w{i}" for i in range(500))
    SuffixTreeModel.fit(make_documents(spark, [text, text]), max_context=1)
    assert row_counts == [(1, 501)]


def test_uses_long_contexts_when_informative(spark, model):
    texts = ["a b c d x b c y stop", "a b c y x b c d stop"]
    typical, swapped = collect_sorted(
        model.score(make_documents(spark, texts)), "base_score", "score"
    )
    assert typical[0] == pytest.approx(swapped[0])
    assert typical[1] > typical[0] + 3 and typical[1] > swapped[1] + 3


def test_prunes_uninformative_contexts(spark):
    noise_model = SuffixTreeModel.fit(
        make_documents(spark, [make_random_text(seed, 2000, 30) for seed in range(50)]),
        2,
    )
    assert [level.filter("retained").count() for level in noise_model.levels[:2]] == [
        0,
        0,
    ]


def test_next_token_probabilities_sum_to_one():
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    for context in [(), (None,), ("a", "b", "c"), ("unseen", "b")]:
        total = sum(
            reference.probability(context, token)
            for token in [*reference.counts, "unseen"]
        )
        assert total == pytest.approx(1)


def test_handles_duplicate_ids_column_collisions_and_empty_input(spark, model):
    rows = [(None, "a b"), (1, "w1 q"), (1, "w1 q"), (1, None)]
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    docs_df = with_extra_columns(
        make_documents_with_ids(spark, rows), "row", "key", "count", "score"
    )
    assert_rows_equal(
        model.score(docs_df), [(doc_id, *reference.row(text)) for doc_id, text in rows]
    )
    assert model.score(make_documents(spark, [])).collect() == []
    untrained_scores_df = SuffixTreeModel.fit(make_documents(spark, [])).score(docs_df)
    assert_rows_equal(
        untrained_scores_df.select("n_known", "base_score", "score"),
        [(0, 0.0, 0.0)] * 4,
    )


def test_query_matches_reference_and_outperforms_unigram_baseline(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(data_dir)]
    reference = ReferenceSuffixTree(
        [text for doc_id, text in rows if hash_bucket(doc_id, 10)]
    )
    scored_df = language_model_scores(spark, data_dir)
    score_columns = ["n_tokens", "n_known", "base_score", "score"]
    assert_rows_equal(
        scored_df.select("doc_id", "held_out", "train_tokens", *score_columns),
        [
            (
                doc_id,
                hash_bucket(doc_id, 10) == 0,
                reference.total,
                *reference.row(text),
            )
            for doc_id, text in rows
        ],
    )
    assert (
        scored_df.filter("held_out").selectExpr("sum(score - base_score)").first()[0]
        > 0
    )
