import re

import pytest

from flowlantern.llm import batches
from flowlantern.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from flowlantern.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from flowlantern.operators.relational import create_constant_table
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    collect_sorted,
    ascii_lower,
    get_executed_plan,
    make_random_text,
    with_extra_columns,
    make_documents_with_ids,
)

QUESTION = make_random_text("question", 30)
ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, "Intro: " + QUESTION),
    (3, "École, école!"),
    (4, "one"),
    (None, "astral 𝒳"),
    (5, "a a a a a a a a a a a a"),
    (6, None),
    (7, "?!"),
]
TEXTS = [
    *ODD_TEXTS,
    QUESTION.upper().replace(" ", ",\n"),
    " ".join(QUESTION.split()[:9]),
    " ".join(QUESTION.split()[9:19]),
    "a " * 9 + "b " + "a " * 15,
    "École-école école",
    f"{make_random_text(1, 400_000)} {QUESTION} one",
    make_random_text(2, 200),
]


def make_benchmark(spark, items=ITEMS):
    return create_constant_table(spark, items, "item_id long, text string")


def brute_force_matches(text):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in ITEMS:
        n = min(10, len(item_tokens := tokenize(item_text)))
        ngrams = {
            tuple(item_tokens[i : i + n]) for i in range(len(item_tokens) - n + 1)
        }
        for i in range(len(tokens) - n + 1 if n else 0):
            if tuple(tokens[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                item_ids.add("" if item_id is None else str(item_id))
    return len(tokens), sorted(hit_positions), sorted(item_ids)


def collect_matches(spark, texts, **options):
    matches_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark), **options
    )
    return collect_sorted(matches_df, "n_words", "hit_words", "item_ids")


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 120}])
def test_hits_match_brute_force_with_single_or_sharded_broadcast(
    spark, as_if_large, options
):
    assert collect_matches(spark, TEXTS, **options) == [
        brute_force_matches(text) for text in TEXTS
    ]


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(batches, "mix", lambda values: values % 3)
    short_texts = [text for text in TEXTS if len(text or "") < 9999]
    assert collect_matches(spark, short_texts) == [
        brute_force_matches(text) for text in short_texts
    ]


def test_removes_spans_and_reports_code_point_offsets(spark):
    texts = [f"😀é ({QUESTION.upper()}), so. One", "Clean text.", None]
    cleaned_df = remove_contaminated_spans(
        make_documents(spark, texts), make_benchmark(spark)
    )
    end = 4 + len(QUESTION)
    assert collect_sorted(cleaned_df, "text", "removed_spans") == [
        ("😀é (), so. ", [(4, end), (end + 7, end + 10)]),
        ("Clean text.", []),
        (None, []),
    ]


def test_drop_contaminated_keeps_clean_rows_with_null_and_duplicate_ids(spark):
    clean_rows = [(None, "two"), (1, None), (1, "three"), (1, "three")]
    result_df = drop_contaminated(
        make_documents_with_ids(spark, [*clean_rows, (1, "one"), (None, "one")]),
        make_benchmark(spark),
    )
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert_rows_equal(result_df, clean_rows)


def test_handles_empty_input_and_column_collisions(spark):
    docs_df = with_extra_columns(
        make_documents(spark, ["one two"]), "match", "hit_words", "digest"
    )
    assert_extra_columns_preserved(
        drop_contaminated(docs_df, make_benchmark(spark, [])).collect(), "hit_words"
    )
    rows = find_contamination(docs_df, make_benchmark(spark)).collect()
    assert_extra_columns_preserved(rows, "match", "digest")
    assert rows[0].hit_words == [0]
    assert (
        remove_contaminated_spans(
            make_documents(spark, []), make_benchmark(spark)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    result_df = benchmark_contamination(spark, data_dir)
    assert_matches_sql(result_df, BENCHMARK_CONTAMINATION_SQL, data_dir)
    assert result_df.filter("contaminated").count() > 0
