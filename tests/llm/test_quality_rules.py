import re
from collections import Counter

from pyspark.sql.functions import col

from flowlantern.llm import quality_rules
from flowlantern.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    clean_documents,
    line_violation,
)
from flowlantern.llm.queries import quality_rule_verdicts
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    collect_sorted,
    get_executed_plan,
    make_random_text,
    read_sample_rows,
    with_extra_columns,
    make_documents_with_ids,
    words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force(spark):
    texts = [
        *ODD_TEXTS,
        "a a a",
        "a a a a",
        "a b c\na b c\n \n \nA b c\na b c\r",
        "<a|b> #&$*%",
    ]
    texts += [
        make_random_text(seed, 45 + seed, vocabulary=2 + seed // 3)
        for seed in range(20)
    ]
    texts += [
        f"{make_random_text(1, 15)} {make_random_text(2, 30)} {make_random_text(1, 15)}",
        make_random_text("long", 200_000, 100),
    ]
    actual = collect_sorted(
        apply_quality_rules(make_documents(spark, texts)), *COUNT_COLUMNS
    )
    assert actual == [brute_force_quality_counts(text) for text in texts]


def test_reports_first_violation_per_line(spark):
    expected = {
        "": None,
        "A plain sentence.": None,
        'She asked: "Is 5% enough?" and left': None,
        "これは文です。": None,
        "Home | News | Contact.": "navigation",
        "Start » Shop » Shoes": "navigation",
        "© Example. All Rights Reserved.": "boilerplate",
        f"The privacy policy changed, {make_random_text(0, 50)}.": None,
        "a heading without a stop": "punctuation",
        "BUY!! NOW!!": "punctuation",
        "so### much$$$ noise.": "punctuation",
    }
    violations_df = make_documents(spark, expected).select(
        "text", line_violation(col("text"), QualityRules())
    )
    assert dict(violations_df.collect()) == expected


def test_removes_invalid_lines_then_drops_documents_over_removal_threshold(spark):
    body = make_random_text(0, 60) + "."
    texts = [f"Home | Shop\n{body}\n\nWe use cookies.", body + "\n" + "x" * len(body)]
    texts += [body + "\n" + "x" * (len(body) + 1), "Too short.", None]
    docs_df = make_documents(spark, texts)
    assert collect_sorted(clean_documents(docs_df), "doc_id", "text") == [
        (0, body + "\n"),
        (1, body),
    ]
    removed_lines = apply_quality_rules(docs_df).first().removed_lines
    assert removed_lines == [(0, "navigation"), (3, "boilerplate")]


def test_filters_very_long_text_in_linear_time(spark):
    docs_df = make_documents(
        spark, [make_random_text(0, 200_000).replace("7 ", "7.\n")]
    ).repartition(2)
    assert clean_documents(docs_df).count() == 1


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = with_extra_columns(
        make_documents_with_ids(spark, [(None, make_random_text(0, 60) + ".")] * 2),
        "counts",
        "kept",
    )
    assert_extra_columns_preserved(clean_documents(docs_df).collect(), "counts", "kept")
    assert [row.kept for row in apply_quality_rules(docs_df).collect()] == [True, True]
    assert apply_quality_rules(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force_and_flags_low_quality_in_one_pass(spark, data_dir):
    result_df = quality_rule_verdicts(spark, data_dir)
    assert not re.search("Exchange|Python", get_executed_plan(result_df))
    expected = [
        (row["doc_id"], *brute_force_quality_counts(row["text"]))
        for row in read_sample_rows(data_dir)
    ]
    assert_rows_equal(result_df.select("doc_id", *COUNT_COLUMNS), expected)
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(data_dir, "labels")
    }
    eval_rows = [
        row
        for row in result_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) >= 0.98 * len(
        eval_rows
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "START_BITS", 62)
    texts = ["a b c d e f g h i j k l", "a b c d e f g a b c h i"]
    assert collect_sorted(
        apply_quality_rules(make_documents(spark, texts)), "n_repeat_words"
    ) == [(0,), (6,)]
