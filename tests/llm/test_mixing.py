import math
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from flowlantern.llm.mixing import mix_sources, plan_mix, with_copy_counts
from flowlantern.llm.queries import MIX_CONFIG, source_mix
from flowlantern.operators.relational import create_constant_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_extra_columns_preserved,
    get_executed_plan,
    read_sample_rows,
    with_extra_columns,
    words,
)


def make_corpus(spark, rows):
    return create_constant_table(spark, rows, "doc_id long, source string, text string")


def brute_force_targets(rows):
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(words(text))
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(source_names, cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining = Fraction(3, 2) * sizes.total() - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name, share in shares.items() if share > 2 * sizes[name]
        ]
        if not capped_sources:
            return [
                (name, sizes[name], float((targets | shares)[name]))
                for name in source_names
            ]
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def test_targets_match_brute_force_on_edge_case_sources(spark, as_if_large):
    source_names = [None, "", "B", "a", "é", "￿", "😀", "z9", "z10"]
    rows = [(n, name, "w " * (7 * n * n + 1)) for n, name in enumerate(source_names)]
    rows += [(None, "odd", text) for text in ODD_TEXTS] + [(1, "void", None)] * 2
    plan = plan_mix(make_corpus(spark, rows), **MIX_CONFIG)
    assert_rows_equal(
        plan.select("source", "source_size", "target"), brute_force_targets(rows)
    )


def test_copy_counts_use_seeded_stochastic_rounding_of_sampling_rate(spark):
    docs_df = make_corpus(
        spark, [(n, "ab"[n % 2], "one two") for n in range(8000)] + [(0, "c", "")]
    )
    plan, reseeded_plan = (
        plan_mix(docs_df, {"a": 23, "b": 4, "c": 1}, 1.35, seeds=[n]) for n in (0, 1)
    )
    mixed_df = mix_sources(docs_df, plan)
    assert "Exchange hashpartitioning" not in get_executed_plan(mixed_df)
    counts = {
        row[:2]: row[2]
        for row in mixed_df.groupBy("source", "copy_no").count().collect()
    }
    expected = {("a", 0): 4000, ("a", 1): 4000, ("a", 2): 1200, ("b", 0): 1600}
    assert counts == pytest.approx(expected, abs=100) and counts["a", 1] == 4000
    assert_rows_equal(mix_sources(docs_df.repartition(5), plan), mixed_df)
    assert mix_sources(docs_df, reseeded_plan).exceptAll(mixed_df).count() > 0


def test_caps_volume_at_max_rate_and_excludes_unweighted_sources(spark):
    docs_df = make_corpus(
        spark, [(1, "a", "w " * 500_000), (2, None, "w w"), (3, "left out", "w")]
    )
    plan = plan_mix(docs_df, {"a": 1, None: 1}, volume=9, max_rate=2)
    result_df = with_copy_counts(docs_df, plan).select(
        "doc_id", "size", "target", "copies"
    )
    assert_rows_equal(result_df, [(1, 500_000, 1e6, 2), (2, 2, 4.0, 2), (3, 1, 0.0, 0)])
    assert mix_sources(make_corpus(spark, [(4, "unplanned", "w")]), plan).count() == 0


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = with_extra_columns(
        make_corpus(spark, [(None, "a", "w")] * 2), "size", "rate", "copies", "weight"
    )
    rows = mix_sources(docs_df, plan_mix(docs_df, [1], volume=2)).collect()
    assert_extra_columns_preserved(rows, "size", "rate", "copies", "weight")
    assert sorted(row.copy_no for row in rows) == [0, 0, 1, 1]
    empty_df = make_corpus(spark, [])
    assert mix_sources(empty_df, plan_mix(empty_df, **MIX_CONFIG)).collect() == []
    with pytest.raises(ValueError, match="negative"):
        plan_mix(empty_df, [1, -1])


def test_query_meets_source_targets_within_tolerance(spark, data_dir):
    rows = [
        (row["doc_id"], row["source"], row["text"])
        for row in read_sample_rows(data_dir)
    ]
    results_by_id = {row.doc_id: row for row in source_mix(spark, data_dir).collect()}
    assert all(
        results_by_id[doc_id].size == len(words(text)) for doc_id, _, text in rows
    )
    for name, size, target in brute_force_targets(rows):
        source_rows = [
            results_by_id[doc_id] for doc_id, source, _ in rows if source == name
        ]
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert all(row.taken <= 2 * row.size for row in source_rows)
        max_stddev = math.sqrt(sum(row.size**2 for row in source_rows)) / 2
        assert abs(sum(row.taken for row in source_rows) - target) <= min(
            max_stddev, 0.05 * target
        )
