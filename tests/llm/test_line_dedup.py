from collections import Counter

import numpy as np
import pytest
import xxhash

from flowlantern.llm import line_dedup
from flowlantern.llm.batches import SLICE_BYTES
from flowlantern.llm.line_dedup import (
    drop_repeated_lines,
    bloom_cells_and_masks,
    build_duplicate_filter,
)
from flowlantern.llm.queries import DEDUPLICATED_LINES_SQL, deduplicated_lines
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_extra_columns_preserved,
    make_documents,
    collect_sorted,
    ascii_lower,
    make_random_text,
    with_extra_columns,
    make_documents_with_ids,
)

TEXTS = [
    *ODD_TEXTS * 2,
    "Menu\nfirst\n\n  MENU\r",
    "\vmenu\f\nsecond\nÉ",
    "third\nmenu\né\n menu",
    "alone\n" * 20,
    make_random_text("long", 100_000, vocabulary=50_000).replace(" ", "\n"),
    *[
        make_random_text(seed, 12, vocabulary=150).replace(" ", "\n")
        for seed in range(40)
    ],
]


def brute_force_line_dedup(texts, min_documents, min_length=1, keep_first=False):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_freq = Counter(k for lines in doc_lines for k in set(map(normalize, lines)))
    seen = set()
    results = []
    for text, lines in zip(texts, doc_lines):
        kept_lines = []
        for line in lines:
            is_duplicate = (
                len(normalize(line)) >= min_length
                and doc_freq[normalize(line)] >= min_documents
            )
            if not is_duplicate or keep_first and normalize(line) not in seen:
                kept_lines.append(line)
            seen.add(normalize(line))
        results.append(
            (text and "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


@pytest.mark.parametrize("rule", [(3,), (2, 4), (2, 1, True)])
def test_line_dedup_matches_brute_force(spark, rule):
    deduped_df = drop_repeated_lines(make_documents(spark, TEXTS), *rule)
    assert collect_sorted(
        deduped_df, "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup(TEXTS, *rule)


@pytest.mark.parametrize("filter_bytes", [4096, 32_768])
def test_saturated_bloom_filter_and_salted_joins_preserve_results(
    spark, as_if_large, filter_bytes
):
    deduped_df = drop_repeated_lines(
        make_documents(spark, TEXTS), 3, max_filter_bytes=filter_bytes
    )
    assert collect_sorted(
        deduped_df, "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup(TEXTS, 3)


def test_bloom_filter_contains_all_duplicates_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "SHARD_CELLS", 1000)
    unique_lines = [f"a {n}" for n in range(30_000)]
    duplicate_lines = [f"b {n}" for n in range(500)]
    bloom_filter = build_duplicate_filter(
        make_documents(spark, duplicate_lines + unique_lines + duplicate_lines),
        1,
        1 << 20,
    )

    def hit_rate(lines):
        hashes = np.array([xxhash.xxh3_64_intdigest(line) for line in lines], np.uint64)
        cells, masks = bloom_cells_and_masks(hashes, len(bloom_filter))
        return np.mean(bloom_filter[cells] & masks == masks)

    assert hit_rate(duplicate_lines) == 1
    assert hit_rate(unique_lines) < 0.01


def test_detects_duplicates_across_output_parts_of_one_task(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SLICES_PER_PART", 1)
    texts = [f"{filler * SLICE_BYTES}\nmenu" for filler in "xy"] + [" " * SLICE_BYTES]
    deduped_df = drop_repeated_lines(make_documents(spark, texts).coalesce(1), 2)
    assert collect_sorted(deduped_df, "n_dropped") == [(1,), (1,), (0,)]


def test_null_ids_sort_last_and_duplicate_rows_count_separately(spark):
    rows = [(None, "x\ny"), (4, "x\nx\nz"), (4, "w"), (7, "v"), (7, "v")]
    deduped_df = drop_repeated_lines(
        make_documents_with_ids(spark, rows), 2, keep_first=True
    ).select("doc_id", "text")
    assert_rows_equal(
        deduped_df, [(None, "y"), (4, "x\nz"), (4, "w"), (7, "v"), (7, "v")]
    )
    deduped_df = drop_repeated_lines(make_documents_with_ids(spark, rows), 2).select(
        "text"
    )
    assert_rows_equal(deduped_df, [("y",), ("z",), ("w",), ("",), ("",)])


def test_handles_empty_input_and_column_collisions(spark):
    docs_df = with_extra_columns(
        make_documents(spark, ["a\nb", "a"]), "dropped", "text_hash", "key", "n_lines"
    )
    rows = drop_repeated_lines(docs_df, 2).orderBy("doc_id").collect()
    assert_extra_columns_preserved(rows, "dropped", "text_hash", "key")
    assert [(row.text, row.n_lines) for row in rows] == [("b", 2), ("", 1)]
    assert drop_repeated_lines(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        deduplicated_lines(spark, data_dir), DEDUPLICATED_LINES_SQL, data_dir
    )
