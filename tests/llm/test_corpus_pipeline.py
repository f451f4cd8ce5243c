import pytest

import corpus_pipeline
from flowlantern.operators.relational import create_constant_table
from flowlantern.runtime import materialize_columnar
from flowlantern.sources.tables import read_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_extra_columns_preserved,
    read_sample_rows,
    with_extra_columns,
)
from tests.llm.test_quality_classifier import good, junk

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "A footer that many pages share."
ITEM = good("item", 25)


def make_corpus(spark, texts):
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    return create_constant_table(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    rows = [(n, int(n < 20)) for n in range(28)]
    labels_df = create_constant_table(spark, rows, "doc_id long, quality int")
    labels_df.write.parquet(f"{tables_dir}/labels.parquet")
    benchmark_df = create_constant_table(
        spark, [(0, ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


def test_each_stage_transforms_previous_stage_output(spark, side_tables):
    clean_texts = {n: good(n, 120) for n in range(20)}
    texts = {n: f"{text}\n{FOOTER}" for n, text in clean_texts.items()}
    texts |= {n: junk(n) for n in range(20, 30)}
    texts |= {
        30: clean_texts[5],
        31: clean_texts[6] + " one more.",
        32: f"{good(32)} {ITEM}",
    }

    docs_df, results = make_corpus(spark, texts), []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize_columnar(stage(spark, docs_df, side_tables))
        results.append(docs_df.collect())
    remaining_bad_ids = [
        {row.doc_id for row in rows} - set(clean_texts) for rows in results
    ]
    assert remaining_bad_ids == [{30, 31, 32}, {30, 31, 32}, {32}, set(), set()]
    assert {row.doc_id: row.text for row in results[4]} == clean_texts | {0: texts[0]}
    assert all(row.n_chars == len(row.text) for row in results[4])
    assert 24 <= len(results[4]) <= 36


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, side_tables, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    long_text = good("long", 100_000)
    rows = [
        (n, text, None, None, None) for n, text in enumerate([*ODD_TEXTS, long_text])
    ]
    rows += [(None, None, None, None, None), (None, good(1), "en", "web", 3)] * 2
    colliding_columns = ("score", "n_dropped", "component_id", "hit_words", "copies")
    docs_df = with_extra_columns(
        create_constant_table(spark, rows, SCHEMA), *colliding_columns
    )
    result_df = stage(spark, docs_df, side_tables)
    assert result_df.drop("copy_no").dtypes == docs_df.dtypes
    result_rows = result_df.collect()
    assert_extra_columns_preserved(result_rows, *colliding_columns)
    assert {None, "", long_text} <= {row.text for row in result_rows}
    assert stage(spark, make_corpus(spark, {}), side_tables).collect() == []


def test_drops_documents_containing_only_duplicate_lines(spark, side_tables):
    docs_df = make_corpus(spark, dict.fromkeys(range(10), f"{FOOTER}\n"))
    assert corpus_pipeline.remove_repeated_lines(
        spark, docs_df, side_tables
    ).collect() == docs_df.take(1)


@pytest.fixture(scope="module")
def sample_mix(spark, data_dir):
    return corpus_pipeline.run(spark, data_dir)


def test_checkpointed_job_writes_same_mix(spark, data_dir, sample_mix, tmp_path):
    corpus_pipeline.main(
        [data_dir, f"{tmp_path}/mix", "--stages", f"{tmp_path}/stages"]
    )
    assert_rows_equal(read_table(spark, f"{tmp_path}/mix"), sample_mix)
    cleaning_stages = {name for name, _ in corpus_pipeline.STAGES[:-1]}
    assert {
        stage_dir.name for stage_dir in (tmp_path / "stages").iterdir()
    } == cleaning_stages


def test_pipeline_keeps_high_quality_documents_and_removes_duplicates(
    sample_mix, data_dir
):
    first_copies = sample_mix.filter("copy_no = 0").collect()
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(data_dir, "labels")
    }
    assert (
        len({row.text for row in first_copies})
        == len(first_copies)
        > len(read_sample_rows(data_dir)) / 2
    )
    assert sum(labels.get(row.doc_id) == 0 for row in first_copies) <= 2
