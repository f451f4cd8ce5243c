import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

from flowlantern.llm.stages import run_stages
from tests.llm.corpus import make_documents, collect_sorted


@pytest.fixture
def tables(spark, tmp_path):
    for name in ("documents", "benchmark"):
        make_documents(spark, ["x", None]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def run_test_stages(spark, tables_dir, names, **transforms):
    """Run stages that append their names to each text; return the texts and the stages that ran."""
    executed_stages = []

    def make_stage(name):
        def stage(spark, docs_df, data_dir):
            executed_stages.append(name)
            appended_df = docs_df.withColumn("text", concat("text", lit(name)))
            return transforms[name](appended_df) if name in transforms else appended_df

        return name, stage

    result_df = run_stages(
        spark,
        [*map(make_stage, names)],
        tables_dir,
        f"{tables_dir}/stages",
        ["benchmark"],
    )
    return [text for (text,) in collect_sorted(result_df, "text")], "".join(
        executed_stages
    )


def test_resumes_from_last_completed_stage_after_write_failure(spark, tables):
    with pytest.raises(PySparkException, match="stopped"):
        run_test_stages(
            spark,
            tables,
            "abc",
            b=lambda df: df.filter(raise_error("stopped").isNull()),
        )
    assert run_test_stages(spark, tables, "abc") == (["xabc", None], "bc")
    assert run_test_stages(spark, tables, "abc") == (["xabc", None], "")


def test_changed_stage_or_input_table_reruns_downstream_stages(spark, tables):
    run_test_stages(spark, tables, "abc")
    assert run_test_stages(spark, tables, "adc") == (["xadc", None], "dc")
    for name in ("benchmark", "documents"):
        make_documents(spark, ["y"]).write.mode("append").parquet(
            f"{tables}/{name}.parquet"
        )
        texts, executed_stages = run_test_stages(spark, tables, "ad")
        assert executed_stages == "ad" and ("yad" in texts) == (name == "documents")


def test_reuses_empty_stage_output(spark, tables):
    assert run_test_stages(
        spark, tables, "ab", a=lambda df: df.filter("doc_id < 0")
    ) == ([], "ab")
    assert run_test_stages(spark, tables, "ab") == ([], "")
