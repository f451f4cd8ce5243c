"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
See each stage's operator for how it handles nulls, duplicate rows, extra columns and empty tables.

Usage: ``spark-submit corpus_pipeline.py <folder of tables> <output folder>``. Pass
``--stages <folder>`` to checkpoint the stages there so that an interrupted job can resume.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from flowlantern.llm.columns import WORD_PATTERN, packed, unpack_columns
from flowlantern.llm.decontamination import drop_contaminated
from flowlantern.llm.jaccard_join import drop_near_duplicates
from flowlantern.llm.line_dedup import drop_repeated_lines
from flowlantern.llm.mixing import mix_sources, plan_mix
from flowlantern.llm.quality_classifier import QualityClassifier
from flowlantern.llm.queries import MIX_CONFIG
from flowlantern.llm.stages import run_stages
from flowlantern.runtime import Workspace, build_session, materialize_columnar
from flowlantern.sources.tables import load_table, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled subset of ``docs`` and drop rejected documents."""
    return QualityClassifier.fit(docs, load_table(spark, sf_dir, "labels")).keep_good(
        docs
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines that appear in ten or more documents, keeping the first occurrence.

    Modified documents are dropped if no words remain; otherwise ``n_chars`` is recomputed.
    All other documents pass through unchanged, including those with null or empty text.
    """
    rows = packed(docs, doc_id=col("doc_id"), text=col("text"))
    rows = drop_repeated_lines(rows, min_documents=10, keep_first=True)
    is_unchanged = col("n_dropped") == 0
    n_chars = when(is_unchanged, col("input.n_chars")).otherwise(length("text"))
    return unpack_columns(
        rows.filter(is_unchanged | col("text").rlike(WORD_PATTERN)),
        "text",
        n_chars=n_chars,
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a 10-gram of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"), window=10)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and add ``copy_no``."""
    return mix_sources(docs, plan_mix(docs, **MIX_CONFIG))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, workspace.keep(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return materialize_columnar(last_stage(spark, docs, sf_dir))


def resume(spark: SparkSession, sf_dir: str, checkpoint_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint the cleaning stages and reuse them if inputs are unchanged."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = run_stages(
        spark,
        cleaning_stages,
        sf_dir,
        checkpoint_dir,
        side_tables=("labels", "benchmark"),
    )
    return last_stage(spark, docs, sf_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    """Overwrite the training mix in the output folder and print document counts per source."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument(
        "--stages", help="keep the stages in this folder, and resume from them"
    )
    args = parser.parse_args(arguments)
    spark = build_session()
    if args.stages:
        training_mix = resume(spark, args.tables, args.stages)
    else:
        training_mix = run(spark, args.tables)
    write_table(training_mix, args.output).groupBy("source").count().orderBy(
        "source"
    ).show()


if __name__ == "__main__":
    main()
