"""Run the batch jobs from the command line or with ``spark-submit``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowlantern.plans import detection, preparation, studies, tuning
from flowlantern.runtime import build_session
from flowlantern.sources.captures import read_inventory
from flowlantern.sources.documents import export_documents
from flowlantern.sources.stages import read_stage
from flowlantern.sources.store import publish_features, scan_features


def inventory(spark: SparkSession, captures: str) -> DataFrame:
    """Count the capture files in a folder by status."""
    return read_inventory(spark, captures).groupBy("status").count()


def prepare(
    spark: SparkSession, captures: str, services: str, output: str
) -> DataFrame:
    """Build the labelled feature table from captures and attack lists (resumable)."""
    features, _ = preparation.prepare_dataset(
        spark, captures, output, spark.read.parquet(services)
    )
    return features.groupBy("label").count()


def features(spark: SparkSession, flows: str, truth: str, output: str) -> DataFrame:
    """Build the labelled feature table from metered flow records."""
    tables = spark.read.parquet(flows), spark.read.parquet(truth)
    return preparation.build_features(*tables, output).groupBy("label").count()


def publish(spark: SparkSession, final_stage: str, store: str) -> DataFrame:
    """Overwrite the feature store with the final stage of the prepare or features command."""
    final_df = read_stage(spark, final_stage)
    publish_features(
        final_df if "flow_id" in final_df.columns else detection.with_flow_id(final_df),
        store,
    )
    return scan_features(spark, store).groupBy("label").count()


def export(spark: SparkSession, store: str, index: str, output: str) -> DataFrame:
    """Export the feature store as bulk files for a search index."""
    features_df = scan_features(spark, store)
    export_documents(features_df, output, index)
    return features_df.groupBy("label").count()


def study_http(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Compare four detector types on the HTTP flows in the feature store."""
    return studies.study_application(spark, store, studies.HTTP, output)


def study_smtp(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Compare four detector types on the SMTP flows in the feature store."""
    return studies.study_application(spark, store, studies.SMTP, output)


def study_all(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Evaluate, cross-validate and save a detector for all applications."""
    return studies.study_all_applications(spark, store, output)


def tune(spark: SparkSession, store: str, application: str, output: str) -> DataFrame:
    """Tune four detector types on one application's flows in the feature store."""
    results = tuning.tune_application(spark, store, application, output)
    return results.filter("is_best").select(
        "model", *tuning.SETTINGS, "mean_auc", "mean_recall"
    )


def train(spark: SparkSession, captures: str, services: str, output: str) -> DataFrame:
    """Build a feature store from captures, then train and save a detector (resumable)."""
    return detection.build_detector(
        spark, captures, output, spark.read.parquet(services)
    )


def score(spark: SparkSession, flows: str, detector: str, output: str) -> DataFrame:
    """Score new flow records with a saved detector and write the predictions."""
    scored = detection.score_flows(spark.read.parquet(flows), detector, output)
    return scored.groupBy("prediction").count()


COMMANDS = (
    inventory,
    prepare,
    features,
    publish,
    export,
    study_http,
    study_smtp,
    study_all,
    tune,
    train,
    score,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print its summary."""
    parser = argparse.ArgumentParser(prog="flowlantern", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(name)
    args = vars(parser.parse_args(arguments))
    args.pop("command")(build_session(), **args).show(truncate=False)
