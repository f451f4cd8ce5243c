"""Train and save a detector from captures, and score new flows with a saved detector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from flowlantern.evaluation.roc import compute_classification_metrics
from flowlantern.models.detector import Detector
from flowlantern.models.matrix import build_feature_matrix, get_train_test_splits
from flowlantern.operators.encoding import Vocabulary
from flowlantern.operators.quality import select_flow_columns
from flowlantern.operators.splits import with_split
from flowlantern.plans.preparation import compute_flow_features, prepare_dataset
from flowlantern.plans.studies import SCORE_COLUMNS
from flowlantern.sources.store import publish_features, scan_features
from flowlantern.sources.tables import read_table, write_table

# A flow id packs the capture number above this many low bits, which hold the first packet number.
PACKET_NUMBER_BITS = 38


def with_flow_id(flows: DataFrame) -> DataFrame:
    """Add a unique ``flow_id``, independent of row order, to flows extracted from captures."""
    encoded = Vocabulary.fit(flows, "capture_id").encode(
        flows, "capture_id", "capture_no"
    )
    flow_id = col("capture_no") * (1 << PACKET_NUMBER_BITS) + col("first_packet_no")
    return encoded.select(flow_id.alias("flow_id"), *flows.columns)


def build_detector(
    spark: SparkSession, captures_folder: str, output_folder: str, services: DataFrame
) -> DataFrame:
    """Publish features from captures to the feature store, then train and evaluate a detector.

    Adds ``store``, ``split``, ``detector`` and ``test_scores`` to the preparation stages.
    Reruns skip completed stages. Returns one row of metrics for the saved detector.
    """
    features, run = prepare_dataset(spark, captures_folder, output_folder, services)
    store_path = run.step(
        "store", lambda path: publish_features(with_flow_id(features), path)
    )
    stored_features = scan_features(spark, store_path)
    split_path = run.step(
        "split",
        lambda path: write_table(
            with_split(build_feature_matrix(stored_features)), path
        ),
    )
    train, test = get_train_test_splits(read_table(spark, split_path))
    detector_path = run.step("detector", lambda path: Detector.fit(train).save(path))

    def write_scores(path: str) -> None:
        write_table(
            Detector.load(spark, detector_path).score(test).select(*SCORE_COLUMNS), path
        )

    scores = read_table(spark, run.step("test_scores", write_scores))
    flow_count, attack_count = stored_features.agg(count("*"), F.sum("label")).first()
    return compute_classification_metrics(scores).selectExpr(
        f"{flow_count}L AS flows",
        f"{attack_count}L AS attacks",
        f"{train.count()}L AS train_rows",
        "tp + fp + fn + tn AS test_rows",
        "tp + fn AS test_attacks",
        "*",
    )


def score_flows(flows: DataFrame, detector_path: str, output_path: str) -> DataFrame:
    """Compute features for unlabelled flows and write a saved detector's predictions."""
    detector = Detector.load(flows.sparkSession, detector_path)
    matrix = build_feature_matrix(compute_flow_features(select_flow_columns(flows)))
    return write_table(detector.score(matrix), output_path)
