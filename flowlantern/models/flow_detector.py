"""A detector for live traffic, with feature preprocessing parameters fixed at training time."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from flowlantern.functions.vectors import feature_array
from flowlantern.models.detector import Detector
from flowlantern.models.forest import RECOMMENDED_SETTINGS, ForestSettings
from flowlantern.models.matrix import build_feature_matrix
from flowlantern.operators.encoding import with_duration, with_indicators
from flowlantern.operators.fan import with_fan_counts
from flowlantern.operators.features import Thresholds, with_derived_features
from flowlantern.operators.labels import with_label
from flowlantern.operators.quality import select_flow_columns
from flowlantern.operators.scaling import Scaler
from flowlantern.runtime import materialize, materialize_columnar
from flowlantern.schema import FEATURES, MEASURES
from flowlantern.sources.folders import require_latest_version, replacement


def _encode_features(flows: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute indicators and z-scores, zeroing measures that were constant during training."""
    constant_cols = [name for name, (_, stddev) in scaler.moments.items() if not stddev]
    zero_exprs = {name: when(col(name).isNotNull(), 0.0) for name in constant_cols}
    return with_indicators(scaler.apply(with_duration(flows)).withColumns(zero_exprs))


@dataclass(frozen=True)
class FlowDetector:
    """A ``Detector`` with the means, standard deviations and percentiles of its training data.

    Each prediction depends only on the flow and its fan counts, not on the rest of the batch.
    """

    detector: Detector
    scaler: Scaler
    thresholds: Thresholds

    @classmethod
    def fit(
        cls,
        flows: DataFrame,
        ground_truth: DataFrame,
        settings: ForestSettings = RECOMMENDED_SETTINGS,
    ) -> Self:
        """Fit preprocessing and the detector on all raw flows, labelled from ``ground_truth``."""
        records = select_flow_columns(flows)
        labelled = with_label(with_fan_counts(records), ground_truth, looked_up=records)
        labelled = materialize_columnar(labelled)
        scaler = Scaler.fit(with_duration(labelled), MEASURES)
        encoded = _encode_features(labelled, scaler)
        thresholds = Thresholds.fit(encoded)
        matrix = materialize(
            build_feature_matrix(with_derived_features(encoded, thresholds))
        )
        return cls(Detector.fit(matrix, settings), scaler, thresholds)

    def score(self, flows: DataFrame) -> DataFrame:
        """Score flows that already have fan counts, and add ``features`` with nulls preserved."""
        derived = with_derived_features(
            _encode_features(flows, self.scaler), self.thresholds
        )
        matrix = derived.withColumn(
            "features", feature_array(FEATURES, nulls_as_zero=True)
        )
        return self.detector.score(matrix).withColumn("features", feature_array())

    def save(self, path: str) -> None:
        """Replace the detector at ``path``, committing all components atomically."""
        spark = self.detector.applications.table.sparkSession
        with replacement(spark, path) as version_path:
            self.detector.save(f"{version_path}/model")
            self.scaler.to_table(spark).write.parquet(f"{version_path}/scaler")
            self.thresholds.to_table(spark).write.parquet(f"{version_path}/thresholds")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest version of the detector saved at ``path``."""
        version_path = require_latest_version(spark, path)
        return cls(
            Detector.load(spark, f"{version_path}/model"),
            Scaler.from_table(spark.read.parquet(f"{version_path}/scaler")),
            Thresholds.from_table(spark.read.parquet(f"{version_path}/thresholds")),
        )
