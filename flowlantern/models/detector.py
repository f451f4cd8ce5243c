"""Deployable detector: one random forest for all applications, plus the application vocabulary."""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from flowlantern.models.forest import (
    RECOMMENDED_SETTINGS,
    ForestSettings,
    fit_mllib_forest,
    top_features,
)
from flowlantern.models.matrix import CODED_FEATURES, classify, with_application_code
from flowlantern.operators.encoding import Vocabulary
from flowlantern.schema import APPLICATION
from flowlantern.sources.folders import require_latest_version, replacement


@dataclass(frozen=True)
class Detector:
    """Scores any feature matrix, including applications not seen during training."""

    forest: RandomForestClassificationModel
    applications: Vocabulary

    @classmethod
    def fit(
        cls, train: DataFrame, settings: ForestSettings = RECOMMENDED_SETTINGS
    ) -> "Detector":
        """Fit the application vocabulary and the forest on all rows of a labelled matrix."""
        applications = Vocabulary.fit(train, APPLICATION)
        return cls(
            fit_mllib_forest(with_application_code(train, applications), settings),
            applications,
        )

    def score(self, matrix: DataFrame) -> DataFrame:
        """Replace ``features`` with ``score`` and ``prediction`` in batch or streaming data."""
        return classify(self.forest, with_application_code(matrix, self.applications))

    def top_features(self, count: int = 20) -> DataFrame:
        """Return the most important features, treating the application as a feature."""
        spark = self.applications.table.sparkSession
        return top_features(spark, self.forest, CODED_FEATURES, count)

    def save(self, path: str) -> None:
        """Replace the detector at ``path``, committing the forest and vocabulary atomically."""
        with replacement(self.applications.table.sparkSession, path) as version_path:
            self.forest.save(f"{version_path}/forest")
            self.applications.table.write.parquet(f"{version_path}/applications")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        """Load the latest version of the detector saved at ``path``."""
        version_path = require_latest_version(spark, path)
        return cls(
            RandomForestClassificationModel.load(f"{version_path}/forest"),
            Vocabulary(spark.read.parquet(f"{version_path}/applications")),
        )
