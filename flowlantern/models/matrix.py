"""Feature matrices for model input: one row per flow, with a ``features`` array column."""

from collections.abc import Sequence
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_append,
    col,
    greatest,
    lit,
    lower,
    transform,
    zip_with,
)

from flowlantern.functions.vectors import double_array, feature_array
from flowlantern.operators.encoding import Vocabulary
from flowlantern.operators.scaling import Scaler
from flowlantern.operators.splits import is_train, with_split
from flowlantern.runtime import materialize
from flowlantern.schema import APPLICATION, FEATURES

CODED_FEATURES = (*FEATURES, APPLICATION)
MIN_ROWS_PER_TASK = 3_000
MAX_ROWS_PER_TASK = 250_000


def filter_by_application(features: DataFrame, name: str) -> DataFrame:
    """Return the rows whose application is ``name``, ignoring case."""
    return features.filter(lower(APPLICATION) == lower(lit(name)))


def build_feature_matrix(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Assemble ``columns`` into ``features`` (nulls as 0); keep only ID, application and label."""
    passthrough_cols = [
        name for name in ("flow_id", APPLICATION, "label") if name in df.columns
    ]
    return df.select(
        *passthrough_cols, feature_array(columns, nulls_as_zero=True).alias("features")
    )


def build_split_matrix(df: DataFrame) -> DataFrame:
    """Materialize the matrix with the ``split`` and training ``fold`` shared by all models."""
    return materialize(with_split(build_feature_matrix(df)))


def get_train_test_splits(matrix: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test rows of a matrix from ``build_split_matrix``."""
    return matrix.filter(is_train()), matrix.filter(~is_train())


def with_application_code(matrix: DataFrame, applications: Vocabulary) -> DataFrame:
    """Append the encoded application to ``features`` as a numeric value."""
    encoded = applications.encode(matrix, APPLICATION, "_code")
    extended_features = array_append("features", col("_code").cast("double"))
    return encoded.withColumn("features", extended_features).drop("_code")


def feature_summary(*metrics: str) -> Column:
    """Build an aggregate expression for MLlib ``Summarizer`` metrics over ``features``."""
    return (
        Summarizer.metrics(*metrics)
        .summary(array_to_vector("features"))
        .alias("summary")
    )


def _summarize(matrix: DataFrame, *metrics: str) -> Row | None:
    """Summarize all rows, grouping by a constant so empty input gives ``None``, not an error."""
    rows = matrix.groupBy(lit(True)).agg(feature_summary(*metrics)).collect()
    return rows[0].summary if rows else None


def fit_scaler(train: DataFrame, names: Sequence[str] = FEATURES) -> Scaler:
    """Fit a scaler with each feature's mean and population standard deviation in ``train``."""
    stats = _summarize(train, "count", "min", "max", "mean", "variance")
    if stats is None:
        return Scaler(dict.fromkeys(names, (0.0, 0.0)))
    stddevs = np.sqrt(stats.variance.toArray() * (stats["count"] - 1) / stats["count"])
    summaries = np.column_stack([stats.min, stats.max, stats.mean, stddevs])
    return Scaler.from_summaries(names, summaries.tolist())


def standardize(matrix: DataFrame, scaler: Scaler) -> DataFrame:
    """Convert the features to z-scores using a scaler from ``fit_scaler``."""
    means = double_array([mean for mean, _ in scaler.moments.values()])
    divisors = double_array([stddev or 1.0 for _, stddev in scaler.moments.values()])
    scaled = transform("features", lambda value, i: (value - means[i]) / divisors[i])
    return matrix.withColumn("features", scaled)


def fit_minima(train: DataFrame) -> Sequence[float]:
    """Compute each feature's minimum over the training rows."""
    stats = _summarize(train, "min")
    return [0.0] * len(FEATURES) if stats is None else stats.min.toArray().tolist()


def shift_nonnegative(matrix: DataFrame, minima: Sequence[float]) -> DataFrame:
    """Subtract each feature's fitted minimum and clip negative results to 0."""
    shifted = zip_with(
        "features",
        double_array(minima),
        lambda value, minimum: greatest(value - minimum, lit(0.0)),
    )
    return matrix.withColumn("features", shifted)


def prepare_training_vectors(
    train: DataFrame, num_rows: int | None = None
) -> DataFrame:
    """Build MLlib classifier input, partitioned and sorted based only on row count and flow IDs.

    MLlib seeds its sampling per partition, so deterministic partitioning gives the same model on
    any cluster and after any retry. Every task sends statistics for the whole model, so the
    partition count grows sublinearly with the row count until partitions reach
    ``MAX_ROWS_PER_TASK``. Pass ``num_rows``, if known, to skip counting.
    """
    num_rows = train.count() if num_rows is None else num_rows
    if num_rows == 0:
        raise ValueError("there are no training rows")
    num_partitions = ceil(
        max(sqrt(num_rows / MIN_ROWS_PER_TASK), num_rows / MAX_ROWS_PER_TASK)
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return (
        train.repartition(num_partitions, "flow_id")
        .sortWithinPartitions("flow_id")
        .select(
            col("label").cast("double").alias("label", metadata=label_metadata),
            array_to_vector("features").alias("features"),
        )
    )


def with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    """Add the attack probability as ``score``, and a ``prediction`` of 1 if it exceeds 0.5."""
    return df.withColumn("score", probability).withColumn(
        "prediction", (col("score") > 0.5).cast("int")
    )


def classify(model, matrix: DataFrame) -> DataFrame:
    """Score rows with a fitted MLlib classifier and drop the ``features`` column."""
    probability_only_params = {model.predictionCol: "", model.rawPredictionCol: ""}
    vectors = matrix.withColumn("features", array_to_vector("features"))
    scored = model.transform(vectors, probability_only_params)
    return with_prediction(scored, vector_to_array("probability")[1]).drop(
        "features", "probability"
    )


def as_numpy(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of feature arrays to a 2D NumPy array."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    return features.flatten().to_numpy().reshape(len(features), -1)
