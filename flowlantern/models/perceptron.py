"""Multilayer perceptrons, trained by MLlib on standardized features."""

from collections.abc import Sequence

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql import DataFrame

from flowlantern.models.matrix import (
    classify,
    fit_scaler,
    standardize,
    prepare_training_vectors,
)
from flowlantern.operators.splits import SEED
from flowlantern.schema import FEATURES

HIDDEN_LAYERS = (32,)
# MLlib has no weight decay, so limit the number of iterations to prevent overfitting.
ITERATIONS = 30


def mlp_classify(
    train: DataFrame,
    test: DataFrame,
    hidden_layers: Sequence[int] = HIDDEN_LAYERS,
    iterations: int = ITERATIONS,
    names: Sequence[str] = FEATURES,
    seed: int = SEED,
) -> DataFrame:
    """Fit the scaler and the MLP on ``train`` only, then score ``test``."""
    scaler = fit_scaler(train, names)
    classifier = MultilayerPerceptronClassifier(
        layers=[len(names), *hidden_layers, 2], maxIter=iterations, seed=seed
    )
    model = classifier.fit(prepare_training_vectors(standardize(train, scaler)))
    return classify(model, standardize(test, scaler))
