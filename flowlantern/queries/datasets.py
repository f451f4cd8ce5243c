"""Queries that split the training set and prepare it for the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flowlantern.evaluation import confusion
from flowlantern.models.matrix import (
    fit_minima,
    fit_scaler,
    filter_by_application,
    shift_nonnegative,
    build_split_matrix,
    standardize,
)
from flowlantern.operators import splits
from flowlantern.operators.encoding import Vocabulary
from flowlantern.operators.relational import align_group_counts
from flowlantern.operators.splits import is_train, with_folds, with_split
from flowlantern.runtime import materialize, new_shared_path
from flowlantern.schema import APPLICATION, FEATURES, RULE_FLAGS
from flowlantern.sources.tables import load_table, write_table

_SPLIT_TEMPLATE_SQL = f"""
ranked AS (
    SELECT flow_id, application_name, label,
           [{", ".join(f"coalesce({name}::DOUBLE, 0)" for name in FEATURES)}] AS features,
           row_number() OVER (PARTITION BY {{strata}} ORDER BY md5('42:' || flow_id), flow_id) - 1
               AS place,
           place - round(count(*) OVER (PARTITION BY {{strata}}) / 5)::BIGINT AS dealt
    FROM flow_features WHERE {{taken}}),
matrix AS (
    SELECT *, if(dealt < 0, 'test', 'train') AS split, if(dealt < 0, NULL, dealt % 5)::INT AS fold
    FROM ranked),
cells AS (
    SELECT flow_id, label, split, fold, generate_subscripts(features, 1) AS j, unnest(features) AS x
    FROM matrix),
names AS (
    SELECT application_name, row_number() OVER (ORDER BY application_name) - 1 AS code
    FROM matrix WHERE split = 'train' AND application_name IS NOT NULL GROUP BY application_name),
coded AS (
    SELECT m.*, coalesce(code, (SELECT count(*) FROM names))::INT AS application_code,
           n.application_name AS decoded_name
    FROM matrix m LEFT JOIN names n ON m.application_name = n.application_name)"""
SPLIT_SQL = _SPLIT_TEMPLATE_SQL.format(strata="label", taken="true")
HTTP_SPLIT_SQL = _SPLIT_TEMPLATE_SQL.format(
    strata="label", taken="lower(application_name) = 'http'"
)


def load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prepared, labelled feature table."""
    return load_table(spark, data_dir, "flow_features")


def load_full_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature matrix of all applications, with train/test split assignments."""
    return build_split_matrix(load_training_set(spark, data_dir))


def load_http_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature matrix of the HTTP flows, with train/test split assignments."""
    return build_split_matrix(
        filter_by_application(load_training_set(spark, data_dir), "HTTP")
    )


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule flag against the attack labels, as a baseline for trained detectors."""
    return confusion.evaluate_rules(load_training_set(spark, data_dir))


RULE_EFFECTIVENESS_SQL = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, count(*) FILTER (fires AND label = 1) AS tp,
               count(*) FILTER (fires AND label = 0) AS fp,
               count(*) FILTER (NOT fires AND label = 1) AS fn,
               count(*) FILTER (NOT fires AND label = 0) AS tn,
               tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall
        FROM (SELECT label, (1 IN ({flags})) IS TRUE AS fires FROM flow_features)"""
    for rule, flags in (
        *((flag, flag) for flag in RULE_FLAGS),
        ("any", ", ".join(RULE_FLAGS)),
    )
)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 80/20 train/test split shared by all models, exactly stratified by label."""
    return with_split(
        load_training_set(spark, data_dir).select("flow_id", "label")
    ).drop("fold")


STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_SQL} SELECT flow_id, label, split FROM matrix"


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the shared split by label, split and fold, with subtotals."""
    return splits.compute_subset_sizes(
        with_split(load_training_set(spark, data_dir).select("flow_id", "label"))
    )


SPLIT_SIZES_SQL = f"""
WITH {SPLIT_SQL}
SELECT label, split, fold, count(*) AS rows FROM matrix
GROUP BY ROLLUP (label, split, fold) HAVING grouping(fold) = 1 OR fold IS NOT NULL"""


def application_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live and training row counts per application, to find traffic unseen in training."""
    live_groups = load_table(spark, data_dir, "flows").groupBy(APPLICATION)
    train_groups = load_training_set(spark, data_dir).groupBy(APPLICATION)
    counts = [
        live_groups.agg(count("*").alias("live_flows")),
        train_groups.agg(
            count("*").alias("training_rows"), F.sum("label").alias("training_attacks")
        ),
    ]
    return align_group_counts(counts, [APPLICATION])


APPLICATION_COVERAGE_SQL = """
SELECT application_name, count(*) - count(label) AS live_flows, count(label) AS training_rows,
       count(*) FILTER (label = 1) AS training_attacks
FROM (SELECT application_name, label FROM flow_features
      UNION ALL SELECT application_name, NULL FROM flows)
GROUP BY application_name"""


def application_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an 80/20 split and five training folds, stratified by application and label."""
    df = load_training_set(spark, data_dir).select("flow_id", APPLICATION, "label")
    return with_split(df, strata=[APPLICATION, "label"])


APPLICATION_SPLIT_SQL = f"""
WITH {_SPLIT_TEMPLATE_SQL.format(strata="application_name, label", taken="true")}
SELECT flow_id, application_name, label, split, fold FROM matrix"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly divide the whole training set into five disjoint folds, stratified by label."""
    return with_folds(load_training_set(spark, data_dir).select("flow_id", "label"))


STRATIFIED_FOLDS_SQL = f"""
WITH {SPLIT_SQL} SELECT flow_id, label, (place % 5)::INT AS fold FROM matrix"""


def fold_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows for each fold, for cross-validation with an external tool."""
    split_df = with_split(load_training_set(spark, data_dir).select("flow_id", "label"))
    return splits.build_fold_training_sets(split_df).select(
        "held_out_fold", "flow_id", "label"
    )


FOLD_TRAINING_SETS_SQL = f"""
WITH {SPLIT_SQL}
SELECT held_out_fold::INT AS held_out_fold, flow_id, label
FROM (SELECT *, unnest(range(5)) AS held_out_fold FROM matrix) WHERE fold <> held_out_fold"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normal and attack rows overall, per split, per fold and in each fold's training set."""
    return splits.compute_class_balance(load_training_set(spark, data_dir))


CLASS_BALANCE_SQL = f"WITH {SPLIT_SQL} " + " UNION ALL ".join(
    f"""SELECT '{subset}' AS subset, count(*) FILTER (label = 0) AS normal_rows,
               count(*) FILTER (label = 1) AS attack_rows, count(*) AS total_rows,
               avg(label) AS attack_share FROM matrix WHERE {predicate}"""
    for subset, predicate in (
        ("all", "true"),
        ("test", "fold IS NULL"),
        ("train", "fold IS NOT NULL"),
        *((f"fold_{fold}", f"fold = {fold}") for fold in range(5)),
        *((f"without_fold_{fold}", f"fold <> {fold}") for fold in range(5)),
    )
)


def encode_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode application names with a vocabulary fitted on the training split."""
    df = load_training_set(spark, data_dir).select("flow_id", APPLICATION, "label")
    df = materialize(with_split(df))
    fitted_vocab = Vocabulary.fit(df.filter(is_train()), APPLICATION)
    stored_vocab = Vocabulary(
        write_table(fitted_vocab.table, new_shared_path(spark, "application-codes"))
    )
    encoded = stored_vocab.encode(df, APPLICATION, "application_code")
    return stored_vocab.decode(encoded, "application_code", "decoded_name").select(
        "flow_id", "split", "application_code", "decoded_name"
    )


APPLICATION_CODES_SQL = f"""
WITH {SPLIT_SQL} SELECT flow_id, split, application_code, decoded_name FROM coded"""


def standardize_from_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scaler on the HTTP training split, then standardize all HTTP flows with it."""
    matrix = load_http_matrix(spark, data_dir)
    scaler = fit_scaler(matrix.filter(is_train()))
    write_table(scaler.to_table(spark), new_shared_path(spark, "scaler"))
    return standardize(matrix, scaler).select("flow_id", "split", "features")


TRAIN_STANDARDIZED_SQL = f"""
WITH {HTTP_SPLIT_SQL},
moments AS (
    SELECT j, if(min(x) = max(x), min(x), avg(x)) AS mean,
           if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM cells WHERE split = 'train' GROUP BY j)
SELECT flow_id, split, list((x - mean) / deviation ORDER BY j) AS features
FROM cells JOIN moments USING (j) GROUP BY ALL"""


def nonnegative_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift features by the training minima, since multinomial models need non-negative input."""
    matrix = load_full_matrix(spark, data_dir)
    shifted = shift_nonnegative(matrix, fit_minima(matrix.filter(is_train())))
    return shifted.select("flow_id", "split", "label", "features")


NONNEGATIVE_MATRIX_SQL = f"""
WITH {SPLIT_SQL},
minima AS (SELECT j, min(x) AS low FROM cells WHERE split = 'train' GROUP BY j)
SELECT flow_id, split, label, list(greatest(x - low, 0) ORDER BY j) AS features
FROM cells JOIN minima USING (j) GROUP BY ALL"""
