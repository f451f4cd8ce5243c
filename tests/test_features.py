import random

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from flowlantern.functions.network import (
    ip_class,
    port_class,
    protocol_bucket,
    usable_address,
)
from flowlantern.operators.encoding import Vocabulary, with_duration, with_indicators
from flowlantern.operators.fan import with_fan_counts
from flowlantern.operators.features import (
    RULE_PERCENTILES,
    Thresholds,
    with_derived_features,
)
from flowlantern.operators.quantiles import (
    compute_exact_quantiles,
    compute_exact_thresholds,
)
from flowlantern.operators.relational import align_group_counts, create_constant_table
from flowlantern.operators.scaling import Scaler
from flowlantern.operators.splits import compute_subset_sizes, with_folds, with_split
from flowlantern.plans.preparation import compute_flow_features
from flowlantern.queries import features
from flowlantern.schema import BYTES, FEATURES, PACKETS, RULE_FLAGS, TRUTH_SCHEMA
from flowlantern.sources.tables import load_table
from tests.building import (
    write_data_folder,
    make_flow,
    make_flow_table,
    make_flows_triggering_all_rules,
)
from tests.comparing import assert_matches_sql, assert_rows_equal


def assert_maps(spark, column_fn, data_type, expected):
    df = create_constant_table(
        spark, [(value,) for value in expected], f"value {data_type}"
    )
    assert_rows_equal(df.select("value", column_fn(col("value"))), expected.items())


def test_address_classes(spark):
    octets = dict(zip((0, 127, 128, 191, 192, 223, 224, 239, 240), "aabbccdde"))
    invalid = [
        "256.0.0.1",
        "-1.0.0.0",
        "fe80::1",
        "",
        None,
        "99999999999.0.0.1",
        "1e1.0",
        "\t10.0.0.1",
    ]
    expected = {f"{octet}.0.0.1": name for octet, name in octets.items()}
    expected |= {" 010 .x": "a", "255": "e"} | dict.fromkeys(invalid, "unknown")
    assert_maps(spark, ip_class, "string", expected)


def test_port_classes_and_protocol_buckets(spark):
    ports = {
        0: "well_known",
        1023: "well_known",
        1024: "registered",
        49_151: "registered",
    }
    ports |= {49_152: "dynamic", 65_535: "dynamic"} | dict.fromkeys(
        (65_536, -1, None), "unknown"
    )
    assert_maps(spark, port_class, "int", ports)
    assert_maps(spark, protocol_bucket, "int", {6: 6, 17: 17, 47: 0, 89: 89, None: 0})


def test_usable_addresses(spark):
    unusable = (
        "1.2.3",
        "1.2.3.256",
        "1.2.3.4\n",
        " 1.2.3.4",
        "0001.2.3.4",
        "١.2.3.4",
        "",
        None,
    )
    usable = ("0.0.0.0", "255.055.5.199", "::1")
    expected = dict.fromkeys(usable, True) | dict.fromkeys(unusable, False)
    assert_maps(spark, usable_address, "string", expected)


def test_z_scores_use_population_stddev_and_handle_constant_and_null_columns(spark):
    rows = [(1, 0.1, None), (2, 0.1, None), (3, 0.1, None), (None, None, None)]
    df = create_constant_table(spark, rows, "rising int, constant double, empty double")
    scaler = Scaler.from_table(Scaler.fit(df, df.columns).to_table(spark))
    expected = [(z * 1.5**0.5, 0.0, None) for z in (-1, 0, 1)]
    assert_rows_equal(scaler.apply(df), [*expected, (None, None, None)])


def test_thresholds_interpolate_and_are_null_without_values(spark):
    df = create_constant_table(
        spark, [(i, None) for i in (4, 1, None, 3, 2)], "a int, b int"
    )
    result = compute_exact_thresholds(df, [("a", 95), ("a", 0), ("a", 100), ("b", 5)])
    expected = [
        ("a", 95, 4, 3.85),
        ("a", 0, 4, 1.0),
        ("a", 100, 4, 4.0),
        ("b", 5, 0, None),
    ]
    assert_rows_equal(result, expected)


def test_thresholds_are_exact_for_clustered_and_wide_range_values(spark):
    rng = np.random.default_rng(3)
    columns = {
        "crowded": 1 + rng.random(3000) ** 20 * 1e-3,
        "spread": rng.choice([-1, 0, 1], 3000) * 10.0 ** rng.uniform(-300, 300, 3000),
    }
    df = create_constant_table(
        spark, zip(*columns.values()), "crowded double, spread double"
    )
    specs = [(name, percentile) for name in columns for percentile in (5, 30, 50, 95)]
    expected = [
        (*spec, 3000, float(np.percentile(columns[spec[0]], spec[1]))) for spec in specs
    ]
    assert_rows_equal(compute_exact_thresholds(df, specs), expected, tolerance=1e-12)


def test_quantiles_are_exact_across_partitions_with_ties_and_null_group(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    groups = {
        "tied": rng.integers(0, 3, 901) * 1.0,
        None: rng.normal(size=700),
        "one": [7.0],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    quantiles = [0.0, 0.05, 0.5, 1 - 0.07, 1.0]
    assert_rows_equal(
        compute_exact_quantiles(
            create_constant_table(spark, rows, "g string, x double"),
            ["g"],
            "x",
            quantiles,
        ),
        [
            (g, q, len(x), float(np.quantile(x, q)))
            for g, x in groups.items()
            for q in quantiles
        ],
    )


def test_approximate_thresholds_stay_within_their_rank_error(spark, data_dir):
    flows_pdf = with_duration(
        with_fan_counts(load_table(spark, data_dir, "flows"))
    ).toPandas()
    result = features.approx_rule_thresholds(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(RULE_PERCENTILES)
    for measure, percentile, count, threshold in result:
        values = flows_pdf[measure].dropna()
        assert count == len(values)
        assert (values < threshold).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= threshold).sum() >= (percentile / 100 - 0.001) * count - 1


def test_every_rule_fires_on_matching_traffic(spark, tmp_path):
    flows = make_flow_table(spark, make_flows_triggering_all_rules())
    empty_ground_truth = create_constant_table(spark, [], TRUTH_SCHEMA)
    folder = write_data_folder(tmp_path, flows=flows, ground_truth=empty_ground_truth)
    result = features.build_flow_features(spark, folder)
    assert_matches_sql(result, features.FLOW_FEATURES_SQL, folder)
    hit_counts = result.agg(
        *[F.sum(col("features")[FEATURES.index(rule)]) for rule in RULE_FLAGS]
    )
    assert all(hit_counts.first())


def test_features_derived_before_scaling_keep_their_units(spark):
    flows = [
        make_flow(**{PACKETS: 10, BYTES: 600}),
        make_flow(**{PACKETS: 2, BYTES: 3000}),
    ]
    result = compute_flow_features(
        make_flow_table(spark, flows), derive_on_scaled=False
    )
    assert_rows_equal(
        result.select("flow_efficiency", PACKETS), [(60.0, 1.0), (1500.0, -1.0)], 1e-5
    )


def test_rows_excluded_from_fit_do_not_affect_scaling(spark):
    flows = make_flow_table(
        spark, [make_flow(**{PACKETS: packets}) for packets in (2, 4, 103)]
    )
    result = compute_flow_features(flows, fit_on="flow_id < 2")
    assert_rows_equal(result.select(PACKETS), [(-1.0,), (1.0,), (100.0,)])


def test_extra_feature_families_add_columns_without_overwriting(spark):
    encoded_df = with_indicators(
        with_duration(with_fan_counts(make_flow_table(spark, [make_flow()])))
    )
    extra_families = [
        lambda _: {"protocol_anomaly": lit(7), "is_web": col("dst_port") == 80}
    ]
    result = with_derived_features(
        encoded_df, Thresholds(dict.fromkeys(RULE_PERCENTILES)), extra_families
    )
    assert_rows_equal(
        result.select("protocol_anomaly", "is_web", "potential_scan"), [(0, True, 0)]
    )


def test_vocabulary_uses_code_point_order_and_one_code_for_unseen_names(
    spark, as_if_large
):
    names = ["", "B", "a", "a ", "\uffff", "🛰"]
    train_df = create_constant_table(
        spark, [(name,) for name in [*names * 2, None]], "name string"
    )
    vocabulary = Vocabulary.fit(train_df, "name")
    test_df = create_constant_table(
        spark, [(name,) for name in [*names, "new", None]], "name string"
    )
    decoded_df = vocabulary.decode(
        vocabulary.encode(test_df, "name", "code"), "code", "again"
    )
    expected = [(name, code, name) for code, name in enumerate(names)]
    assert_rows_equal(decoded_df, [*expected, ("new", 6, None), (None, 6, None)])


def test_split_sizes_are_exact_and_do_not_depend_on_row_order(spark):
    class_sizes = {0: 203, 1: 13, 2: 2, None: 3}
    rows = list(
        enumerate(label for label, size in class_sizes.items() for _ in range(size))
    )
    split_df = with_split(create_constant_table(spark, rows, "flow_id long, label int"))
    test_counts = split_df.groupBy("label").agg(count_if(col("split") == "test"))
    assert_rows_equal(test_counts, [(0, 41), (1, 3), (2, 0), (None, 1)])
    folds = [(1, "train", fold, 2) for fold in range(5)]
    totals = [(1, None, None, 13), (1, "test", None, 3), (1, "train", None, 10)]
    assert_rows_equal(compute_subset_sizes(split_df).where("label = 1"), folds + totals)
    random.Random(0).shuffle(rows)
    shuffled_df = create_constant_table(
        spark, rows, "flow_id long, label int"
    ).repartition(3)
    assert_rows_equal(with_split(shuffled_df), split_df)


def test_unshuffled_folds_are_consecutive_ranges(spark):
    df = create_constant_table(
        spark, [(i, i % 2) for i in range(20)], "flow_id long, label int"
    )
    assert_rows_equal(
        with_folds(df, shuffle=False), [(i, i % 2, i // 4) for i in range(20)]
    )


def test_group_counts_align_with_zeros_for_missing_groups(spark):
    row_counts = create_constant_table(
        spark, [("a", 3), (None, 2)], "name string, rows long"
    )
    error_counts = create_constant_table(
        spark, [("b", 1), (None, 1)], "name string, errors long"
    )
    aligned_df = align_group_counts([row_counts, error_counts], ["name"])
    assert_rows_equal(aligned_df, [("a", 3, 0), ("b", 0, 1), (None, 2, 1)])
