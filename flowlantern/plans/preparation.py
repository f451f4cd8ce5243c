"""Build the labelled feature table from captures or metered flows in five CSV stages.

raw -> enriched (fan counts) -> labelled -> encoded (indicators, z-scores) -> final (derived)
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from flowlantern.operators.applications import with_application
from flowlantern.operators.assembly import Timeouts, assemble_flows
from flowlantern.operators.encoding import with_duration, with_indicators
from flowlantern.operators.fan import WINDOW_S, half_window_ms, with_fan_counts
from flowlantern.operators.features import Thresholds, with_derived_features
from flowlantern.operators.labels import PORT_KEYS, REPORT_END, REPORT_START, with_label
from flowlantern.operators.quality import select_flow_columns, preview
from flowlantern.operators.scaling import Scaler
from flowlantern.runtime import materialize, materialize_columnar
from flowlantern.schema import (
    APPLICATION,
    CAPTURE_FLOW_KEY,
    CAPTURE_FLOW_SCHEMA,
    FAN_COUNTS,
    FEATURES,
    FIRST_SEEN,
    IDENTIFIERS,
    INDICATORS,
    LAST_SEEN,
    MEASURES,
    RAW_FIELDS,
    build_schema,
)
from flowlantern.sources.captures import (
    list_captures,
    scan_captures,
    build_inventory,
    extract_packets,
)
from flowlantern.sources.ground_truth import list_attack_lists, parse_attack_lists
from flowlantern.sources.listing import compute_fingerprint
from flowlantern.sources.stages import StagedRun
from flowlantern.sources.tables import write_table


class ExtractionResult(NamedTuple):
    """Raw ``flows`` from captures, and a ``report`` of each file's status and flow count."""

    flows: DataFrame
    report: DataFrame


def meter_packets(
    packets: DataFrame, services: DataFrame, timeouts: Timeouts = Timeouts()
) -> DataFrame:
    """Assemble packets into raw flow records and look up application names by port."""
    flows = with_application(assemble_flows(packets, timeouts), services)
    return select_flow_columns(flows, CAPTURE_FLOW_KEY)


def extract_flows(
    captures: DataFrame, services: DataFrame, timeouts: Timeouts = Timeouts()
) -> ExtractionResult:
    """Extract flows from the listed capture files, reading each file once."""
    scan = materialize_columnar(scan_captures(captures))
    flows = materialize(meter_packets(extract_packets(scan), services, timeouts))
    counts = flows.groupBy(col("capture_id").alias("path")).agg(
        count("*").alias("flows")
    )
    report = build_inventory(scan).join(counts, "path", "left").fillna(0, ["flows"])
    return ExtractionResult(flows, report)


def label_packets(
    packets: DataFrame, services: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Assemble decoded packets into flows with applications, cross-capture fan counts and labels."""
    flows = materialize(meter_packets(packets, services))
    return with_label(with_fan_counts(flows), ground_truth, looked_up=flows)


def preview_labelled(
    flows: DataFrame, ground_truth: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` flows with the same fan counts and labels as a full run.

    The preview flows are collected first. Predicate pushdown then restricts the scans to flows
    that share their hosts and time windows, and to the matching attack reports.
    """
    records = select_flow_columns(flows)
    radius_ms = half_window_ms(WINDOW_S)
    flow_keys = records.select("flow_id", *IDENTIFIERS, "protocol")
    preview_rows = preview(flow_keys, limit).collect()
    flow_filter = lit(False)
    report_filter = lit(False)
    for flow in preview_rows:
        hosts = (flow.src_ip, flow.dst_ip)
        start = flow[FIRST_SEEN]
        end = flow[LAST_SEEN]
        shares_host = col("src_ip").isin(*hosts) | col("dst_ip").isin(*hosts)
        flow_filter |= shares_host & col(FIRST_SEEN).between(
            start - radius_ms, start + radius_ms
        )
        overlaps = (col(REPORT_START) <= end) & (col(REPORT_END) >= start)
        report_filter |= reduce(
            and_, [col(key) == flow[key] for key in PORT_KEYS], overlaps
        )
    nearby_flows = records.filter(flow_filter)
    preview_flows = with_fan_counts(nearby_flows).filter(
        col("flow_id").isin([flow.flow_id for flow in preview_rows])
    )
    return with_label(
        preview_flows, ground_truth.filter(report_filter), looked_up=nearby_flows
    ).orderBy("flow_id")


def compute_flow_features(
    flows: DataFrame, derive_on_scaled: bool = True, fit_on: Column | str = "true"
) -> DataFrame:
    """Compute all 66 features from raw flow records without writing stage outputs.

    By default the measures are scaled first, so ratios are computed on z-scores. Otherwise the
    derived features keep their physical meaning, such as bytes per packet. Means, standard
    deviations and percentiles are fitted on rows matching ``fit_on``, which can exclude test rows
    to prevent data leakage.
    """
    enriched = with_duration(materialize_columnar(with_fan_counts(flows)))
    scaler = Scaler.fit(enriched.filter(fit_on), MEASURES)
    encoded = with_indicators(scaler.apply(enriched) if derive_on_scaled else enriched)
    derived = with_derived_features(encoded, Thresholds.fit(encoded.filter(fit_on)))
    return derived if derive_on_scaled else scaler.apply(derived)


def write_raw_stage(
    run: StagedRun,
    captures: DataFrame,
    services: DataFrame,
    timeouts: Timeouts = Timeouts(),
) -> DataFrame:
    """Write the listed captures' flows to ``raw`` and each file's status to ``capture_report``."""

    def extract() -> DataFrame:
        flows, report = extract_flows(captures, services, timeouts)
        write_table(report, f"{run.folder}/capture_report")
        return flows

    return run.csv("raw", CAPTURE_FLOW_SCHEMA, extract)


def _encode_features(labelled: DataFrame) -> DataFrame:
    flows = with_duration(labelled)
    return with_indicators(Scaler.fit(flows, MEASURES).apply(flows))


def _derive_features(encoded: DataFrame) -> DataFrame:
    return with_derived_features(encoded, Thresholds.fit(encoded))


def write_feature_stages(
    run: StagedRun,
    flows: DataFrame,
    read_ground_truth: Callable[[], DataFrame],
    key: Sequence[str] = ("flow_id",),
    window_s: float = WINDOW_S,
) -> DataFrame:
    """Write the four stages that follow ``raw``, each computed from the previous stage."""
    enriched_columns = (*key, *RAW_FIELDS, *FAN_COUNTS)
    metadata_columns = (*key, *IDENTIFIERS, APPLICATION, "label")
    stages = (
        (
            "enriched",
            build_schema(enriched_columns),
            lambda df: with_fan_counts(df, window_s),
        ),
        (
            "labelled",
            build_schema((*enriched_columns, "label")),
            lambda df: with_label(df, read_ground_truth()),
        ),
        (
            "encoded",
            build_schema((*metadata_columns, *MEASURES, *INDICATORS), scaled=True),
            _encode_features,
        ),
        (
            "final",
            build_schema((*metadata_columns, *FEATURES), scaled=True),
            _derive_features,
        ),
    )
    for name, schema, transform in stages:
        flows = run.csv(
            name, schema, partial(transform, flows), columnar=name != "final"
        )
    return flows


def build_features(
    flows: DataFrame, ground_truth: DataFrame, output_folder: str
) -> DataFrame:
    """Build the feature table from metered flows, overwriting every stage in ``output_folder``."""
    run = StagedRun(flows.sparkSession, output_folder)
    return write_feature_stages(run, select_flow_columns(flows), lambda: ground_truth)


class PreparationResult(NamedTuple):
    """The final ``features`` and the ``run`` that produced them, which accepts further stages."""

    features: DataFrame
    run: StagedRun


def prepare_dataset(
    spark: SparkSession,
    captures_folder: str,
    output_folder: str,
    services: DataFrame,
    timeouts: Timeouts = Timeouts(),
    window_s: float = WINDOW_S,
) -> PreparationResult:
    """Build the labelled feature table from a folder of captures and attack lists.

    A rerun with the same files and settings resumes after the last completed stage.
    """
    captures = list_captures(spark, captures_folder)
    attack_lists = list_attack_lists(spark, captures_folder)

    def read_ground_truth() -> DataFrame:
        intervals, rejected = parse_attack_lists(attack_lists)
        write_table(rejected, f"{output_folder}/rejected_truth")
        return materialize(intervals)

    services_hash = (
        services.distinct().agg(bit_xor(xxhash64(*services.columns))).first()[0]
    )
    fingerprint = f"{compute_fingerprint(captures.union(attack_lists))} {services_hash} {timeouts} {window_s}"
    run = StagedRun(spark, output_folder, resume=True, inputs=fingerprint)
    raw = write_raw_stage(run, captures, services, timeouts)
    return PreparationResult(
        write_feature_stages(run, raw, read_ground_truth, CAPTURE_FLOW_KEY, window_s),
        run,
    )
