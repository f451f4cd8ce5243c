"""Queries over a folder of capture files, which is unpacked from the ``capture_files`` archive."""

from pyspark.sql import DataFrame, SparkSession

from flowlantern.functions.vectors import feature_array
from flowlantern.plans.detection import build_detector
from flowlantern.plans.preparation import (
    extract_flows,
    prepare_dataset,
    write_raw_stage,
)
from flowlantern.runtime import new_shared_path, new_scratch_path
from flowlantern.schema import APPLICATION, CAPTURE_FLOW_KEY, IDENTIFIERS
from flowlantern.sources.captures import (
    list_captures,
    read_inventory,
    read_packets,
    restore_files,
)
from flowlantern.sources.ground_truth import ATTACK_LIST_SUFFIX, read_attack_lists
from flowlantern.sources.stages import StagedRun
from flowlantern.sources.tables import load_table, write_table


def _capture_folder(spark: SparkSession, data_dir: str, suffix: str = "") -> str:
    """Unpack the archive, optionally filtered by suffix, to a scratch folder; return its path."""
    folder = new_scratch_path(spark)
    archive = load_table(spark, data_dir, "capture_files")
    restore_files(archive.filter(archive.path.endswith(suffix)), folder)
    return folder


def capture_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each capture's size, time range and status, to find corrupt files before extraction."""
    return read_inventory(spark, _capture_folder(spark, data_dir))


def read_capture_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IP packet headers of all captures into one DataFrame."""
    return read_packets(spark, _capture_folder(spark, data_dir))


def read_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all attack lists into typed rows and write invalid lines to a quarantine table."""
    intervals, rejected = read_attack_lists(
        spark, _capture_folder(spark, data_dir, ATTACK_LIST_SUFFIX)
    )
    write_table(rejected, new_shared_path(spark, "rejected-truth"))
    return intervals


def rejected_truth_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid attack list lines with their rejection reasons, so they can be fixed."""
    return read_attack_lists(
        spark, _capture_folder(spark, data_dir, ATTACK_LIST_SUFFIX)
    ).rejected


def capture_extraction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each capture's status and flow count, to identify files that yield no flows."""
    files = list_captures(spark, _capture_folder(spark, data_dir))
    return extract_flows(files, load_table(spark, data_dir, "port_services")).report


def extract_capture_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the flows of all captures, write them to the raw stage and return them."""
    run = StagedRun(spark, new_shared_path(spark, "extraction"))
    services = load_table(spark, data_dir, "port_services")
    return write_raw_stage(
        run, list_captures(spark, _capture_folder(spark, data_dir)), services
    )


def prepare_flow_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five-stage pipeline on all captures and return the stored, labelled feature table."""
    folders = _capture_folder(spark, data_dir), new_shared_path(spark, "dataset")
    features, _ = prepare_dataset(
        spark, *folders, load_table(spark, data_dir, "port_services")
    )
    return features.select(
        *CAPTURE_FLOW_KEY,
        *IDENTIFIERS,
        APPLICATION,
        "label",
        feature_array().alias("features")
    )


def captures_to_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature store and a saved detector from captures, and return one row of metrics."""
    folders = _capture_folder(spark, data_dir), new_shared_path(spark, "detector")
    return build_detector(spark, *folders, load_table(spark, data_dir, "port_services"))
