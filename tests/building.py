"""Test data builders. All hosts, traffic and attacks are synthetic."""

import ipaddress
import random
import struct
from collections.abc import Iterable
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowlantern.operators.relational import create_constant_table
from flowlantern.schema import (
    BYTES,
    FIRST_SEEN,
    FLOW_SCHEMA,
    LAST_SEEN,
    PACKETS,
    STATISTICS,
)

ODD_NAMES = (
    None,
    "",
    "NULL",
    "HTTP",
    "http",
    "HTTP ",
    " padded ",
    'comma, "quotes"',
    'back\\slash\\"/a=b',
    "line\nbreak\r\nand\rreturn",
    "#hash\t\0",
    "Télémètre 測定器 \u2028 🛰",
    "long" * 300,
)


def table(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Build a DataFrame from dicts, filling missing columns with null."""
    return create_constant_table(
        spark, [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def make_flow(start: int = 0, end: int | None = None, **overrides: object) -> dict:
    """Build a valid flow record with optional field overrides."""
    end = start if end is None else end
    return {
        "src_ip": "10.0.0.1",
        "dst_ip": "10.0.0.2",
        "src_port": 40_000,
        "dst_port": 80,
        "protocol": 6,
        PACKETS: 10,
        BYTES: 1000,
        FIRST_SEEN: start,
        LAST_SEEN: end,
        "received_ms": end,
        **dict.fromkeys(STATISTICS, 1.0),
        **overrides,
    }


def make_flow_table(spark: SparkSession, flows: Iterable[dict]) -> DataFrame:
    """Build a flow DataFrame with sequential IDs starting at 0."""
    return table(
        spark, [{"flow_id": i, **row} for i, row in enumerate(flows)], FLOW_SCHEMA
    )


def write_data_folder(folder: Path, **tables: DataFrame) -> str:
    """Write the tables in the layout the built-in queries expect and return the folder path."""
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def make_matrix(
    spark: SparkSession, points: np.ndarray, labels: Iterable[int], first_id: int = 0
) -> DataFrame:
    """Build a feature matrix with rows assigned round-robin to five folds."""
    rows = [
        (first_id + i, int(label), i % 5, [float(value) for value in point])
        for i, (point, label) in enumerate(zip(points, labels, strict=True))
    ]
    return create_constant_table(
        spark, rows, "flow_id long, label int, fold int, features array<double>"
    )


def make_frame(
    src: str = "10.0.0.1",
    dst: str = "10.0.0.2",
    ports: tuple[int, int] = (40_000, 80),
    protocol: int = 6,
    vlans: int = 0,
    options: int = 0,
    fragment: int = 0,
) -> bytes:
    """Build a packet's Ethernet header, IP header and transport ports."""
    addresses = ipaddress.ip_address(src).packed + ipaddress.ip_address(dst).packed
    if ":" in src:
        network_header = (
            struct.pack(">HIHBB", 0x86DD, 6 << 28, 0, protocol, 64) + addresses
        )
    else:
        fixed_fields = struct.pack(
            ">HB5xHBB2x", 0x0800, 0x45 + options, fragment, 64, protocol
        )
        network_header = fixed_fields + addresses + b"\1" * 4 * options
    return (
        b"\2" * 12 + b"\x81\0\0\7" * vlans + network_header + struct.pack(">HH", *ports)
    )


def make_capture(
    records: Iterable[tuple[int, bytes]],
    byte_order: str = "<",
    nanoseconds: bool = False,
    link: int = 1,
) -> bytes:
    """Build a pcap file from (ts_ms, frame) records. Wire length is frame length plus 100 bytes."""
    magic, ticks_per_ms = (0xA1B23C4D, 10**6) if nanoseconds else (0xA1B2C3D4, 10**3)
    parts = [struct.pack(f"{byte_order}IHHIIII", magic, 2, 4, 0, 0, 65_535, link)]
    for ts_ms, frame in records:
        fraction = (ts_ms % 1000 + 1) * ticks_per_ms - 1
        header = struct.pack(
            f"{byte_order}IIII", ts_ms // 1000, fraction, len(frame), len(frame) + 100
        )
        parts += [header, frame]
    return b"".join(parts)


def make_random_packets(rng: random.Random, idle_ms: int) -> list[tuple]:
    """Generate shuffled packets with tied timestamps, duplicates and nulls.

    Some conversations never go idle.
    """
    rows = []
    for conversation in range(14):
        endpoints = [
            ("10.0.0.1", conversation or None),
            (f"10.0.0.{1 + conversation % 2}", 0),
        ]
        gaps = [0, 1, 1, 2, idle_ms - 1] + [idle_ms, 9 * idle_ms] * (
            conversation % 3 == 1
        )
        ts_ms = rng.randrange(-300, 300)
        for _ in range(rng.choice([1, 2, 7, 40, 400]) if conversation > 3 else 400):
            ts_ms += rng.choice(gaps)
            (src, src_port), (dst, dst_port) = rng.sample(endpoints, 2)
            protocol = 6 if rng.random() > 0.01 else None
            header = src, dst, src_port, dst_port, protocol, rng.randrange(60, 1500)
            rows.append(
                (f"tap{conversation % 2}", len(rows) * 7919 % 100_003, ts_ms, *header)
            )
    rows += rng.sample(rows, 50)
    rng.shuffle(rows)
    return rows


def make_flows_triggering_all_rules() -> list[dict]:
    """Generate benign traffic plus a scan, a DDoS attack, an exfiltration and a few edge cases."""
    rng = random.Random(4)

    def make_random_flow(start: int, **overrides: object) -> dict:
        measures = {name: rng.uniform(50, 500) for name in STATISTICS}
        measures |= {PACKETS: rng.randrange(10, 99), BYTES: rng.randrange(1000, 9999)}
        return make_flow(start, start + rng.randrange(100, 999), **measures | overrides)

    return [
        *[make_random_flow(i * 20_000) for i in range(10, 300)],
        *[
            make_random_flow(
                4000, src_ip="scanner", dst_ip=f"10.1.0.{i}", received_ms=10**7
            )
            for i in range(4)
        ],
        make_flow(0, dst_ip="scanner", **{PACKETS: 1}),
        *[
            make_random_flow(
                50_000,
                src_ip=f"192.0.2.{i}",
                bidirectional_mean_piat_ms=0.1,
                **{PACKETS: 5000},
            )
            for i in range(3)
        ],
        make_random_flow(
            70_000, src2dst_mean_ps=1500.0, dst2src_mean_ps=1.0, **{BYTES: 10**7}
        ),
        make_random_flow(90_000, dst_ip="224.0.0.1", **{PACKETS: 5000}),
        make_random_flow(110_000, protocol=17, dst_port=53, **{PACKETS: 1}),
        make_random_flow(
            130_000, protocol=47, src_port=None, **dict.fromkeys(STATISTICS)
        ),
    ]
