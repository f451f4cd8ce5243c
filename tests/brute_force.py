"""Brute-force reference implementations used to verify the distributed algorithms."""

import csv
import re
import socket
import statistics
import struct
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

import numpy as np

from flowlantern.models.forest import ForestSettings
from flowlantern.schema import TRUTH_SCHEMA


def read_capture(path: str, data: bytes) -> tuple[tuple, list[tuple]]:
    """Parse a pcap file sequentially and return its inventory row and packets."""
    byte_order = {b"\xa1": ">"}.get(data[:1], "<")
    magic, link_type = (
        struct.unpack(f"{byte_order}I16xI", data[:24]) if len(data) >= 24 else (0, 0)
    )
    if magic not in (0xA1B2C3D4, 0xA1B23C4D) or link_type != 1:
        return (path, len(data), "unreadable", 0, 0, None, None), []
    offset = 24
    timestamps = []
    sizes = []
    packets = []
    while offset + 16 <= len(data):
        seconds, fraction, captured_len, original_len = struct.unpack_from(
            f"{byte_order}IIII", data, offset
        )
        if offset + 16 + captured_len > len(data):
            break
        timestamps.append(
            seconds * 1000 + fraction // (1000 if magic == 0xA1B2C3D4 else 10**6)
        )
        sizes.append(original_len)
        if header := _parse_ip_header(data[offset + 16 : offset + 16 + captured_len]):
            packets.append(
                (path, len(timestamps), timestamps[-1], *header, original_len)
            )
        offset += 16 + captured_len
    status = "ok" if offset == len(data) else "truncated"
    time_range = min(timestamps, default=None), max(timestamps, default=None)
    return (path, len(data), status, len(timestamps), sum(sizes), *time_range), packets


def _parse_ip_header(frame: bytes) -> tuple | None:
    remaining = frame[16:] if frame[12:14] == b"\x81\x00" else frame[12:]
    ether_type, ip = remaining[:2], remaining[2:]
    if ether_type == b"\x08\x00" and len(ip) >= 20:
        addresses = [socket.inet_ntoa(ip[i : i + 4]) for i in (12, 16)]
        protocol = ip[9]
        payload = b"" if int.from_bytes(ip[6:8]) % 8192 else ip[ip[0] % 16 * 4 :]
    elif ether_type == b"\x86\xdd" and len(ip) >= 40:
        addresses = [socket.inet_ntop(socket.AF_INET6, ip[i : i + 16]) for i in (8, 24)]
        protocol, payload = ip[6], ip[40:]
    else:
        return None
    has_ports = protocol in (6, 17) and len(payload) >= 4
    return (
        *addresses,
        *(struct.unpack_from(">HH", payload) if has_ports else (0, 0)),
        protocol,
    )


def read_attack_list(path: str, data: bytes) -> list[tuple]:
    """Parse an attack list CSV and return its valid rows."""
    lines = [
        next(csv.reader([line])) for line in data.decode().splitlines() if line.strip()
    ]
    rows = []
    for fields in (fields for fields in lines[1:] if len(fields) == len(lines[0])):
        record = dict(zip(lines[0], fields))
        numeric_fields = {
            name: record.get(name, "")
            for name in TRUTH_SCHEMA.names
            if "_ip" not in name
        }
        if all(
            re.fullmatch(" *[+-]?[0-9]+ *", text) for text in numeric_fields.values()
        ):
            values = [
                (
                    int(numeric_fields[name])
                    if name in numeric_fields
                    else record.get(name) or None
                )
                for name in TRUTH_SCHEMA.names
            ]
            rows.append((path, *values))
    return rows


def split_into_flows(
    packets: Iterable[tuple], idle_ms: int = 60_000, active_ms: float = 120_000
) -> list[list]:
    """Group packets into flows in a single pass, in timestamp order."""
    flows_by_conversation = defaultdict(list)
    for packet in sorted(packets, key=lambda packet: (packet[2], packet[1])):
        (
            capture_id,
            packet_number,
            ts_ms,
            src,
            dst,
            src_port,
            dst_port,
            protocol,
            size,
        ) = packet
        if None in (src, dst, protocol):
            continue
        endpoints = (src, src_port or 0), (dst, dst_port or 0)
        flows = flows_by_conversation[capture_id, protocol, frozenset(endpoints)]
        if (
            not flows
            or ts_ms - flows[-1][-1][2] >= idle_ms
            or ts_ms - flows[-1][0][2] >= active_ms
        ):
            flows.append([])
        flows[-1].append((capture_id, packet_number, ts_ms, *endpoints, protocol, size))
    return [flow for flows in flows_by_conversation.values() for flow in flows]


def flow_row(flow: list[tuple]) -> tuple:
    """Compute the counters and statistics for one flow from ``split_into_flows``."""
    capture_id, packet_number, start, src, dst, protocol, _ = flow[0]
    groups = flow, [p for p in flow if p[3] == src], [p for p in flow if p[3] != src]
    sizes = [[packet[6] for packet in group] for group in groups]
    inter_arrival_times = [
        [b[2] - a[2] for a, b in pairwise(group)] for group in groups
    ]
    moments = [
        float(moment)
        for values in sizes + inter_arrival_times
        for moment in (
            statistics.mean(values) if values else 0,
            statistics.stdev(values) if len(values) > 1 else 0,
        )
    ]
    counters = len(flow), sum(sizes[0]), start, flow[-1][2]
    return (
        capture_id,
        packet_number,
        src[0],
        dst[0],
        src[1],
        dst[1],
        protocol,
        *counters,
        *moments,
    )


def auc(rows: Iterable) -> float:
    """Compute ROC AUC: the fraction of (attack, normal) pairs ranked correctly. Ties count half."""
    rows = list(rows)
    attack_scores, normal_scores = (
        np.array([r.score for r in rows if r.label == label]) for label in (1, 0)
    )
    return float((np.sign(attack_scores[:, None] - normal_scores).mean() + 1) / 2)


def forest_score(
    nodes: Iterable, point: list[float], settings: ForestSettings
) -> float:
    """Average a point's tree scores, stopping at a leaf, ``max_depth`` or ``min_split``."""
    nodes_by_id = {(node.tree, node.node): node for node in nodes}
    tree_scores = []
    for tree in range(settings.trees):
        node = nodes_by_id[tree, 0]
        for _ in range(settings.max_depth):
            if node.left >= 0 and node.rows >= settings.min_split:
                goes_left = point[node.feature] <= node.threshold
                node = nodes_by_id[tree, node.left if goes_left else node.right]
        tree_scores.append(node.value)
    return statistics.mean(tree_scores)


def isolation_score(
    train: np.ndarray, point: np.ndarray, num_trees: int, sample_size: int
) -> float:
    """Compute a point's isolation forest score, building only its path through each random tree."""
    rng = np.random.default_rng(0)

    def average_path_length(num_rows: int) -> float:
        return (
            2 * sum(1 / i for i in range(1, num_rows)) - 2 * (num_rows - 1) / num_rows
        )

    total_path_length = 0.0
    for _ in range(num_trees):
        rows = train[rng.choice(len(train), sample_size, replace=False)]
        depth = 0
        while (
            depth < np.ceil(np.log2(sample_size))
            and (feature_ranges := np.ptp(rows, axis=0)).any()
        ):
            feature = rng.choice(np.flatnonzero(feature_ranges))
            threshold = rng.uniform(rows[:, feature].min(), rows[:, feature].max())
            rows = rows[
                (rows[:, feature] <= threshold) == (point[feature] <= threshold)
            ]
            depth = depth + 1
        total_path_length += depth + average_path_length(len(rows))
    return 2 ** (-total_path_length / num_trees / average_path_length(sample_size))
