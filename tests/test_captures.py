import random
from collections import Counter
from itertools import product

import pyarrow.parquet
import pytest

from flowlantern.operators.relational import create_constant_table
from flowlantern.queries import captures
from flowlantern.runtime import materialize
from flowlantern.schema import APPLICATION
from flowlantern.sources import ground_truth
from flowlantern.sources.captures import (
    list_captures,
    read_inventory,
    read_packets,
    restore_files,
    scan_captures,
    build_inventory,
    extract_packets,
)
from flowlantern.sources.ground_truth import read_attack_lists
from flowlantern.sources.listing import compute_fingerprint
from tests import brute_force
from tests.building import make_capture, write_data_folder, make_frame
from tests.comparing import assert_rows_equal


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_headers_are_decoded_in_every_byte_order_and_resolution(spark, tmp_path):
    hosts = "10.0.0.1", "10.0.0.2"
    frames = {
        make_frame(): (*hosts, 40_000, 80, 6),
        b"\2" * 12 + b"\x08\x06" + bytes(28): None,
        make_frame(vlans=1, options=10, protocol=17): (*hosts, 40_000, 80, 17),
        make_frame(vlans=2): None,
        make_frame(fragment=0x2000): (*hosts, 40_000, 80, 6),
        make_frame(fragment=185): (*hosts, 0, 0, 6),
        make_frame(protocol=132): (*hosts, 0, 0, 132),
        make_frame("2001:db8:0:0:1:0:0:1", "fe80::1"): (
            "2001:db8::1:0:0:1",
            "fe80::1",
            40_000,
            80,
            6,
        ),
        make_frame("::1", "::2")[:53]: None,
        make_frame()[:33]: None,
        make_frame()[:37]: (*hosts, 0, 0, 6),
        b"": None,
    }
    records = [(5000 - i, data) for i, data in enumerate(frames)]
    files = {
        f"{i}.pcap": make_capture(records, byte_order, nanoseconds)
        for i, (byte_order, nanoseconds) in enumerate(product("<>", (False, True)))
    }
    expected = [
        (name, i + 1, 5000 - i, *header, len(data) + 100)
        for name in files
        for i, (data, header) in enumerate(frames.items())
        if header
    ]
    assert_rows_equal(read_packets(spark, write_files(tmp_path, files)), expected)


def test_inventory_lists_only_captures_and_reports_status(spark, tmp_path):
    pcap = make_capture([(2000, make_frame()), (1000, make_frame())])
    # Several of these files are intentionally corrupt.
    files = {
        "_a b%20+c:d.pcap": pcap,
        "in_frame.pcap": pcap[:-1],
        "in_header.pcap": pcap + b"\0",
        "header_only.pcap": pcap[:24],
        "short.pcap": pcap[:23],
        "empty.pcap": b"",
        "radio.pcap": make_capture([], link=105),
        **dict.fromkeys(
            ("a.PCAP", "a.pcap.tmp", "old/a.pcap", "folder.pcap/a.pcap"), pcap
        ),
    }
    assert_rows_equal(
        read_inventory(spark, write_files(tmp_path / "with space", files)),
        [
            ("_a b%20+c:d.pcap", 132, "ok", 2, 276, 1000, 2000),
            ("in_frame.pcap", 131, "truncated", 1, 138, 2000, 2000),
            ("in_header.pcap", 133, "truncated", 2, 276, 1000, 2000),
            ("header_only.pcap", 24, "ok", 0, 0, None, None),
            ("short.pcap", 23, "unreadable", 0, 0, None, None),
            ("empty.pcap", 0, "unreadable", 0, 0, None, None),
            ("radio.pcap", 24, "unreadable", 0, 0, None, None),
        ],
    )


@pytest.mark.parametrize("range_bytes", [97, 2000])
def test_byte_range_reads_match_sequential_reads(spark, tmp_path, range_bytes):
    rng = random.Random(1)
    # Pcap records embedded in a payload cause false matches in record boundary detection.
    embedded_records = make_capture([(7, make_frame("10.9.9.9"))] * 12)[24:]
    payloads = [b"", bytes(300), embedded_records, rng.randbytes(41)]
    pcap = make_capture(
        [(i, make_frame(ports=(i, 80)) + rng.choice(payloads)) for i in range(80)], ">"
    )
    files = {
        "whole.pcap": pcap,
        "cut.pcap": pcap[:9000],
        "text.pcap": b"no capture " * 500,
    }
    listing = list_captures(spark, write_files(tmp_path, files))
    scan = materialize(scan_captures(listing, range_bytes=range_bytes))
    expected = [brute_force.read_capture(*file) for file in files.items()]
    assert_rows_equal(build_inventory(scan), [(*summary, 0) for summary, _ in expected])
    assert_rows_equal(
        extract_packets(scan), [packet for _, packets in expected for packet in packets]
    )


def test_empty_folder_returns_empty_dataframes(spark, tmp_path):
    assert read_packets(spark, str(tmp_path)).isEmpty()
    assert all(df.isEmpty() for df in read_attack_lists(spark, str(tmp_path)))


def test_attack_lists_are_parsed_by_header_and_malformed_lines_rejected(
    spark, tmp_path
):
    header = "protocol,dst_port,src_port,last_timestamp_ms,first_timestamp_ms,src_ip"
    valid = [
        '6, 80 ,-1,1,2,"a,""b"""',
        '"6","80","70000","9","8",',
        '"6","80","70000","9","8",',
    ]
    # These lines are intentionally malformed.
    malformed = [
        "tcp,80,1,1,1,a",
        "6,80,1,1,1",
        "6,80,1,1,1,a,b",
        "6,2147483648,1,1,1,a",
        header,
    ]
    malformed += ["6,80,1.0,1,1,a", "6,80,1,,1,a", '6,80,1,1,1,"open', "6,\t80,1,1,1,a"]
    files = {
        "flows/a +%41.gt": "\r\n".join(
            ["\ufeff" + header, "", *malformed, "  ", *valid]
        ).encode(),
        "flows/deep/b.gt": b"src_port,dst_port,protocol,dst_ip,"
        b"first_timestamp_ms,last_timestamp_ms\n1,2,3, x ,4,5\n",
        "flows/empty.gt": b"",
        "elsewhere.gt": f"{header}\n{valid[0]}".encode(),
    }
    intervals, rejected_df = read_attack_lists(
        spark, write_files(tmp_path / "with space", files)
    )
    assert_rows_equal(
        intervals,
        [
            ("flows/a +%41.gt", 2, 1, 'a,"b"', None, -1, 80, 6),
            *[("flows/a +%41.gt", 8, 9, None, None, 70_000, 80, 6)] * 2,
            ("flows/deep/b.gt", 4, 5, None, " x ", 1, 2, 3),
        ],
    )
    assert_rows_equal(
        rejected_df.select("path", "line"),
        [("flows/a +%41.gt", line) for line in malformed],
    )


def test_oversized_record_length_is_clipped_and_reported(spark, tmp_path):
    # Intentionally corrupt the original length field of the only record.
    pcap = make_capture([(0, make_frame())])
    folder = write_files(tmp_path, {"a.pcap": pcap[:36] + b"\xff" * 4 + pcap[40:]})
    scan = scan_captures(list_captures(spark, folder))
    assert build_inventory(scan).first().clipped_records == 1
    assert extract_packets(scan).first().size == 2**31 - 1


def test_all_captures_in_large_folder_are_listed_and_read(spark, tmp_path):
    files = {f"{i}.pcap": make_capture([(i, make_frame())]) for i in range(12_000)}
    listing = list_captures(spark, write_files(tmp_path, files))
    packets = extract_packets(scan_captures(listing))
    assert_rows_equal(packets.select("capture_id"), [(name,) for name in files])

    write_files(tmp_path, {"7.pcap": make_capture([])})
    assert compute_fingerprint(
        list_captures(spark, str(tmp_path))
    ) != compute_fingerprint(listing)


def test_attack_lists_with_hidden_or_special_filenames_are_read(spark, tmp_path):
    names = ["a.gt", "_b.gt", ".c.gt", "_old/d.gt", "day 12:00.gt", "e[1]{2}*.gt"]
    header = "src_port,dst_port,protocol,first_timestamp_ms,last_timestamp_ms"
    files = {
        f"flows/{name}": f"{header}\n{n},80,6,0,9".encode()
        for n, name in enumerate(names)
    }
    files["_tap.pcap"] = make_capture(
        [(5, make_frame(ports=(port, 80))) for port in range(7)]
    )
    folder = write_data_folder(
        tmp_path,
        capture_files=create_constant_table(
            spark, files.items(), "path string, content binary"
        ),
        port_services=create_constant_table(
            spark, [], f"port int, protocol int, {APPLICATION} string"
        ),
    )
    result = captures.read_ground_truth(spark, folder).select("src_port", "path")
    assert_rows_equal(
        result, [(port, f"flows/{name}") for port, name in enumerate(names)]
    )
    labelled_df = captures.prepare_flow_dataset(spark, folder).select(
        "src_port", "label"
    )
    assert_rows_equal(labelled_df, [(port, int(port < 6)) for port in range(7)])


@pytest.mark.parametrize("range_bytes", [7, 500])
def test_attack_list_header_applies_to_all_byte_ranges(
    spark, tmp_path, monkeypatch, range_bytes
):
    lines = ["src_port,dst_port,protocol,first_timestamp_ms,last_timestamp_ms"]
    lines += [f"{port},80,6,0,1" for port in range(300)]
    folder = write_files(tmp_path, {"flows/long.gt": "\n".join(lines).encode()})
    monkeypatch.setattr(ground_truth, "RANGE_BYTES", range_bytes)
    intervals, rejected_df = read_attack_lists(spark, folder)
    assert_rows_equal(intervals.select("src_port"), [(port,) for port in range(300)])
    assert rejected_df.isEmpty()


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    archive = create_constant_table(
        spark, [("../escaped.pcap", b"")], "path string, content binary"
    )
    with pytest.raises(Exception, match="would leave the folder"):
        restore_files(archive, str(tmp_path / "inner"))
    assert not (tmp_path / "escaped.pcap").exists()


def test_capture_queries_match_sequential_reference(spark, data_dir):
    archive = pyarrow.parquet.read_table(
        f"{data_dir}/capture_files.parquet"
    ).to_pydict()
    files = list(zip(archive["path"], archive["content"]))
    root_files = [file for file in files if "/" not in file[0]]
    parsed = [
        brute_force.read_capture(*file)
        for file in root_files
        if file[0].endswith(".pcap")
    ]
    packets = [packet for _, packets in parsed for packet in packets]
    attack_lists = [
        brute_force.read_attack_list(*file) for file in files if file[0].endswith(".gt")
    ]

    assert_rows_equal(
        captures.capture_inventory(spark, data_dir), [summary for summary, _ in parsed]
    )
    assert_rows_equal(captures.read_capture_packets(spark, data_dir), packets)
    assert_rows_equal(
        captures.read_ground_truth(spark, data_dir), sum(attack_lists, [])
    )
    flows = list(map(brute_force.flow_row, brute_force.split_into_flows(packets)))
    assert_rows_equal(
        captures.extract_capture_flows(spark, data_dir).drop(APPLICATION), flows
    )

    flows_per_file = Counter(flow[0] for flow in flows)
    report = captures.capture_extraction_report(spark, data_dir)
    assert_rows_equal(
        report, [(*summary, 0, flows_per_file[summary[0]]) for summary, _ in parsed]
    )
    lines = [
        line
        for path, data in files
        if path.endswith(".gt")
        for line in data.splitlines()[1:]
    ]
    malformed_count = sum(bool(line.strip()) for line in lines) - sum(
        map(len, attack_lists)
    )
    assert captures.rejected_truth_lines(spark, data_dir).count() == malformed_count
