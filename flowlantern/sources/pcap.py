"""Classic pcap parser: locate the records in a byte range and decode their fixed headers."""

import ipaddress
import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

FILE_HEADER_BYTES = 24
RECORD_HEADER_BYTES = 16
# Magic numbers for microsecond and nanosecond resolution, mapped to ticks per millisecond.
TICKS_PER_MS = {0xA1B2C3D4: 1_000, 0xA1B23C4D: 1_000_000}
LINK_ETHERNET = 1
ETHER_IPV4 = 0x0800
ETHER_VLAN = 0x8100
ETHER_IPV6 = 0x86DD
TCP, UDP = 6, 17
MAX_FRAME_BYTES = 262_144
MAX_PACKET_SIZE = 2**31 - 1
# Maximum bytes decoded per record: its header, Ethernet with a VLAN tag, IPv4 with options, ports.
_DECODED_BYTES = RECORD_HEADER_BYTES + 18 + 60 + 4


@dataclass(frozen=True)
class Records:
    """The complete records that start in a byte range; ``end`` is the next record's offset."""

    data: np.ndarray
    frame_at: np.ndarray
    ts_ms: np.ndarray
    stored_bytes: np.ndarray
    wire_bytes: np.ndarray
    end: int

    def __len__(self) -> int:
        return len(self.frame_at)


def _unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element ``i`` is the ``dtype`` value at byte offset ``i``."""
    return np.ndarray(len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=1)


class Capture:
    """An open capture file. It is ``readable`` if it has a valid Ethernet pcap header."""

    def __init__(self, file: pa.NativeFile, size: int):
        self._file, self._size = file, size
        self._order = "<"
        self._ticks_per_ms = 1
        self.readable = False
        if size >= FILE_HEADER_BYTES:
            header = file.read_at(FILE_HEADER_BYTES, 0)
            for byte_order in "<>":
                magic, link_type = struct.unpack(f"{byte_order}I16xI", header)
                if magic in TICKS_PER_MS and link_type == LINK_ETHERNET:
                    self._order = byte_order
                    self._ticks_per_ms = TICKS_PER_MS[magic]
                    self.readable = True

    def _read(self, start: int, stop: int) -> np.ndarray:
        """Read a byte range plus any headers that extend past it, zero-padding at EOF."""
        length = max(stop - start, 0) + _DECODED_BYTES
        data = self._file.read_at(min(length, self._size - start), start)
        return np.frombuffer(data.ljust(length, b"\0"), np.uint8)

    def records(self, start: int, stop: int) -> Records:
        """Parse records from the record boundary ``start`` until ``stop`` or a truncated record."""
        data = self._read(start, stop)
        unpack_caplen = struct.Struct(f"{self._order}8xI").unpack_from
        view = memoryview(data)
        limit = stop - start
        remaining_bytes = self._size - start
        record_offsets, offset = [], 0
        while offset < limit:
            next_offset = offset + RECORD_HEADER_BYTES + unpack_caplen(view, offset)[0]
            if next_offset > remaining_bytes:
                break
            record_offsets.append(offset)
            offset = next_offset
        offsets = np.array(record_offsets, np.int64)
        u32 = _unaligned_view(data, f"{self._order}u4")
        seconds, ticks, caplen, wirelen = (
            u32[offsets + 4 * i].astype(np.int64) for i in range(4)
        )
        ts_ms = seconds * 1000 + ticks // self._ticks_per_ms
        return Records(
            data, offsets + RECORD_HEADER_BYTES, ts_ms, caplen, wirelen, start + offset
        )

    def guess_record_start(self, start: int, min_records: int = 8) -> int:
        """Find the first offset from ``start`` with ``min_records`` consecutive plausible records.

        The format has no sync markers, so the result can be wrong and the caller must verify it.
        """
        data = self._read(start, min(start + 2 * MAX_FRAME_BYTES, self._size))
        u32 = _unaligned_view(data, f"{self._order}u4")
        seconds = u32[:-12]
        ticks = u32[4:-8]
        caplen = u32[8:-4]
        wirelen = u32[12:]
        plausible = (
            (ticks < 1000 * self._ticks_per_ms) & (caplen > 0) & (caplen <= wirelen)
        )
        plausible &= wirelen <= MAX_FRAME_BYTES
        plausible[-1] = False
        candidates = cursors = np.flatnonzero(plausible)
        for _ in range(min_records - 1):
            cursors = np.minimum(
                cursors + RECORD_HEADER_BYTES + caplen[cursors], len(plausible) - 1
            )
            within_day = (
                np.abs(seconds[cursors].astype(np.int64) - seconds[candidates]) < 86_400
            )
            candidates = candidates[plausible[cursors] & within_day]
            cursors = cursors[plausible[cursors] & within_day]
        return start + int(candidates[0]) if len(candidates) else start


def _format_addresses(
    data: np.ndarray, offsets: np.ndarray, is_ipv6: np.ndarray
) -> pa.Array:
    """Return the IP addresses at ``offsets`` as strings, formatting each distinct address once."""
    addresses = []
    indices = np.zeros(len(offsets), np.int64)
    for mask, dtype in ((~is_ipv6, "=u4"), (is_ipv6, "V16")):
        distinct, inverse = np.unique(
            _unaligned_view(data, dtype)[offsets[mask]], return_inverse=True
        )
        indices[mask] = inverse + len(addresses)
        addresses += [
            str(ipaddress.ip_address(address.tobytes())) for address in distinct
        ]
    return pa.array(addresses, pa.string()).take(indices)


def decode_ip_packets(
    records: Records, first_packet_no: int
) -> dict[str, np.ndarray | pa.Array]:
    """Decode header columns from the records that contain a complete IPv4 or IPv6 header.

    Ports are 0 unless the packet is TCP or UDP, has fragment offset 0, and its ports were captured.
    """
    data = records.data
    u16 = _unaligned_view(records.data, ">u2")
    ip_offsets = records.frame_at + np.where(
        u16[records.frame_at + 12] == ETHER_VLAN, 18, 14
    )
    ip_bytes = records.frame_at + records.stored_bytes - ip_offsets
    is_ipv4 = (u16[ip_offsets - 2] == ETHER_IPV4) & (ip_bytes >= 20)
    is_ipv6 = (u16[ip_offsets - 2] == ETHER_IPV6) & (ip_bytes >= 40)
    ip_indices = np.flatnonzero(is_ipv4 | is_ipv6)
    ip_offsets = ip_offsets[ip_indices]
    ip_bytes = ip_bytes[ip_indices]
    is_ipv6 = is_ipv6[ip_indices]

    protocol = data[ip_offsets + np.where(is_ipv6, 6, 9)]
    header_bytes = np.where(is_ipv6, 40, 4 * (data[ip_offsets] & 0x0F))
    is_first_fragment = is_ipv6 | (u16[ip_offsets + 6] & 0x1FFF == 0)
    has_ports = (
        np.isin(protocol, (TCP, UDP))
        & is_first_fragment
        & (ip_bytes >= header_bytes + 4)
    )
    return {
        "packet_no": first_packet_no + ip_indices,
        "ts_ms": records.ts_ms[ip_indices],
        "src_ip": _format_addresses(
            data, ip_offsets + np.where(is_ipv6, 8, 12), is_ipv6
        ),
        "dst_ip": _format_addresses(
            data, ip_offsets + np.where(is_ipv6, 24, 16), is_ipv6
        ),
        "src_port": (u16[ip_offsets + header_bytes] * has_ports).astype(np.int32),
        "dst_port": (u16[ip_offsets + header_bytes + 2] * has_ports).astype(np.int32),
        "protocol": protocol.astype(np.int32),
        "size": records.wire_bytes[ip_indices]
        .clip(max=MAX_PACKET_SIZE)
        .astype(np.int32),
    }
