"""Column expressions for IP addresses, ports and protocols."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substring_index, trim, when

from flowlantern.schema import (
    COMMON_PROTOCOLS,
    FIRST_SEEN,
    IP_CLASSES,
    LAST_SEEN,
    OTHER_PROTOCOL,
    PORT_CLASSES,
    UNKNOWN_CLASS,
)

_OCTET = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a decimal integer, ignoring surrounding spaces; null if invalid or on overflow."""
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), trim(text).try_cast(data_type))


def first_octet(address: Column) -> Column:
    """Parse the integer before the first dot; null for IPv6 and malformed addresses."""
    return parse_integer(substring_index(address, ".", 1))


def _range_name(value: Column, ranges: Mapping[str, tuple[int, int]]) -> Column:
    cases = [
        when(value.between(low, high), name) for name, (low, high) in ranges.items()
    ]
    return coalesce(*cases, lit(UNKNOWN_CLASS))


def octet_class(octet: Column) -> Column:
    """Map a first octet to its address class (``a`` to ``e``), or ``unknown``."""
    return _range_name(octet, IP_CLASSES)


def ip_class(address: Column) -> Column:
    """Map an IPv4 address to its class (``a`` to ``e``), or ``unknown``."""
    return octet_class(first_octet(address))


def port_class(port: Column) -> Column:
    """Return ``well_known``, ``registered`` or ``dynamic``; ``unknown`` if null or out of range."""
    return _range_name(port, PORT_CLASSES)


def protocol_bucket(protocol: Column, keep: Sequence[int] = COMMON_PROTOCOLS) -> Column:
    """Return the protocol number if it is in ``keep``, otherwise 0."""
    return when(protocol.isin(*keep), protocol).otherwise(OTHER_PROTOCOL)


def usable_address(address: Column) -> Column:
    """Return true for a valid dotted IPv4 address or any string containing a colon (IPv6)."""
    is_ipv4 = address.rlike(rf"\A{_OCTET}(\.{_OCTET}){{3}}\z")
    return address.isNotNull() & (address.contains(":") | is_ipv4)


def is_valid_port(port: Column) -> Column:
    """Return true for a non-null port from 0 to 65535."""
    return port.isNotNull() & port.between(0, 65535)


def flow_duration() -> Column:
    """Return the milliseconds between a flow's first and last packets."""
    return col(LAST_SEEN) - col(FIRST_SEEN)
