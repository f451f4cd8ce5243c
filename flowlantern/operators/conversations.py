"""Group packets into conversations: both directions of a five-tuple within one capture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

CONVERSATION_KEY = ("capture_id", "protocol", "a_ip", "a_port", "b_ip", "b_port")


def is_ip_packet() -> Column:
    """Return whether a packet has both IP addresses and a protocol, as conversations require."""
    return (
        col("src_ip").isNotNull()
        & col("dst_ip").isNotNull()
        & col("protocol").isNotNull()
    )


def with_conversation_key(packets: DataFrame) -> DataFrame:
    """Filter to IP packets and add the ``CONVERSATION_KEY`` columns and ``from_a``.

    Endpoint *a* is the smaller of the two (address, port) pairs. Null ports are replaced with 0.
    """
    src_ip, dst_ip = col("src_ip"), col("dst_ip")
    from_a = (src_ip < dst_ip) | (
        (src_ip == dst_ip) & (col("src_port") <= col("dst_port"))
    )

    def select_by_sender(if_a: str, if_b: str) -> Column:
        return when(col("from_a"), col(if_a)).otherwise(col(if_b))

    return (
        packets.filter(is_ip_packet())
        .fillna(0, ["src_port", "dst_port"])
        .withColumn("from_a", from_a)
        .withColumns(
            {
                "a_ip": select_by_sender("src_ip", "dst_ip"),
                "a_port": select_by_sender("src_port", "dst_port"),
                "b_ip": select_by_sender("dst_ip", "src_ip"),
                "b_port": select_by_sender("dst_port", "src_port"),
            }
        )
    )


def aggregate_conversations(packets: DataFrame) -> DataFrame:
    """Return each conversation's time range and the packets and bytes sent by each endpoint."""
    from_a = col("from_a")
    return (
        with_conversation_key(packets)
        .groupBy(*CONVERSATION_KEY)
        .agg(
            count_if(from_a).alias("a_packets"),
            F.sum(when(from_a, col("size")).otherwise(0)).alias("a_bytes"),
            count_if(~from_a).alias("b_packets"),
            F.sum(when(~from_a, col("size")).otherwise(0)).alias("b_bytes"),
            F.min("ts_ms").alias("first_ts_ms"),
            F.max("ts_ms").alias("last_ts_ms"),
        )
    )
