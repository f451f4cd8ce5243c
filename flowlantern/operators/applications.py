"""Infer each flow's application from well-known service ports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from flowlantern.operators.relational import choose_join_strategy
from flowlantern.schema import APPLICATION

UNKNOWN_APPLICATION = "Unknown"


def with_application(flows: DataFrame, services: DataFrame) -> DataFrame:
    """Fill in ``application_name`` and record its origin in ``name_source``.

    An existing name takes precedence, then a destination port match, then a source port match.
    ``services`` is a lookup table with ``port``, ``protocol`` and ``application_name``. If a port
    and protocol map to several names, the lexicographically smallest is used.
    """
    service_names = services.groupBy("port", "protocol").agg(F.min(APPLICATION))
    if APPLICATION not in flows.columns:
        flows = flows.withColumn(APPLICATION, lit(None).cast("string"))
    names_by_source = {"supplied": col(APPLICATION)}
    join_fn = choose_join_strategy(services)
    joined = flows
    for port_col in ("dst_port", "src_port"):
        port_lookup = service_names.toDF(port_col, "protocol", f"{port_col}_name")
        joined = join_fn(joined, port_lookup, [port_col, "protocol"], "left")
        names_by_source[port_col] = col(f"{port_col}_name")
    names_by_source["none"] = lit(UNKNOWN_APPLICATION)
    source_exprs = [
        when(name.isNotNull(), source) for source, name in names_by_source.items()
    ]
    return joined.withColumns(
        {
            "name_source": coalesce(*source_exprs),
            APPLICATION: coalesce(*names_by_source.values()),
        }
    ).select(*flows.columns, "name_source")
