"""Find incidents (connected components) and attack chains in the host graph of attack flows.

Both algorithms iterate over edge tables that are materialized after every pass. A hub's
neighbours are aggregated with ``min``, not collected. The tables do not grow between passes, so
the join strategy (broadcast or salted) is chosen once up front.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, least, lit, struct, when

from flowlantern.operators.components import find_component_roots
from flowlantern.operators.relational import Join, choose_join_strategy, union_all
from flowlantern.runtime import Workspace, materialize_columnar


def find_host_components(attacks: DataFrame) -> DataFrame:
    """Return each host with its component's smallest address, host count and flow count."""
    edge_key = greatest("src_ip", "dst_ip").alias("node"), least(
        "src_ip", "dst_ip"
    ).alias("peer")
    with Workspace(attacks.sparkSession) as workspace:
        edges = workspace.keep(
            attacks.groupBy(*edge_key).agg(count("*").alias("flows"))
        )
        node_tables = [
            edges.select("node", "flows"),
            edges.select(col("peer").alias("node")),
            find_component_roots(edges, "node", "peer", workspace),
        ]
        members = materialize_columnar(
            union_all(node_tables)
            .groupBy(col("node").alias("host_ip"))
            .agg(
                F.min(least("node", "root")).alias("group_ip"),
                F.sum("flows").alias("flows"),
            )
        )
    sizes = members.groupBy("group_ip").agg(
        count("*").alias("group_hosts"), F.sum("flows").alias("group_flows")
    )
    return choose_join_strategy(members)(members, sizes, ["group_ip"]).select(
        "host_ip", *sizes.columns
    )


def _with_shortcut_edges(
    edges: DataFrame, join: Join, workspace: Workspace
) -> DataFrame:
    """Return each edge with a ``length``, plus a shortcut from the start of its non-branching path.

    A route can cross a host with two neighbours in only one way, even if edges are bidirectional.
    Uses pointer jumping: each edge tracks its path's earliest known edge, twice as far each pass.
    """
    src = col("src_ip")
    dst = col("dst_ip")
    length = col("length")
    undirected_edges = (
        edges.toDF("src_ip", "peer").union(edges.select(dst, src)).distinct()
    )
    degree_two_hosts = (
        undirected_edges.groupBy(src)
        .agg(
            F.min("peer").alias("one"),
            F.max("peer").alias("other"),
            count("*").alias("peers"),
        )
        .filter(col("peers") == 2)
    )
    predecessor = when(dst == col("one"), col("other")).otherwise(col("one"))
    paths = workspace.keep(
        join(edges, degree_two_hosts, ["src_ip"], "left").select(
            array(src, dst).alias("step"),
            src,
            lit(1).cast("long").alias("length"),
            when(predecessor.isNotNull(), array(predecessor, src)).alias("before"),
        )
    )
    # A path longer than the total edge count is a cycle, which is unreachable from any origin.
    can_extend = col("before").isNotNull() & (length <= edges.count())
    while paths.filter(can_extend).count():
        prefixes = paths.selectExpr(
            "step AS before", "struct(src_ip, length, before) AS earlier"
        )
        active_paths = paths.dropna(subset="before").join(prefixes, "before", "left")
        extended = active_paths.selectExpr(
            "step",
            "coalesce(earlier.src_ip, src_ip) AS src_ip",
            "length + zeroifnull(earlier.length) AS length",
            "earlier.before",
        )
        prev_paths = paths
        paths = workspace.keep(extended.unionByName(paths.filter("before IS NULL")))
        workspace.release(prev_paths)
    shortcuts = paths.filter(length > 1).select(
        src, col("step")[1].alias("dst_ip"), length
    )
    return shortcuts.union(edges.select(src, dst, lit(1)))


def _relax_routes(
    hosts: DataFrame, edges: DataFrame, stride: int, join: Join
) -> DataFrame:
    """Relax each host's route using its attackers' updated routes and its ancestor's route.

    A ``route`` is (hops, origin), and a host's ``ancestor`` is ``stride`` hops upstream.
    """

    def extend_route(hops: Column | int) -> Column:
        return col("route").withField("hops", col("route.hops") + hops).alias("route")

    frontier = hosts.filter("improved").selectExpr("host AS src_ip", "route")
    jumps = hosts.dropna(subset="ancestor").selectExpr(
        "ancestor AS host", "host AS dst_ip"
    )
    candidate_routes = [
        hosts.selectExpr("host AS dst_ip", "route", "route AS old_route"),
        join(edges, frontier, ["src_ip"]).select("dst_ip", extend_route(col("length"))),
        join(jumps, hosts, ["host"]).select("dst_ip", extend_route(stride), "ancestor"),
    ]
    return (
        union_all(candidate_routes)
        .groupBy(col("dst_ip").alias("host"))
        .agg(
            F.min("route").alias("route"),
            F.min("ancestor").alias("ancestor"),
            (~F.min("route").eqNullSafe(F.min("old_route"))).alias("improved"),
        )
    )


def compute_attack_chain_depths(attacks: DataFrame) -> DataFrame:
    """Return each host's nearest ``origin_ip`` (an attacker with in-degree 0) and ``hops`` from it.

    Both are null for hosts unreachable from any origin. Each pass propagates routes over one edge
    or a whole non-branching path, and along an ancestor pointer whose distance doubles (pointer
    jumping), so a long chain takes a logarithmic number of passes. Stops when no route improves.
    """
    origin_route = struct(
        lit(0).cast("long").alias("hops"), col("host").alias("origin")
    )
    is_origin = col("ancestor").isNull()
    with Workspace(attacks.sparkSession) as workspace:
        edges = workspace.keep(
            attacks.filter(col("src_ip") != col("dst_ip"))
            .select("src_ip", "dst_ip")
            .distinct()
        )
        endpoints = [
            edges.selectExpr("src_ip AS host"),
            edges.selectExpr("dst_ip AS host", "src_ip"),
        ]
        hosts = workspace.keep(
            union_all(endpoints)
            .groupBy("host")
            .agg(F.min("src_ip").alias("ancestor"))
            .withColumns(
                {"route": when(is_origin, origin_route), "improved": is_origin}
            )
        )
        join = choose_join_strategy(hosts.withColumn("route", origin_route))
        edges, host_count, stride = (
            _with_shortcut_edges(edges, join, workspace),
            hosts.count(),
            1,
        )
        while hosts.filter("improved").count():
            prev_hosts = hosts
            if stride > host_count:
                # Jumps longer than the host count can only traverse cycles.
                hosts = hosts.withColumn("ancestor", lit(None).cast("string"))
            hosts = workspace.keep(_relax_routes(hosts, edges, stride, join))
            stride = min(2 * stride, host_count + 1)
            workspace.release(prev_hosts)
        return materialize_columnar(
            hosts.selectExpr(
                "host AS host_ip", "int(route.hops) hops", "route.origin origin_ip"
            )
        )
