"""Graph jobs as iterated DataFrame joins: identity clusters and product PageRank.

Both iterate a join and an aggregation until a fixed point, checkpointing the
state to the cluster's checkpoint folder every few rounds so the plan stays
short and a lost executor recomputes only from the last checkpoint.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import trimmed
from vitrine.operators.sequences import global_position
from vitrine.session import shared_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# --------------------------------------------------------------------------
# connected components over shared identifiers
# --------------------------------------------------------------------------

def customer_identifiers(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, identifier) links: exact device_id, and trimmed lower-cased e-mail."""
    device = customers.where(F.col("device_id").isNotNull()).select(
        "customer_id", F.concat(F.lit("device:"), F.col("device_id")).alias("identifier"))
    email = customers.where(F.col("email").isNotNull()).select(
        "customer_id", F.concat(F.lit("email:"), F.lower(trimmed(F.col("email")))).alias("identifier"))
    return device.unionByName(email).distinct()


def star_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """(node, label) for every node of the links ``left`` - ``right``: the least node it can reach.

    Alternating star operations (Kiveris et al., 2014): links are kept as
    (node, smaller peer). A round first re-links each node to the least peer
    of its peers, then links all peers of a node to the least of them. The
    longest path shrinks geometrically, so the number of rounds grows with the
    logarithm of a chain's length, and a finished component is one star. No
    limit is set on the rounds: it ends when a round leaves the links as they
    were. Each round's links are checkpointed, so the plan stays short.
    """
    node, peer = F.greatest(left, right).alias("node"), F.least(left, right).alias("peer")
    links = _checkpoint(pairs.select(node, peer).where(F.col("node") != F.col("peer")).distinct())
    state = _fingerprint(links)
    while state[0]:
        least = links.groupBy(F.col("node").alias("peer")).agg(F.min("peer").alias("up"))
        links = (links.join(least, "peer", "left")
                 .select("node", F.coalesce("up", "peer").alias("peer")))
        least = links.groupBy("node").agg(F.min("peer").alias("up"))
        among_peers = (links.distinct().join(least, "node").where(F.col("peer") != F.col("up"))
                       .select(F.col("peer").alias("node"), F.col("up").alias("peer")))
        links = _checkpoint(among_peers.unionByName(least.withColumnRenamed("up", "peer")).distinct())
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links.withColumnRenamed("peer", "label").unionByName(
        links.select(F.col("peer").alias("node"), F.col("peer").alias("label")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and the exclusive-or of their hashes, to see whether a round changed them."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "peer"))).first())


def connected_components(links: DataFrame, members: DataFrame, node: str = "customer_id",
                         via: str = "identifier") -> DataFrame:
    """Label each node with the least node reachable through shared ``via`` values.

    Nodes sharing one ``via`` value are linked to the least of them, never to
    each other, so a hot value costs one link per node.
    """
    links = _checkpoint(links)
    least = links.groupBy(via).agg(F.min(node).alias("_least"))
    labels = star_components(links.join(least, via).select(node, "_least"), node, "_least")
    return (members.select(node).distinct()
            .join(labels.withColumnRenamed("node", node), node, "left")
            .select(node, F.coalesce("label", node).alias("label")))


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Customer ids grouped into people through shared devices or e-mails, transitively."""
    labels = connected_components(customer_identifiers(customers), customers)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select("customer_id", F.col("label").alias("cluster_id"), "cluster_size"))


# --------------------------------------------------------------------------
# PageRank
# --------------------------------------------------------------------------

def pagerank(edges: DataFrame, src: str = "from_product", dst: str = "to_product", weight: str = "steps",
             damping: float = 0.85, tolerance: float = 1e-10, max_rounds: int = 400,
             check_every: int = 10, broadcast_nodes: int = 2_000_000) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    The fixed point r(v) = (1 - d)/N + d * (sum over u->v of r(u) w(u,v) / W(u)
    + D/N), with D the rank held by nodes without out-edges, adds the same
    scalar to every node, so r is proportional to the solution x of
    x = 1 + d * M x (M the weighted out-link matrix without dangling columns).
    Iterating x needs no global sum per round; one normalisation at the end
    gives r. Nodes without in-links keep x = 1, so the state holds only nodes
    with in-links. Links are cached hash-partitioned by destination and, while
    the node count is below ``broadcast_nodes``, the state is broadcast: a
    round is then a single stage with no shuffle (above the limit the state is
    joined by shuffling). The total of x would be the last thing to settle, its
    error shrinking by no more than ``damping`` a round; but it follows from how
    x is spread, so each check scales x to it. Stops when the change of x since the
    previous check, relative to its total, is below ``tolerance``.
    """
    spark = edges.sparkSession
    edges = _checkpoint(edges.select(src, dst, weight))  # read several times below
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = _checkpoint(edges.select(F.col(src).alias("node"))
                        .unionByName(edges.select(F.col(dst).alias("node"))).distinct())
    out_weight = edges.groupBy(src).agg(F.sum(weight).alias("_w"))
    links = (edges.join(out_weight, src)
             .select(F.col(src).alias("u"), F.col(dst).alias("v"), (F.col(weight) / F.col("_w")).alias("p"))
             .repartition(parts, "v")
             .persist(StorageLevel.MEMORY_AND_DISK))
    has_links = out_weight.select(F.col(src).alias("node"), F.lit(True).alias("_links"))
    n = nodes.count()
    small = n <= broadcast_nodes

    def step(state: DataFrame) -> DataFrame:
        s = state.select(F.col("node").alias("u"), F.col("x").alias("xu"))
        joined = links.join(F.broadcast(s) if small else s, "u", "left")
        return (joined.groupBy(F.col("v").alias("node"))
                .agg((F.lit(1.0) + F.lit(damping) * F.sum(F.col("p") * F.coalesce("xu", F.lit(1.0)))).alias("x")))

    try:
        x = _checkpoint(step(spark.createDataFrame([], "node " + nodes.schema["node"].dataType.simpleString()
                                                   + ", x double")))
        last_checked = x
        for round_no in range(2, max_rounds + 1):
            x = step(x)
            if round_no % check_every == 0:
                x = _checkpoint(x)
                held = x.join(has_links, "node", "left").agg(
                    F.count(F.lit(1)).alias("nodes"), F.sum("x").alias("all"),
                    F.coalesce(F.sum(F.when(F.col("_links"), F.col("x"))), F.lit(0.0)).alias("passed_on")).first()
                # summed over its nodes, x = 1 + d * M x; the n - nodes without in-links pass on 1 each
                scale = (held.nodes + damping * (n - held.nodes)) / (held["all"] - damping * held.passed_on)
                x = x.withColumn("x", F.col("x") * F.lit(scale))
                change = (x.join(last_checked.select("node", F.col("x").alias("_old")), "node", "full")
                          .select(F.sum(F.abs(F.coalesce("x", F.lit(1.0)) - F.coalesce("_old", F.lit(1.0))))
                                  .alias("delta"), F.sum(F.coalesce("x", F.lit(0.0))).alias("total"))
                          .first())
                last_checked = x
                if change.delta <= tolerance * (change.total + n):
                    break
        else:
            raise RuntimeError(f"ranks still change after {max_rounds} rounds")
        x = _checkpoint(x)
    finally:
        links.unpersist()
    full = nodes.join(x, "node", "left").select("node", F.coalesce("x", F.lit(1.0)).alias("x"))
    return full.select("node", (F.col("x") / full.select(F.sum("x")).scalar()).alias("rank"))


def product_view_rank(viewed_next: DataFrame) -> DataFrame:
    """PageRank of products over the viewed-next graph, with a 1-based position (ties by product_id)."""
    ranks = pagerank(viewed_next).select(F.col("node").alias("product_id"), "rank")
    return global_position(ranks, [F.col("rank").desc(), F.col("product_id").asc()])
