"""Connected components and chain resolution in O(log n) iterations, for longest path length n."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from lanebook.operators.joins import lookup_join, measure_bytes
from lanebook.runtime.scratch import materialise


def connected_components(memberships: DataFrame) -> DataFrame:
    """Compute (node, component) from (node, link) rows, where nodes sharing a link are connected.

    ``component`` is a representative node of the component. Nodes that share no link are omitted.

    Each iteration contracts the graph: every link takes its minimum node as leader, and every node
    takes the minimum leader of its links as parent and merges into its grandparent. Nodes are
    ranked by hash, so even a sorted chain shrinks by a constant factor. Links are never expanded
    into node pairs.
    """
    node = col("node")
    rank = struct(xxhash64(node).alias("priority"), node)
    merges = []
    members = materialise(memberships.select("node", "link").dropna().distinct())
    while True:
        links = members.groupBy("link").agg(
            F.min(rank).alias("leader"), count("*").alias("n")
        )
        shared_links = materialise(links.filter(col("n") > 1).drop("n"))
        size = measure_bytes(shared_links)
        if size == 0:
            break
        joined = lookup_join(members, shared_links, ["link"], lookup_bytes=size)
        parents = materialise(
            joined.groupBy("node").agg(F.min("leader")["node"].alias("component"))
        )
        merges.append(_compose_mappings(parents, parents))
        remapped = lookup_join(joined, merges[-1], ["node"]).select("component", "link")
        members = materialise(remapped.toDF("node", "link").distinct())

    components = (
        merges.pop()
        if merges
        else members.select(node, node.alias("component")).limit(0)
    )
    for merge in reversed(merges):
        components = materialise(_compose_mappings(merge, components))
    return components


def connected_components_from_edges(edges: DataFrame) -> DataFrame:
    """Compute (node, component) from a materialised (a, b) edge list.

    ``component`` is a representative node. Nodes with no edge to another node are omitted.

    In each iteration, every node takes the minimum-hash node among itself and its neighbours as
    parent and merges into its grandparent. Only edges between different merged nodes are kept.
    """
    a, b = col("a"), col("b")
    merges = []
    edges = edges.toDF("a", "b").filter(a != b)
    while not edges.isEmpty():
        min_endpoint = when(xxhash64(a) < xxhash64(b), a).otherwise(b).alias("pick")
        candidates = edges.select(explode(array(a, b)).alias("node"), min_endpoint)
        parent = min_by("pick", xxhash64("pick")).alias("component")
        parents = materialise(candidates.groupBy("node").agg(parent))
        size = measure_bytes(parents)
        merges.append(materialise(_compose_mappings(parents, parents, size)))
        for side in "ab":
            joined = lookup_join(
                edges, merges[-1].toDF(side, "moved"), [side], lookup_bytes=size
            )
            edges = joined.withColumn(side, col("moved")).drop("moved")
        remaining = edges.filter(a != b).select(
            least(a, b).alias("a"), greatest(a, b).alias("b")
        )
        edges = materialise(remaining.distinct())

    components = merges.pop() if merges else edges.toDF("node", "component")
    for merge in reversed(merges):
        components = materialise(_compose_mappings(merge, components))
    return components


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow (source, target) edges, at most one per source, to each chain's terminal node.

    Returns ``source``, the chain's ``end``, the number of ``hops`` and the cycle flag ``loops``;
    ``end`` and ``hops`` are null for chains that never terminate. Pointer jumping doubles the
    distance each iteration. Once an iteration resolves no new chains, the rest lead into cycles.
    """
    paths = materialise(
        edges.select(
            "source",
            "target",
            lit(1).cast("long").alias("hops"),
            lit(False).alias("ended"),
        )
    )
    successor, ended = col("ahead"), col("ended")
    n_ended = 0
    while True:
        successors = paths.select(
            col("source").alias("target"),
            struct("target", "hops", "ended").alias("ahead"),
        )
        extended = lookup_join(
            paths.filter(~ended), successors, ["target"], "left"
        ).select(
            "source",
            coalesce(successor["target"], "target").alias("target"),
            (col("hops") + coalesce(successor["hops"], lit(0))).alias("hops"),
            coalesce(successor["ended"], lit(True)).alias("ended"),
        )
        paths = materialise(paths.filter(ended).unionByName(extended).hint("rebalance"))
        prev_n_ended = n_ended
        n_ended = paths.filter(ended).count()
        if n_ended == prev_n_ended:
            break
    return paths.select(
        "source",
        when(ended, col("target")).alias("end"),
        when(ended, col("hops")).alias("hops"),
        (~ended).alias("loops"),
    )


def _compose_mappings(
    first: DataFrame, second: DataFrame, size: int | None = None
) -> DataFrame:
    """Compose two (node, component) mappings. Components missing from ``second`` are unchanged."""
    lookup = second.toDF("component", "further")
    joined = lookup_join(first, lookup, ["component"], "left", lookup_bytes=size)
    return joined.select("node", coalesce("further", "component").alias("component"))
