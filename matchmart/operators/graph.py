"""Graph algorithms over edge tables, built for skewed graphs where one node links to most others.

Every iteration is materialized, so query plans stay short and losing an executor only requires
recomputing one step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    max_by,
    shiftleft,
    shiftrightunsigned,
    stack,
    when,
    xxhash64,
)

from matchmart.operators.bloom import prefilter_by_keys
from matchmart.operators.lookup import (
    PIECE,
    SALT,
    Lookup,
    estimated_bytes,
    find_hot_keys,
    fits_broadcast,
    join_lookup,
    join_lookups,
    add_salt,
)
from matchmart.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
    observe_metrics,
    scratch_dir,
)
from matchmart.session import get_broadcast_threshold, task_count
from matchmart.sources.tables import append_rows

ENDPOINT_COLUMNS = ("src", "dst")


@contextmanager
def edge_join(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a table of per-``node`` values to the edges on ``src``.

    Tables are broadcast while their cumulative size stays within the broadcast threshold, since
    each one passes through the driver. After that the edges are salted on hot source nodes,
    partitioned, sorted and cached, so they are never shuffled again.
    """
    hot_keys = cached_edges = None
    broadcast_budget = get_broadcast_threshold(edges.sparkSession)

    def join_edges(values: DataFrame) -> DataFrame:
        nonlocal hot_keys, cached_edges, broadcast_budget
        values = values.withColumnRenamed("node", "src")
        broadcast_budget -= estimated_bytes(values)
        if broadcast_budget >= 0:
            return edges.join(broadcast(values), "src")
        if cached_edges is None:
            [hot_keys] = find_hot_keys(edges, [["src"]])
            cached_edges = (
                hot_keys.deal(add_salt(edges))
                .drop(SALT)
                .repartition(task_count(edges), "src", PIECE)
                .sortWithinPartitions("src", PIECE)
                .persist()
            )
        return cached_edges.join(
            hot_keys.copy(values).hint("merge"), ["src", PIECE]
        ).drop(PIECE)

    try:
        yield join_edges
    finally:
        if cached_edges is not None:
            cached_edges.unpersist()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, preserving its other columns."""
    endpoints = stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    return edges.select(
        endpoints, *(name for name in edges.columns if name not in ENDPOINT_COLUMNS)
    )


def _contract_edges(links: DataFrame, leaders: DataFrame) -> tuple[DataFrame, int]:
    """Map endpoints to their leaders and return the distinct non-loop edges and their count."""
    lookups = [
        Lookup(leaders.toDF(end, f"{end}_leader", f"{end}_rank"), end)
        for end in ENDPOINT_COLUMNS
    ]
    contracted = (
        join_lookups(links.select(*ENDPOINT_COLUMNS), lookups)
        .filter("src_leader <> dst_leader")
        .selectExpr(
            "least(src_leader, dst_leader) AS src",
            "greatest(src_leader, dst_leader) AS dst",
            "if(src_leader < dst_leader, src_rank, dst_rank) AS src_rank",
            "if(src_leader < dst_leader, dst_rank, src_rank) AS dst_rank",
        )
        .distinct()
    )
    contracted, metrics = materialize_with_metrics(contracted, links=F.count("*"))
    return contracted, metrics["links"]


def _elect_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Pick each node's leader from itself and its neighbours by rank, breaking ties randomly."""
    candidates = [
        name
        for node in ENDPOINT_COLUMNS
        for end in ENDPOINT_COLUMNS
        for name in (node, end, f"{end}_rank")
    ]
    # Pack the rank into the top byte and a tie-breaking hash into the remaining bits.
    priority = shiftleft("rank", 56) + shiftrightunsigned(
        xxhash64("leader", lit(seed)), 8
    )
    return materialize(
        links.select(stack(lit(4), *candidates).alias("node", "leader", "rank"))
        .groupBy("node")
        .agg(max_by("leader", priority).alias("leader"), F.max("rank").alias("rank"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with a ``component``, the id of one member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): neighbours are merged until no
    edges remain. The graph shrinks by a constant factor per iteration, so even a long chain takes
    O(log n) iterations. Nodes are ranked by the log of their degree, so that all of a hub's
    neighbours merge into it at once.
    """
    links = edges.select("src", "dst")
    leaders = materialize(
        symmetrize_edges(links)
        .groupBy(col("src").alias("node"))
        .agg(floor(log2(F.count("*"))).alias("rank"))
        .select("node", col("node").alias("leader"), "rank")
    )
    leader_mappings = []
    for seed in count():
        links, edge_count = _contract_edges(links, leaders)
        leader_mappings.append(leaders)
        if not edge_count:
            break
        leaders = _elect_leaders(links, seed)

    labels = leader_mappings[0].select("node", col("leader").alias("component"))
    for mapping in leader_mappings[1:]:
        leader_lookup = mapping.select(col("node").alias("component"), "leader")
        labels = join_lookup(
            labels, leader_lookup, "component", "left", costly=True
        ).select("node", coalesce("leader", "component").alias("component"))
    return labels


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node``, ``distance`` and ``via`` for every node reachable from ``sources``.

    Uses breadth-first search over directed edges. ``via`` is the node's predecessor on a shortest
    path, with ties broken by lowest id.
    """
    null_node = lit(None).cast(sources.schema["node"].dataType)
    visited_dir = scratch_dir(edges.sparkSession, "paths")
    start = sources.select(
        "node", lit(0).cast("long").alias("distance"), null_node.alias("via")
    )
    visited = append_rows(start, visited_dir)
    with edge_join(edges) as join_edges:
        for distance in count():
            frontier = (
                join_edges(
                    visited.filter(col("distance") == distance).select(
                        "node", "distance"
                    )
                )
                .groupBy(col("dst").alias("node"))
                .agg(
                    (F.min("distance") + 1).alias("distance"), F.min("src").alias("via")
                )
            )
            if not fits_broadcast(visited):
                frontier = materialize(frontier)
                visited = prefilter_by_keys(visited, frontier, ["node"])
            frontier = frontier.join(visited, "node", "left_anti")
            frontier, observation = observe_metrics(frontier, nodes=F.count("*"))
            visited = append_rows(frontier, visited_dir)
            if not observation.get["nodes"]:
                return visited


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over weighted, directed edges.

    Runs a fixed number of iterations. An edge of ``weight`` 0 only adds its endpoints to the graph.
    The score of dangling nodes is redistributed evenly over all nodes.
    """
    endpoints = stack(
        lit(2), "src", "weight", "dst", lit(0).cast(edges.schema["weight"].dataType)
    )
    out_weight = col("out_weight")
    received = col("received")
    aggs = [F.sum(out_weight).alias("out_weight"), F.sum(received).alias("received")]
    dangling_received = F.sum(when(out_weight == 0, received))
    checkpointer = IterationCheckpointer(edges.sparkSession)
    state, counts = checkpointer.advance(
        edges.select(endpoints.alias("node", "out_weight"), lit(0.0).alias("received"))
        .groupBy("node")
        .agg(*aggs),
        nodes=greatest(F.count("*"), lit(1)),
        stuck=count_if(out_weight == 0),
    )

    # Each score is a uniform base score plus the damped sum of incoming contributions.
    base_score = 1 / counts["nodes"]
    dangling_score = base_score * counts["stuck"]
    with edge_join(edges.filter("weight > 0")) as join_edges:
        for _ in range(iterations):
            share_expr = (
                f"({base_score}D + {damping}D * received) / out_weight AS share"
            )
            shares = state.filter("out_weight > 0").selectExpr("node", share_expr)
            messages = join_edges(shares).selectExpr("dst", "0", "share * weight")
            combined = state.selectExpr("node", "out_weight", "0D AS received").union(
                messages
            )
            state, metrics = checkpointer.advance(
                combined.groupBy("node").agg(*aggs), stuck=dangling_received
            )
            base_score = (1 - damping + damping * dangling_score) / counts["nodes"]
            dangling_score = base_score * counts["stuck"] + damping * (
                metrics["stuck"] or 0.0
            )
    return state.select("node", (base_score + damping * received).alias("score"))
