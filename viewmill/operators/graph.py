"""Graph algorithms over distinct (`node`, `hub`) rows, where all nodes that share a hub are adjacent.

Hubs are never expanded into pairwise edges. Each iteration is checkpointed to shared storage, which truncates
the query plan and limits recomputation after an executor failure to part of one iteration.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from viewmill.operators.joins import with_group_totals
from viewmill.operators.passes import ObservedMetrics
from viewmill.sources.workspace import Workspace

# Hubs with more nodes than this are salted to avoid a skewed join.
HUB_PART_NODES = 100_000

# Iterations to run before building shortcut edges. Most searches converge within this many and avoid that cost.
_PLAIN_PASSES = 4


def connected_components(links: DataFrame) -> DataFrame:
    """Return the `component` of each `node`, identified by its smallest node. The smallest nodes are omitted.

    Edges are rewired by alternating large-star and small-star steps (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014) until every component is a star. The edge count never grows, and a chain
    converges in a number of iterations logarithmic in its length.
    """
    workspace = Workspace(links.sparkSession)
    with_hub_min = with_group_totals(links, "hub", "node", smaller=(F.min, "node"))
    edges = workspace.save(
        with_hub_min.select("node", "smaller").filter(col("node") != col("smaller"))
    )
    while True:
        observed = ObservedMetrics(_small_star(_large_star(edges)), moved=col("moved"))
        edges = workspace.save(observed.rows.drop("moved"))
        if not observed.counts()["moved"]:
            return edges.withColumnRenamed("smaller", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    directed_edges = edges.select(
        inline(_bidirectional_edges("node", "smaller", names=("centre", "node")))
    )
    with_min_neighbour = with_group_totals(
        directed_edges, "centre", "node", least=(F.min, "node")
    )
    return with_min_neighbour.filter(col("node") > col("centre")).select(
        "node",
        least("centre", "least").alias("smaller"),
        (col("least") < col("centre")).alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    is_rewired = col("smaller") != col("least")
    node = when(is_rewired, col("smaller")).otherwise(col("node"))
    return (
        with_group_totals(edges, "node", "smaller", least=(F.min, "smaller"))
        .groupBy(node.alias("node"), col("least").alias("smaller"))
        .agg(bool_or(col("moved") | is_rewired).alias("moved"))
    )


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `source` and distance in `hops`. Ties go to the smallest source.

    Nodes updated in the previous iteration send messages to their neighbours until convergence. After
    `_PLAIN_PASSES` iterations they also use increasingly long shortcut edges, so chains aren't traversed hop by hop.
    """
    workspace = Workspace(links.sparkSession)
    with_hub_size = with_group_totals(
        links.withColumn("one", lit(1)), "hub", "node", size=(F.sum, "one")
    )
    shared_links = workspace.save(
        with_hub_size.filter(col("size") > 1).select("node", "hub", "size")
    )
    shortcut_iter = _build_chain_shortcuts(shared_links, workspace)
    shortcuts = None

    distances = workspace.save(
        sources.select(*_message_columns("node", lit(0), source="node"))
    )
    for iteration in count(1):
        frontier = distances.filter("fresh")
        messages = _propagate_through_hubs(frontier, shared_links)
        if iteration > _PLAIN_PASSES:
            shortcuts = next(shortcut_iter, shortcuts)
            joined = frontier.join(shortcuts, col("node") == col("origin"))
            messages = messages.unionByName(
                joined.select(*_message_columns("target", col("hops") + col("length")))
            )

        # False sorts before true, so a message that only ties the current state doesn't mark the node as `fresh`.
        best_state = F.min(struct("hops", "source", "fresh")).alias("choice")
        merged = (
            distances.withColumn("fresh", lit(False))
            .unionByName(messages)
            .groupBy("node")
            .agg(best_state)
        )
        observed = ObservedMetrics(
            merged.select("node", "choice.*"), fresh=col("fresh")
        )
        distances = workspace.save(observed.rows)
        if not observed.counts()["fresh"]:
            return distances.drop("fresh")


def _message_columns(node: str, hops: Column, source: str = "source") -> list[Column]:
    return [
        col(node).alias("node"),
        hops.alias("hops"),
        col(source).alias("source"),
        lit(True).alias("fresh"),
    ]


def _propagate_through_hubs(frontier: DataFrame, shared_links: DataFrame) -> DataFrame:
    """Send the minimum (`hops`, `source`) among each hub's frontier nodes to all of its nodes, adding one hop."""
    num_salts = ceil(col("size") / HUB_PART_NODES)
    hub_messages = (
        frontier.join(shared_links, "node")
        .groupBy("hub", "size")
        .agg(F.min(struct("hops", "source")).alias("best"))
        .select("hub", "best.*", explode(sequence(lit(0), num_salts - 1)).alias("part"))
    )
    salted_links = shared_links.select(
        "node", "hub", pmod(xxhash64("node"), num_salts).alias("part")
    )
    return salted_links.join(hub_messages, ["hub", "part"]).select(
        *_message_columns("node", col("hops") + 1)
    )


def _build_chain_shortcuts(
    shared_links: DataFrame, workspace: Workspace
) -> Iterator[DataFrame]:
    """Yield cumulative shortcut tables (`origin`, `target`, `length`) by doubling walks through degree-2 nodes.

    Only two-node hubs count as edges. A walk is determined by its first edge, so each doubling adds at most two
    rows per node.
    """
    endpoints = (F.min("node").alias("one"), F.max("node").alias("other"))
    edges = (
        shared_links.filter(col("size") == 2)
        .groupBy("hub")
        .agg(*endpoints)
        .drop("hub")
        .distinct()
    )
    neighbours = edges.select(
        inline(_bidirectional_edges("one", "other", names=("middle", "node")))
    )
    chain_nodes = (
        neighbours.groupBy("middle")
        .agg(*endpoints, F.count("*").alias("partners"))
        .filter(col("partners") == 2)
    )
    walks = shortcuts = workspace.save(
        chain_nodes.select(
            inline(_bidirectional_edges("one", "other", names=("origin", "target"))),
            col("middle").alias("second"),
            col("middle").alias("second_last"),
            lit(2).alias("length"),
        )
    )
    yield shortcuts

    # Walks around a cycle would double indefinitely, so stop at the length of the longest possible chain.
    for _ in range(walks.count().bit_length()):
        head = walks.alias("head")
        tail = walks.alias("tail")
        on_same_edge = [
            col("head.second_last") == col("tail.origin"),
            col("head.target") == col("tail.second"),
        ]
        length = (col("head.length") + col("tail.length") - 1).alias("length")
        joined = head.join(tail, on_same_edge)
        doubled = joined.select(
            "head.origin", "tail.target", "head.second", "tail.second_last", length
        )
        observed = ObservedMetrics(doubled, walks=True)
        walks = workspace.save(observed.rows)
        if not observed.counts()["walks"]:
            return
        shortcuts = shortcuts.unionByName(walks)
        yield shortcuts


def _bidirectional_edges(node: str, other: str, names: tuple[str, str]) -> Column:
    pairs = ((node, other), (other, node))
    return array(
        *(
            struct(col(src).alias(names[0]), col(dst).alias(names[1]))
            for src, dst in pairs
        )
    )
