"""Iterative graph operators.

Neighbours are always aggregated, never collected into lists, so high-degree nodes are safe.
Results are materialized to shared storage between iterations, which truncates the lineage and
limits recomputation after executor loss. Each iteration deletes the previous one's output.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
    zeroifnull,
)

from clickstrata.operators.joins import skew_safe_join
from clickstrata.sources.scratch import cached, discard, materialize

# Number of k-core peeling rounds between checks for chains that can be removed in one step.
_ROUNDS_BETWEEN_CASCADES = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (a, b) with its `component` (minimum node ID).

    Alternates large-star and small-star steps (Kiveris et al., SoCC 2014) until every component
    is a star rooted at its minimum node. The number of steps is logarithmic in the chain length.
    """
    return _stars_to_components(_contract_to_stars(edges))


def _stars_to_components(stars: DataFrame) -> DataFrame:
    roots = stars.select("parent", "parent").toDF("node", "parent").distinct()
    return stars.union(roots).toDF("node", "component")


def _contract_to_stars(undirected_edges: DataFrame) -> DataFrame:
    edges = undirected_edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    checkpoints = []
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        discard(*checkpoints)
        checkpoints = [edges]
        if _is_star_forest(edges):
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    joined = skew_safe_join(edges, min_neighbours, "parent", "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    reparented = skew_safe_join(edges, min_neighbours, "node").select(child, "least")
    return reparented.toDF("node", "parent").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("role", "end"))
    roles = endpoints.groupBy("end").agg(
        F.min("role").alias("role"), F.count("*").alias("edges")
    )
    return roles.filter((col("role") == 0) & (col("edges") > 1)).isEmpty()


def core_degrees(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return each `node` and its `degree` in the k-core, where k is `min_degree`.

    The distinct undirected `edges` (a, b) are materialized once. Each round removes the nodes
    below `min_degree` and updates only their neighbours' degrees. A chain would lose only its
    endpoints per round, so components of nodes with degree at most `min_degree` are periodically
    removed in full if any of their nodes is below the threshold.
    """
    edges = materialize(edges)
    adjacency = edges.toDF("node", "neighbour").union(edges.select("b", "a"))
    degrees = materialize(adjacency.groupBy("node").agg(F.count("*").alias("degree")))
    for iteration in count(1):
        to_remove = degrees.filter(col("degree") < min_degree).select("node")
        if to_remove.isEmpty():
            discard(edges)
            return degrees
        remaining = degrees.filter(col("degree") >= min_degree)
        checkpoints = [degrees]
        if iteration % _ROUNDS_BETWEEN_CASCADES == 0:
            to_remove = _cascade_removals(
                edges, degrees.filter(col("degree") <= min_degree), to_remove
            )
            remaining = remaining.join(to_remove, "node", "left_anti")
            checkpoints.append(to_remove)
        removed_edges = adjacency.join(to_remove, "node", "left_semi")
        decrements = removed_edges.groupBy("neighbour").count().toDF("node", "lost")
        new_degree = (col("degree") - zeroifnull("lost")).alias("degree")
        degrees = materialize(
            remaining.join(decrements, "node", "left").select("node", new_degree)
        )
        discard(*checkpoints)


def _cascade_removals(
    edges: DataFrame, candidates: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Return `seeds` and all nodes reachable from them in the subgraph induced by `candidates`."""
    for endpoint in ("a", "b"):
        edges = edges.join(
            candidates.withColumnRenamed("node", endpoint), endpoint, "left_semi"
        )
    stars = _contract_to_stars(edges)
    components = _stars_to_components(stars)
    seed_components = (
        components.join(seeds, "node", "left_semi").select("component").distinct()
    )
    reachable = skew_safe_join(
        components, seed_components, "component", "left_semi"
    ).select("node")
    result = materialize(reachable.union(seeds))
    discard(stars)
    return result


def spread_marks(
    edges: DataFrame,
    seeds: DataFrame,
    iterations: int,
    prior_weight: float,
    hub_degree: int = 100_000,
) -> tuple[DataFrame, DataFrame]:
    """Propagate `risk` from the left nodes in `seeds` across a bipartite graph.

    `edges` holds distinct (left, right) pairs. Left nodes start at 1 if they are seeds, else 0.
    In each iteration, right nodes take the mean risk of their neighbours. Left nodes then take a
    weighted average of their initial value (weight `prior_weight`) and their neighbours' mean.
    Returns the left and the right nodes, each with its final `risk`.

    Nodes get numeric IDs and edges are cached, partitioned by left node, so edges are not
    reshuffled as long as the right side is small enough to broadcast. Edges of left nodes with
    degree above `hub_degree` are not repartitioned, to avoid partition skew.
    """
    if iterations < 1:
        raise ValueError("iterations must be 1 or more")
    left, right = edges.columns
    edges = materialize(edges)
    priors = seeds.select(left).distinct().withColumn("mark", lit(1.0))
    left_nodes = _assign_node_ids(
        edges.groupBy(left).count().join(priors, left, "left").fillna(0), "leftId"
    )
    right_nodes = _assign_node_ids(edges.select(right).distinct(), "rightId")
    indexed_edges = materialize(
        edges.join(left_nodes, left).join(right_nodes, right).drop(left, right)
    )
    checkpoints = [edges]

    is_hub = col("count") > hub_degree
    has_hubs = not left_nodes.filter(is_hub).isEmpty()
    hub_edges = indexed_edges.filter(is_hub & lit(has_hubs))
    non_hub_edges = (
        indexed_edges.filter(~is_hub)
        .repartition("leftId")
        .sortWithinPartitions("leftId")
    )

    def blend_with_prior(mean: Column) -> Column:
        return (prior_weight * col("mark") + (1 - prior_weight) * mean).alias("risk")

    def compute_left_risks(edge_subset: DataFrame, right_risks: DataFrame) -> DataFrame:
        incoming = edge_subset.join(right_risks, "rightId")
        return (
            incoming.groupBy("leftId", "mark")
            .agg(blend_with_prior(avg("risk")))
            .drop("mark")
        )

    messages = indexed_edges.select("rightId", col("mark").alias("risk"))
    with cached(non_hub_edges):
        for _ in range(iterations):
            right_risks = materialize(
                messages.groupBy("rightId").agg(avg("risk").alias("risk"))
            )
            discard(*checkpoints)
            checkpoints = [right_risks]
            hub_messages = skew_safe_join(
                hub_edges, compute_left_risks(hub_edges, right_risks), "leftId"
            )
            messages = (
                non_hub_edges.join(right_risks, "rightId")
                .select(
                    "rightId",
                    blend_with_prior(avg("risk").over(Window.partitionBy("leftId"))),
                )
                .union(hub_messages.select("rightId", "risk"))
            )
    return (
        left_nodes.join(
            compute_left_risks(indexed_edges, right_risks), "leftId"
        ).select(left, "risk"),
        right_nodes.join(right_risks, "rightId").select(right, "risk"),
    )


def _assign_node_ids(nodes: DataFrame, id_col: str) -> DataFrame:
    """Assign each node a unique ID, and materialize the result to keep the IDs stable."""
    return materialize(nodes.withColumn(id_col, monotonically_increasing_id()))
