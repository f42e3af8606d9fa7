"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from marketloom.sources import storage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected ``edges`` (``node``, ``neighbour``) with its ``component``.

    Each iteration merges every node into the member of its neighbourhood with the lowest hash. This shrinks
    a component by a constant factor, so even a long chain takes only O(log n) iterations. Fully contracted
    components drop out of the graph, and nodes with only self-loops are excluded. Iterations run eagerly
    and are checkpointed to shared storage, so losing an executor recomputes at most one step.
    """
    node = col("node")
    neighbour = col("neighbour")
    with storage.scratch_folder(edges.sparkSession) as scratch_dir:
        edges = storage.materialize(_symmetrise_edges(edges), scratch_dir)
        mappings = []
        while not edges.isEmpty():
            seed = lit(len(mappings))
            hashed_node, hashed_neighbour = (
                struct(xxhash64(seed, endpoint), endpoint.alias("node"))
                for endpoint in (node, neighbour)
            )
            representative = F.min(least(hashed_node, hashed_neighbour))["node"]
            mapping = storage.materialize(
                edges.groupBy("node").agg(representative.alias("component")),
                scratch_dir,
            )
            mappings.append(mapping)
            contracted_edges = (
                edges.join(mapping.toDF("node", "source"), "node")
                .join(mapping.toDF("neighbour", "target"), "neighbour")
                .select(col("source").alias("node"), col("target").alias("neighbour"))
            )
            edges = storage.materialize(
                _symmetrise_edges(contracted_edges), scratch_dir
            )

        labels = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            labels = mapping.join(
                labels.toDF("component", "final"), "component", "left"
            ).select("node", coalesce("final", "component").alias("component"))
        return storage.materialize(labels)


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each distinct edge in both directions, dropping self-loops."""
    node = col("node")
    neighbour = col("neighbour")
    directions = array(
        struct(node, neighbour),
        struct(neighbour.alias("node"), node.alias("neighbour")),
    )
    return edges.filter(node != neighbour).select(inline(directions)).distinct()
