"""Connected components by hooking and pointer jumping (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from tastemesh.plans.lineage import materialize, release_tables, tidy
from tastemesh.plans.sizing import coalesce_if_small
from tastemesh.plans.skew import join_stored


@tidy
def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of the edge list ``(id_a, id_b)`` to the lowest id in its component.

    Returns ``(id, root)`` for every non-root node. Each iteration roughly halves path lengths and
    never increases the number of edges. The edges of a high-degree node are only aggregated and
    joined, so they never have to be collected in a single task.
    """
    edges = materialize(coalesce_if_small(_orient_edges(links)))
    while True:
        parents = materialize(
            coalesce_if_small(edges.groupBy("id").agg(F.min("neighbor").alias("root")))
        )
        edges_with_parents = materialize(_with_parents(edges, parents))
        if edges_with_parents.where("neighbor != root OR neighbor != next").isEmpty():
            return parents
        rewired_edges = edges_with_parents.selectExpr(
            "if(neighbor = root, id, root) AS id_a", "next AS id_b"
        )
        previous_edges = edges
        edges = materialize(coalesce_if_small(_orient_edges(rewired_edges).distinct()))
        release_tables(previous_edges, parents, edges_with_parents)


def _orient_edges(links: DataFrame) -> DataFrame:
    return links.where("id_a != id_b").select(
        greatest("id_a", "id_b").alias("id"), least("id_a", "id_b").alias("neighbor")
    )


def _with_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Add each endpoint's parent: ``root`` for ``id`` and ``next`` for ``neighbor`` (itself if none)."""
    with_next = join_stored(
        edges, parents.toDF("neighbor", "next"), ["neighbor"], "left"
    )
    return join_stored(
        with_next.withColumn("next", coalesce("next", "neighbor")), parents, ["id"]
    )
