"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps preserve connectivity and never increase the edge count. A chain converges in a number of iterations
that is logarithmic in its length.
"""

from pyspark.sql import DataFrame

from supplylake.frames import observe_metrics
from supplylake.functions.columns import aliased_exprs
from supplylake.operators.joins import lookup
from supplylake.scratch import materialize


def find_connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return (``node``, ``root``) for every non-root node, where ``root`` is the smallest node in its component."""
    edges = input_edges.filter(f"{src_col} != {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS root",
    )
    edges = materialize(edges.distinct(), "edges")
    while True:
        updated_edges, observation = observe_metrics(
            _small_star(_large_star(edges)), moves="count_if(moved)"
        )
        edges = materialize(updated_edges, "edges").drop("moved")
        if not observation.get["moves"]:
            return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*aliased_exprs(smallest="min(root)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest lower neighbour, if it has one.

    Near convergence, most edges of a large component share the same smaller endpoint, so the join is salted for skew.
    """
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, min_neighbours, ["root"], spread_by="node").selectExpr(
        "node", "coalesce(smallest, root) AS root", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to the node's smallest neighbour."""
    updated_edges = edges.join(_find_min_neighbours(edges), "node").selectExpr(
        "if(root = smallest, node, root) AS node",
        "smallest AS root",
        "moved OR root != smallest AS moved",
    )
    return updated_edges.groupBy("node", "root").agg(
        *aliased_exprs(moved="bool_or(moved)")
    )
