"""Cluster near-duplicates using the connected components of a similarity graph."""

from pyspark.sql import DataFrame

from ringside.operators.columns import derive, aggregate_by
from ringside.operators.graphs import connected_components
from ringside.operators.skew import salted_join
from ringside.workspace import materialize


def with_component_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``leader`` to each ``node``: the smallest ``first_row`` in its connected component.

    ``edges`` has the columns ``src`` and ``dst``. Isolated nodes are excluded from the connected
    components computation and use their own ``first_row``.
    """
    components = connected_components(edges).select("node", "component")
    connected_nodes = materialize(
        nodes.select("node", "first_row").join(components, "node"), "linked"
    )
    roots = materialize(
        aggregate_by(connected_nodes, ["component"], leader="min(first_row)"), "leaders"
    )
    node_roots = salted_join(connected_nodes, roots, "component").select(
        "node", "leader"
    )
    return derive(
        nodes.join(node_roots, "node", "left"), leader="coalesce(leader, first_row)"
    )
