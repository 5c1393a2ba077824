"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the minimum of itself and its neighbours under a random ordering, then relabels the
edges accordingly. The graph shrinks by a constant factor regardless of its shape, so long chains need only a
logarithmic number of iterations and the total work is linear. The algorithm stops when no edges remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.operators.joins import MAX_LOOKUP_BYTES, lookup_join
from feedworks.workspace import materialize_as_parquet

# A star graph contracts fully within two iterations under a fixed ordering, but only halves with each new ordering.
_PASSES_PER_ORDER = 2


def connected_components(
    edges_df: DataFrame, max_broadcast_bytes: int = MAX_LOOKUP_BYTES
) -> DataFrame:
    """Compute the connected components of the undirected edges ``a, b``, returning ``node, component``.

    Each component is labelled with one of its node IDs. Nodes that have only self-loops are excluded.
    """

    def relabel(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            df, mapping_df.toDF(column, "_new"), [column], "left", max_broadcast_bytes
        )
        return joined_df.withColumn(column, F.coalesce("_new", column)).select(
            *df.columns
        )

    edges_df = materialize_as_parquet(_canonicalize_edges(edges_df))
    mappings = []
    while not mappings or not edges_df.isEmpty():
        mapping_df = materialize_as_parquet(
            _find_min_neighbours(edges_df, order=len(mappings) // _PASSES_PER_ORDER)
        )
        mappings.append(mapping_df)
        edges_df = materialize_as_parquet(
            _canonicalize_edges(
                relabel(relabel(edges_df, "a", mapping_df), "b", mapping_df)
            )
        )
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        labels_df = materialize_as_parquet(relabel(mapping_df, "component", labels_df))
    return labels_df


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )


def _find_min_neighbours(edges_df: DataFrame, order: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, ordered by a hash seeded with ``order``.

    Order 0 compares node IDs directly, since input edges often form stars around their smallest node.
    """
    neighbours_by_node = edges_df.selectExpr(
        "stack(2, a, b, b, a) as (node, neighbour)"
    ).groupBy("node")
    if order == 0:
        return neighbours_by_node.agg(
            F.expr("min(least(node, neighbour)) as component")
        )
    node_key, neighbour_key = (
        f"struct(xxhash64({endpoint}, {order}) as hash, {endpoint} as name)"
        for endpoint in ("node", "neighbour")
    )
    return neighbours_by_node.agg(
        F.expr(f"min(least({node_key}, {neighbour_key})).name as component")
    )
