"""Record linkage: clustering of rows that are connected, directly or transitively, by shared values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.frames import union_by_name
from feedworks.operators.components import connected_components
from feedworks.operators.joins import lookup_join
from feedworks.workspace import checkpoint


def find_components_by_link_key(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for each ``node`` that shares a non-null link key (``tie``) with another node.

    Nodes with the same key are connected to the smallest of them rather than pairwise, so the number of edges per key
    is linear instead of quadratic.
    """
    non_null_links = links.filter("tie is not null")
    shared_keys = (
        non_null_links.groupBy("tie")
        .agg(F.min("node").alias("anchor"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
        .drop("nodes")
    )
    return connected_components(
        lookup_join(non_null_links, checkpoint(shared_keys), ["tie"]).selectExpr(
            "node as a", "anchor as b"
        )
    )


def cluster_phone_numbers(
    history: DataFrame, excluded_numbers: Sequence[str] = ()
) -> DataFrame:
    """Cluster phone numbers that are transitively linked by the identity documents they were ever registered under.

    Returns one row per phone number. ``cluster_key`` is the cluster's smallest number, and ``numbers`` and ``idcards``
    are its distinct counts of phone numbers and documents.
    """
    filtered = history.filter(~F.col("phone_number").isin(*excluded_numbers))
    links = checkpoint(
        filtered.selectExpr("phone_number as node", "idcard as tie").distinct()
    )

    # Assign each document to a single phone number, so that summing over a cluster does not double count.
    documents = (
        links.filter("tie is not null").groupBy("tie").agg(F.min("node").alias("node"))
    )
    nodes = checkpoint(
        union_by_name([links.select("node"), documents])
        .groupBy("node")
        .agg(F.count("tie").alias("documents"))
        .join(find_components_by_link_key(links), "node", "left")
    )
    clusters = (
        nodes.filter("component is not null")
        .groupBy("component")
        .agg(
            F.min("node").alias("smallest"),
            F.count("*").alias("nodes"),
            F.sum("documents").alias("ties"),
        )
    )
    singletons = nodes.filter("component is null")
    clustered = lookup_join(
        nodes.filter("component is not null"), checkpoint(clusters), ["component"]
    )
    return (
        clustered.select("node", "smallest", "nodes", "ties")
        .union(singletons.selectExpr("node", "node", "1L", "documents"))
        .toDF("phone_number", "cluster_key", "numbers", "idcards")
    )
