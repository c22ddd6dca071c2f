"""Connected components of a graph with integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.constants import create_literal_df
from tillhouse.sources.scratch import ScratchTables, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its ``component`` label, given undirected edges ``(a, b)``.

    The label is the ID of one of the component's nodes. Nodes with only self-loops are omitted.
    The result is materialized.

    The graph is contracted until no edges remain (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020): each step merges every node into its lowest-ranked neighbour.
    Odd steps rank by a new hash, which removes a constant fraction of the nodes even from a
    long chain. Even steps rank by ID, which collapses a star centred on its smallest node in one step.
    """
    with ScratchTables() as scratch:
        leader_maps: list[DataFrame] = []
        edges = scratch.write(_normalize_edges(edges))
        while not edges.isEmpty():
            leader_maps.append(
                scratch.write(_choose_leaders(edges, step=len(leader_maps)))
            )
            edges, previous_edges = (
                scratch.write(_contract_edges(edges, leader_maps[-1])),
                edges,
            )
            scratch.release(previous_edges)

        labels = create_literal_df(
            edges.sparkSession, [], "node bigint, component bigint"
        )
        for leader_map in reversed(leader_maps):
            resolved = lookup_join(
                leader_map, labels.withColumnRenamed("node", "leader"), "leader"
            )
            labels = resolved.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        *alias_columns(a=F.least("a", "b"), b=F.greatest("a", "b"))
    ).distinct()


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for end in ("a", "b"):
        edges = (
            lookup_join(edges, leaders.toDF(end, "leader"), end)
            .withColumn(end, F.col("leader"))
            .drop("leader")
        )
    return _normalize_edges(edges)


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours."""
    a, b = (
        F.struct(
            *alias_columns(
                rank=F.xxhash64(F.lit(step), end) if step % 2 else end, id=end
            )
        )
        for end in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer.id", "offer.rank").alias("leader")
    )
