"""Iterative graph algorithms on DataFrames. Each iteration is materialized to shared storage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.functions.events import sum_columns
from shoptrail.operators.checkpoints import (
    materialize,
    materialize_and_measure,
    scratch_table,
)
from shoptrail.operators.joins import LookupTable, SaltingPlan, lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected components of undirected ``(a, b)`` edges as ``(node, component)``.

    Each component is identified by one of its nodes. Every iteration contracts each node into the
    neighbour with the smallest hash. The graph shrinks by a constant factor regardless of topology,
    so even long chains take a logarithmic number of ever smaller iterations (Łącki, Mirrokni and
    Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    contractions: list[DataFrame] = []
    edges = materialize(edges)
    while True:
        targets = LookupTable(_merge_targets(edges, seed=len(contractions)), ["node"])
        contractions.append(targets.table)
        for endpoint in ("a", "b"):
            edges = targets.attach(edges, "inner", node=endpoint)
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        remaining_edges = (
            edges.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        # Use a scratch table to reset plan statistics. With checkpoints, the joins would cube the
        # size estimate in every iteration until big-integer arithmetic dominated query planning.
        edges = scratch_table(remaining_edges, "edges")
        if edges.isEmpty():
            break

    components = contractions.pop()
    for mapping in reversed(contractions):
        components = lookup_join(
            mapping, components.toDF("component", "final"), ["component"]
        )
        components = components.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("priority"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("best"),
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("component"))
    )


def propagate(
    nodes: DataFrame, links: DataFrame, iterations: int, total: float | None = None
) -> DataFrame:
    """Iterate ``value = base + sum(weight * sender value)`` synchronously over all nodes.

    ``nodes`` holds ``(node, base)`` and ``links`` holds ``(sender, receiver, weight)``; the
    result is ``(node, value)``. Values start at ``base``. If ``total`` is given, the residual
    ``total - sum(value)`` is distributed evenly, at the start and after every iteration.
    """
    bases = LookupTable(nodes.select("node", F.col("base").alias("value")), ["node"])
    if not bases.row_count:
        return bases.table

    def normalize(values: DataFrame) -> DataFrame:
        values, metrics = materialize_and_measure(values, total=F.sum("value"))
        residual = 0.0 if total is None else total - metrics["total"]
        return values.withColumn("value", F.col("value") + residual / bases.row_count)

    values = normalize(bases.table)
    with _reusable_join(links, "sender", bases.is_small) as join_links:
        for _ in range(iterations):
            messages = join_links(values.toDF("sender", "value")).select(
                "receiver", F.col("weight") * F.col("value")
            )
            values = normalize(
                bases.table.union(messages).groupBy("node").agg(*sum_columns("value"))
            )
    return values


@contextmanager
def _reusable_join(
    links: DataFrame, key: str, values_are_small: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache ``links`` and yield a function that joins to them without shuffling them again.

    A small values table is broadcast. Otherwise the links are salted, shuffled and sorted once.
    """
    if values_are_small:
        keys, prepare_values = [key], F.broadcast
    else:
        salting = SaltingPlan(links, [key])
        keys, prepare_values = salting.keys, salting.copy
        num_partitions = settings.shuffle_partitions(links.sparkSession)
        links = (
            salting.spread(links)
            .repartition(num_partitions, *keys)
            .sortWithinPartitions(keys)
        )
    links.persist()
    try:
        yield lambda values: links.join(prepare_values(values), keys)
    finally:
        links.unpersist()
