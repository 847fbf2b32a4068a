"""Entity resolution based on shared identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode, when

from martsmith.operators.joins import lookup_join
from martsmith.scratch import written


def match_identifiers(
    rows: DataFrame, entities: DataFrame, identifier: str, key: str
) -> DataFrame:
    """Match ``rows`` from another system to known ``entities`` on ``identifier``.

    Adds ``match_status`` (``matched``, ``ambiguous`` or ``unmatched``), the entity's ``key`` if
    there is exactly one match, and the number of ``candidates``.
    """
    lookup_df = (
        entities.select(identifier, key)
        .distinct()
        .groupBy(identifier)
        .agg(F.min(key).alias(key), count(key).alias("candidates"))
    )
    candidate_count = coalesce("candidates", lit(0))
    status = when(candidate_count == 0, "unmatched").when(
        candidate_count == 1, "matched"
    )
    return lookup_join(rows, lookup_df, identifier).select(
        *rows.columns,
        status.otherwise("ambiguous").alias("match_status"),
        when(candidate_count == 1, col(key)).alias(key),
        candidate_count.alias("candidates"),
    )


def group_linked_keys(df: DataFrame, key: str, identifier: str) -> DataFrame:
    """Group keys that share a non-null ``identifier``, directly or transitively.

    Returns each key with ``master``, the minimum key in its group, and ``group_size``. Keys sharing
    an identifier are linked to their minimum rather than pairwise, so the edge count stays linear.
    """
    key_identifiers = written(df.select(key, identifier).distinct(), "identifiers")
    shared_identifiers = (
        key_identifiers.groupBy(identifier)
        .agg(F.min(key).alias("low"), count("*").alias("holders"))
        .where("holders > 1")
    )
    edges = lookup_join(
        key_identifiers, shared_identifiers, identifier, "inner"
    ).select(col(key).alias("high"), "low")
    components = connected_components(edges).toDF(key, "master")
    group_sizes = components.groupBy("master").agg((count("*") + 1).alias("group_size"))

    members = key_identifiers.select(key).distinct().join(components, key, "left")
    members = members.withColumn("master", coalesce("master", key))
    return lookup_join(members, group_sizes, "master").fillna({"group_size": 1})


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``high``-to-``low`` edges until each points to the minimum node of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each iteration shortens paths by a
    constant factor, so even very long paths converge in few iterations.
    """
    edges = written(edges.where("high > low").select("high", "low"), "links")
    while not _is_star_forest(edges):
        edges = written(_small_star(_large_star(edges)), "links")
    return edges


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's smallest lower neighbour, if any."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    is_lowest = col("low") == col("lowest")
    new_high = when(is_lowest, col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _lowest_neighbours(edges), "high", "inner")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.where("side = 0 AND links > 1").isEmpty()
