"""Connected components of linked documents."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from martsmith.operators.matching import connected_components


def components(links: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each linked ``doc_id`` to its ``component``, identified by the smallest reachable id.

    The smallest id in each component has no output row of its own.

    ``links`` has two id columns and is read twice. Tasks first contract bounded partitions of the
    edges in memory, so the final distributed star contraction needs fewer iterations.
    """
    links = links.toDF("one", "other")
    n_partitions = max(1, math.ceil(links.count() / links_per_task))
    edges_df = links.withColumn(
        "share", pmod(F.hash("one", "other"), lit(n_partitions))
    )
    contracted_df = edges_df.groupBy("share").applyInArrow(
        _contract_edges, "high long, low long"
    )
    return connected_components(contracted_df).toDF("doc_id", "component")


def _contract_edges(links: pa.Table) -> pa.Table:
    """Map each node to the smallest id in its component, using union-find with path compression."""
    endpoints = np.stack([links["one"].to_numpy(), links["other"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return pa.table({"high": nodes, "low": nodes[root]})
