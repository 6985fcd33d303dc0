"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.joins import lookup
from taktline.sources.folders import materialize

_SCHEMA = "node long, root long"
_BATCHES_PER_STEP = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to ``root``, the smallest node in its component.

    Roots themselves have no row. Each iteration contracts every partition's edges into stars, then
    replaces each star's root with that node's own smallest root (pointer jumping), which shortens
    long chains geometrically. Edges are partitioned by their larger endpoint, so a large component
    is not skewed into a single task.
    """
    current_edges = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    while True:
        star_edges = materialize(current_edges.mapInArrow(_contract_edges, _SCHEMA))
        # A node has converged once it has a single root. A root counts as its own root.
        root_updates = materialize(
            star_edges.select(
                F.explode(F.array("node", "root")).alias("member"), "root"
            )
            .groupBy("member")
            .agg(F.min("root").alias("better"), F.max("root").alias("worse"))
            .filter(F.col("better") != F.col("worse"))
            .select(F.col("member").alias("root"), "better")
        )
        if root_updates.isEmpty():
            return star_edges
        current_edges = (
            lookup(star_edges, root_updates, ["root"], row_id="node")
            .select("node", F.coalesce("better", "root").alias("root"))
            .repartition("node")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars with the same connectivity, one bounded chunk at a time."""
    while chunk := list(itertools.islice(batches, _BATCHES_PER_STEP)):
        edges = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, endpoints = np.unique(edges, return_inverse=True)
        root = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
        is_non_root = root != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}
        )
