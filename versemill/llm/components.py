"""Distributed connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versemill.runtime import materialize, ship_package

# Each edge points from a node to one with a smaller id.
EDGE_SCHEMA = "node long, root long"

_EDGES_PER_CHUNK = 1 << 20
# Each node's neighbours are salted across this many buckets to limit skew.
_SALT_BUCKETS = 256


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node (``root``) in its component, given ``EDGE_SCHEMA`` rows. Roots are omitted."""
    ship_package(edges_df.sparkSession)
    edges_df = materialize(edges_df)
    while not _is_star_forest(edges_df):
        symmetric_df = edges_df.unionByName(
            edges_df.select(F.col("root").alias("node"), F.col("node").alias("root"))
        )
        large_star_df = _with_min_neighbour(symmetric_df).filter(
            F.col("root") > F.col("node")
        )
        large_star_df = large_star_df.select(
            F.col("root").alias("node"), F.least("node", "least").alias("root")
        )
        small_star_df = _with_min_neighbour(materialize(large_star_df))
        source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
            F.col("root")
        )
        edges_df = materialize(
            small_star_df.select(source_node, "least").mapInArrow(
                _compact_edge_batches, EDGE_SCHEMA
            )
        )
    return edges_df


def compact_edges(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Compact a task's stream of ``(2, n)`` edge arrays into ``EDGE_SCHEMA`` batches, preserving connectivity."""
    pending = [np.empty((2, 0), np.int64)]
    num_pending = 0
    for edges in edge_arrays:
        pending.append(edges)
        num_pending += edges.shape[1]
        if num_pending > _EDGES_PER_CHUNK:
            star_edges = _build_star_edges(np.hstack(pending))
            if star_edges.shape[1] > _EDGES_PER_CHUNK // 2:
                yield pa.record_batch(list(star_edges), ["node", "root"])
                star_edges = star_edges[:, :0]
            pending = [star_edges]
            num_pending = star_edges.shape[1]
    yield pa.record_batch(list(_build_star_edges(np.hstack(pending))), ["node", "root"])


def _compact_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return compact_edges(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Connect each node directly to the smallest node in its component, using union-find."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(0), endpoints.min(0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return np.stack([nodes[is_child], nodes[parent[is_child]]])


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    salted_df = edges_df.withColumn(
        "salt", F.pmod(F.xxhash64("root"), F.lit(_SALT_BUCKETS))
    )
    partial_min_df = salted_df.groupBy("node", "salt").agg(F.min("root").alias("least"))
    return salted_df.join(
        partial_min_df.withColumn(
            "least", F.min("least").over(Window.partitionBy("node"))
        ),
        ["node", "salt"],
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge and every root has none."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    role_counts_df = endpoints_df.groupBy("end").agg(
        (F.count_if(F.col("is_root") == 0) + F.max("is_root")).alias("roles")
    )
    return role_counts_df.filter(F.col("roles") > 1).isEmpty()
