"""Connected components of a graph with numeric or binary node ids.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) collapse even long paths in a logarithmic number of iterations, using only aggregations and joins.
Between iterations, edges are contracted locally within each partition, which eliminates most iterations.
Once the remaining edges fit in one chunk, a final single-partition contraction completes the result.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.operators.lookups import broadcast_if_small, lookup_table
from stayscope.sources.scratch import materialize

EDGES_PER_CHUNK = 1_000_000


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    roots = np.arange(node_count)
    while not np.array_equal(src_roots := roots[src], dst_roots := roots[dst]):
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _contract_chunk(edges: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    """Link each node directly to the minimum node of its connected component within this chunk."""
    node_key = [*keys, "node"]
    endpoints = pd.concat(
        [edges[node_key], edges[[*keys, "root"]].set_axis(node_key, axis=1)]
    )
    codes = endpoints.groupby(node_key, sort=True).ngroup().to_numpy()
    nodes = endpoints.iloc[np.unique(codes, return_index=True)[1]]
    root_indices = _find_component_roots(
        codes[: len(edges)], codes[len(edges) :], len(nodes)
    )
    star_edges = nodes.assign(root=nodes["node"].to_numpy()[root_indices])
    return star_edges[root_indices != np.arange(len(nodes))]


def _contract(edges: DataFrame, keys: Sequence[str], chunk_size: int) -> DataFrame:
    def contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield _contract_chunk(pd.concat(chunk), keys)
                chunk = []
        if chunk:
            yield _contract_chunk(pd.concat(chunk), keys)

    return materialize(edges.mapInPandas(contract_batches, edges.schema))


def _min_neighbours(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lookup_table(edges.groupBy(*keys, "node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    root_min_neighbours = _min_neighbours(edges, keys).withColumnRenamed("node", "root")
    joined = edges.join(root_min_neighbours, [*keys, "root"], "left")
    return materialize(
        joined.select(
            *keys, "node", F.coalesce("lowest", "root").alias("root")
        ).distinct()
    )


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges, keys), [*keys, "node"])
    return joined.select(
        *keys, relinked_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether every node with an edge to a lower id has degree 1."""
    endpoints = edges.select(
        *keys, F.posexplode(F.array("root", "node")).alias("points_down", "end")
    )
    degrees = endpoints.groupBy(*keys, "end").agg(
        F.max("points_down").alias("down"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("down") == 1) & (F.col("edges") > 1)).isEmpty()


def connected_components(
    input_edges: DataFrame, keys: Sequence[str] = (), chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum id in its connected component.

    ``input_edges`` has node id columns ``a`` and ``b`` and non-null ``keys``, which partition it into separate
    graphs. Roots and isolated nodes are omitted, so left join the result and coalesce with the node's own id.
    """
    edges = input_edges.where(F.col("a") != F.col("b")).select(
        *keys, F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(edges)
    while edges.count() > chunk_size:
        edges = _contract(edges.hint("rebalance", *keys, "root"), keys, chunk_size)
        if _has_converged(edges, keys):
            return broadcast_if_small(edges)
        edges = materialize(_small_star(_large_star(edges, keys), keys))
    return broadcast_if_small(_contract(edges.coalesce(1), keys, chunk_size))
