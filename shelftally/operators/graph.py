"""Chain resolution and connected components, with iteration counts logarithmic in path length.

Each iteration is written to the checkpoint directory, so losing an executor only recomputes part
of one iteration. Intermediate checkpoints are deleted at the end, leaving only the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftally.operators.joins import join_skewed
from shelftally.operators.sizing import estimate_input_bytes
from shelftally.storage.scratch import (
    materialize,
    materialize_if_large,
    temporary_folder,
)

Node = str | int

_EDGES_IN_MEMORY = 500_000
_EDGE_BYTES_PER_TASK = 4 << 20


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow (``node``, ``target``) edges, at most one per node, to the end of each chain.

    Returns each source ``node`` with its terminal node (``end``) and distance (``hops``), both
    null if the chain enters a cycle. Each pointer jump doubles the distance covered and resolves
    the unresolved node nearest to each terminal. If an iteration resolves nothing, only cyclic
    chains remain.
    """
    with temporary_folder(edges.sparkSession) as temp_dir:
        pointers = materialize(
            edges.selectExpr("node", "target", "1L hops", "false finished"), temp_dir
        )
        n_unresolved = None
        while True:
            pointers = materialize(
                _jump_pointers(
                    materialize_if_large(_jump_pointers(pointers), temp_dir)
                ),
                temp_dir,
            )
            prev_unresolved, n_unresolved = (
                n_unresolved,
                pointers.where("NOT finished").count(),
            )
            if n_unresolved in (0, prev_unresolved):
                break
        chain_ends = pointers.selectExpr(
            "node",
            "if(finished, target, NULL) AS end",
            "if(finished, hops, NULL) AS hops",
        )
        return materialize(chain_ends)


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Advance each unresolved node to its target's target, or mark it finished if there is none."""
    # Finished nodes use their own id as the join key to avoid skew on a shared terminal node.
    keyed = pointers.withColumn("via", F.expr("if(finished, node, target)"))
    next_hops = pointers.selectExpr(
        "node AS via", "struct(target, hops, finished) AS onward"
    )
    return join_skewed(keyed, next_hops, ["via"]).selectExpr(
        "node",
        "coalesce(onward.target, target) AS target",
        "hops + if(finished OR onward IS NULL, 0, onward.hops) AS hops",
        "coalesce(onward.finished, true) AS finished",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``root``, the minimum node in its component.

    Roots themselves are omitted. Each task first runs union-find on its local edges. Large-star
    and small-star iterations (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
    then merge the partial components, using a min aggregation and a salted join instead of
    collecting adjacency lists.
    """
    node_type = edges.schema[0].dataType
    schema = StructType().add("node", node_type).add("root", node_type)
    with temporary_folder(edges.sparkSession) as temp_dir:
        edges = materialize(edges, temp_dir)
        coalesced = edges.coalesce(
            1 + estimate_input_bytes(edges) // _EDGE_BYTES_PER_TASK
        )
        root_edges = coalesced.mapInArrow(
            partial(_collapse_edges, to_arrow_schema(schema)), schema
        )
        while True:
            root_edges = materialize(root_edges.distinct(), temp_dir)
            if _is_star_forest(root_edges):
                return materialize(root_edges)
            root_edges = _small_star(
                materialize(_large_star(root_edges).distinct(), temp_dir)
            )


def _collapse_edges(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of edges, mapping nodes to their local component's minimum."""
    edges = (edge for batch in batches for edge in zip(*batch.to_pydict().values()))
    while chunk := list(islice(edges, _EDGES_IN_MEMORY)):
        parents: dict[Node, Node] = {}
        for edge in chunk:
            min_root, max_root = sorted(_find_root(parents, node) for node in edge)
            if min_root != max_root:
                parents[max_root] = min_root
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [_find_root(parents, node) for node in nodes]], schema=schema
        )


def _find_root(parents: dict[Node, Node], node: Node) -> Node:
    path = []
    while node in parents:
        path.append(node)
        node = parents[node]
    parents.update(dict.fromkeys(path, node))
    return node


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum node that its root points to, if any."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return join_skewed(edges, min_roots, ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to the node's minimum root."""
    return join_skewed(edges, _min_root_per_node(edges), ["node"]).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (name, outgoing)")
    degrees = endpoints.groupBy("name").agg(
        F.max("outgoing").alias("outgoing"), F.count("*").alias("n")
    )
    return degrees.where("outgoing = 1 AND n > 1").isEmpty()
