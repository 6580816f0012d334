"""Connected components of a document graph."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from skyledger.llm.arrays import splitmix64
from skyledger.llm.tasks import Columns, map_batches
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component`` (the id of one member) for every node of the ``doc_id``-``other`` edges.

    Each iteration finds components locally within each task, assigns every node its highest-priority candidate root,
    and contracts nodes with the same root. Priority is by in-degree, so a hub with any number of neighbours merges in
    one iteration. Ties are broken by a reseeded hash, so a chain takes O(log n) iterations.
    """
    edges, assignments = materialize(edges), []
    for seed in count():
        candidates = map_batches(
            edges,
            partial(_find_local_roots, seed=seed),
            "doc_id long, root long, strength long",
        )
        assignments.append(
            materialize(
                candidates.groupBy("doc_id").agg(
                    max_by("root", "strength").alias("component")
                )
            )
        )
        edges = materialize(_get_cross_component_edges(edges, assignments[-1]))
        if not edges.count():
            return reduce(
                lambda acc, assignment: _merged(assignment, acc), reversed(assignments)
            )


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge existing ``components`` that are connected by new ``edges`` between their documents."""
    components = materialize(components)
    return _merged(
        components, connected_components(_get_cross_component_edges(edges, components))
    )


def _get_cross_component_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the distinct cross-component edges as pairs of component ids. Each iteration relabels one endpoint."""
    for _ in range(2):
        edges = broadcast_or_salted_join(edges, components, ["doc_id"], ["other"])
        edges = edges.selectExpr("other AS doc_id", "component AS other")
    return edges.filter("doc_id != other").distinct()


def _merged(components: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel components using ``mapping`` (``doc_id`` to ``component``). Unmapped components keep their id."""
    members = components.selectExpr("doc_id AS member", "component AS doc_id")
    joined = broadcast_or_salted_join(members, mapping, ["doc_id"], ["member"], "left")
    return materialize(
        joined.selectExpr(
            "member AS doc_id", "coalesce(component, doc_id) AS component"
        )
    )


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[Columns]:
    for batch in batches:
        nodes, endpoints = np.unique(
            np.stack([batch["doc_id"], batch["other"]]), return_inverse=True
        )
        tiebreaker = (
            splitmix64(splitmix64(nodes.view(np.uint64)) + seed) >> 32
        ).astype(np.int64)
        priority = np.bincount(endpoints[1], minlength=len(nodes)) << 32 | tiebreaker
        order = np.argsort(-priority)
        left, right = np.argsort(order)[endpoints]
        roots = np.arange(len(nodes))
        while (roots[left] != roots[right]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[left], roots[right]),
                np.minimum(roots[left], roots[right]),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        yield {
            "doc_id": nodes[order],
            "root": nodes[order[roots]],
            "strength": priority[order[roots]],
        }
