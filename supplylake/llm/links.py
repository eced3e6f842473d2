"""Shared helpers for similarity joins: splitting arbitrarily large groups into tiles, and clustering the matches.

A group of near-duplicates has a quadratic number of edges, so edges are never materialized as rows. Instead, each task
counts the edges of every member of its tile and keeps a spanning forest, which is all that clustering needs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from supplylake.functions.columns import aliased_exprs
from supplylake.operators.components import find_connected_components
from supplylake.operators.joins import lookup
from supplylake.scratch import materialize

EDGE_COUNTS_SCHEMA = "id BIGINT, links BIGINT, root BIGINT"


def explode_to_tiles(df: DataFrame, chunk: str, partners: str) -> DataFrame:
    """Replicate each row to every tile that pairs its ``chunk`` with a chunk in the ``partners`` array.

    A tile is keyed by its chunks, ``low`` and ``high``; ``upper`` is true for rows from the higher of two distinct
    chunks.
    """
    chunk_pairs = df.selectExpr(
        "*", f"int({chunk}) AS _chunk", f"explode({partners}) AS _partner"
    )
    tile_cols = aliased_exprs(
        low="least(_chunk, _partner)",
        high="greatest(_chunk, _partner)",
        upper="_chunk > _partner",
    )
    return chunk_pairs.select(*df.columns, *tile_cols)


class EdgeAccumulator:
    """Track edge counts and connected components (union-find) for rows that each represent ``copies`` duplicates."""

    def __init__(self, rows: pa.RecordBatch):
        self._ids = rows["id"].to_numpy()
        self._copies = rows["copies"].to_numpy()
        self._links = np.zeros(len(rows), np.int64)
        self._roots = np.arange(len(rows))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add edges between pairs of row indices. Each edge must be added only once across all accumulators."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (
            is_disjoint := (left := self._find(left)) != (right := self._find(right))
        ).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))

    def result(self) -> pa.RecordBatch:
        """Return the edge count and the component's minimum id for each row that has an edge."""
        connected = np.flatnonzero(self._links)
        roots = self._find(connected)
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, roots, self._ids[connected])
        return pa.record_batch(
            {
                "id": self._ids[connected],
                "links": self._links[connected],
                "root": min_ids[roots],
            }
        )

    def _find(self, rows: np.ndarray) -> np.ndarray:
        roots = self._roots[rows]
        while ((parents := self._roots[roots]) != roots).any():
            self._roots[rows] = roots = parents
        return roots


def assign_clusters(
    members: DataFrame, representatives: DataFrame, edge_counts: DataFrame
) -> DataFrame:
    """Return (``id``, ``n_links``, ``class_id``) for every member, where ``class_id`` is its connected component.

    Args:
        members: ``id`` and a ``digest`` shared by exact duplicates. A member with a null digest has no edges.
        representatives: one row per ``digest``, with the minimum ``id`` and the number of ``copies``.
        edge_counts: ``EdgeAccumulator`` results for the representatives.
    """
    edge_counts = materialize(edge_counts, "link-tallies")
    components = find_connected_components(edge_counts, "id", "root").withColumnRenamed(
        "node", "id"
    )
    clusters = (
        representatives.select("digest", "id", "copies")
        .join(
            edge_counts.groupBy("id").agg(*aliased_exprs(links="sum(links)")),
            "id",
            "left",
        )
        .join(components, "id", "left")
        .select(
            "digest",
            *aliased_exprs(
                n_links="copies - 1 + coalesce(links, 0)", class_id="coalesce(root, id)"
            ),
        )
        .filter("n_links > 0")
    )
    return lookup(
        members.select("id", "digest"), clusters, ["digest"], spread_by="id"
    ).select(
        "id",
        *aliased_exprs(
            n_links="coalesce(n_links, 0)", class_id="coalesce(class_id, id)"
        ),
    )
