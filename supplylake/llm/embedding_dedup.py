"""Find near-duplicate embeddings with an exact range join over Voronoi cells (after Das Sarma, He and Chaudhuri, 2014).

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance. Each vector's home cell is that of
its nearest pivot. By the triangle inequality, it can have a neighbour in another cell only if it lies within that
distance of their boundary, so it is replicated only in that case. Replication between any two cells goes in one
direction, so each pair of vectors is compared at most once.

The speedup depends on the data. Clustered vectors are rarely replicated; uniformly distributed high-dimensional
vectors are near most boundaries, and no exact method avoids comparing most of them.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from supplylake.functions.columns import aliased_exprs
from supplylake.llm import arrays
from supplylake.llm.links import (
    EDGE_COUNTS_SCHEMA,
    EdgeAccumulator,
    assign_clusters,
    explode_to_tiles,
)
from supplylake.llm.vectors import (
    VALID_EMBEDDING_CONDITION,
    as_matrix,
    rescale_rows,
    normalise_rows,
)
from supplylake.operators.joins import lookup
from supplylake.scratch import materialize

ROUNDING_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    cell_rows: int = 2048,
    max_pivots: int = 2048,
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``, ``label``) rows by cosine similarity within each label.

    Every pair with a similarity of at least ``threshold`` gets an edge; there are no false negatives. A row has no
    edges if its id or label is null, or if its vector is null, zero or has a null or non-finite component. Shorter
    vectors are zero-padded, duplicate rows count as separate vectors, and other columns are ignored.

    Each label uses one pivot per ``cell_rows`` distinct vectors, from a sample of at most ``max_pivots``. Cells that
    still exceed ``cell_rows`` are split into tiles. Neither parameter affects the result.

    Returns:
        One row per input row: ``vec_id``, ``n_links`` (the number of directly matching vectors), ``component_id``
        (the smallest id in the connected component) and ``kept`` (whether the row has that id).
    """
    valid_condition = (
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {VALID_EMBEDDING_CONDITION}"
    )
    digest_expr = (
        "struct(xxhash64(label, embedding) AS high, xxhash64(embedding, label) AS low)"
    )
    key_exprs = aliased_exprs(
        id="bigint(vec_id)", digest=f"if({valid_condition}, {digest_expr}, NULL)"
    )
    members_df = embeddings.select("label", "embedding", *key_exprs)
    dedup_aggs = aliased_exprs(
        id="min(id)",
        copies="count(*)",
        label="first(label)",
        embedding="first(embedding)",
    )
    distinct_df = materialize(
        members_df.filter("digest IS NOT NULL").groupBy("digest").agg(*dedup_aggs),
        "distinct-vectors",
    )

    label_stats_df = distinct_df.groupBy("label").agg(
        *aliased_exprs(
            pivots=f"int(least(ceil(count(*) / {cell_rows}), {max_pivots}))",
            width="max(size(embedding))",
        )
    )
    pivot_count, width = label_stats_df.selectExpr(
        "coalesce(max(pivots), 0)", "coalesce(max(width), 0)"
    ).first()
    sample = (
        distinct_df.orderBy("digest").limit(pivot_count).select("embedding").toArrow()
    )
    pivots = normalise_rows(as_matrix(sample["embedding"], width))

    vectors_df = lookup(
        distinct_df.drop("digest"),
        label_stats_df.drop("width"),
        ["label"],
        spread_by="id",
    )
    schema = vectors_df.selectExpr("*", "CAST(NULL AS ARRAY<INT>) AS cells").schema
    radius = max(2 - 2 * threshold, 0) ** 0.5
    assigned_df = materialize(
        vectors_df.mapInArrow(
            partial(_assign_cells, pivots=pivots, radius=radius), schema
        ),
        "vector-cells",
    )
    edge_counts_df = (
        _assign_tiles(assigned_df, cell_rows)
        .groupBy("label", "cell", "low", "high")
        .applyInArrow(
            lambda tile: _join_tile(tile, width, threshold), EDGE_COUNTS_SCHEMA
        )
    )
    clusters_df = assign_clusters(members_df, distinct_df, edge_counts_df)
    return clusters_df.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id <=> class_id AS kept"
    )


def _assign_cells(
    batches: Iterable[pa.RecordBatch], pivots: np.ndarray, radius: float
) -> Iterator[pa.RecordBatch]:
    """Add a ``cells`` column listing each vector's home cell, followed by the cells it is replicated to."""
    cell_ids = np.arange(len(pivots))
    for batch in batches:
        for row_slice in arrays.iter_fixed_slices(len(batch), 1024):
            rows = batch[row_slice]
            similarities = (
                normalise_rows(as_matrix(rows["embedding"], pivots.shape[1])) @ pivots.T
            )
            similarities[cell_ids >= rows["pivots"].to_numpy()[:, None]] = -np.inf
            home_cell = similarities.argmax(axis=1)[:, None]
            # Distance to a boundary = (home pivot similarity - other pivot similarity) / distance between the pivots.
            pivot_distances = np.sqrt(
                np.maximum(2 - 2 * pivots[home_cell[:, 0]] @ pivots.T, 0)
                + ROUNDING_TOLERANCE
            )
            is_near_boundary = (
                similarities.max(axis=1, keepdims=True) - similarities
                <= (radius + ROUNDING_TOLERANCE) * pivot_distances
            )
            can_replicate = (
                (home_cell < cell_ids) == ((home_cell + cell_ids) % 2 == 1)
            ) & (home_cell != cell_ids)

            cell_mask = np.column_stack(
                [np.ones(len(rows), bool), is_near_boundary & can_replicate]
            )
            cells = np.column_stack(
                [home_cell, np.broadcast_to(cell_ids, can_replicate.shape)]
            )[cell_mask].astype(np.int32)
            offsets = arrays.sizes_to_offsets(cell_mask.sum(axis=1)).astype(np.int32)
            yield rows.append_column("cells", pa.ListArray.from_arrays(offsets, cells))


def _assign_tiles(assigned_df: DataFrame, cell_rows: int) -> DataFrame:
    """Pair a cell's chunks of home vectors with each other and with its replica chunks, which are numbered higher."""
    exploded_df = assigned_df.selectExpr(
        "id", "copies", "label", "embedding", "posexplode(cells) AS (visit, cell)"
    )
    chunk_count_expr = f"int(ceil(count_if({{}}) / {cell_rows}))".format
    chunk_counts_df = exploded_df.groupBy("label", "cell").agg(
        *aliased_exprs(
            homes=chunk_count_expr("visit = 0"), guests=chunk_count_expr("visit > 0")
        )
    )
    return explode_to_tiles(
        lookup(exploded_df, chunk_counts_df, ["label", "cell"], spread_by="id").filter(
            "homes > 0"
        ),
        chunk="if(visit = 0, pmod(xxhash64(id), homes), homes + pmod(xxhash64(id), guests))",
        partners="sequence(0, homes + if(visit = 0, guests, 0) - 1)",
    ).drop("visit", "homes", "guests")


def _join_tile(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    rows = tile.combine_chunks().to_batches()[0]
    matrix = rescale_rows(as_matrix(rows["embedding"], width))
    edges = EdgeAccumulator(rows)
    norms = np.linalg.norm(matrix, axis=1)
    is_upper = rows["upper"].to_numpy(zero_copy_only=False)
    is_diagonal = rows["low"][0] == rows["high"][0]
    lower_indices = np.flatnonzero(~is_upper)
    for row_slice in arrays.iter_fixed_slices(len(lower_indices), 512):
        left = lower_indices[row_slice]
        right = (
            lower_indices[row_slice.start :]
            if is_diagonal
            else np.flatnonzero(is_upper)
        )
        is_match = (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        matches = np.nonzero(np.triu(is_match, 1) if is_diagonal else is_match)
        edges.add(left[matches[0]], right[matches[1]])
    return pa.table(edges.result())
