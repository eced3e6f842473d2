"""Jaccard similarity join on word shingles: MinHash LSH banding, Bayesian pruning, then exact verification.

Documents with identical shingle sets are deduplicated before the join. The rest are compared within the LSH buckets
of each band, with large buckets split into tiles. Tiles are first pruned on signatures alone, so text is shuffled to a
tile only for documents that still have a candidate pair in it.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from supplylake.functions.columns import aliased_exprs
from supplylake.llm import arrays, minhash
from supplylake.llm.links import (
    EDGE_COUNTS_SCHEMA,
    EdgeAccumulator,
    assign_clusters,
    explode_to_tiles,
)
from supplylake.llm.minhash import SimilarityConfig
from supplylake.operators.joins import lookup
from supplylake.scratch import materialize

TILE_KEY = ("band", "bucket", "low", "high")
TEXT_BATCH_BYTES = 2 << 20


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_rows: int = 1024,
    chunk_shingles: int = 1 << 19,
) -> DataFrame:
    """Cluster (``doc_id``, ``text``) rows into connected components of near-duplicates.

    Text is lowercased and split into words on ASCII whitespace. A text shorter than the shingle size forms a single
    shingle; a null text, or one without words, matches nothing. Every match is verified on the full texts.
    Rows with a null id are dropped, and rows sharing an id are deduplicated by keeping the text with the smallest
    hash. Other columns are ignored.

    Buckets are split into chunks of at most roughly ``chunk_rows`` documents and ``chunk_shingles`` shingles. This
    bounds memory per task and does not affect the result.

    Returns:
        One row per ``doc_id``: ``n_links`` (the number of directly matching documents, including exact duplicates),
        ``class_id`` (the smallest id in the connected component) and ``kept`` (whether the row has that id).
    """
    texts_df = documents.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS id",
        "xxhash64(text) AS version",
        "make_valid_utf8(string(text)) AS text",
    )
    sketches_df = texts_df.mapInArrow(
        partial(_compute_sketches, similarity=similarity),
        "id BIGINT, version BIGINT, digest BINARY, shingles BIGINT, signature BINARY",
    )
    members_df = materialize(
        _get_first_per_group(sketches_df, "id", "version").drop("copies"), "sketches"
    )
    distinct_df = materialize(
        _get_first_per_group(members_df.filter("digest IS NOT NULL"), "digest", "id"),
        "distinct-sketches",
    )

    tiles_df = _assign_tiles(distinct_df, similarity, chunk_rows, chunk_shingles)
    candidates_df = tiles_df.join(distinct_df.drop("digest", "shingles"), "id")
    pruned_df = _partition_by_tile(candidates_df).mapInArrow(
        partial(_prune_candidates, similarity=similarity), candidates_df.schema
    )
    edge_counts_df = _partition_by_tile(
        pruned_df.join(texts_df, ["id", "version"])
    ).mapInArrow(partial(_verify_candidates, similarity=similarity), EDGE_COUNTS_SCHEMA)
    clusters_df = assign_clusters(members_df, distinct_df, edge_counts_df)
    return clusters_df.selectExpr(
        "id AS doc_id", "class_id", "n_links", "id = class_id AS kept"
    )


def _get_first_per_group(rows: DataFrame, group_col: str, order_col: str) -> DataFrame:
    """Return the first row of each group by ``order_col``, with the group's row count as ``copies``."""
    struct_fields = ", ".join(
        [
            order_col,
            *(
                column
                for column in rows.columns
                if column not in (group_col, order_col)
            ),
        ]
    )
    first_rows_df = rows.groupBy(group_col).agg(
        *aliased_exprs(first=f"min(struct({struct_fields}))", copies="count(*)")
    )
    return first_rows_df.select(group_col, "first.*", "copies")


def _assign_tiles(
    distinct_df: DataFrame,
    similarity: SimilarityConfig,
    chunk_rows: int,
    chunk_shingles: int,
) -> DataFrame:
    """Assign each document to the tiles of its LSH buckets, skipping single-document buckets."""
    banded_df = distinct_df.selectExpr(
        "*", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    ).selectExpr(
        "id",
        "shingles",
        "band",
        "xxhash64(substring(signature, band * 8 + 1, 8)) AS bucket",
    )
    chunk_count_expr = (
        f"ceil(greatest(count(*) / {chunk_rows}, sum(shingles) / {chunk_shingles}))"
    )
    buckets_df = banded_df.groupBy("band", "bucket").agg(
        *aliased_exprs(
            size="count(*)", chunks=f"int(least({chunk_count_expr}, count(*)))"
        )
    )
    joined_df = lookup(
        banded_df.drop("shingles"),
        buckets_df.filter("size > 1"),
        ["band", "bucket"],
        spread_by="id",
    )
    tiles_df = explode_to_tiles(
        joined_df.filter("chunks IS NOT NULL"),
        "pmod(xxhash64(id), chunks)",
        "sequence(0, chunks - 1)",
    )
    return tiles_df.select("id", *TILE_KEY, "upper")


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(*TILE_KEY).sortWithinPartitions(
        "bucket", *TILE_KEY, "upper", "id"
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.iter_slices_by_size(
            arrays.get_byte_lengths(batch["text"]), TEXT_BATCH_BYTES
        ):
            shingle_sets = minhash.compute_shingle_sets(
                batch["text"][row_slice], similarity.shingle_words
            )
            sizes, shingles = np.array(
                [len(hashes) for hashes in shingle_sets]
            ), np.concatenate(shingle_sets)
            starts = arrays.sizes_to_offsets(sizes[sizes > 0])[:-1]
            digests = np.column_stack(
                [
                    np.add.reduceat(hashes, starts)
                    for hashes in (shingles, arrays.hash_integers(shingles))
                ]
            )
            signatures = minhash.compute_signatures(
                shingles, sizes[sizes > 0], similarity.values
            )
            sketch_indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
            offsets = np.arange(len(starts) + 1)
            yield pa.record_batch(
                {
                    "id": batch["id"][row_slice],
                    "version": batch["version"][row_slice],
                    "digest": arrays.build_binary_array(digests, offsets * 2).take(
                        sketch_indices
                    ),
                    "shingles": sizes,
                    "signature": arrays.build_binary_array(
                        signatures, offsets * similarity.values
                    ).take(sketch_indices),
                }
            )


class _TileBatch:
    """Sorted, complete tiles. A row pairs with later rows in a one-chunk tile, and with the upper chunk otherwise."""

    def __init__(self, rows: pa.RecordBatch, similarity: SimilarityConfig):
        self._similarity = similarity
        self._signature = (
            arrays.concat_text_bytes(rows["signature"])[0]
            .view(np.uint16)
            .reshape(len(rows), -1)
        )
        self._band = rows["band"].to_numpy()
        self.bounds = np.append(
            arrays.find_run_starts(*(rows[key].to_numpy() for key in TILE_KEY)),
            len(rows),
        )

        is_upper = rows["upper"].to_numpy(zero_copy_only=False)
        sizes = np.diff(self.bounds)
        ends = np.repeat(self.bounds[1:], sizes)
        cross_chunk_counts = np.where(
            is_upper,
            0,
            np.repeat(np.diff(arrays.sizes_to_offsets(is_upper)[self.bounds]), sizes),
        )
        same_chunk_counts = ends - np.arange(len(rows)) - 1
        self._partners = np.where(
            rows["low"].to_numpy() == rows["high"].to_numpy(),
            same_chunk_counts,
            cross_chunk_counts,
        )
        self._first = ends - self._partners

    def promising_pairs(
        self, row_slice: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return the pairs that survive pruning in a slice of complete tiles, indexed from the start of the slice."""
        pair_starts = self._first[row_slice] - row_slice.start
        pair_counts = self._partners[row_slice]
        return minhash.promising_pairs(
            self._signature[row_slice],
            self._band[row_slice],
            pair_starts,
            pair_counts,
            self._similarity,
        )


def _prune_candidates(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Keep the rows that belong to at least one candidate pair in their tile after pruning."""
    for rows in arrays.rebatch_by_group(batches, TILE_KEY):
        is_candidate = np.zeros(len(rows), bool)
        for left, right in _TileBatch(rows, similarity).promising_pairs(
            slice(0, len(rows))
        ):
            is_candidate[left] = is_candidate[right] = True
        yield rows.filter(is_candidate)


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Recompute each tile's candidate pairs, which is cheaper than shuffling them, and accumulate verified edges."""
    for rows in arrays.rebatch_by_group(map(_deduplicate_rows, batches), TILE_KEY):
        rows = _deduplicate_rows(rows)
        tiles = _TileBatch(rows, similarity)
        edges = EdgeAccumulator(rows)
        tile_bytes = np.diff(
            arrays.sizes_to_offsets(arrays.get_byte_lengths(rows["text"]))[tiles.bounds]
        )
        for tile_slice in arrays.iter_slices_by_size(tile_bytes, TEXT_BATCH_BYTES):
            bounds = tiles.bounds[tile_slice.start : tile_slice.stop + 1].tolist()
            shingle_sets = minhash.compute_shingle_sets(
                rows["text"][bounds[0] : bounds[-1]], similarity.shingle_words
            )
            for start, stop in zip(bounds, bounds[1:]):
                bitsets = _ShingleBitsets(
                    shingle_sets[start - bounds[0] : stop - bounds[0]]
                )
                for left, right in tiles.promising_pairs(slice(start, stop)):
                    is_match = bitsets.jaccard(left, right) >= similarity.threshold
                    edges.add(start + left[is_match], start + right[is_match])
        yield edges.result()


def _deduplicate_rows(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Keep one row per tile and id, since duplicate input rows fan out in the join with the texts."""
    return rows.take(
        arrays.find_run_starts(*(rows[key].to_numpy() for key in (*TILE_KEY, "id")))
    )


class _ShingleBitsets:
    """Per-document bitsets for exact Jaccard similarity in a tile, with one bit per shingle in two or more documents."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        self._sizes = np.array([len(hashes) for hashes in shingle_sets])
        _, shingle_ids, doc_counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_counts[shingle_ids] > 1
        bit_indices = (np.cumsum(doc_counts > 1) - 1)[shingle_ids[is_shared]].astype(
            np.uint64
        )
        self._bits = np.zeros(
            (len(shingle_sets), np.count_nonzero(doc_counts > 1) // 64 + 1), np.uint64
        )
        word_indices = arrays.get_parent_indices(self._sizes)[
            is_shared
        ] * self._bits.shape[1] + (bit_indices >> 6).astype(np.int64)
        np.add.at(self._bits.ravel(), word_indices, np.uint64(1) << (bit_indices & 63))

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection = np.zeros(len(left), np.int64)
        for pair_slice in arrays.iter_fixed_slices(
            len(left), (1 << 17) // self._bits.shape[1] + 1
        ):
            intersection[pair_slice] = np.bitwise_count(
                self._bits[left[pair_slice]] & self._bits[right[pair_slice]]
            ).sum(axis=1)
        return intersection / (self._sizes[left] + self._sizes[right] - intersection)
