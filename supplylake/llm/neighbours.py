"""Approximate nearest neighbour search by inner product, using distributed multiprobe LSH tables.

Each table's buckets are partitioned into cells. A vector is sent to one cell per table, and a query only to the cells
of the buckets it probes. Each cell ranks its candidates by exact inner product and returns the top k per query, and
these results are merged across cells and tables. Candidate pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylake.functions.columns import aliased_exprs
from supplylake.llm import arrays
from supplylake.llm.links import explode_to_tiles
from supplylake.llm.stable_hashing import HashTables
from supplylake.llm.vectors import VALID_EMBEDDING_CONDITION, as_matrix
from supplylake.operators.joins import lookup
from supplylake.scratch import materialize

TOP_K_SCHEMA = "query_id BIGINT, ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"
PROBES_TYPE = "ARRAY<STRUCT<cell: BIGINT, buckets: ARRAY<BIGINT>>>"
DOT_PRODUCT_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SearchConfig:
    """Settings for building the index.

    Attributes:
        recall: the target recall, i.e. the fraction of true neighbours that the index is tuned to find.
        sample_queries: the maximum number of queries used for tuning, sampled by hash. Their ground-truth neighbours
            are computed in one pass over all vectors.
        tables, max_hashes, max_probes, slot_width, seed: hash table parameters; see ``HashTables``.
        cell_rows: the average number of vectors per cell. A cell with more than twice this many vectors or queries is
            split into tiles.
    """

    recall: float = 0.97
    sample_queries: int = 200
    tables: int = 6
    max_hashes: int = 48
    max_probes: int = 128
    slot_width: float = 4.0
    seed: int = 0
    cell_rows: int = 16384


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int = 20,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the approximate top ``count`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches a vector with its
    own id, and ties go to the smaller id. A query with too few candidates in its buckets falls back to a brute-force
    search, so it gets fewer than ``count`` results only if there are not enough vectors.

    Rows are skipped if their id is null, or if their vector is null, zero or has a null or non-finite component. For
    duplicate ids, the highest score is used. Shorter vectors are zero-padded.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product in double precision.
    """
    vectors = materialize(
        _limit_duplicate_vectors(_filter_valid_vectors(embeddings), count), "vectors"
    )
    queries = materialize(_filter_valid_vectors(queries), "queries")
    norm_expr = "aggregate(embedding, 0D, (norm, component) -> hypot(norm, component))"
    num_vectors, width, max_norm = vectors.selectExpr(
        "count(*)", "max(size(embedding))", f"max({norm_expr})"
    ).first()
    width = max(width or 1, queries.selectExpr("max(size(embedding))").first()[0] or 1)
    tables = HashTables.draw(
        config.tables,
        config.max_hashes,
        width,
        config.slot_width,
        max_norm or 1,
        config.seed,
    )
    tables = _tune_hash_tables(
        replace(tables, probes=config.max_probes), vectors, queries, count, config
    )

    cells = tables.tables * (num_vectors // config.cell_rows + 1)
    top_k = materialize(
        _probe_buckets(vectors, queries, tables, cells, count, config.cell_rows),
        "neighbours",
    )
    results = top_k.filter(f"size(ids) = {count}")
    incomplete_queries = queries.join(
        results.selectExpr("query_id AS id"), "id", "left_anti"
    )
    if not incomplete_queries.isEmpty():
        single_bucket = replace(
            tables, projections=tables.projections[:1, :0], shifts=tables.shifts[:1, :0]
        )
        results = results.union(
            _probe_buckets(
                vectors, incomplete_queries, single_bucket, 1, count, config.cell_rows
            )
        )
    return results.selectExpr(
        "query_id", "posexplode(arrays_zip(ids, scores))"
    ).selectExpr(
        "query_id", "pos + 1 AS rank", "col.ids AS vec_id", "col.scores AS score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.filter(f"vec_id IS NOT NULL AND {VALID_EMBEDDING_CONDITION}").selectExpr(
        "bigint(vec_id) AS id", "embedding"
    )


def _limit_duplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Keep only the ``count + 1`` smallest ids in each group of identical vectors.

    Results are unaffected: duplicates tie and the smaller id wins, so these ids can fill any top-k list even if one is
    the query's own. Spark applies the rank limit before the shuffle, so each task sends at most that many ids per
    group, however large the group is.
    """
    rank_expr = "dense_rank() OVER (PARTITION BY embedding ORDER BY id) AS place"
    return (
        vectors.selectExpr("*", rank_expr).filter(f"place <= {count + 1}").drop("place")
    )


def _tune_hash_tables(
    tables: HashTables,
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    config: SearchConfig,
) -> HashTables:
    sample = (
        queries.orderBy(F.xxhash64("id", "embedding"))
        .limit(config.sample_queries)
        .toArrow()
    )
    query_ids = sample["id"].to_numpy()
    query_matrix = as_matrix(sample["embedding"], tables.width)
    partial_top_k = vectors.mapInArrow(
        partial(_scan, query_ids=query_ids, queries=query_matrix, count=count),
        TOP_K_SCHEMA,
    )
    ground_truth = _merge_top_k(partial_top_k, count).selectExpr(
        "query_id", "explode(ids) AS id"
    )
    neighbours = (
        vectors.join(F.broadcast(ground_truth), "id")
        .dropDuplicates(["query_id", "id"])
        .toArrow()
    )
    if not len(neighbours):
        return tables.shortened(0)
    query_indices = (neighbours["query_id"].to_numpy()[:, None] == query_ids).argmax(
        axis=1
    )
    return tables.tuned(
        query_matrix,
        query_indices,
        as_matrix(neighbours["embedding"], tables.width),
        config.recall,
    )


def _probe_buckets(
    vectors: DataFrame,
    queries: DataFrame,
    tables: HashTables,
    cells: int,
    count: int,
    cell_rows: int,
) -> DataFrame:
    """Return each query's top ``count`` vectors from the buckets it probes."""
    width = tables.width

    def with_probes(df: DataFrame, is_query: bool) -> DataFrame:
        assign_probes = partial(
            _assign_probes,
            locate=tables.probed_buckets if is_query else tables.buckets,
            width=width,
            cells=cells,
        )
        schema = df.withColumn("stops", F.lit(None).cast(PROBES_TYPE)).schema
        return df.mapInArrow(assign_probes, schema).withColumn("asks", F.lit(is_query))

    bucketed = with_probes(vectors, is_query=False).union(
        with_probes(queries, is_query=True)
    )
    cell_assignments = materialize(bucketed, "vector-buckets").selectExpr(
        "id", "embedding", "asks", "inline(stops)"
    )

    num_chunks_expr = f"int(ceil(count_if({{}}) / {2 * cell_rows}))".format
    chunk_counts = cell_assignments.groupBy("cell").agg(
        *aliased_exprs(held=num_chunks_expr("NOT asks"), asking=num_chunks_expr("asks"))
    )
    tiles = explode_to_tiles(
        lookup(cell_assignments, chunk_counts, ["cell"], spread_by="id").filter(
            "held > 0 AND asking > 0"
        ),
        chunk="if(asks, held + pmod(xxhash64(id), asking), pmod(xxhash64(id), held))",
        partners="if(asks, sequence(0, held - 1), sequence(held, held + asking - 1))",
    ).drop("asks", "held", "asking")
    by_tile = tiles.groupBy("cell", "low", "high")
    return _merge_top_k(
        by_tile.applyInArrow(lambda tile: _rank_tile(tile, width, count), TOP_K_SCHEMA),
        count,
    )


def _merge_top_k(partial_top_k: DataFrame, count: int) -> DataFrame:
    sorted_df = partial_top_k.repartition("query_id").sortWithinPartitions("query_id")
    return sorted_df.mapInArrow(partial(_merge_partition, count=count), TOP_K_SCHEMA)


def _assign_probes(
    batches: Iterable[pa.RecordBatch], locate: Callable, width: int, cells: int
) -> Iterator[pa.RecordBatch]:
    """Append a ``stops`` column holding the buckets that ``locate`` returns for each row, grouped by cell."""
    for batch in batches:
        for chunk in arrays.iter_fixed_slices(len(batch), 512):
            rows = batch[chunk]
            buckets = locate(as_matrix(rows["embedding"], width)).reshape(len(rows), -1)
            row_indices = np.arange(len(rows)).repeat(buckets.shape[1])
            buckets = np.take_along_axis(
                buckets, np.argsort(buckets % cells, axis=1), 1
            ).ravel()
            starts = arrays.find_run_starts(row_indices, buckets % cells)
            bucket_lists = pa.ListArray.from_arrays(
                np.append(starts, len(buckets)).astype(np.int32), buckets
            )
            probes = pa.StructArray.from_arrays(
                [buckets[starts] % cells, bucket_lists], ["cell", "buckets"]
            )
            offsets = np.searchsorted(
                row_indices[starts], np.arange(len(rows) + 1)
            ).astype(np.int32)
            yield rows.append_column("stops", pa.ListArray.from_arrays(offsets, probes))


def _rank_tile(tile: pa.Table, width: int, count: int) -> pa.Table:
    is_query = tile["upper"].to_numpy()
    vectors = tile.filter(~is_query)
    queries = tile.filter(is_query)
    ids = vectors["id"].to_numpy()
    matrix = as_matrix(vectors["embedding"], width)
    top_k = _TopKAccumulator(
        queries["id"].to_numpy(), as_matrix(queries["embedding"], width), count
    )
    rows_by_bucket = _group_rows_by_bucket(vectors["buckets"])
    for bucket, query_indices in _group_rows_by_bucket(queries["buckets"]).items():
        if bucket in rows_by_bucket:
            top_k.offer(
                query_indices,
                ids[rows_by_bucket[bucket]],
                matrix[rows_by_bucket[bucket]],
            )
    return pa.table(top_k.result())


def _group_rows_by_bucket(bucket_lists: pa.ChunkedArray) -> dict[int, np.ndarray]:
    bucket_lists = bucket_lists.combine_chunks()
    order = np.argsort(bucket_lists.flatten().to_numpy())
    buckets = bucket_lists.flatten().to_numpy()[order]
    rows = arrays.get_parent_indices(bucket_lists.value_lengths().to_numpy())[order]
    return {buckets[run.start]: rows[run] for run in arrays.iter_run_slices(buckets)}


def _scan(
    batches: Iterable[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
    count: int,
) -> Iterator[pa.RecordBatch]:
    top_k = _TopKAccumulator(query_ids, queries, count)
    for batch in batches:
        top_k.offer(
            np.arange(len(queries)),
            batch["id"].to_numpy(),
            as_matrix(batch["embedding"], queries.shape[1]),
        )
    yield top_k.result()


def _merge_partition(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    def merge_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        query_ids = np.repeat(
            batch["query_id"].to_numpy(), batch["ids"].value_lengths()
        )
        ids, scores = (
            batch[column].flatten().to_numpy() for column in ("ids", "scores")
        )
        return _to_list_batch(*_select_top_k(query_ids, ids, scores, count))

    return map(
        merge_batch, arrays.rebatch_by_group(map(merge_batch, batches), ["query_id"])
    )


class _TopKAccumulator:
    """Maintain the running top-k candidates for a set of queries.

    Candidates are prefiltered with a matrix product. Its rounding error depends on the matrix shapes, so those that
    pass are rescored with a fixed summation order. This makes identical vectors tie exactly, whichever task scores them.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, count: int):
        self._query_ids = query_ids
        self._queries = queries
        self._count = count
        self._rounding = (
            np.abs(queries).sum(axis=1) * queries.shape[1] * np.finfo(float).eps
        )
        self._floors = np.full(len(queries), -np.inf)
        self._found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._unranked = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score ``vectors`` as candidates for the queries at ``query_indices``."""
        for vector_chunk in arrays.iter_fixed_slices(len(ids), 256):
            for query_chunk in arrays.iter_fixed_slices(len(query_indices), 1024):
                self._screen(
                    query_indices[query_chunk], ids[vector_chunk], vectors[vector_chunk]
                )
                if self._unranked > self._count * len(self._queries):
                    self._rank()

    def result(self) -> pa.RecordBatch:
        self._rank()
        query_indices, ids, scores = self._found[0]
        return _to_list_batch(self._query_ids[query_indices], ids, scores)

    def _screen(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        min_scores = (
            self._floors[query_indices]
            - self._rounding[query_indices] * np.abs(vectors).max()
        )
        rows, columns = np.nonzero(
            self._queries[query_indices] @ vectors.T >= min_scores[:, None]
        )
        is_not_self = self._query_ids[query_indices[rows]] != ids[columns]
        query_indices = query_indices[rows[is_not_self]]
        columns = columns[is_not_self]
        for chunk in arrays.iter_fixed_slices(
            len(query_indices), DOT_PRODUCT_BATCH_SIZE // vectors.shape[1] + 1
        ):
            scores = (
                self._queries[query_indices[chunk]] * vectors[columns[chunk]]
            ).sum(axis=1)
            self._found.append((query_indices[chunk], ids[columns[chunk]], scores))
        self._unranked += len(query_indices)

    def _rank(self) -> None:
        query_indices, ids, scores = _select_top_k(
            *map(np.concatenate, zip(*self._found)), self._count
        )
        sizes = np.bincount(query_indices, minlength=len(self._queries))
        self._floors[sizes == self._count] = scores[
            np.cumsum(sizes)[sizes == self._count] - 1
        ]
        self._found, self._unranked = [(query_indices, ids, scores)], 0


def _select_top_k(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return the top ``count`` distinct ids for each query, in descending score order."""
    order = np.lexsort((ids, queries))
    starts = arrays.find_run_starts(queries[order], ids[order])
    queries = queries[order[starts]]
    ids = ids[order[starts]]
    scores = np.maximum.reduceat(scores[order], starts)
    order = np.lexsort((-scores, queries))
    order = order[
        arrays.concat_ranges(
            0, np.diff(arrays.find_run_starts(queries), append=len(queries))
        )
        < count
    ]
    return queries[order], ids[order], scores[order]


def _to_list_batch(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    offsets = np.append(arrays.find_run_starts(query_ids), len(ids)).astype(np.int32)
    ids, scores = (
        pa.ListArray.from_arrays(offsets, column) for column in (ids, scores)
    )
    return pa.record_batch(
        {"query_id": query_ids[offsets[:-1]], "ids": ids, "scores": scores}
    )
