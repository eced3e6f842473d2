"""Exact substring deduplication across documents, using suffix arrays over shards of the corpus.

A window is a substring of the minimum length that counts as a duplicate. The corpus is sharded by content rather than
by document, so identical windows end up in the same shard wherever they occur:

1. Each window has an anchor (a minimizer): the minimum hash over its substrings of about two thirds of its length.
   Identical windows have the same anchor, so a window whose anchor occurs in no other document cannot be a duplicate.
2. Each shared anchor is assigned one route (a partition key). Anchors that are adjacent in some document get the same
   route, so a duplicated passage is shuffled as a single excerpt.
3. Each shard's excerpts are suffix-sorted. Adjacent suffixes whose common prefix covers a full window form a group,
   and only the earliest document in the group keeps those bytes.

The texts are shuffled into blocks once, and all three passes over them reuse that shuffle output.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from supplylake.llm import arrays
from supplylake.llm.induced_sort import build_suffix_array
from supplylake.llm.spill import SpillableArray, allocate_zeros

UNSHARED, BY_WINDOW, FIRST_ROUTE = 0, 1, 2
PAGE_BYTES = 2048
MAX_EXCERPT_BYTES = 8192

EXCERPT_ARROW_SCHEMA = pa.schema(
    {"route": pa.int64(), "doc_id": pa.int64(), "data": pa.binary()}
    | {"block": pa.int64(), "start": pa.int64(), "length": pa.int64()}
)
SPAN_SCHEMA = "block BIGINT, start BIGINT, length BIGINT"
RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, length: BIGINT>>, kept BINARY"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and memory settings. They affect performance only, never the result.

    Attributes:
        block_bytes: bytes of text scanned at a time.
        shard_bytes: bytes of text per shard. Only the excerpts with shared anchors are sorted.
        memory: bytes that each queue or array in the sort may use before spilling to disk.
        common_anchor: anchors found in more documents than this are routed independently of adjacent anchors.
        hot_anchor: anchors found in more documents than this have each window routed separately to avoid skew.
    """

    block_bytes: int = 2 << 20
    shard_bytes: int = 16 << 20
    memory: int = 32 << 20
    common_anchor: int = 1024
    hot_anchor: int = 65536


def remove_duplicate_substrings(
    documents_df: DataFrame,
    window: int = 50,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, with null treated as empty. Matching uses the original texts, not the
    deduplicated output. Matches never span document boundaries, and duplicates within a document are kept. Rows with
    the same ``doc_id`` are not deduplicated against each other; rows with a null ``doc_id`` are left unchanged and
    excluded from matching. Other columns are ignored.

    Returns:
        One row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed spans, as zero-based ``start``
        and ``length``) and ``kept`` (the remaining bytes; a span boundary may split a multi-byte character).
    """
    if window < 12:
        raise ValueError("a window has at least 12 bytes")
    texts_df = documents_df.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(string(text)) AS text"
    )
    total_bytes = texts_df.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + 64 * count(*)"
    ).first()[0]
    n_blocks = total_bytes // sharding.block_bytes + 1
    n_shards = max(
        total_bytes // sharding.shard_bytes + 1,
        min(n_blocks, texts_df.sparkSession.sparkContext.defaultParallelism),
    )
    blocks_df = texts_df.selectExpr(
        f"pmod(xxhash64(doc_id, text), {n_blocks}) AS block", "*"
    ).repartition(n_shards, "block")

    def group_by_block():
        return blocks_df.toDF(*blocks_df.columns).groupBy("block")

    anchors_df = group_by_block().applyInArrow(
        lambda rows: _summarise_block_anchors(_DocumentBlock(rows, window), n_shards),
        "bucket BIGINT, block BIGINT, anchors BINARY, holders BINARY",
    )
    routes_df = (
        anchors_df.repartition(n_shards, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda summaries: _assign_anchor_routes(summaries, sharding),
            "bucket BIGINT, block BIGINT, routes BINARY",
        )
    )
    excerpts_df = (
        group_by_block()
        .cogroup(routes_df.repartition(n_shards, "block").groupBy("block"))
        .applyInArrow(
            lambda rows, route_table: _extract_excerpts(
                _DocumentBlock(rows, window), route_table
            ),
            f"route BIGINT, doc_id BIGINT, data BINARY, {SPAN_SCHEMA}",
        )
    )
    spans_df = (
        excerpts_df.repartition(n_shards, "route")
        .sortWithinPartitions("data", "doc_id")
        .mapInArrow(
            partial(_find_duplicate_spans, window=window, memory=sharding.memory),
            SPAN_SCHEMA,
        )
    )
    return (
        group_by_block()
        .cogroup(spans_df.repartition(n_shards, "block").groupBy("block"))
        .applyInArrow(
            lambda rows, spans: _remove_spans(_DocumentBlock(rows, window), spans),
            RESULT_SCHEMA,
        )
    )


class _DocumentBlock:
    """Documents concatenated into one byte buffer, sorted so that offsets are stable across passes and task retries."""

    def __init__(self, rows: pa.Table, window: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = self.rows["doc_id"].fill_null(0).to_numpy()
        self.data, self.offsets = arrays.concat_text_bytes(self.rows["text"])
        self.window = window

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def anchor_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Run-length encode the window anchors as (start offsets, anchors). The anchor is 0 where no window starts."""
        anchors = np.zeros(len(self.data), np.uint64)
        for chunk in arrays.iter_fixed_slices(
            len(self.data) - self.window + 1, 1 << 14
        ):
            anchors[chunk] = _compute_window_anchors(
                self.data[chunk.start : chunk.stop + self.window - 1], self.window
            )
        doc_sizes = np.diff(self.offsets)
        tail_sizes = np.where(
            self.rows["doc_id"].is_null().to_numpy(),
            doc_sizes,
            np.minimum(doc_sizes, self.window - 1),
        )
        anchors[arrays.concat_ranges(self.offsets[1:] - tail_sizes, tail_sizes)] = 0
        starts = arrays.find_run_starts(anchors)
        return starts, anchors[starts]


def _compute_window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor of every window in ``data``. Anchors are nonzero and have uniformly distributed high bits."""
    shingle_length = window * 2 // 3 // 8 * 8
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    hashes = np.zeros(len(data) - shingle_length + 1, np.uint64)
    for offset in range(0, shingle_length, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= arrays.HASH_MULTIPLIERS[0]
        hashes ^= hashes >> 32
    n_covered = 1
    shingles_per_window = window - shingle_length + 1
    while n_covered < shingles_per_window:
        step = min(n_covered, shingles_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes * arrays.HASH_MULTIPLIERS[1] | 1


def _summarise_block_anchors(block: _DocumentBlock, n_buckets: int) -> pa.Table:
    """Return the block's distinct anchors in ascending order, each with its document count and minimum page id.

    An anchor's high 32 bits determine its bucket, and only its low 32 bits are shuffled. Anchors that collide as a
    result share a route, which adds a little sorting work but does not affect correctness.
    """
    starts, anchors = block.anchor_runs()
    starts = starts[anchors > 0]
    anchors = anchors[anchors > 0]
    unique_anchors, anchor_ids = np.unique(anchors, return_inverse=True)
    order = arrays.stable_argsort(anchor_ids)
    rows = block.row_at(starts)
    page_ids = (arrays.hash_integers(block.doc_ids) >> 33).astype(np.int64)[rows] + (
        starts - block.offsets[rows]
    ) // PAGE_BYTES
    min_page_ids = np.minimum.reduceat(
        page_ids[order], arrays.find_run_starts(anchor_ids[order])
    )
    doc_counts = np.bincount(
        anchor_ids[order[arrays.find_run_starts(anchor_ids[order], rows[order])]]
    )

    bucket_ids = ((unique_anchors >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)
    bucket_offsets = np.append(arrays.find_run_starts(bucket_ids), len(bucket_ids))
    return pa.table(
        {
            "bucket": bucket_ids[bucket_offsets[:-1]],
            "block": np.full(len(bucket_offsets) - 1, block.number),
            "anchors": arrays.build_binary_array(
                unique_anchors << 32 | min_page_ids.astype(np.uint64), bucket_offsets
            ),
            "holders": arrays.build_binary_array(
                doc_counts.astype(np.uint32), bucket_offsets
            ),
        }
    )


def _assign_anchor_routes(summaries: pa.Table, sharding: ShardingConfig) -> pa.Table:
    """Assign one route to each anchor in a bucket's per-block anchor summaries."""
    data, offsets = arrays.concat_text_bytes(summaries["anchors"])
    order = np.argsort(data.view(np.uint64))
    entries = data.view(np.uint64)[order]
    starts = arrays.find_run_starts(entries >> 32)
    doc_counts = np.add.reduceat(
        arrays.concat_text_bytes(summaries["holders"])[0].view(np.uint32)[order],
        starts,
        dtype=np.int64,
    )

    anchor_routes = np.where(
        doc_counts > sharding.common_anchor, entries[starts] >> 32, entries[starts]
    ).astype(np.uint32)
    anchor_routes = np.maximum(anchor_routes, FIRST_ROUTE)
    anchor_routes[doc_counts > sharding.hot_anchor] = BY_WINDOW
    anchor_routes[doc_counts == 1] = UNSHARED
    routes = np.empty(len(order), np.uint32)
    routes[order] = np.repeat(anchor_routes, np.diff(starts, append=len(order)))
    return summaries.select(["bucket", "block"]).append_column(
        "routes", arrays.build_binary_array(routes, offsets // 8)
    )


def _extract_excerpts(block: _DocumentBlock, route_table: pa.Table) -> pa.Table:
    """Extract the block's excerpts, which are runs of consecutive windows with the same route.

    Among identical excerpts, only those from the earliest document include their bytes; the rest have null ``data``.
    """
    starts, anchors = block.anchor_runs()
    anchor_routes = arrays.concat_text_bytes(route_table.sort_by("bucket")["routes"])[
        0
    ].view(np.uint32)
    run_routes = np.full(len(starts), UNSHARED, np.uint32)
    run_routes[anchors > 0] = anchor_routes[
        np.unique(anchors[anchors > 0], return_inverse=True)[1]
    ]
    routes = np.repeat(run_routes, np.diff(starts, append=len(block.data)))

    is_boundary = routes == BY_WINDOW
    is_boundary[arrays.find_run_starts(routes)] = is_boundary[::MAX_EXCERPT_BYTES] = (
        True
    )
    starts = np.flatnonzero(is_boundary)
    lengths = np.diff(starts, append=len(routes)) + block.window - 1
    starts, lengths = (
        column[routes[starts] != UNSHARED] for column in (starts, lengths)
    )
    data = arrays.build_binary_array(
        block.data[arrays.concat_ranges(starts, lengths)],
        arrays.sizes_to_offsets(lengths),
    )

    doc_ids = block.doc_ids[block.row_at(starts)]
    is_duplicate = _flag_duplicate_excerpts(data, doc_ids)
    routes = routes[starts].astype(np.int64)
    is_single_window = routes == BY_WINDOW
    routes[is_single_window] = arrays.hash_texts(data.filter(is_single_window)).view(
        np.int64
    )
    excerpts = pa.table(
        [routes, doc_ids, data, np.full(len(starts), block.number), starts, lengths],
        schema=EXCERPT_ARROW_SCHEMA,
    )

    starts, lengths = _merge_spans(starts[is_duplicate], lengths[is_duplicate])
    nulls = pa.nulls(len(starts))
    duplicates = pa.table(
        [starts, nulls, nulls, np.full(len(starts), block.number), starts, lengths],
        schema=EXCERPT_ARROW_SCHEMA,
    )
    return pa.concat_tables([excerpts.filter(~is_duplicate), duplicates])


def _flag_duplicate_excerpts(data: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the excerpts that come from a later document than the first excerpt with the same bytes."""
    content_ids = data.dictionary_encode().indices.to_numpy()
    return doc_ids > doc_ids[np.unique(content_ids, return_index=True)[1]][content_ids]


def _find_duplicate_spans(
    batches: Iterable[pa.RecordBatch], window: int, memory: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans to remove from a shard's excerpts.

    Rows with null ``data`` are known duplicates and bypass the suffix sort. Later duplicates of an entire excerpt
    bypass it too, since the earlier document's copy already represents all of their windows.
    """
    text = SpillableArray(np.uint8, memory)
    excerpt_at = SpillableArray(np.int32, memory)
    metadata = SpillableArray(np.int64, memory)
    n_excerpts = n_bytes = 0
    for batch in batches:
        yield batch.filter(batch["data"].is_null()).select(["block", "start", "length"])
        batch = batch.filter(batch["data"].is_valid())
        is_duplicate = _flag_duplicate_excerpts(
            batch["data"], batch["doc_id"].to_numpy()
        )
        yield batch.filter(is_duplicate).select(["block", "start", "length"])
        batch = batch.filter(~is_duplicate)
        data, offsets = arrays.concat_text_bytes(batch["data"])
        excerpt_ids = np.repeat(
            np.arange(n_excerpts, n_excerpts + len(batch), dtype=np.int32),
            np.diff(offsets),
        )
        excerpt_ids[offsets[1:, None] - np.arange(1, window)] = -1
        text.append(data)
        excerpt_at.append(excerpt_ids)
        offset_deltas = batch["start"].to_numpy() - (n_bytes + offsets[:-1])
        metadata.append(
            np.column_stack([batch["doc_id"], batch["block"], offset_deltas]).ravel()
        )
        n_excerpts = n_excerpts + len(batch)
        n_bytes = n_bytes + len(data)

    excerpt_at = excerpt_at.finish()
    doc_ids, block_ids, offset_deltas = metadata.finish().reshape(-1, 3).T
    is_duplicate_window = allocate_zeros(n_bytes, np.bool_, memory)
    for positions in _find_duplicate_windows(
        build_suffix_array(text, window, memory), excerpt_at, doc_ids, window
    ):
        is_duplicate_window[positions] = True
    for chunk in arrays.iter_fixed_slices(n_bytes, memory):
        boundaries = chunk.start + np.flatnonzero(
            np.diff(is_duplicate_window[chunk], prepend=False, append=False)
        )
        starts = boundaries[::2]
        excerpt_ids = excerpt_at[boundaries[::2]]
        lengths = boundaries[1::2] - starts + window - 1
        yield pa.record_batch(
            {
                "block": block_ids[excerpt_ids],
                "start": starts + offset_deltas[excerpt_ids],
                "length": lengths,
            }
        )


def _find_duplicate_windows(
    suffixes: Iterable, excerpt_at: np.ndarray, doc_ids: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield the positions of windows whose group of matching suffixes includes an earlier document.

    ``excerpt_at`` maps each position to its excerpt index, or to -1 where no window starts.
    """
    pending_positions = np.zeros(0, np.int64)
    for positions, lcp in suffixes:
        groups = np.concatenate(
            [np.zeros(len(pending_positions), np.int64), np.cumsum(lcp < window)]
        )
        positions = np.concatenate([pending_positions, positions])
        last_group = groups[-1]
        excerpt_ids = excerpt_at[positions]
        positions = positions[excerpt_ids >= 0]
        groups = groups[excerpt_ids >= 0]
        window_doc_ids = doc_ids[excerpt_ids[excerpt_ids >= 0]]
        min_doc_ids = np.full(last_group + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, groups, window_doc_ids)
        is_duplicate = window_doc_ids > min_doc_ids[groups]
        yield positions[is_duplicate]
        pending_positions = positions[~is_duplicate & (groups == last_group)]


def _merge_spans(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their starts and lengths."""
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)] - starts[is_new_span]


def _remove_spans(block: _DocumentBlock, spans: pa.Table) -> pa.Table:
    is_removed = np.zeros(len(block.data) + 1, bool)
    is_removed[
        arrays.concat_ranges(
            *_merge_spans(spans["start"].to_numpy(), spans["length"].to_numpy())
        )
    ] = True
    boundaries = np.union1d(arrays.find_run_starts(is_removed), block.offsets)
    starts, lengths = (
        column[is_removed[boundaries[:-1]]]
        for column in (boundaries[:-1], np.diff(boundaries))
    )
    span_offsets = np.searchsorted(starts, block.offsets)
    removed_spans = pa.StructArray.from_arrays(
        [starts - block.offsets[block.row_at(starts)], lengths], ["start", "length"]
    )
    kept_offsets = block.offsets - arrays.sizes_to_offsets(lengths)[span_offsets]
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "n_bytes": np.diff(block.offsets),
            "removed": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), removed_spans
            ),
            "kept": arrays.build_binary_array(
                block.data[~is_removed[:-1]], kept_offsets
            ),
        }
    )
