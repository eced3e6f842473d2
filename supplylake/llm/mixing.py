"""Weighted source mixing that maintains the target proportions throughout the training stream.

The stream is a sequence of equal-sized slots. Slot ``n`` maps to the point ``n / golden ratio`` modulo one and is
assigned to the source whose share of the unit interval contains that point. This low-discrepancy sequence covers any
interval far more evenly than random sampling. Each source's documents are shuffled, concatenated and split into
blocks, and its k-th block goes to its k-th slot.

Only built-in DataFrame operations are used, and all running totals are computed over range partitions, so neither a
very large source nor a large number of sources ends up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylake.functions.columns import aliased_exprs
from supplylake.operators.joins import join_null_safe
from supplylake.operators.running import add_running_aggregates
from supplylake.scratch import materialize

GOLDEN_RATIO_CONJUGATE = "0.618033988749894848BD"
GRID_CELLS = 4096


def word_count(text_expr: str) -> str:
    """Return a SQL expression that counts words separated by ASCII whitespace. Null text counts as 0."""
    return rf"bigint(coalesce(regexp_count({text_expr}, r'[^\x20\x09-\x0D]+'), 0))"


def compute_source_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate ``budget_ratio`` times the total source size across rows of (``source``, ``source_size``, ``weight``).

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed to the others by weight. A
    source with a null or non-positive weight gets nothing. Returns ``source``, ``source_size`` and ``target``.
    """
    source_caps = sources.selectExpr(
        "0 AS corpus",
        "source",
        "source_size",
        "double(greatest(weight, 0)) AS weight",
        f"if(weight > 0, source_size * {max_epochs}, 0) AS most",
    )
    order_by = ["try_divide(most, weight)", "source"]
    running_totals = add_running_aggregates(
        source_caps, ["corpus"], order_by, sums=["source_size", "weight", "most"]
    )
    # Water-filling: compute the allocation per unit weight if only the preceding sources were capped, and take the max.
    remaining_budget = f"total_source_size * {budget_ratio}D - (running_most - most)"
    size_per_weight = running_totals.selectExpr(
        f"max(try_divide({remaining_budget}, total_weight - running_weight + weight))"
    ).scalar()
    return source_caps.select(
        "source",
        "source_size",
        F.least("most", F.col("weight") * size_per_weight).alias("target"),
    )


def mix_sources(
    documents: DataFrame,
    targets: DataFrame,
    block_size: int = 2048,
    seed: int = 0,
    extra_key: Sequence[str] = (),
) -> DataFrame:
    """Schedule rows of (``doc_id``, ``source``, ``size``) so that each source contributes its rounded target.

    ``targets`` is the output of ``compute_source_targets``. A document is repeated only after all others in its source
    have been used, and the order is reshuffled each epoch. The number of slots assigned to a source matches its block
    count to within two or three; surplus slots stay empty, and surplus blocks are appended after the last slot. The
    schedule is deterministic for a given ``seed``.

    Null sources and ids are treated as ordinary values. Documents with a null or zero size are skipped, and duplicate
    rows count as separate documents. The ``extra_key`` columns distinguish documents with a null or shared id and are
    returned after ``doc_id``; other columns are ignored.

    Returns:
        One row per document and block it overlaps: ``slot``, ``slot_offset``, ``source``, ``doc_id``, ``size``,
        ``epoch`` (0-based), and the span of the document used, as offset ``first`` (0-based) and length ``taken``.
    """
    quotas = materialize(
        targets.selectExpr(
            "source", "source_size", "bigint(round(target)) AS quota"
        ).filter("quota > 0"),
        "mix-quotas",
    )
    num_slots, num_epochs = quotas.selectExpr(
        f"coalesce(ceil(sum(quota) / {block_size}), 0)",
        "coalesce(max(ceil(quota / source_size)), 1)",
    ).first()
    corpus_quotas = quotas.selectExpr("*", "0 AS corpus", "1L AS sources")
    running_quotas = add_running_aggregates(
        corpus_quotas, ["corpus"], ["source"], ["quota", "sources"]
    )

    last_block = f"(quota - 1) DIV {block_size}"
    blocks = _numbered(running_quotas, last_block, "block").selectExpr(
        "source",
        "block",
        f"least((block + 1) * {block_size}, quota) AS block_end",
        f"{num_slots} + ({last_block} - block) * total_sources + running_sources - 1 AS spare_slot",
    )
    block_slots = join_null_safe(
        blocks,
        _assign_block_slots(running_quotas, num_slots),
        ["source", "block"],
        "left",
    )
    return (
        join_null_safe(
            _shuffle_into_blocks(documents, num_epochs, block_size, seed, extra_key),
            block_slots,
            ["source", "block"],
        )
        .selectExpr(
            "coalesce(slot, spare_slot) AS slot",
            f"piece_start - block * {block_size} AS slot_offset",
            "source",
            "doc_id",
            *extra_key,
            "size",
            "epoch",
            "piece_start - (running_size - size) AS first",
            "least(running_size, block_end) - piece_start AS taken",
        )
        .filter("taken > 0")
    )


def _numbered(df: DataFrame, last_index: str, output_col: str) -> DataFrame:
    """Explode each row over the indices 0 to ``last_index``, in two stages to spread long ranges across partitions."""
    stride = 1 << 16
    range_starts = df.selectExpr(
        "*", f"explode(sequence(0, {last_index}, {stride})) AS _from"
    ).repartition("source", "_from")
    return range_starts.selectExpr(
        "*",
        f"explode(sequence(_from, least(_from + {stride - 1}, {last_index}))) AS {output_col}",
    )


def _assign_block_slots(running_quotas: DataFrame, num_slots: int) -> DataFrame:
    """Return (``source``, ``block``, ``slot``), matching points to intervals with an equi-join on grid cells."""
    intervals = running_quotas.selectExpr(
        "source",
        "(running_quota - quota) / total_quota AS low",
        "running_quota / total_quota AS high",
    ).selectExpr(
        "*",
        f"explode(sequence(floor(low * {GRID_CELLS}), floor(high * {GRID_CELLS}))) AS cell",
    )
    points = running_quotas.sparkSession.range(num_slots).selectExpr(
        "id AS slot",
        f"double(CAST(id AS DECIMAL(18, 0)) * {GOLDEN_RATIO_CONJUGATE} % 1) AS point",
    )
    source_slots = (
        points.selectExpr("*", f"floor(point * {GRID_CELLS}) AS cell")
        .join(intervals, "cell")
        .filter("point >= low AND point < high")
        .selectExpr("source", "slot", "1L AS draws")
    )
    return add_running_aggregates(
        source_slots, ["source"], ["slot"], ["draws"]
    ).selectExpr("source", "running_draws - 1 AS block", "slot")


def _shuffle_into_blocks(
    documents: DataFrame,
    num_epochs: int,
    block_size: int,
    seed: int,
    extra_key: Sequence[str],
) -> DataFrame:
    """Shuffle and concatenate each source's documents, returning one row per document, epoch and overlapped block."""
    epoch_docs = documents.filter("size > 0").selectExpr(
        "doc_id",
        *extra_key,
        "source",
        "bigint(size) AS size",
        f"explode(sequence(0, {num_epochs - 1})) AS epoch",
    )
    # Shuffle by id hash. The full key's hash is the fallback for null ids and the tie-breaker for shared ids.
    id_hash, key_hash = (
        f"xxhash64({seed}L, epoch, {', '.join(key)})"
        for key in (["doc_id"], ["doc_id", *extra_key])
    )
    order_by = [
        "epoch",
        f"if(doc_id IS NULL, {key_hash}, {id_hash})",
        key_hash,
        "doc_id",
        "size",
        *extra_key,
    ]
    doc_offsets = add_running_aggregates(epoch_docs, ["source"], order_by, ["size"])
    block_range = f"sequence((running_size - size) DIV {block_size}, (running_size - 1) DIV {block_size})"
    return doc_offsets.selectExpr("*", f"explode({block_range}) AS block").selectExpr(
        "*", f"greatest(running_size - size, block * {block_size}) AS piece_start"
    )
