"""Exact co-occurrence counts for frequent item pairs, in baskets of any size."""

from pyspark.sql import DataFrame

from supplylake.functions.columns import aliased_exprs
from supplylake.operators.joins import lookup
from supplylake.scratch import materialize

WIDE_BASKET_THRESHOLD = 128


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, wide: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return (``item_a`` < ``item_b``, ``together``) for the pairs that co-occur in at least ``min_support`` baskets.

    ``basket_items`` must hold distinct (``basket``, ``item``) rows and is read several times. Items below the minimum
    support cannot be part of a frequent pair, so they are pruned first.

    Generating pairs from wide baskets (more than ``wide`` items) dominates the cost, and prefix filtering avoids it:
    with baskets ordered by width, a pair that shares n baskets shares at least one that is not among either item's
    n - 1 widest. Each item's widest baskets are therefore deferred during candidate generation and only probed for the
    resulting candidates. A bulk order of the whole catalogue generates no candidates itself but is still counted.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .agg(*aliased_exprs(baskets="count(*)"))
        .filter(f"baskets >= {min_support}")
    )
    basket_items = (
        lookup(basket_items, frequent_items, ["item"], spread_by="basket")
        .filter("baskets IS NOT NULL")
        .drop("baskets")
    )
    basket_items = materialize(basket_items, "members")
    basket_widths = basket_items.groupBy("basket").agg(*aliased_exprs(width="count(*)"))
    items_with_width = materialize(
        lookup(basket_items, basket_widths, ["basket"], spread_by="item").filter(
            "width > 1"
        ),
        "members",
    )
    width_rank = (
        "row_number() OVER (PARTITION BY item ORDER BY width DESC, basket DESC)"
    )
    deferred = (
        items_with_width.filter(f"width > {wide}")
        .selectExpr("basket", "item", f"{width_rank} AS place")
        .filter(f"place < {min_support}")
        .drop("place")
    )
    candidates = _count_pairs_in_tiles(
        items_with_width.join(deferred, ["basket", "item"], "left_anti"), wide
    )
    return (
        candidates.join(
            _count_deferred_pairs(candidates, deferred, basket_items),
            ["item_a", "item_b"],
            "left",
        )
        .selectExpr("item_a", "item_b", "paired + coalesce(probed, 0) AS together")
        .filter(f"together >= {min_support}")
    )


def _count_pairs_in_tiles(items_with_width: DataFrame, tile_width: int) -> DataFrame:
    """Count shared baskets per item pair with a tiled self-join.

    A wide basket's items are hashed into blocks, and each pair of blocks (a tile) is joined independently.
    """
    num_blocks = f"int(ceil(width / {tile_width}))"
    item_block = f"pmod(hash(item), {num_blocks})"
    all_blocks = f"explode(sequence(0, {num_blocks} - 1))"
    left = items_with_width.selectExpr(
        "basket",
        "item AS item_a",
        f"{item_block} AS block_a",
        f"{all_blocks} AS block_b",
    )
    right = items_with_width.selectExpr(
        "basket",
        "item AS item_b",
        f"{item_block} AS block_b",
        f"{all_blocks} AS block_a",
    )
    # The join fans out, so force a sort-merge join to shuffle by tile even if one side is small enough to broadcast.
    pairs = left.join(right.hint("merge"), ["basket", "block_a", "block_b"]).filter(
        "item_a < item_b"
    )
    return pairs.groupBy("item_a", "item_b").agg(*aliased_exprs(paired="count(*)"))


def _count_deferred_pairs(
    candidates: DataFrame, deferred: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """For each candidate pair, count the baskets that contain both items and were deferred for at least one."""

    def build_probes(deferred_col: str, other_col: str) -> DataFrame:
        deferred_baskets = candidates.join(
            deferred.withColumnRenamed("item", deferred_col), deferred_col
        )
        return deferred_baskets.selectExpr(
            "item_a", "item_b", "basket", f"{other_col} AS item"
        )

    matches = (
        build_probes("item_a", "item_b")
        .union(build_probes("item_b", "item_a"))
        .join(basket_items, ["basket", "item"], "left_semi")
    )
    return matches.groupBy("item_a", "item_b").agg(
        *aliased_exprs(probed="count(DISTINCT basket)")
    )
