"""Exact support counts for frequent item pairs, for baskets of any size.

Expanding a huge basket into pairs is wasteful when nearly all of them are infrequent. With baskets
ordered by size, two items that share s baskets each appear in at least s - 1 baskets larger than
the smallest shared one. Each item can therefore be pruned from its s - 1 largest baskets, and every
frequent pair still co-occurs at least once (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006).
The pruned baskets are then checked only for those candidate pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_union,
    collect_list,
    count,
    desc,
    explode_outer,
    expr,
    row_number,
)

from noonhouse.operators.joins import lookup
from noonhouse.session import get_shuffle_partitions
from noonhouse.sources.scratch import written

# Only baskets with at most this many items are collected into a single array.
MAX_SMALL_BASKET_SIZE = 512


def find_frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    max_small_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` with a ``baskets`` count of at least ``min_support``.

    ``basket_items`` must contain distinct (``basket``, ``item``) rows and is read more than once.
    ``max_small_size`` only selects the pairing strategy and does not affect the result.
    """
    large_baskets = written(
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .where(f"size > {max_small_size}")
    )
    if large_baskets.isEmpty():
        return _count(_pair_small_baskets(basket_items)).where(
            f"baskets >= {min_support}"
        )

    large_basket_items = written(lookup(basket_items, large_baskets, "basket", "inner"))
    # Spark also applies the row_number filter before the shuffle, which limits skew from hot items.
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    pruned = (
        large_basket_items.withColumn("place", row_number().over(largest_first))
        .where(f"place < {min_support}")
        .select("basket", "item")
    )
    small_basket_items = lookup(basket_items, large_baskets, "basket", "left_anti")
    remaining = lookup(large_basket_items, pruned, ["basket", "item"], "left_anti")
    candidates = _count(
        _pair_small_baskets(small_basket_items).unionByName(
            _pair_tiled_baskets(remaining, max_small_size)
        )
    )
    return _add_pruned_counts(candidates, pruned, large_basket_items, min_support)


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("baskets"))


def _pair_small_baskets(basket_items: DataFrame) -> DataFrame:
    return (
        basket_items.groupBy("basket")
        .agg(expr("sort_array(collect_list(item)) AS items"))
        .selectExpr("items", "posexplode(items) AS (place, item_a)")
        .selectExpr("item_a", "explode(slice(items, place + 2, size(items))) AS item_b")
    )


def _pair_tiled_baskets(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Pair the unpruned items of large baskets with a self-join salted by tile."""
    num_tiles = f"ceil(size / {tile_size})"
    left = basket_items.selectExpr(
        "basket", "item AS item_a", f"explode(sequence(0, {num_tiles} - 1)) AS tile"
    )
    right = basket_items.selectExpr(
        "basket", "item AS item_b", f"pmod(xxhash64(item), {num_tiles}) AS tile"
    )
    # The join output is far larger than its input, so AQE must not coalesce these partitions.
    left = left.repartition(
        get_shuffle_partitions(basket_items.sparkSession), "basket", "tile"
    )
    pairs = left.join(right.hint("merge"), ["basket", "tile"])
    return pairs.where("item_a < item_b").select("item_a", "item_b")


def _add_pruned_counts(
    candidates: DataFrame,
    pruned: DataFrame,
    large_basket_items: DataFrame,
    min_support: int,
) -> DataFrame:
    """Complete each candidate's count with the shared baskets from which either item was pruned."""
    pruned_by_item = pruned.groupBy("item").agg(collect_list("basket").alias("baskets"))
    for side in "ab":
        pruned_for_side = pruned_by_item.selectExpr(
            f"item AS item_{side}", f"baskets AS withheld_{side}"
        )
        candidates = lookup(candidates, pruned_for_side, f"item_{side}")
    probes = (
        candidates.withColumn("unasked", array_union("withheld_a", "withheld_b"))
        .where(f"baskets + coalesce(array_size(unasked), 0) >= {min_support}")
        .withColumn("basket", explode_outer("unasked"))
        .withColumn(
            "item", expr("if(array_contains(withheld_a, basket), item_b, item_a)")
        )
    )
    probe_results = lookup(probes, large_basket_items, ["basket", "item"])
    return (
        probe_results.groupBy("item_a", "item_b")
        .agg(expr("max(baskets) + count(size) AS baskets"))
        .where(f"baskets >= {min_support}")
    )
