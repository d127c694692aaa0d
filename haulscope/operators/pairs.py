"""Exact co-occurrence counts of frequent item pairs, without enumerating the largest baskets' pairs.

Uses prefix filtering (Bayardo, Ma and Srikant, WWW 2007). If two items share ``k`` baskets, at
least one of these is not among the ``k - 1`` largest baskets of either item. So each item *defers*
up to ``k - 1`` of its large baskets, largest first, and candidate pairs are generated from the rest.
The deferred baskets are then probed only for the few candidates that can still reach ``k``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from haulscope.operators.joins import attach
from haulscope.session import get_shuffle_partitions
from haulscope.sources.scratch import materialize

# Baskets above this size count as large, and are paired in tiles of about this many items per side.
TILE_ITEMS = 64


class FrequentPairs(NamedTuple):
    """The frequent pairs and the total number of baskets.

    Each pair has ``item_a < item_b``. ``pair_count`` is the number of baskets containing both items;
    ``count_a`` and ``count_b`` are the numbers of baskets containing each.
    """

    pairs: DataFrame
    baskets: int


def find_frequent_pairs(line_items: DataFrame, min_support: int) -> FrequentPairs:
    """Find item pairs sharing at least ``min_support`` baskets, given ``basket`` and ``item`` columns."""
    distinct_items = materialize(line_items.select("basket", "item").distinct())
    # An item below the minimum support cannot be part of a frequent pair.
    item_counts = materialize(
        distinct_items.groupBy("item").count().filter(col("count") >= min_support)
    )
    basket_items = materialize(attach(distinct_items, item_counts, "item", "left_semi"))
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(col("size") > TILE_ITEMS))
    large_basket_items = materialize(attach(basket_items, large_baskets, "basket"))
    deferred = materialize(_find_largest_baskets(large_basket_items, min_support - 1))
    prefix_items = large_basket_items.join(
        deferred.select("item", explode("aside").alias("basket")),
        ["item", "basket"],
        "left_anti",
    )
    partial_counts = (
        _generate_small_basket_pairs(
            attach(basket_items, large_baskets, "basket", "left_anti")
        )
        .unionByName(_generate_tiled_pairs(prefix_items))
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("counted"))
    )

    candidates = partial_counts
    for side in "ab":
        upper_bound = col("counted") + zeroifnull(array_size(f"aside_{side}"))
        candidates = _join_pair_side(candidates, deferred, side, basket_items).filter(
            upper_bound >= min_support
        )
    pairs = _add_deferred_basket_counts(candidates, large_basket_items, basket_items)
    pairs = pairs.filter(col("pair_count") >= min_support)
    for side in "ab":
        pairs = _join_pair_side(pairs, item_counts, side, basket_items)
    return FrequentPairs(pairs, distinct_items.select("basket").distinct().count())


def _join_pair_side(
    pairs: DataFrame, lookup: DataFrame, side: str, basket_items: DataFrame
) -> DataFrame:
    """Left-join a lookup keyed by item, or by item and basket, to one side of the pairs."""
    item_col = f"item_{side}"
    lookup = lookup.withColumnsRenamed(
        {c: f"{c}_{side}" for c in lookup.columns if c != "basket"}
    )
    join_keys = [name for name in (item_col, "basket") if name in lookup.columns]
    return attach(
        pairs,
        lookup,
        join_keys,
        "left",
        like=basket_items.withColumnRenamed("item", item_col),
    )


def _find_largest_baskets(large_basket_items: DataFrame, limit: int) -> DataFrame:
    """Collect each item's largest baskets into ``aside``. Spark also applies the limit pre-shuffle."""
    rank = row_number().over(Window.partitionBy("item").orderBy(desc("size"), "basket"))
    largest = large_basket_items.withColumn("rank", rank).filter(col("rank") <= limit)
    return largest.groupBy("item").agg(collect_list("basket").alias("aside"))


def _generate_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(collect_list("item").alias("items"))
    return (
        baskets.select(explode("items").alias("item_a"), "items")
        .select("item_a", explode("items").alias("item_b"))
        .filter("item_a < item_b")
    )


def _generate_tiled_pairs(basket_items: DataFrame) -> DataFrame:
    """Hash each basket's items into blocks, and generate pairs separately for each pair of blocks."""
    n_blocks = ceil(col("size") / TILE_ITEMS)
    replicated = basket_items.select(
        "basket",
        "item",
        pmod(xxhash64("item"), n_blocks).alias("own"),
        explode(sequence(lit(0), n_blocks - 1)).alias("other"),
    ).withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
    tile_keys = ["basket", "low", "high"]
    # Fix the partition count: tiles are small before the explode, so AQE would coalesce them.
    tiles = (
        replicated.repartition(
            get_shuffle_partitions(basket_items.sparkSession), *tile_keys
        )
        .groupBy(*tile_keys)
        .agg(
            collect_list(when(col("own") == col("low"), col("item"))).alias("lefts"),
            collect_list(when(col("own") == col("high"), col("item"))).alias("rights"),
        )
    )
    return (
        tiles.withColumn("one", explode("lefts"))
        .withColumn("two", explode("rights"))
        .filter("low < high OR one < two")
        .select(
            least("one", "two").alias("item_a"), greatest("one", "two").alias("item_b")
        )
    )


def _add_deferred_basket_counts(
    pairs: DataFrame, large_basket_items: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Add to each partial count the baskets that either item deferred and that contain both."""
    probes = pairs.withColumn(
        "basket", explode_outer(array_union("aside_a", "aside_b"))
    )
    membership = large_basket_items.select("basket", "item", lit(True).alias("holds"))
    for side in "ab":
        probes = _join_pair_side(probes, membership, side, basket_items)
    deferred_count = count_if(col("holds_a") & col("holds_b"))
    return probes.groupBy("item_a", "item_b").agg(
        (F.max("counted") + deferred_count).alias("pair_count")
    )
