"""Frequent item pair mining for market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import top_n_per_key
from tillhouse.sources.scratch import materialize


def frequent_pairs(
    basket_items: DataFrame, min_support: int, tile_size: int = 32
) -> DataFrame:
    """Return all pairs ``item_a < item_b`` that co-occur in at least ``min_support`` baskets, with exact counts.

    ``basket_items`` has one row per ``basket`` and ``item``, and should be materialized. The result has
    the pair's ``support``, and each item's individual support in ``support_a`` and ``support_b``.

    Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) avoids exploding large baskets into all their
    pairs: candidate generation skips each item's ``min_support - 1`` largest baskets. A frequent pair
    is still generated from its smallest common basket, and the skipped baskets are then probed for
    that pair only. The largest baskets therefore generate no pairs, regardless of their size. The
    remaining items in other baskets are paired in tiles of bounded size.
    """
    large_baskets = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > tile_size)
    )
    basket_items = lookup_join(basket_items, materialize(large_baskets), "basket")
    large_basket_items = basket_items.filter(F.isnotnull("size"))

    top_baskets = top_n_per_key(
        large_basket_items,
        ["item"],
        [F.desc("size"), F.asc("basket")],
        min_support - 1,
        "_rank",
    )
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_support)
        .join(
            top_baskets.groupBy("item").agg(F.collect_list("basket").alias("skipped")),
            "item",
            "left",
        )
        .withColumn("skipped", F.coalesce("skipped", F.array()))
    )
    filtered = lookup_join(basket_items, frequent_items, "item", how="inner").filter(
        ~F.array_contains("skipped", F.col("basket"))
    )

    candidates = (
        _generate_basket_pairs(filtered, tile_size)
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("met"))
    )
    for side in ("a", "b"):
        item_stats = frequent_items.toDF(
            *(f"{name}_{side}" for name in frequent_items.columns)
        )
        candidates = lookup_join(candidates, item_stats, f"item_{side}", how="inner")
    skipped_baskets = F.array_union("skipped_a", "skipped_b")
    other_item = F.when(
        F.array_contains("skipped_a", F.col("basket")), F.col("item_b")
    ).otherwise(F.col("item_a"))
    probes = (
        candidates.filter(F.col("met") + F.size(skipped_baskets) >= min_support)
        .withColumn("basket", F.explode_outer(skipped_baskets))
        .withColumn("item", other_item)
    )
    return (
        lookup_join(probes, large_basket_items, "basket", "item")
        .groupBy("item_a", "item_b", "support_a", "support_b")
        .agg((F.max("met") + F.count("size")).alias("support"))
        .filter(F.col("support") >= min_support)
    )


def _generate_basket_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate one row per item pair in each basket. No task holds more than two chunks of a basket."""
    chunk_count = F.coalesce(F.ceil(F.col("size") / tile_size), F.lit(1))
    chunks = basket_items.groupBy(
        "basket",
        *alias_columns(
            chunks=chunk_count, chunk=F.pmod(F.xxhash64("item"), chunk_count)
        ),
    ).agg(F.collect_list("item").alias("items"))
    unsplit = chunks.filter(F.col("chunks") == 1).select(
        *alias_columns(items_a="items", items_b="items")
    )
    replicated = chunks.filter(F.col("chunks") > 1).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    left = replicated.select(
        "basket", *alias_columns(row="chunk", column="other", items_a="items")
    )
    right = replicated.select(
        "basket", *alias_columns(row="other", column="chunk", items_b="items")
    )
    tiles = unsplit.unionByName(
        left.join(right.hint("merge"), ["basket", "row", "column"]).select(
            unsplit.columns
        )
    )
    return (
        tiles.select(F.explode("items_a").alias("item_a"), "items_b")
        .select("item_a", F.explode("items_b").alias("item_b"))
        .filter(F.col("item_a") < F.col("item_b"))
    )
