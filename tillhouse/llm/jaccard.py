"""Exact Jaccard similarity self-join of documents on their word shingles, using count-vector R-trees.

A corpus does not fit in one R-tree, so the sets are partitioned into blocks, each with its own tree
(``count_tree``), and a set probes only the blocks that could contain a match:

1. Documents with identical sets are deduplicated before the join. A sample of the shingles prunes most
   sets by proving that they have too many unique shingles to match any other.
2. Shingles that occur in exactly the same sets are merged into one weighted *token*, so a shared
   passage is a single token regardless of its length.
3. Prefix filtering: with tokens ordered from rare to common, two matching sets share a prefix token
   (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). These prefix tokens
   are a set's routing keys, or *routes*. Each set is partitioned by its primary route, the one with the
   highest load, and probes the blocks that its routes map to.

Every step prunes only pairs that provably cannot match. A large cluster of near duplicates spans many
blocks, and its members would all probe each other. Clustering therefore first connects them within
random blocks; sets then skip the blocks of their own cluster, which keeps the work linear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import alias_columns
from tillhouse.llm.batches import (
    distinct_in_runs,
    list_array,
    split_batches,
    run_sums,
    rebatch_by_key,
)
from tillhouse.llm.columns import (
    broadcast_if_small,
    select_keyed_texts,
    count_partitions,
    row_key,
)
from tillhouse.llm.count_tree import CountTree, merge_clusters
from tillhouse.llm.hashing import TokenizedTexts, mix64, rolling_hashes
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import ScratchTables, materialize

# Fixed load per set, in tokens, added to its token count. This bounds both a block's rows and its memory.
_LOAD_PER_ROW = 256
_PROBE_BLOCKS_PER_TILE = 4
# The sampling rate is this multiple of the largest fraction of unique shingles that a matching set can have.
_SAMPLE_MARGIN = 1.6


class JaccardJoin:
    """Jaccard similarity self-join over documents ``(doc_id, text)``. Other columns are ignored.

    A document's set holds its distinct shingles of ``shingle_words`` words, with ASCII letters lowercased;
    a shorter text is one shingle. Null and blank texts have an empty set and match nothing. Two
    documents match if the intersection of their sets is at least ``percent`` of the union. Each row is
    evaluated on its own text, even if its id is null or duplicated. Shingles and sets are compared by
    64-bit hashes. The corpus is indexed eagerly on construction.

    Args:
        block_sets: Approximate maximum number of sets per block. Does not affect the result.

    Attributes:
        members: One row per input row: ``doc_id``, ``row_key``, ``n_shingles``, and ``set_id``, which
            identical sets share. Empty sets share it only between exact duplicate rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        percent: int = 80,
        block_sets: int = 1024,
    ) -> None:
        if shingle_words < 1 or block_sets < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingle_words and block_sets must be positive, and percent from 1 to 100."
            )
        self._percent = percent
        self._block_load = block_sets * _LOAD_PER_ROW
        texts = select_keyed_texts(docs)
        with ScratchTables() as scratch:
            sampled = scratch.write(
                _build_shingle_sets(
                    texts, shingle_words, _SAMPLE_MARGIN * (101 - percent) / 100
                )
            )
            set_id = F.when(F.col("size") > 0, F.col("set_id")).otherwise(
                F.col("row_key")
            )
            self.members = materialize(
                sampled.select(
                    "doc_id",
                    "row_key",
                    *alias_columns(n_shingles="size", set_id=set_id),
                )
            )
            candidate_keys = scratch.write(_select_candidate_rows(sampled, percent))
            scratch.release(sampled)
            candidate_texts = (
                lookup_join(
                    texts,
                    broadcast_if_small(candidate_keys),
                    "row_key",
                    how="left_semi",
                )
                .select("text")
                .distinct()
            )
            sets = scratch.write(
                _build_shingle_sets(candidate_texts, shingle_words, share=1.0)
            )
            self._points = materialize(_build_weighted_tokens(sets, percent))
        self._routed = materialize(_assign_primary_routes(self._points))

    def links(self) -> DataFrame:
        """Return each matching pair of distinct sets once: ``set_a < set_b``, ``overlap`` and ``similarity``.

        A cluster of near duplicates has quadratically many pairs; ``classes`` avoids enumerating them.
        """
        percent = self._percent

        def find_matching_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in rebatch_by_key(batches, "tile"):
                ids = rows["label"].to_numpy()
                sizes = rows["size"].to_numpy()
                for left, right, overlap in CountTree(rows, percent).links(ids):
                    pair_ids = {
                        "set_a": np.minimum(ids[left], ids[right]),
                        "set_b": np.maximum(ids[left], ids[right]),
                    }
                    similarity = overlap / (sizes[left] + sizes[right] - overlap)
                    yield pa.record_batch(
                        pair_ids | {"overlap": overlap, "similarity": similarity}
                    )

        sets = self._routed.withColumns(
            {"label": F.col("set_id"), "owner": F.lit(None).cast("bigint")}
        )
        schema = "set_a bigint, set_b bigint, overlap bigint, similarity double"
        return (
            self._filled(self._exact_tiles(sets))
            .mapInArrow(find_matching_pairs, schema)
            .distinct()
        )

    def classes(self) -> DataFrame:
        """Cluster near duplicates and return ``members`` with ``component_id`` and ``is_first``.

        ``component_id`` is the minimum id in the row's connected component, and is null only if all its
        ids are. ``is_first`` marks the row with that id and its exact duplicates; ties are broken by hash.
        """
        initial_components = self._connect(self._random_tiles())
        sets = _apply_component_labels(
            self._routed.withColumn("label", F.col("set_id")), initial_components
        )
        large_clusters = (
            sets.groupBy("label")
            .agg(F.sum("load").alias("load"))
            .filter(2 * F.col("load") > self._block_load)
        )
        sets = lookup_join(
            sets, large_clusters.select("label", F.col("label").alias("owner")), "label"
        )
        exact_components = self._connect(self._exact_tiles(sets))

        rows = materialize(
            _apply_component_labels(
                _apply_component_labels(
                    self.members.withColumn("label", F.col("set_id")),
                    initial_components,
                ),
                exact_components,
            )
        )
        representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key")).alias(
            "first"
        )
        component_cols = alias_columns(
            component_id="first.doc_id",
            is_first=F.col("row_key") == F.col("first.row_key"),
        )
        return lookup_join(
            rows, rows.groupBy("label").agg(representative), "label"
        ).select(*self.members.columns, *component_cols)

    def _random_tiles(self) -> DataFrame:
        """Assign each set of a skewed primary route to two random blocks, so that components span blocks.

        Edited copies may match only their original. That is most likely the set with the most common
        shingles, so it is replicated to every block.
        """
        skewed_sets = self._routed.filter(F.col("home.load") > self._block_load)
        num_blocks = count_partitions(2 * F.col("home.load"), self._block_load)
        random_blocks = F.array(
            *(
                F.pmod(F.xxhash64("set_id", F.lit(salt)), num_blocks)
                for salt in range(2)
            )
        )
        originals = skewed_sets.groupBy("home").agg(
            F.max(F.struct("commonness", "set_id")).set_id.alias("set_id")
        )
        assignments = skewed_sets.select(
            "set_id", "home", F.explode(F.array_distinct(random_blocks)).alias("block")
        )
        assignments = assignments.unionByName(
            originals.withColumn(
                "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
            )
        )
        tile = F.xxhash64("home.token", "block")
        return assignments.select(
            "set_id", *alias_columns(label="set_id", tile=tile, resident=F.lit(True))
        )

    def _exact_tiles(self, sets: DataFrame) -> DataFrame:
        """Assign sets to tiles so that any two matching sets with different labels share a tile.

        Sets are grouped by primary route and ``owner``, and each group (``district``) is split into blocks.
        A tile is a block (the build side) with the sets that probe it. If the probe side is too large, it
        is sharded and the block is replicated to each shard.
        """
        sets = sets.withColumn("id", F.xxhash64("home.token", "owner"))
        group_loads = sets.groupBy("id").agg(F.sum("load").alias("district_load"))
        group = F.struct(
            F.isnotnull("owner").alias("owned"),
            F.col("district_load").alias("load"),
            "id",
            "owner",
        )
        sets = lookup_join(sets, group_loads, "id").select(
            "set_id", "label", "load", "routes", group.alias("district")
        )
        sets = materialize(
            sets.withColumn(
                "slot",
                F.pmod("set_id", count_partitions("district.load", self._block_load)),
            )
        )

        probe_side = materialize(_assign_probe_blocks(sets, self._block_load))
        num_shards = count_partitions(
            F.sum("load"), _PROBE_BLOCKS_PER_TILE * self._block_load
        )
        shard_counts = probe_side.groupBy("block").agg(num_shards.alias("portions"))
        build_side = lookup_join(
            sets.withColumn("block", F.xxhash64("district.id", "slot")),
            shard_counts,
            "block",
        )
        build_side = build_side.filter(
            F.isnotnull("portions") | ~F.col("district.owned")
        ).fillna({"portions": 1})

        def assign_tiles(
            df: DataFrame, shard: Column, is_build_side: bool
        ) -> DataFrame:
            tile_cols = alias_columns(
                tile=F.xxhash64("block", "portion"), resident=F.lit(is_build_side)
            )
            return df.withColumn("portion", shard).select("set_id", "label", *tile_cols)

        all_shards = F.explode(F.sequence(F.lit(0), F.col("portions") - 1))
        hashed_shard = F.pmod(F.xxhash64("set_id"), "portions")
        probe_side = lookup_join(probe_side, shard_counts, "block")
        return assign_tiles(build_side, all_shards, True).unionByName(
            assign_tiles(probe_side, hashed_shard, False)
        )

    def _filled(self, tiles: DataFrame) -> DataFrame:
        """Join tile assignments to their tokens, and make each tile contiguous within one partition."""
        rows = lookup_join(
            tiles, self._points.drop("routes", "commonness"), "set_id", how="inner"
        ).drop("set_id")
        return rows.repartition("tile").sortWithinPartitions("tile")

    def _connect(self, tiles: DataFrame) -> DataFrame:
        """Compute the connected components of the labels, using the matches within each tile as edges."""
        percent = self._percent

        def find_spanning_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in rebatch_by_key(batches, "tile"):
                labels, first_indices, cluster_ids = np.unique(
                    rows["label"].to_numpy(), return_index=True, return_inverse=True
                )
                for left, right, _ in CountTree(rows, percent).links(cluster_ids):
                    merge_clusters(cluster_ids, left, right)
                yield pa.record_batch(
                    {"a": labels, "b": labels[cluster_ids[first_indices]]}
                )

        return connected_components(
            self._filled(tiles).mapInArrow(find_spanning_edges, "a bigint, b bigint")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, preserving all columns.

    Rows with a null or blank text are all kept, except for exact duplicates on id and text.
    """
    representative_keys = (
        JaccardJoin(docs, shingle_words, percent)
        .classes()
        .filter("is_first")
        .select("row_key")
    )
    rows = docs.select(F.struct("*").alias("row"), row_key())
    return (
        rows.join(representative_keys, "row_key", "left_semi")
        .dropDuplicates(["row_key"])
        .select("row.*")
    )


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text."""
    words = TokenizedTexts(texts)
    hashes = words.hashes(lower=True)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    is_short = (words.counts > 0) & (words.counts < shingle_words)

    shingles = np.empty(len(text_indices), np.uint64)
    shingles[~is_short[text_indices]] = rolling_hashes(hashes, shingle_words)[
        words.window_starts(shingle_words)
    ]
    short_text_words = np.flatnonzero(is_short[words.owners])
    shingles[is_short[text_indices]] = run_sums(
        mix64(
            hashes[short_text_words] + words.places(short_text_words).view(np.uint64)
        ),
        words.counts[is_short],
    )
    return distinct_in_runs(shingles, counts)


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, share: float
) -> DataFrame:
    """Replace ``text`` with ``set_id``, ``size``, and the ``shingles`` in the lowest ``share`` of the hash range."""
    max_hash = min(int(share * 2**64), 2**64 - 1)

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, sizes = hash_shingles(batch["text"], shingle_words)
            is_sampled = shingles <= max_hash
            set_cols = {
                "set_id": mix64(run_sums(shingles, sizes)).view(np.int64),
                "size": sizes,
                "shingles": list_array(
                    shingles[is_sampled].view(np.int64), run_sums(is_sampled, sizes)
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.column_names if name != "text"}
                | set_cols
            )

    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in texts.dtypes if name != "text"
    ]
    return texts.mapInArrow(
        compute_shingles,
        ", ".join(
            [*passthrough_fields, "set_id bigint, size bigint, shingles array<bigint>"]
        ),
    )


def _select_candidate_rows(sampled: DataFrame, percent: int) -> DataFrame:
    """Return one ``row_key`` per set, pruning sets whose sample has too many shingles found in no other set."""
    postings = sampled.select("set_id", F.explode("shingles").alias("shingle"))
    set_id_ranges = postings.groupBy("shingle").agg(
        *alias_columns(set_id=F.min("set_id"), last=F.max("set_id"))
    )
    unique_counts = (
        set_id_ranges.filter(F.col("set_id") == F.col("last"))
        .groupBy("set_id")
        .agg(F.count("*").alias("private"))
    )
    sets = (
        sampled.filter(F.col("size") > 0)
        .groupBy("set_id")
        .agg(*alias_columns(row_key=F.min("row_key"), size=F.min("size")))
    )
    max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
    return (
        sets.join(unique_counts, "set_id", "left")
        .filter(100 * max_overlap >= percent * F.col("size"))
        .select("row_key")
    )


def _build_weighted_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """Return each candidate set with its ``size``, shared ``tokens``, their ``commonness``, and its ``routes``.

    The overlap of two sets is bounded by either one's suffix weight, starting at their rarest common token.
    A token is a route if its suffix weight could meet the threshold, and a ``core`` route if it would for
    another set of the same size. The smaller set of a matching pair has that token as a core route.
    """
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        *alias_columns(holders=F.count("*"), token=F.bit_xor("set_id"))
    )
    shared_postings = lookup_join(
        postings, shingle_stats.filter(F.col("holders") > 1), "shingle", how="inner"
    )
    tokens = shared_postings.groupBy("set_id", "size", "holders", "token").agg(
        F.count("*").alias("weight")
    )

    suffix_weight, size = F.col("rest"), F.col("size")
    suffix_window = Window.partitionBy("set_id", "size").orderBy(
        F.desc("holders"), F.desc("token")
    )
    route = F.struct(
        "token",
        (100 * suffix_weight >= percent * (2 * size - suffix_weight)).alias("core"),
    )
    token_aggs = alias_columns(
        tokens=F.collect_list(F.struct("token", "weight")),
        commonness=F.sum(F.col("weight") * F.col("holders")) / size,
        routes=F.collect_list(F.when(100 * suffix_weight >= percent * size, route)),
    )
    token_sets = (
        tokens.withColumn("rest", F.sum("weight").over(suffix_window))
        .groupBy("set_id", "size")
        .agg(*token_aggs)
    )
    return token_sets.filter(F.size("routes") > 0)


def _assign_primary_routes(token_sets: DataFrame) -> DataFrame:
    """Return each set's ``load``, the ``routes`` that can yield a match, and the highest-load one as ``home``."""
    set_routes = token_sets.select(
        "set_id",
        "commonness",
        (F.size("tokens") + _LOAD_PER_ROW).alias("own_load"),
        F.inline("routes"),
    )
    route_stats = alias_columns(
        load=F.sum("own_load"), live=F.bool_or("core") & (F.count("*") > 1)
    )
    active_routes = lookup_join(
        set_routes,
        set_routes.groupBy("token").agg(*route_stats).filter("live"),
        "token",
        how="inner",
    )
    route_aggs = alias_columns(
        routes=F.collect_list(F.struct("token", "core")),
        home=F.max(F.struct("load", "token")),
    )
    return (
        active_routes.groupBy("set_id", "commonness", "own_load")
        .agg(*route_aggs)
        .withColumnRenamed("own_load", "load")
    )


def _assign_probe_blocks(sets: DataFrame, block_load: int) -> DataFrame:
    """Pair each set with every other ``block`` that it must probe.

    A group (``district``) is a probe target for the core routes of its sets. If two sets share a core
    route, the one in the lower-ordered group, or the lower block of the same group, probes the other.
    Sets skip groups owned by their own cluster.
    """
    set_routes = sets.select(
        "set_id", "label", "load", "district", "slot", F.inline("routes")
    )
    targets = (
        set_routes.filter("core")
        .select("token", F.col("district").alias("host"))
        .distinct()
    )
    target, source = F.col("host"), F.col("district")
    first_slot = F.when(target.id == source.id, F.col("slot") + 1).otherwise(0)
    num_blocks = count_partitions(target.load, block_load)
    should_probe = (
        (~F.col("core") | (target >= source))
        & ~target.owner.eqNullSafe(F.col("label"))
        & (first_slot < num_blocks)
    )
    probe_ranges = lookup_join(
        set_routes, targets, "token", how="inner", where=should_probe
    )
    probe_ranges = probe_ranges.select(
        "set_id",
        "label",
        "load",
        *alias_columns(id=target.id, first=first_slot, last=num_blocks - 1),
    ).distinct()
    probes = probe_ranges.withColumn("slot", F.explode(F.sequence("first", "last")))
    return probes.select(
        "set_id", "label", "load", F.xxhash64("id", "slot").alias("block")
    )


def _apply_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components.withColumnRenamed("node", "label"), "label")
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )
