"""Near-duplicate detection with b-bit MinHash, without enumerating all pairs in a group.

LSH banding assigns candidates to buckets, popcounts on the packed signatures prune dissimilar
candidates, and exact Jaccard similarity verifies every edge. A single duplicate group may hold a
third of the corpus, so the work is split into blocks of bounded size:

1. Documents with identical shingle sets are deduplicated to one representative, the lowest id.
2. Each representative joins the cluster of the most central similar candidate in its buckets. Each
   cluster is split into blocks, within which all edges are found. This resolves most candidates.
3. Among candidates that share a bucket but neither a component nor a block, those with too many
   unique shingles to match are pruned. The rest are compared in tiles, by signature and then by
   shingle set. A tile emits at most one edge per component, however many pairs match.

Every pair that shares a bucket is therefore resolved or already connected; no candidate is skipped.
"""

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from feedsync.llm import ragged
from feedsync.llm.frames import broadcast_if_small
from feedsync.llm.id_lists import IdFilter
from feedsync.llm.kernels import map_groups, sanitize_text, with_kernel_columns
from feedsync.llm.minhash import (
    MinHasher,
    build_jaccard_adjacency,
    label_components,
    hash_shingles,
)
from feedsync.operators.components import connected_components
from feedsync.operators.joins import lookup_join
from feedsync.session import materialize, run_concurrently

# Blocks are also limited by shingle count, to about block_size times this value.
_SHINGLES_PER_DOCUMENT = 1024


def find_near_duplicate_groups(
    docs: DataFrame,
    percent: int = 80,
    words_per_shingle: int = 5,
    block_size: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two texts match if their shingle sets have a Jaccard similarity of at least ``percent``.
    ``component_id`` is the lowest id in the connected component, and that document is ``kept``.
    ``block_size`` is the number of documents a task compares at once; it does not affect results.

    Texts that are null or contain no words have no shingles and no matches. Texts are never
    truncated. Rows that share an id are treated as one document with the matches of all its texts.
    Rows with a null id are kept and never matched. Empty input returns no rows. Other columns are
    ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), sanitize_text().alias("text")
    )
    search = _NearDuplicateSearch(
        texts, MinHasher(percent), words_per_shingle, block_size
    )
    sketches = materialize(search.sketches())
    is_matchable = col("id").isNotNull() & (col("size") > 0)
    sketch_aggs = [first(name).alias(name) for name in ("size", "signature", "buckets")]
    representatives = materialize(
        sketches.filter(is_matchable)
        .groupBy("digest")
        .agg(F.min("id").alias("id"), *sketch_aggs)
    )
    members = sketches.select(
        "id", "size", when(is_matchable, col("digest")).alias("digest")
    )
    members = lookup_join(
        members, representatives.select("digest", col("id").alias("node")), ["digest"]
    )
    exact_edges = members.select(col("id").alias("a"), col("node").alias("b"))

    components = search.components(representatives, exact_edges).select(
        col("node").alias("id"), "component"
    )
    component = coalesce("component", "id")
    return sketches.join(components, "id", "left").select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, with all columns, one row per id."""
    temp_col = f"_{uuid.uuid4().hex}"
    id_counts = (
        find_near_duplicate_groups(docs, **options)
        .dropna()
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = materialize(id_counts.filter("NOT kept OR count > 1").drop("count"))
    unaffected_docs = IdFilter(affected_ids.select("doc_id")).unlisted(docs, "doc_id")
    repeated_docs = IdFilter(affected_ids.filter("kept").select("doc_id")).listed(
        docs, "doc_id"
    )
    deduped = repeated_docs.groupBy("doc_id").agg(
        min_by(struct("*"), xxhash64("text")).alias(temp_col)
    )
    return unaffected_docs.union(deduped.select(f"{temp_col}.*"))


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Stages of the near-duplicate search over ``texts``, a DataFrame of ``id`` and ``text``."""

    texts: DataFrame
    sketcher: MinHasher
    words_per_shingle: int
    block_size: int

    def sketches(self) -> DataFrame:
        sketcher = self.sketcher
        words_per_shingle = self.words_per_shingle

        def compute_sketches(texts: pa.Array) -> list:
            sets = [
                hash_shingles(text, words_per_shingle) for text in texts.to_pylist()
            ]
            matrices = sketcher.sketch(
                np.stack([sketcher.minima(shingles) for shingles in sets])
            )
            rows = np.arange(len(sets) + 1)
            lists = [
                ragged.as_lists(matrix.ravel(), rows * matrix.shape[1])
                for matrix in matrices
            ]
            return [
                pa.array(map(len, sets)),
                pa.array(map(xxh3_128_digest, sets)),
                *lists,
            ]

        schema = "size long, digest binary, signature array<long>, buckets array<long>"
        return with_kernel_columns(
            self.texts, col("text").cast("binary"), schema, compute_sketches
        ).drop("text")

    def components(
        self, representatives: DataFrame, exact_edges: DataFrame
    ) -> DataFrame:
        """Return each matched ``node`` and its ``component``, including exact duplicates."""
        signatures = representatives.select("id", "signature")
        candidates = materialize(self._bucket_mates(representatives))
        assignments, texts = run_concurrently(
            lambda: materialize(self._family_blocks(candidates, signatures)),
            lambda: self._texts_of(candidates),
        )
        block_keys = array_distinct(array("home", "second_home"))
        exploded = assignments.select(
            "id", "pivot", "shortest", explode(block_keys).alias("block")
        )
        blocks = exploded.select(
            "block", explode(array("id", "pivot", "shortest")).alias("id")
        )
        components = materialize(
            connected_components(self._confirm(blocks, texts).union(exact_edges))
        )

        edges = materialize(
            self._remaining_links(candidates, texts, assignments, components)
        )
        if edges.isEmpty():
            return components
        return connected_components(edges.union(components.select("node", "component")))

    def _bucket_mates(self, representatives: DataFrame) -> DataFrame:
        """Return the members of LSH buckets that have more than one member.

        Most buckets are singletons, so only the bucket keys are shuffled.
        """
        entries = representatives.select(
            "id", "size", explode("buckets").alias("bucket")
        )
        shared_buckets = (
            entries.groupBy("bucket").count().filter("count > 1").select("bucket")
        )
        return IdFilter(materialize(shared_buckets)).listed(entries, "bucket")

    def _texts_of(self, candidates: DataFrame) -> DataFrame:
        """Materialize the candidates' texts so that verification does not rescan the corpus."""
        candidate_filter = IdFilter(materialize(candidates.select("id").distinct()))
        return materialize(candidate_filter.listed(self.texts, "id"))

    def _family_blocks(self, candidates: DataFrame, signatures: DataFrame) -> DataFrame:
        """Assign each candidate similar to a ``pivot`` to a block (``home``) of that pivot's cluster.

        A pivot is the bucket member with the most collisions across all its buckets, so near
        duplicates choose the same pivot, close to their original. The pivot and the ``shortest``
        member are replicated to every block of the cluster. Each candidate is also assigned a
        secondary block (``second_home``), so that blocks overlap and can be connected.
        """
        with_counts = lookup_join(
            candidates, candidates.groupBy("bucket").count(), ["bucket"], "inner"
        )
        centrality = with_counts.groupBy("id").agg(F.sum("count").alias("reach"))
        rank = struct((-col("reach")).alias("remoteness"), "size", "id")
        bucket_pivots = (
            candidates.join(centrality, "id")
            .groupBy("bucket")
            .agg(F.min(rank).alias("pivot"))
        )
        pairs = (
            lookup_join(candidates, bucket_pivots, ["bucket"], "inner")
            .drop("bucket")
            .distinct()
        )
        pivots = signatures.toDF("pivot_id", "pivot_signature")
        pairs = pairs.join(signatures, "id").join(
            pivots, col("pivot.id") == col("pivot_id")
        )
        estimate = self.sketcher.estimate(col("signature"), col("pivot_signature"))
        members = materialize(
            pairs.filter(estimate >= self.sketcher.least_estimate)
            .groupBy("id")
            .agg(F.min("pivot")["id"].alias("pivot"), F.max("size").alias("size"))
        )
        has_non_pivot = bool_or(col("id") != col("pivot")).alias("shared")
        shortest_id = F.min(struct("size", "id"))["id"].alias("shortest")
        clusters = members.groupBy("pivot").agg(
            self._n_blocks(), has_non_pivot, shortest_id
        )
        clustered = lookup_join(members, clusters.filter("shared"), ["pivot"], "inner")
        return clustered.withColumns(
            {"home": _block_key("pivot"), "second_home": _block_key("pivot", seed=1)}
        )

    def _remaining_links(
        self,
        candidates: DataFrame,
        texts: DataFrame,
        assignments: DataFrame,
        components: DataFrame,
    ) -> DataFrame:
        """Return edges (``a``, ``b``) between components not connected by the per-block pass."""
        labelled = candidates.join(assignments.select("id", "home"), "id", "left").join(
            components.select(col("node").alias("id"), "component"), "id", "left"
        )
        singleton_defaults = {
            "home": coalesce("home", xxhash64("id")),
            "component": coalesce("component", "id"),
        }
        labelled = labelled.withColumns(singleton_defaults)
        unresolved = materialize(self._in_open_buckets(labelled))
        profiles = materialize(self._profiles(unresolved, texts))
        eligible = materialize(
            self._able_to_link(unresolved, profiles).select(*labelled.columns)
        )
        members = self._pooled(materialize(self._in_open_buckets(eligible)))

        # Give a bucket's largest component its own salts (``lane``), which need no mutual comparison.
        in_largest = col("component") == col("largest")
        id_hash = xxhash64("id")
        rest_salts = col("rest_lanes")
        largest_salts = col("largest_lanes")
        salt = when(in_largest, rest_salts + pmod(id_hash, largest_salts)).otherwise(
            pmod(id_hash, rest_salts)
        )
        tiles = members.join(profiles, "id").withColumn("lane", salt)
        tiles = tiles.withColumn(
            "partner", explode(sequence(lit(0), _partner_salt_count() - 1))
        )
        tile_key = xxhash64(
            "bucket", least("lane", "partner"), greatest("lane", "partner")
        )
        columns = ["lane", "partner", "home", "component", "signature", "shingles"]
        sketcher = self.sketcher
        return map_groups(
            tiles.select(tile_key.alias("tile"), *columns),
            ["tile"],
            "a long, b long",
            lambda batch: _find_component_edges(batch, sketcher),
        )

    def _in_open_buckets(self, members: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple blocks and components.

        Adds each bucket's ``largest`` component, ``shortest`` set size and salt counts.
        """
        component_stats = members.groupBy("bucket", "component").agg(
            F.sum(_load()).alias("n"),
            F.min("size").alias("size"),
            F.min("home").alias("low"),
            F.max("home").alias("high"),
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.min("size").alias("shortest"),
            F.max(struct("n", "component"))["component"].alias("largest"),
            ceil((F.sum("n") - F.max("n")) / self.block_size).alias("rest_lanes"),
            ceil(F.max("n") / self.block_size).alias("largest_lanes"),
            (F.min("low") < F.max("high")).alias("several_homes"),
        )
        unresolved = bucket_stats.filter("rest_lanes > 0 AND several_homes").drop(
            "several_homes"
        )
        return lookup_join(members, unresolved, ["bucket"], "inner")

    def _profiles(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Compute ``signature`` and ``shingles`` for each distinct text of the members."""
        sketcher = self.sketcher
        words_per_shingle = self.words_per_shingle

        def compute_profiles(texts: pa.Array) -> list:
            sets = [
                hash_shingles(text, words_per_shingle) for text in texts.to_pylist()
            ]
            signatures, _ = sketcher.sketch(np.stack(list(map(sketcher.minima, sets))))
            values = np.concatenate(sets)
            bounds = ragged.sizes_to_bounds(list(map(len, sets)))
            return [
                pa.array(list(signatures)),
                ragged.as_lists(values.view(np.int64), bounds),
            ]

        member_texts = IdFilter(materialize(members.select("id").distinct())).listed(
            texts, "id"
        )
        schema = "signature array<long>, shingles array<long>"
        profiles = with_kernel_columns(
            member_texts, col("text").cast("binary"), schema, compute_profiles
        )
        return profiles.drop("text").distinct()

    def _able_to_link(self, members: DataFrame, profiles: DataFrame) -> DataFrame:
        """Keep members with enough shared shingles to match a set of the bucket's ``shortest`` size.

        A shingle unique to one set cannot be in any intersection. This prunes most of a cluster's
        near misses, and texts that only share a passage, without any pairwise comparison.
        """
        percent = self.sketcher.percent
        sets = profiles.select(
            "id", xxhash64("id", "shingles").alias("set"), "shingles"
        )
        by_shingle = sets.select("set", explode("shingles").alias("shingle")).groupBy(
            "shingle"
        )
        by_shingle = by_shingle.agg(
            F.min("set").alias("set"), F.max("set").alias("last")
        )
        unique_counts = (
            by_shingle.filter(col("set") == col("last")).groupBy("set").count()
        )
        sizes = sets.select("id", "set", F.size("shingles").cast("long").alias("size"))
        size = col("size")
        n_shared = size - coalesce("count", lit(0))
        # Sets of m and n shingles match if (100 + percent) * overlap >= percent * (m + n).
        eligible = (
            sizes.join(unique_counts, "set", "left")
            .filter(100 * n_shared >= percent * size)
            .groupBy("id")
            .agg(F.max((100 + percent) * n_shared - percent * size).alias("room"))
        )
        return members.join(eligible, "id").filter(
            col("room") >= percent * col("shortest")
        )

    def _pooled(self, members: DataFrame) -> DataFrame:
        """Merge buckets with the same largest component when that reduces the rows to compare.

        Near duplicates collide in many bands but only need to be compared once.
        """
        costs = members.groupBy("largest", "component", "id").agg(
            F.max(_load()).alias("load"),
            F.sum(_load() * _partner_salt_count()).alias("rows"),
        )
        n_largest = F.sum(when(col("component") == col("largest"), col("load")))
        n_rest = F.sum("load") - n_largest
        rest_salts = ceil(n_rest / self.block_size)
        largest_salts = ceil(n_largest / self.block_size)
        should_merge = n_rest * (
            rest_salts + largest_salts
        ) + n_largest * rest_salts < F.sum("rows")
        merged_cols = {
            "bucket": xxhash64("largest"),
            "rest_lanes": rest_salts,
            "largest_lanes": largest_salts,
        }
        merged_bucket = struct(
            *(value.alias(name) for name, value in merged_cols.items())
        )
        merges = costs.groupBy("largest").agg(
            when(should_merge, merged_bucket).alias("pool")
        )
        bucket_cols = [
            coalesce(col("pool")[name], name).alias(name) for name in merged_cols
        ]
        members = lookup_join(members, merges, ["largest"])
        return members.select(
            "id", "home", "component", "largest", *bucket_cols
        ).distinct()

    def _n_blocks(self) -> Column:
        load = greatest(count("*"), F.sum("size") / _SHINGLES_PER_DOCUMENT)
        return ceil(load / self.block_size).alias("n_blocks")

    def _confirm(self, blocks: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) spanning the exact Jaccard components of each ``block``."""
        percent = self.sketcher.percent
        words_per_shingle = self.words_per_shingle

        def find_edges(batch: pa.RecordBatch) -> list[np.ndarray]:
            sets = [
                hash_shingles(text, words_per_shingle)
                for text in batch["text"].to_pylist()
            ]
            ids = batch["id"].to_numpy()
            roots = ids[label_components(build_jaccard_adjacency(sets, percent))]
            return [ids[ids != roots], roots[ids != roots]]

        block_members = broadcast_if_small(materialize(blocks.distinct()))
        block_texts = texts.join(block_members, "id").withColumn(
            "text", col("text").cast("binary")
        )
        # Blocks are sized by id count, so rows repeated under one id must be deduplicated.
        return materialize(
            map_groups(block_texts.distinct(), ["block"], "a long, b long", find_edges)
        )


def _block_key(group_col: str, seed: int = 0) -> Column:
    """Return a key that hashes a candidate into one of its group's ``n_blocks`` blocks."""
    return xxhash64(group_col, pmod(xxhash64("id", lit(seed)), col("n_blocks")))


def _load() -> Column:
    """Return how many documents a candidate counts as, based on its shingle count."""
    return ceil(col("size") / _SHINGLES_PER_DOCUMENT)


def _partner_salt_count() -> Column:
    """Return the number of salts in its bucket that a candidate must be compared against."""
    outside_largest = col("component") != col("largest")
    return col("rest_lanes") + when(outside_largest, col("largest_lanes")).otherwise(0)


def _find_component_edges(
    tile: pa.RecordBatch, sketcher: MinHasher
) -> list[np.ndarray]:
    """Merge a tile's components by exact Jaccard similarity; return (component, root) edges."""
    columns = "lane", "partner", "home", "component"
    salts, partner_salts, blocks, components = (
        tile[name].to_numpy() for name in columns
    )
    signatures = tile["signature"].flatten().to_numpy().reshape(len(tile), -1)
    left = np.flatnonzero(salts <= partner_salts)
    right = np.flatnonzero(salts >= partner_salts)
    is_candidate = (components[left, None] != components[right]) & (
        blocks[left, None] != blocks[right]
    )
    if is_candidate.any():
        is_candidate &= (
            sketcher.estimates(signatures[left], signatures[right])
            >= sketcher.least_estimate
        )
    if not is_candidate.any():
        return [components[:0], components[:0]]
    rows = np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
    shingles, bounds = ragged.list_values(tile["shingles"])
    adjacency = build_jaccard_adjacency(
        [shingles[bounds[row] : bounds[row + 1]] for row in rows], sketcher.percent
    )
    components = components[rows]
    roots = components[
        label_components(adjacency | (components[:, None] == components))
    ]
    return list(
        np.unique(np.stack([components, roots])[:, components != roots], axis=1)
    )
