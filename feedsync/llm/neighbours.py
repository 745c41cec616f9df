"""Approximate nearest neighbour search by inner product, using hash tables partitioned by Spark.

Each table's buckets are hash-partitioned into cells. A task loads one cell's vectors and the queries
that probe it, scores only pairs that share a bucket, and emits each query's top k for merging.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    greatest,
    hypot,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from feedsync.llm import ragged
from feedsync.llm.frames import broadcast_if_small
from feedsync.llm.kernels import map_batches, map_groups
from feedsync.llm.stable_hashing import HashIndex, tune_index
from feedsync.session import materialize

log = logging.getLogger(__name__)

# Approximate per-task limits: indexed vector components in memory, and pairs scored per batch.
_CELL_COMPONENTS = 2**22
_PAIR_BATCH_SIZE = 2**19
_ROW_BATCH_SIZE = 512


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    max_tables: int = 8,
    tuning_queries: int = 200,
    cell_size: int | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns, and a query never matches its own id.
    Scores are exact double-precision inner products. Ranks start at 1; ties go to the smaller id.

    Every vector is indexed. The numbers of hashes, probes and tables (up to ``max_tables``) are
    tuned so that a sample of at most ``tuning_queries`` queries reaches ``recall`` against an exact
    search. Queries with too few candidates fall back to exact search. ``cell_size`` is the number
    of vectors a task holds at once.

    Rows with a null id are skipped, as are vectors that are null, zero or have a null or non-finite
    component. Shorter vectors are zero-padded. Rows that share an id count as one vector with their
    highest score. If either input is empty, so is the result. Other columns are ignored.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    flat_index, n_vectors = _build_flat_index(vectors, queries)
    search = _NeighbourSearch(
        vectors,
        n_vectors,
        k,
        cell_size or _CELL_COMPONENTS // flat_index.dimensions + 1,
    )
    index = search.fit(
        replace(flat_index, n_tables=max_tables), queries, tuning_queries, recall
    )
    log.info("searching %d vectors with %s", n_vectors, index)
    neighbours = materialize(search.run(index, queries))

    complete_ids = neighbours.filter(col("rank") == k).select(
        col("query_id").alias("id")
    )
    incomplete_queries = materialize(queries.join(complete_ids, "id", "left_anti"))
    if incomplete_queries.isEmpty():
        return neighbours
    return _rank_top_k(
        neighbours.unionByName(search.run(flat_index, incomplete_queries)), k
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20
) -> DataFrame:
    """Return each query's exact top ``k`` by blocked brute-force search, for measuring recall.

    Inputs and output follow ``find_nearest_neighbours``.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    flat_index, n_vectors = _build_flat_index(vectors, queries)
    search = _NeighbourSearch(
        vectors, n_vectors, k, _CELL_COMPONENTS // flat_index.dimensions + 1
    )
    return search.run(flat_index, queries)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    return df.filter(is_valid).select(col("vec_id").cast("long").alias("id"), vector)


def _build_flat_index(vectors: DataFrame, queries: DataFrame) -> tuple[HashIndex, int]:
    """Return a single-bucket index and the number of vectors."""
    l2_norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    combined = vectors.withColumn("norm", l2_norm).unionByName(
        queries, allowMissingColumns=True
    )
    dimensions, max_norm, n_vectors = combined.agg(
        F.max(size("embedding")), F.max("norm"), count("norm")
    ).first()
    return HashIndex(dimensions or 1, max_norm or 1.0), n_vectors


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    by_pair = pairs.repartition("query_id").groupBy("query_id", "vec_id")
    deduped = by_pair.agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return deduped.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    values, bounds = ragged.list_values(embeddings)
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[np.arange(dimensions) < np.diff(bounds)[:, None]] = values
    return matrix


class _NeighbourSearch:
    def __init__(self, vectors: DataFrame, n_vectors: int, k: int, cell_size: int):
        self._vectors = vectors
        self._n_vectors = n_vectors
        self._k = k
        self._cell_size = cell_size

    def fit(
        self, index: HashIndex, queries: DataFrame, sample_size: int, recall: float
    ) -> HashIndex:
        """Tune the index. Collects the sampled queries and ``k + 1`` vectors each to the driver."""

        def sample(df: DataFrame, seed: int) -> DataFrame:
            return df.orderBy(xxhash64("id", lit(seed)), "embedding").limit(sample_size)

        def collect_vectors(df: DataFrame) -> dict[int, np.ndarray]:
            ids, embeddings = df.toArrow().sort_by("id").columns
            return dict(
                zip(
                    ids.to_pylist(),
                    _matrix(embeddings.combine_chunks(), index.dimensions),
                )
            )

        query_sample = materialize(sample(queries, 0))
        ground_truth = self.run(replace(index, n_tables=1), query_sample).groupBy(
            "query_id"
        )
        ground_truth = dict(sorted(ground_truth.agg(collect_list("vec_id")).collect()))
        if not ground_truth:
            return index
        neighbour_ids = ", ".join(
            map(str, {vec_id for ids in ground_truth.values() for vec_id in ids})
        )
        neighbours = (
            self._vectors.filter(f"id IN ({neighbour_ids})")
            .groupBy("id")
            .agg(F.max("embedding"))
        )
        query_sample, neighbours, vector_sample = map(
            collect_vectors, (query_sample, neighbours, sample(self._vectors, 1))
        )
        return tune_index(
            index,
            np.stack([query_sample[query_id] for query_id in ground_truth]),
            [
                np.stack([neighbours[vec_id] for vec_id in ids])
                for ids in ground_truth.values()
            ],
            np.stack(list(vector_sample.values())),
            self._n_vectors,
            recall,
        )

    def run(self, index: HashIndex, queries: DataFrame) -> DataFrame:
        n_cells = self._n_vectors // self._cell_size + 1
        k = self._k
        indexed = _assign_buckets(
            self._vectors, index.buckets, index.dimensions, n_cells
        )
        probes = _assign_buckets(queries, index.probes, index.dimensions, n_cells)
        assignments = materialize(
            indexed.withColumn("asks", lit(False)).union(
                probes.withColumn("asks", lit(True))
            )
        )
        assignments = assignments.select("asks", "id", "embedding", inline("visits"))

        # Salt the vectors and queries of skewed cells; each (vector salt, query salt) is one tile.
        is_query = col("asks")
        n_probes = F.sum(size("buckets") * col("asks").cast("int"))
        query_load = greatest(count_if(is_query) * 8, n_probes / 16)
        salt_counts = assignments.groupBy("cell").agg(
            ceil(count_if(~is_query) / self._cell_size).alias("stored_lanes"),
            ceil(query_load / self._cell_size).alias("query_lanes"),
        )
        salt_counts = broadcast_if_small(
            materialize(salt_counts.filter("stored_lanes * query_lanes > 0"))
        )

        def explode_salts(is_salted_side: Column, count_col: str) -> Column:
            own_salt = array(pmod(xxhash64("id"), col(count_col)))
            all_salts = sequence(lit(0), col(count_col) - 1)
            return explode(when(is_salted_side, own_salt).otherwise(all_salts))

        tiles = assignments.join(salt_counts, "cell").withColumn(
            "stored_lanes", explode_salts(~is_query, "stored_lanes")
        )
        pairs = map_groups(
            tiles.withColumn("query_lanes", explode_salts(is_query, "query_lanes")),
            ["cell", "stored_lanes", "query_lanes"],
            "query_id long, vec_id long, score double",
            lambda tile: _search_tile(tile, index.dimensions, k),
        )
        return _rank_top_k(pairs, k)


def _assign_buckets(
    df: DataFrame,
    bucket_fn: Callable[[np.ndarray], np.ndarray],
    dimensions: int,
    n_cells: int,
) -> DataFrame:
    """Add ``visits``: the row's ``buckets`` grouped by ``cell``, with ``n_cells`` per hash table."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                chunk = batch[start : start + _ROW_BATCH_SIZE]
                buckets = bucket_fn(_matrix(chunk["embedding"], dimensions))
                row, table, _ = np.indices(buckets.shape, sparse=True)
                total_cells = buckets.shape[1] * n_cells
                cell = (ragged.mix64(buckets) % n_cells).astype(
                    np.int64
                ) + table * n_cells
                row_cell_keys = (row * total_cells + cell).ravel()
                order = np.argsort(row_cell_keys, kind="stable")
                bounds = np.flatnonzero(
                    np.diff(row_cell_keys[order], prepend=-1, append=-1)
                )
                rows, cells = np.divmod(row_cell_keys[order[bounds[:-1]]], total_cells)
                bucket_lists = ragged.as_lists(buckets.ravel()[order], bounds)
                assignments = ragged.as_records(
                    rows, len(chunk), cell=cells, buckets=bucket_lists
                )
                yield chunk.append_column("visits", assignments)

    added_field = "visits array<struct<cell: long, buckets: array<long>>>"
    return map_batches(
        df, f"id long, embedding {df.dtypes[1][1]}, {added_field}", assign_batches
    )


def _search_tile(tile: pa.RecordBatch, dimensions: int, k: int) -> list[np.ndarray]:
    """Return each query's top ``k`` among the tile's vectors in the buckets it probes."""
    is_query = tile["asks"].to_numpy(zero_copy_only=False)
    ids = tile["id"].to_numpy()
    matrix = _matrix(tile["embedding"], dimensions)
    buckets, bounds = ragged.list_values(tile["buckets"])
    rows = ragged.segment_ids(bounds)
    order = np.argsort(buckets, kind="stable")
    order = order[
        (is_query | ~_find_excess_duplicates(ids, matrix, ~is_query, k))[rows[order]]
    ]
    top_k = _TopKAccumulator(ids, matrix, k)
    for members in np.split(rows[order], np.flatnonzero(np.diff(buckets[order])) + 1):
        query_rows = members[is_query[members]]
        indexed_rows = members[~is_query[members]]
        batch_size = _PAIR_BATCH_SIZE // (len(indexed_rows) + 1) + 1
        for start in range(0, len(query_rows) if len(indexed_rows) else 0, batch_size):
            top_k.offer(query_rows[start : start + batch_size], indexed_rows)
    queries, neighbours, scores = top_k.settle()
    return [ids[queries], ids[neighbours], scores]


def _find_excess_duplicates(
    ids: np.ndarray, matrix: np.ndarray, is_indexed: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of indexed vectors that have duplicates under at least ``k + 1`` lower ids.

    Ties go to the lower ids, so these vectors can never be in a query's top ``k``.
    """
    *_, group_ids = ragged.distinct(
        matrix.ravel(), np.arange(len(ids) + 1) * matrix.shape[1]
    )
    rows = np.lexsort((ids, group_ids))
    rows = rows[is_indexed[rows]]
    id_ranks = np.cumsum(ids[rows] != np.roll(ids[rows], 1))
    is_excess = np.zeros(len(ids), bool)
    is_excess[rows] = (
        id_ranks - id_ranks[np.searchsorted(group_ids[rows], group_ids[rows])] > k
    )
    return is_excess


class _TopKAccumulator:
    """Track the running top ``k`` matrix rows for each query.

    Matrix multiplication is only used to shortlist candidates. Those pairs are then rescored by
    summing in component order, so identical vectors get identical scores regardless of position.
    """

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int):
        self._ids, self._matrix, self._k = ids, matrix, k
        norms = np.linalg.norm(matrix, axis=1)
        self._slack = 1e-12 * norms * norms.max()
        self._floors = np.full(len(ids), -np.inf)
        self._kept = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self._offered, self._n_offered = [], 0

    def offer(self, query_rows: np.ndarray, indexed_rows: np.ndarray) -> None:
        scores = self._matrix[query_rows] @ self._matrix[indexed_rows].T
        thresholds = self._floors[query_rows]
        # Any k + 1 distinct ids include k besides the query, so their worst score is a lower bound.
        if len(indexed_rows) > self._k and (is_unset := np.isinf(thresholds)).any():
            unique_idx = np.unique(self._ids[indexed_rows], return_index=True)[1]
            if len(unique_idx) > self._k:
                partitioned = np.partition(
                    scores[is_unset][:, unique_idx], -self._k - 1
                )
                self._floors[query_rows[is_unset]] = thresholds[is_unset] = partitioned[
                    :, -self._k - 1
                ]
        i, j = np.nonzero(scores >= (thresholds - self._slack[query_rows])[:, None])
        self._offered.append(np.stack([query_rows[i], indexed_rows[j]]))
        self._n_offered += len(i)
        if self._n_offered > max(len(self._kept[0]), 2**15):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score the buffered pairs and return the top ``k`` as (query rows, vector rows, scores)."""
        pending = np.hstack([np.empty((2, 0), np.int64), *self._offered])
        chunks = [self._kept]
        pending = pending[:, self._ids[pending[0]] != self._ids[pending[1]]]
        self._offered, self._n_offered = [], 0
        n_chunks = pending.shape[1] * self._matrix.shape[1] // _PAIR_BATCH_SIZE + 1
        for i, j in np.array_split(pending, n_chunks, axis=1):
            chunks.append(
                (
                    i,
                    j,
                    np.cumsum(self._matrix[i] * self._matrix[j], axis=1)[:, -1] + 0.0,
                )
            )
        queries, neighbours, scores = map(np.concatenate, zip(*chunks))

        order = np.lexsort((self._ids[neighbours], -scores, queries))
        pair_keys = (
            queries * len(self._ids)
            + np.unique(self._ids[neighbours], return_inverse=True)[1]
        )
        order = order[np.sort(np.unique(pair_keys[order], return_index=True)[1])]
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        kth = order[ranks == self._k - 1]
        order = order[ranks < self._k]
        self._floors[queries[kth]] = scores[kth]
        self._kept = queries[order], neighbours[order], scores[order]
        return self._kept
