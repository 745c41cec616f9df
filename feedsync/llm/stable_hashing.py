"""Multi-probe p-stable LSH (Datar et al., 2004; Lv et al., 2007) for maximum inner product search.

An extra coordinate maps all vectors onto a sphere, where maximising the inner product with a query
is equivalent to minimising the distance to it (Neyshabur and Srebro, 2015).
"""

import heapq
from dataclasses import dataclass, replace
from functools import cache, cached_property
from itertools import product

import numpy as np

_TABLE_COUNTS = (2, 4, 8, 16, 32)
_HASH_COUNTS = (2, 4, 6, 8, 10, 12, 16, 20, 24)
_MAX_PROBES = 256
# Slot width as a multiple of the neighbour distance at the target recall.
_WIDTH_PER_DISTANCE = 2.5
# Probing a bucket costs about as much as scoring this many vectors.
_PROBE_COST = 50


@dataclass(frozen=True)
class HashIndex:
    """LSH index of ``n_tables`` tables, each keyed by ``n_hashes`` Gaussian projections.

    Projections are quantised into slots of size ``width``. A query probes ``n_probes`` buckets per
    table. With no hashes, a single bucket holds every vector.
    """

    dimensions: int
    max_norm: float
    n_tables: int = 1
    n_hashes: int = 0
    width: float = 1.0
    n_probes: int = 1
    seed: int = 0
    measured_recall: float | None = None

    @cached_property
    def _functions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        shape = (self.n_tables, self.n_hashes)
        directions = rng.standard_normal((self.dimensions + 1, *shape))
        return directions, rng.random(shape), rng.integers(1, 2**63, shape)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key per table, with shape ``(n_vectors, n_tables, 1)``."""
        scaled = vectors / self.max_norm
        extra_coord = np.sqrt((1 - (scaled**2).sum(axis=1, keepdims=True)).clip(0))
        return self._keys(self._positions(np.hstack([scaled, extra_coord])))

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query and table, most promising first."""
        unit_queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        unit_queries /= np.linalg.norm(unit_queries, axis=1, keepdims=True)
        positions = self._positions(np.pad(unit_queries, [(0, 0), (0, 1)]))
        # Keys are linear in the slots, so crossing a slot edge adds or subtracts its coefficient.
        fractions = positions % 1
        coeffs = self._functions[2]
        edge_order = np.argsort(np.minimum(fractions, 1 - fractions), axis=2)
        near_deltas = np.take_along_axis(
            np.where(fractions < 0.5, -coeffs, coeffs), edge_order, axis=2
        )
        deltas = np.concatenate([near_deltas, -near_deltas[..., ::-1]], axis=2)
        perturbations = generate_perturbations(self.n_hashes, self.n_probes)
        return self._keys(positions) + np.stack(
            [deltas[..., p].sum(axis=2) for p in perturbations], axis=2
        )

    def _positions(self, points: np.ndarray) -> np.ndarray:
        directions, offsets, _ = self._functions
        return np.tensordot(points, directions, 1) / self.width + offsets

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        slots = np.floor(positions).astype(np.int64)
        return (slots * self._functions[2]).sum(axis=2, keepdims=True)


@cache
def generate_perturbations(n_hashes: int, count: int) -> list[list[int]]:
    """Return up to ``count`` perturbation sets, most likely first, starting with the empty set.

    Each set lists the slot edges to cross. Edges are indexed by distance from the query, so ``j``
    and ``2 * n_hashes - 1 - j`` are the two sides of one slot. A set's score is the expected sum
    of its squared distances.
    """
    ranks = np.arange(1, n_hashes + 1)
    near_scores = ranks * (ranks + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
    scores = [*near_scores, *(1 - ranks / (n_hashes + 1) + near_scores)[::-1]]
    perturbations = [[]]
    heap = [(scores[0], [0])] if n_hashes else []
    while heap and len(perturbations) < count:
        _, edges = heapq.heappop(heap)
        if not any(len(scores) - 1 - edge in edges for edge in edges):
            perturbations.append(edges)
        if (next_edge := edges[-1] + 1) < len(scores):
            for candidate in ([*edges[:-1], next_edge], [*edges, next_edge]):
                heapq.heappush(
                    heap, (sum(scores[edge] for edge in candidate), candidate)
                )
    return perturbations


def tune_index(
    index: HashIndex,
    queries: np.ndarray,
    neighbours: list[np.ndarray],
    sample: np.ndarray,
    n_vectors: int,
    target_recall: float,
) -> HashIndex:
    """Return the cheapest index that reaches ``target_recall`` on the queries' true ``neighbours``.

    ``sample`` is drawn from the ``n_vectors`` vectors and is used to estimate bucket occupancy.
    The result has no more tables than ``index``. Each table adds a copy of every vector to the
    shuffle, so the table count is doubled only if that cuts query cost by about a third.
    """
    unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    inner_products = np.concatenate(
        [vectors @ query for query, vectors in zip(unit_queries, neighbours)]
    )
    distance = np.quantile(
        np.sqrt((2 - 2 * inner_products / index.max_norm).clip(1e-4)), target_recall
    )
    candidates = []
    width = float(_WIDTH_PER_DISTANCE * distance)
    table_counts = [*(n for n in _TABLE_COUNTS if n < index.n_tables), index.n_tables]
    base_index = replace(index, width=width, n_probes=_MAX_PROBES)
    for n_tables, n_hashes in product(table_counts, _HASH_COUNTS):
        candidate = replace(base_index, n_tables=n_tables, n_hashes=n_hashes)
        probes = candidate.probes(queries)
        required_probes = np.concatenate(
            [
                _count_required_probes(keys, candidate.buckets(vectors))
                for keys, vectors in zip(probes, neighbours)
            ]
        )
        n_probes = int(
            min(
                np.quantile(required_probes, target_recall, method="higher"),
                probes.shape[2],
            )
        )
        buckets = candidate.buckets(sample)
        collision_rate = np.mean(
            [(buckets == keys[:, :n_probes]).sum() for keys in probes]
        ) / len(sample)
        recall = float(np.mean(required_probes <= n_probes))
        cost = (
            collision_rate * n_vectors + _PROBE_COST * n_tables * n_probes
        ) * n_tables**0.5
        candidate = replace(candidate, n_probes=n_probes, measured_recall=recall)
        candidates.append(((max(target_recall - recall, 0), cost), candidate))
    return min(candidates, key=lambda entry: entry[0])[1]


def _count_required_probes(probe_keys: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return the number of probes per table that a query needs to retrieve each vector."""
    hits = (buckets == probe_keys).any(axis=1)
    return np.where(hits.any(axis=1), hits.argmax(axis=1), _MAX_PROBES) + 1
