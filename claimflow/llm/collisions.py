"""LSH collision counting on sorted projections, within one segment of a vector index.

Each hash function is a single random projection, stored as a sorted array. A vector collides with a
query when it falls in a window centered on the query, and is scored exactly once it collides in
enough projections. Widening the windows replaces rehashing at a larger radius (Huang et al.,
"Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search", 2015).

An extra coordinate maps all vectors onto the unit sphere, where a larger inner product means a
smaller distance (Neyshabur and Srebro, "On Symmetric and Asymmetric LSHs for Inner Product Search",
2015).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# Window half-width as a multiple of the radius, near the optimum for separating near and far points.
_WINDOW_RADIUS_FACTOR = 1.6
_RADIUS_GROWTH_FACTOR = 1.2
_MIN_RADIUS = 1e-3
_NUM_PROBES = 64
# Window bounds are rounded outward to multiples of this many positions in the sorted array.
_BITSET_STRIDE = 64
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class LSHConfig:
    """LSH settings: the number of projections and maximum probability of missing a true neighbor."""

    projections: int = 256
    miss_probability: float = 0.05
    seed: int = 0

    def directions(self, dimension: int) -> np.ndarray:
        """Return Gaussian directions, orthogonalized to reduce the variance of collision counts."""
        samples = np.random.RandomState(self.seed).standard_normal(
            (self.projections, dimension + 1)
        )
        u, _, vt = np.linalg.svd(samples, full_matrices=False)
        return u @ vt * math.sqrt(max(samples.shape))

    def threshold(self) -> int:
        """Return the minimum collision count for a candidate.

        A vector within the radius falls below it with probability at most ``miss_probability``.
        """
        n = self.projections
        p = math.erf(_WINDOW_RADIUS_FACTOR / math.sqrt(2))
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_probability for probability in binomial_cdf)

    def sorted_arrays(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each stride's first value and the sorted vector indices, one row per projection."""
        projected = (
            self.directions(vectors.shape[1]) @ _project_to_unit_sphere(vectors).T
        ).astype(np.float32)
        order = np.argsort(projected, axis=1)
        return np.take_along_axis(
            projected, order[:, ::_BITSET_STRIDE], axis=1
        ), order.astype(np.uint16)


class Segment:
    """An index segment loaded for searching.

    For each sorted projection, it stores prefix bitsets of the first 0, 64, 128... vectors. A window
    is the difference of two prefixes, and collisions are counted for 64 vectors per instruction.
    """

    def __init__(
        self,
        config: LSHConfig,
        ids: np.ndarray,
        vectors: np.ndarray,
        values: np.ndarray,
        order: np.ndarray,
    ):
        self._ids = ids
        self._vectors = vectors
        self._values = values
        self._directions = config.directions(vectors.shape[1])[:, :-1]
        self._threshold = config.threshold()
        self._scaled = _project_to_unit_sphere(vectors)[:, :-1]
        prefix_indices = np.arange(len(ids)) // _BITSET_STRIDE + 1
        self._prefixes = np.zeros(
            (len(order), prefix_indices[-1] + 1, -(-len(ids) // 64)), np.uint64
        )
        for prefixes, rows in zip(self._prefixes, order):
            np.bitwise_or.at(
                prefixes, (prefix_indices, rows // 64), np.uint64(1) << rows % 64
            )
            np.bitwise_or.accumulate(prefixes, out=prefixes)

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray | None, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the IDs and inner products of the top ``k`` vectors for each query.

        Self-matches are excluded if ``query_ids`` is given.
        """
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            seen = np.zeros((len(queries[batch]), len(self._ids)), bool)
            if query_ids is not None:
                seen |= query_ids[batch, None] == self._ids
            yield from self._widen_until_found(queries[batch], seen, k)

    def _widen_until_found(
        self, queries: np.ndarray, seen: np.ndarray, k: int
    ) -> list[tuple]:
        """Expand each query's radius until it contains ``k`` results or all vectors have been seen.

        The initial radius is a fraction of the distance to the nearest of a few probe vectors.
        """
        unit_queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        unit_queries /= np.linalg.norm(unit_queries, axis=1, keepdims=True)
        centers = self._directions @ unit_queries.T
        min_probe_distances = _cosine_to_euclidean(
            (unit_queries @ self._scaled[:_NUM_PROBES].T).max(axis=1)
        )
        radii = np.maximum(0.75 * min_probe_distances, _MIN_RADIUS)
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        pending = list(range(len(queries)))
        while active := pending:
            candidate_mask = (
                self._frequent(centers[:, active], radii[active]) & ~seen[active]
            )
            seen[active] |= candidate_mask
            pending = []
            for i, candidates in zip(active, map(np.flatnonzero, candidate_mask)):
                top_k[i] = rows, _ = self._verify(queries[i], candidates, *top_k[i], k)
                kth_distance = (
                    _cosine_to_euclidean(self._scaled[rows[-1]] @ unit_queries[i])
                    if len(rows) == k
                    else 1e9
                )
                if kth_distance > radii[i] and not seen[i].all():
                    radii[i] = min(radii[i] * _RADIUS_GROWTH_FACTOR, kth_distance)
                    pending.append(i)
        return [(self._ids[rows], scores) for rows, scores in top_k]

    def _frequent(self, centers: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a mask of query-vector pairs that meet the collision threshold at each radius."""

        def iter_window_bitsets() -> Iterator[np.ndarray]:
            for values, prefixes, center in zip(self._values, self._prefixes, centers):
                low = np.searchsorted(
                    values, np.float32(center - _WINDOW_RADIUS_FACTOR * radii)
                )
                high = np.searchsorted(
                    values,
                    np.float32(center + _WINDOW_RADIUS_FACTOR * radii),
                    side="right",
                )
                yield prefixes[high] ^ prefixes[np.maximum(low - 1, 0)]

        bits = threshold_bitsets(iter_window_bitsets(), self._threshold).view(np.uint8)
        return np.unpackbits(
            bits, axis=1, count=len(self._ids), bitorder="little"
        ).view(bool)

    def _verify(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        # Use a row-wise sum instead of a matrix product so that identical vectors tie exactly.
        scores = np.append(scores, (self._vectors[candidates] * query).sum(axis=1))
        rows = np.append(rows, candidates)
        top_indices = np.lexsort((self._ids[rows], -scores))[:k]
        return rows[top_indices], scores[top_indices]


def threshold_bitsets(bitsets: Iterable[np.ndarray], threshold: int) -> np.ndarray:
    """Return the bits that are set in at least ``threshold`` of the ``bitsets``.

    There must be at least one bitset, and all must have the same shape.
    """
    # Carry-save adder: ``bit_planes[w]`` holds up to two summands, each with weight 2 ** w.
    bit_planes: list[list[np.ndarray]] = [[] for _ in range(64)]

    def add_bits(plane: int, bits: np.ndarray) -> None:
        if len(bit_planes[plane]) == 2:
            a = bit_planes[plane].pop()
            b = bit_planes[plane].pop()
            partial_sum = a ^ b
            add_bits(plane + 1, a & b | partial_sum & bits)
            bits = partial_sum ^ bits
        bit_planes[plane].append(bits)

    for bits in bitsets:
        add_bits(0, bits)
    zeros = np.zeros_like(bit_planes[0][0])
    result = ~zeros
    for plane, summands in enumerate(bit_planes):
        if len(summands) == 2:
            add_bits(plane, zeros)
        if not summands:
            return zeros if threshold >> plane else result
        result = (
            result & summands[0] if threshold >> plane & 1 else result | summands[0]
        )
    return result


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    sq_norms = np.square(scaled).sum(axis=1)
    return np.column_stack(
        [scaled / np.sqrt(sq_norms.max()), np.sqrt(1 - sq_norms / sq_norms.max())]
    )


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))
