"""Multi-probe locality-sensitive hashing (LSH) with Gaussian (2-stable) projections.

A table's bucket is floor((a . x + b) / w) for several random directions a (Datar et al., 2004).
Vectors are augmented with one coordinate that equalises their norms, which reduces maximum inner
product search to nearest-neighbour search. A query probes its own bucket, then those offset by one
in some coordinates, ordered by the estimated probability of containing a neighbour (Lv et al.,
2007). The scale of that estimate is fitted on ground-truth (query, neighbour) pairs.
"""

from dataclasses import dataclass, replace

import numpy as np

# Bucket width, in standard deviations of a neighbour's projection.
_INITIAL_BUCKET_WIDTH = 3.0
_PROBE_OFFSETS = np.array([-1, 0, 1])
_MAX_PROBES = 512
_PROBES_PER_STEP = 1 << 17


def _augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.vecdot(scaled, scaled), 0))]
    )


def _normalize_and_pad_queries(queries: np.ndarray) -> np.ndarray:
    return np.pad(
        queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1))
    )


def _approx_normal_cdf(z_scores: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF with a logistic function."""
    return 0.5 + 0.5 * np.tanh(0.851 * z_scores)


@dataclass(frozen=True)
class HashTables:
    """LSH hash functions, with one row of ``offsets`` and key multipliers (``factors``) per table.

    A query's norm does not affect its neighbours, so it is rescaled to ``reach``, their typical
    distance from ``centre``, and shifted by ``centre`` before hashing. ``spread`` is their residual
    standard deviation, and ``width`` is the bucket width in units of ``spread``.
    """

    directions: np.ndarray
    offsets: np.ndarray
    factors: np.ndarray
    longest: float
    centre: np.ndarray
    reach: float
    spread: float
    width: float = _INITIAL_BUCKET_WIDTH
    n_probes: int = 16

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._keys(self._project(_augment_vectors(vectors, self.longest)))

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query and table, most probable first."""
        n_batches = (
            1 + len(queries) * len(self.offsets) * self.n_probes // _PROBES_PER_STEP
        )
        return np.concatenate(
            [self._probes(batch) for batch in np.array_split(queries, n_batches)]
        )

    def _project(self, points: np.ndarray) -> np.ndarray:
        projected = (points @ self.directions).reshape(len(points), *self.offsets.shape)
        return projected / (self.width * self.spread) + self.offsets

    def _keys(self, projected: np.ndarray) -> np.ndarray:
        return (np.floor(projected).astype(np.int64) * self.factors).sum(axis=2)

    def _probes(self, queries: np.ndarray) -> np.ndarray:
        """Find the best perturbations by beam search, which is exact as coordinates are independent."""
        projected = self._project(
            self.centre + self.reach * _normalize_and_pad_queries(queries)
        )
        lower_bounds = (_PROBE_OFFSETS - (projected % 1)[..., None]) * self.width
        offset_costs = -np.log(
            np.maximum(
                _approx_normal_cdf(lower_bounds + self.width)
                - _approx_normal_cdf(lower_bounds),
                1e-300,
            )
        )
        keys = self._keys(projected)[..., None]
        costs = np.zeros(keys.shape)
        for dim in range(projected.shape[2]):
            shape = (*keys.shape[:2], keys.shape[2] * len(_PROBE_OFFSETS))
            costs = (costs[:, :, None] + offset_costs[:, :, dim, :, None]).reshape(
                shape
            )
            key_deltas = self.factors[:, dim, None] * _PROBE_OFFSETS
            keys = (keys[:, :, None] + key_deltas[..., None]).reshape(shape)
            if shape[2] > self.n_probes:
                top_indices = costs.argpartition(self.n_probes - 1)[
                    ..., : self.n_probes
                ]
                costs, keys = (
                    np.take_along_axis(values, top_indices, 2)
                    for values in (costs, keys)
                )
        return np.take_along_axis(keys, costs.argsort(), 2)


def fit_tables(
    queries: np.ndarray,
    neighbours: np.ndarray,
    max_norm: float,
    shape: tuple[int, int],
    target_recall: float,
    seed: int,
) -> HashTables:
    """Fit tables that reach ``target_recall`` on (query, neighbour) pairs with the fewest probes.

    ``shape`` is (number of tables, projections per table). ``max_norm`` is an upper bound on the
    vector norms. If the target is not met at ``_MAX_PROBES``, the buckets are widened.
    """
    unit_queries = _normalize_and_pad_queries(queries)
    augmented_neighbours = _augment_vectors(neighbours, max_norm)
    centred_queries = unit_queries - unit_queries.mean(axis=0)
    slope = float(
        (centred_queries * augmented_neighbours).sum()
        / max((centred_queries**2).sum(), 1e-9)
    )
    residuals = augmented_neighbours - slope * unit_queries
    residual_std = max(float(np.sqrt(residuals.var(axis=0).sum())), 1e-6)
    rng = np.random.default_rng(seed)
    tables = HashTables(
        directions=rng.standard_normal((unit_queries.shape[1], shape[0] * shape[1])),
        offsets=rng.random(shape),
        factors=rng.integers(1 << 62, size=shape) | 1,
        longest=max_norm,
        centre=residuals.mean(axis=0),
        reach=float(np.hypot(slope, residual_std)),
        spread=residual_std,
    )
    unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
    while True:
        probes, neighbour_buckets = tables.probes(unique_queries), tables.buckets(
            neighbours
        )
        hits = [
            (probes[q] == keys[:, None]).any(0)
            for q, keys in zip(query_indices, neighbour_buckets, strict=True)
        ]
        recall_curve = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recall_curve[-1] >= target_recall:
            return replace(
                tables, n_probes=int(np.argmax(recall_curve >= target_recall)) + 1
            )
        if tables.n_probes < _MAX_PROBES:
            tables = replace(tables, n_probes=2 * tables.n_probes)
        else:
            tables = replace(tables, width=1.5 * tables.width)
