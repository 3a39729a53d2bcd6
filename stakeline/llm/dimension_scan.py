"""Top-k search over blocks of dimensions with early pruning (Gao and Long, 2023).

After a random rotation, the fraction of a squared distance in the first d of D dimensions follows
a Beta(d / 2, (D - d) / 2) distribution. To exceed a query's k-th best inner product, a candidate
must be within a known distance. If its partial distance is too large at the chosen significance
level, the candidate is pruned and its remaining blocks are skipped.
"""

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

BLOCK_DIMENSIONS = 16

# Batch size for both queries and candidates. Score thresholds are updated after each batch.
_STEP = 256

# Above this fraction of remaining pairs, a dense matrix product is cheaper than gathering rows.
_DENSE_FRACTION = 1 / 8


def block_slices(dimensions: int) -> list[slice]:
    """Split the dimensions into at most 16 blocks, all but the last at least 16 wide."""
    width = max(BLOCK_DIMENSIONS, -(-dimensions // 16))
    return [
        slice(start, min(start + width, dimensions))
        for start in range(0, dimensions, width)
    ]


@cache
def critical_shares(dimensions: int, significance: float) -> list[float]:
    """Return the upper ``significance`` quantile of the squared-distance share after each block."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    quantiles = []
    for block in block_slices(dimensions)[:-1]:
        alpha = block.stop / 2
        beta = (dimensions - block.stop) / 2
        log_density = (alpha - 1) * np.log(grid) + (beta - 1) * np.log1p(-grid)
        tail_mass = np.cumsum(np.exp(log_density - log_density.max())[::-1])
        quantiles.append(
            1 - np.searchsorted(tail_mass, significance * tail_mass[-1]) / len(grid)
        )
    return [*quantiles, 1.0]


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors: their ``ids``, unrotated ``originals`` and rotated column ``blocks``."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: list[np.ndarray]

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice) -> "Vectors":
        return Vectors(
            self.ids[rows], self.originals[rows], [block[rows] for block in self.blocks]
        )

    @cached_property
    def squares(self) -> np.ndarray:
        """Cumulative squared norm of each vector at the end of each block."""
        return np.cumsum(
            [np.einsum("ij,ij->i", block, block) for block in self.blocks], axis=0
        )


def find_top_k(
    queries: Vectors,
    min_scores: np.ndarray,
    candidates: Vectors,
    k: int,
    significance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, candidate ids and exact scores for each query's top ``k`` matches.

    Candidates that score below the query's entry in ``min_scores`` are excluded.
    """
    quantiles = critical_shares(queries.originals.shape[1], significance)
    batches = [
        candidates[start : start + _STEP] for start in range(0, len(candidates), _STEP)
    ]
    results = []
    for start in range(0, len(queries), _STEP):
        query_batch = queries[start : start + _STEP]
        thresholds = min_scores[start : start + _STEP].copy()
        rows = np.empty(0, np.intp)
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        for batch in batches:
            left, right = prune_candidate_pairs(
                query_batch, thresholds, batch, quantiles
            )
            # Sum in dimension order so identical vectors get identical floating-point scores.
            exact = np.cumsum(
                query_batch.originals[left] * batch.originals[right], axis=1
            )[:, -1]
            rows = np.append(rows, left)
            ids = np.append(ids, batch.ids[right])
            scores = np.append(scores, exact)

            order = np.lexsort((ids, -scores, rows))
            ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            kth = order[ranks == k - 1]
            top_k = order[ranks < k]
            thresholds[rows[kth]] = scores[kth]
            rows = rows[top_k]
            ids = ids[top_k]
            scores = scores[top_k]
        results.append((query_batch.ids[rows], ids, scores))
    return tuple(np.concatenate(parts) for parts in zip(*results, strict=True))


def prune_candidate_pairs(
    queries: Vectors,
    thresholds: np.ndarray,
    candidates: Vectors,
    quantiles: list[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and candidate row indices of the unpruned pairs, excluding self-matches."""
    left, right = np.nonzero(queries.ids[:, None] != candidates.ids)
    # The tolerance prevents ties from being pruned by rounding errors in the rotation.
    squared_norms = (queries.squares[-1][left] + candidates.squares[-1][right]) * (
        1 + 1e-9
    )
    radii = squared_norms - 2 * thresholds[left]
    products = np.zeros(len(left))
    for block, quantile in enumerate(quantiles):
        query_block = queries.blocks[block]
        candidate_block = candidates.blocks[block]
        if len(left) > _DENSE_FRACTION * len(queries) * len(candidates):
            products += (query_block @ candidate_block.T)[left, right]
        else:
            products += np.einsum("ij,ij->i", query_block[left], candidate_block[right])
        partial = (
            queries.squares[block][left]
            + candidates.squares[block][right]
            - 2 * products
        )
        active = np.flatnonzero(partial <= quantile * radii)
        left = left[active]
        right = right[active]
        radii = radii[active]
        products = products[active]
    return left, right
