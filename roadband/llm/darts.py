"""Weighted MinHash signatures using DartMinHash (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element's hash seeds a unit-rate Poisson process of points ("darts") in the (weight, rank) quadrant. A dart hits
a set if it falls below its element's weight. Each dart maps to one signature coordinate, which keeps the hit with the
lowest rank. Two sets then match in a coordinate with probability equal to their weighted Jaccard similarity. Only
low-rank darts can be selected, so the cost is the set's total weight plus k log k, rather than their product.
"""

import numpy as np

from roadband.llm.arrays import splitmix64, expand_counts

# Salts for deriving distinct hashes from the same dart or cell.
RANK_SALT = np.uint64(0xA5A5A5A5A5A5A5A5)
WEIGHT_SALT = np.uint64(0x5C5C5C5C5C5C5C5C)

SETS_PER_BATCH = 64


def compute_signatures(
    offsets: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one row of ``num_hashes`` hashes per set.

    Set ``i`` consists of ``elements[offsets[i] : offsets[i + 1]]``, which must be distinct. Weights must be positive.
    An empty set has an all-zero signature.
    """
    num_sets = len(offsets) - 1
    signatures = np.zeros((num_sets, num_hashes), np.uint64)
    for start in range(0, num_sets, SETS_PER_BATCH):
        batch_offsets = offsets[start : start + SETS_PER_BATCH + 1]
        batch = slice(batch_offsets[0], batch_offsets[-1])
        _fill_signatures(
            np.diff(batch_offsets),
            elements[batch],
            weights[batch],
            signatures[start : start + SETS_PER_BATCH],
        )
    return signatures


def _fill_signatures(
    set_sizes: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    signatures: np.ndarray,
) -> None:
    """Fill ``signatures`` in place, doubling each set's rank limit until every coordinate has a hit."""
    num_hashes = signatures.shape[1]
    element_set_ids = np.repeat(np.arange(len(set_sizes)), set_sizes)
    total_weight = np.bincount(element_set_ids, weights, len(set_sizes))
    element_idx, weight_floor = expand_counts(np.ceil(weights).astype(np.int64))
    strip_hashes = splitmix64(
        splitmix64(elements[element_idx]) + weight_floor.astype(np.uint64)
    )
    set_ids = element_set_ids[element_idx]
    coverage = weights[element_idx] - weight_floor

    expected_darts = num_hashes * (np.log(num_hashes) + 2)
    min_ranks = np.full(signatures.size, np.inf)
    while len(strip_hashes):
        strip_idx, ranks, dart_hashes = _generate_darts(
            strip_hashes, expected_darts / total_weight[set_ids]
        )
        if (coverage < 1).any():
            is_hit = (
                _hash_to_uniform(splitmix64(dart_hashes ^ WEIGHT_SALT))
                <= coverage[strip_idx]
            )
            strip_idx = strip_idx[is_hit]
            ranks = ranks[is_hit]
            dart_hashes = dart_hashes[is_hit]
        coordinates = (dart_hashes & np.uint64(0xFFFFFFFF)) * np.uint64(
            num_hashes
        ) >> np.uint64(32)
        flat_idx = set_ids[strip_idx] * num_hashes + coordinates.astype(np.int64)
        np.minimum.at(min_ranks, flat_idx, ranks)
        is_min = ranks == min_ranks[flat_idx]
        signatures.reshape(-1)[flat_idx[is_min]] = dart_hashes[is_min]
        is_pending = np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)[set_ids]
        strip_hashes = strip_hashes[is_pending]
        set_ids = set_ids[is_pending]
        coverage = coverage[is_pending]
        expected_darts *= 2


def _generate_darts(
    strip_hashes: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the strip index, rank and hash of every dart below its strip's rank limit.

    A strip is one unit of an element's weight, divided into unit cells along the rank axis. Each cell generates its
    darts in sequence with exponentially distributed gaps, so their positions do not depend on the limit.
    """
    strip_idx, rank_floor = expand_counts(np.ceil(rank_limits).astype(np.int64))
    dart_hashes = strip_hashes[strip_idx] + rank_floor.astype(np.uint64) * RANK_SALT
    ranks = rank_floor.astype(np.float64)
    max_ranks = np.minimum(rank_floor + 1, rank_limits[strip_idx])
    chunks = []
    while len(strip_idx):
        dart_hashes = splitmix64(dart_hashes)
        ranks = ranks - np.log(_hash_to_uniform(dart_hashes))
        active = np.flatnonzero(ranks < max_ranks)
        strip_idx = strip_idx[active]
        ranks = ranks[active]
        dart_hashes = dart_hashes[active]
        max_ranks = max_ranks[active]
        chunks.append((strip_idx, ranks, dart_hashes))
    return tuple(map(np.concatenate, zip(*chunks)))


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map the upper 53 bits of each hash to a float in (0, 1]."""
    return ((hashes >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53
