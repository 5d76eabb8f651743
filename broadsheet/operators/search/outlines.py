"""Upper bounds on dot products of high-dimensional vectors, at about a third of the cost of computing them.

A vector's *norm sketch* holds its L2 norm within each column group, scaled and rounded up to a small integer. By the
Cauchy-Schwarz inequality, the dot product of two sketches bounds that of their scaled vectors from above. It also stays
below 2^12, so one float32 holds two such products exactly and two queries can be packed into one multiplication.
"""

from typing import NamedTuple

import numpy as np

_GROUPS_PER_COLUMN = 0.6
_MAX_GROUPS = 1_024
_QUANTIZATION_BITS = 12
_MAX_QUANTIZED_PRODUCT = 2**_QUANTIZATION_BITS - 1


class NormSketches(NamedTuple):
    """Quantized group norms (`levels`, one row per vector) and the `scales` applied to each row before rounding."""

    levels: np.ndarray
    scales: np.ndarray


def group_columns(weights: np.ndarray) -> np.ndarray:
    """Assign columns to groups of similar total weight, so heavy columns get their own group and lose no precision."""
    order = np.argsort(-weights)
    preceding_weight_share = (np.cumsum(weights[order]) - weights[order]) / (
        weights.sum() or 1
    )
    num_groups = min(len(weights) * _GROUPS_PER_COLUMN, _MAX_GROUPS)
    return np.unique_inverse(
        (preceding_weight_share * num_groups).astype(int)
    ).inverse_indices[np.argsort(order)]


def build_norm_sketches(
    squared_norms: np.ndarray, same_scale: bool = False
) -> NormSketches:
    """Build sketches from the per-group `squared_norms` of vectors whose norm is at most 1."""
    nonzero_idx = np.flatnonzero(squared_norms > 0)
    rows = nonzero_idx // squared_norms.shape[1]
    group_norms = np.sqrt(squared_norms.take(nonzero_idx))
    sums = np.bincount(rows, group_norms, len(squared_norms))
    counts = np.bincount(rows, minlength=len(squared_norms))
    # Choose scales so that the sum of squared levels stays within the maximum even if rounding adds 1 to every level.
    scales = np.sqrt(sums**2 - counts + _MAX_QUANTIZED_PRODUCT) - sums
    if same_scale:
        scales[:] = scales.min()
    levels = np.zeros(squared_norms.shape, np.uint8)
    levels.put(nonzero_idx, np.ceil(group_norms * scales[rows]))
    return NormSketches(levels, scales)


def candidate_mask(
    queries: NormSketches, items: NormSketches, thresholds: np.ndarray
) -> np.ndarray:
    """Return a mask that is false only for pairs scoring below the query's threshold. Items must share one scale."""
    min_products = (
        np.ceil(thresholds * queries.scales * items.scales[0])
        .clip(0, 2**_QUANTIZATION_BITS)
        .astype(np.int32)[:, None]
    )
    half = len(thresholds) // 2
    packed_queries = queries.levels[half:].astype(np.float32)
    packed_queries[:half] += queries.levels[:half] * np.float32(2**_QUANTIZATION_BITS)
    products = (packed_queries @ items.levels.astype(np.float32).T).astype(np.int32)
    mask = np.empty((len(thresholds), len(items.levels)), bool)
    np.greater_equal(
        products[:half], min_products[:half] << _QUANTIZATION_BITS, out=mask[:half]
    )
    products &= _MAX_QUANTIZED_PRODUCT
    np.greater_equal(products, min_products[half:], out=mask[half:])
    return mask
