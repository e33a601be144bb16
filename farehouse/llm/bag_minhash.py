"""BagMinHash signatures (Ertl, 2018) for texts represented as bags of word shingles.

Two signatures match in a component with probability equal to the weighted Jaccard similarity of the bags.

Each element seeds a Poisson process over time and integer weight levels, identical across bags. A bag includes the
points at levels up to the element's weight. Each point is assigned to one component, and a component's value is the
time of its earliest point. The levels form a binary hierarchy: each of the ranges 1, 2, 3-4, 5-8 and so on has one
process with a rate equal to its width, and a point's random bits select its level by bisecting the range. A weight w
therefore needs O(log w) processes. A process stops once its time passes the maximum component of its bag's
signature, which happens at the first point for most elements of a long text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.arrays import (
    flat_bytes,
    is_ascii_space,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    find_true_runs,
)
from farehouse.llm.hashing import GOLDEN_GAMMA, SubstringHasher, random_uint64, mix64

# Times are fixed-point integers, so cumulative sums do not depend on how many points are sampled per batch.
TIME_SCALE = 2.0**44
EMPTY_SIGNATURE_VALUE = np.iinfo(np.int64).max
POINTS_PER_BATCH = 2**14


class Bags(NamedTuple):
    """Flattened bags (multisets): each bag's distinct ``elements``, their ``weights``, and the bag ``offsets``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def as_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand bags into sets with one member per occurrence, preserving overlap. Return members and offsets."""
        members = random_uint64(
            np.repeat(self.elements, self.weights), concat_ranges(0, self.weights)
        )
        return members, lengths_to_offsets(self.weights)[self.offsets]


def build_shingle_bags(
    texts: pa.Array, shingle_size: int, hasher: SubstringHasher
) -> Bags:
    """Count each text's lowercase word shingles. A text with words but too few for a full shingle yields one."""
    data, offsets = flat_bytes(pc.utf8_lower(texts))
    hasher.load(data)
    starts, ends = find_true_runs(~is_ascii_space(data), offsets)
    word_counts = np.diff(np.searchsorted(starts, offsets))
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hasher.between(
        starts, ends
    )
    rolling_hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    for position in range(shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += word_hashes[position : position + len(rolling_hashes)]
    bag_offsets = lengths_to_offsets(
        np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    )
    shingles = mix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], np.diff(bag_offsets))]
    )
    for bag in np.split(shingles, bag_offsets[1:-1]):
        bag.sort()
    run_bounds = run_offsets(shingles, offsets_to_row_indices(bag_offsets))
    return Bags(
        shingles[run_bounds[:-1]],
        np.diff(run_bounds),
        np.searchsorted(run_bounds, bag_offsets),
    )


def compute_signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Compute a signature of ``num_components`` times per bag. Empty bags get ``EMPTY_SIGNATURE_VALUE`` throughout."""
    process_counts = np.frexp(bags.weights - 1)[1] + 1
    element_idx = offsets_to_row_indices(lengths_to_offsets(process_counts))
    range_idx = concat_ranges(0, process_counts)
    lower_bounds = (1 << range_idx) >> 1
    seeds, bag_idx, elapsed = (
        random_uint64(~bags.elements[element_idx], range_idx),
        offsets_to_row_indices(bags.offsets)[element_idx],
        np.zeros_like(element_idx),
    )
    widths, level_limits = (
        np.maximum(lower_bounds, 1),
        bags.weights[element_idx] - lower_bounds,
    )
    signatures = np.full((len(bags.offsets) - 1, num_components), EMPTY_SIGNATURE_VALUE)
    num_sampled = 0
    while len(seeds):
        point_idx = (
            num_sampled
            + np.arange(np.clip(POINTS_PER_BATCH // len(seeds), 1, num_components))[
                :, None
            ]
        )
        num_sampled += len(point_idx)
        time_bits = random_uint64(seeds, 2 * point_idx)
        position_bits = random_uint64(seeds, 2 * point_idx + 1)
        uniform = ((time_bits >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53
        times = elapsed + (np.log(uniform) * (-TIME_SCALE / widths)).astype(
            np.int64
        ).cumsum(axis=0)
        component_idx = (
            (position_bits >> np.uint64(32)).view(np.int64) * num_components
        ) >> 32
        is_within_weight = position_bits.view(np.int64) & (widths - 1) < level_limits
        flat_idx = bag_idx * num_components + component_idx
        np.minimum.at(
            signatures.reshape(-1),
            flat_idx.ravel(),
            np.where(is_within_weight, times, EMPTY_SIGNATURE_VALUE).ravel(),
        )
        active_idx = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_idx])
        seeds, bag_idx, elapsed, widths, level_limits = (
            values[active_idx]
            for values in (seeds, bag_idx, times[-1], widths, level_limits)
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute LSH keys by splitting each signature into equal-sized bands and hashing each band with its index."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for components in np.split(
        signatures.view(np.uint64), signatures.shape[1] // num_bands, axis=1
    ):
        keys = mix64(keys * GOLDEN_GAMMA + components)
    return keys.view(np.int64)
