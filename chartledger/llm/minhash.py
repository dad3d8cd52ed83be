"""MinHash signatures from a single hash function.

One-permutation hashing (Li, Owen and Zhang, 2012) partitions a set's hashes into bins and keeps the minimum per bin.
Optimal densification (Shrivastava, 2017) fills each empty bin from the first non-empty bin in its own random probe
sequence. Two sets then match in any given bin with a probability equal to their Jaccard similarity.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from chartledger.llm.batches import GOLDEN_RATIO_64, offsets_to_parent_indices, mix64

_EMPTY_BIN = np.iinfo(np.uint64).max


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute a signature of ``num_bins`` values for each set of hashes delimited by ``offsets``.

    The hashes must be uniformly distributed. The signature of an empty set is undefined.
    """
    min_hashes = np.full((len(offsets) - 1) * num_bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(
        min_hashes,
        offsets_to_parent_indices(offsets) * num_bins + _bin_index(hashes, num_bins),
        hashes >> np.uint64(1),
    )
    is_filled = min_hashes != _EMPTY_BIN
    empty_indices = np.flatnonzero(
        ~is_filled & np.repeat(np.diff(offsets) > 0, num_bins)
    )
    bin_ids = empty_indices % num_bins
    for attempt in count(1):
        if not len(empty_indices):
            return min_hashes.reshape(-1, num_bins)
        probes = mix64(
            np.arange(attempt * num_bins, (attempt + 1) * num_bins, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        source_indices = (
            empty_indices
            + (_bin_index(probes, num_bins) - np.arange(num_bins))[bin_ids]
        )
        found = is_filled[source_indices]
        min_hashes[empty_indices[found]] = min_hashes[source_indices[found]]
        empty_indices = empty_indices[~found]
        bin_ids = bin_ids[~found]


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one 64-bit LSH bucket key per band for each signature. Different bands never share a bucket."""
    banded = signatures.reshape(len(signatures), num_bands, -1)
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for row in range(banded.shape[2]):
        keys = mix64(keys + banded[:, :, row])
    return keys.view(np.int64)


def _bin_index(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(num_bins) >> np.uint64(32)).view(
        np.int64
    )
