"""One-permutation MinHash signatures with optimal densification, for many sets at once."""

from __future__ import annotations

import numpy as np

from incidentlens.llm.text_batches import ORDER, mix

_EMPTY = np.uint64(2**64 - 1)


def distinct_items(owner: np.ndarray, hashes: np.ndarray, owner_bits: int) -> np.ndarray:
    """Sorted distinct (set number, hash) pairs, packed into one integer each."""
    keys = (owner.astype(np.uint64) << np.uint64(64 - owner_bits)) | (hashes >> np.uint64(owner_bits))
    keys.sort()
    return keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys


def set_sizes(keys: np.ndarray, n_sets: int, owner_bits: int) -> np.ndarray:
    return np.bincount((keys >> np.uint64(64 - owner_bits)).astype(np.int64), minlength=n_sets)


def set_hashes(keys: np.ndarray, sizes: np.ndarray, owner_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each set as a whole; 0 for an empty set."""
    items = keys << np.uint64(owner_bits)
    firsts = np.cumsum(sizes) - sizes
    filled = sizes > 0
    out = []
    for salt in (np.uint64(0), ORDER[-2]):
        sums = np.zeros(len(sizes), np.uint64)
        if len(keys):
            sums[filled] = np.add.reduceat(mix(items ^ salt), firsts[filled])
        out.append(sums)
    return out[0], out[1]


def signatures(keys: np.ndarray, n_sets: int, owner_bits: int, bin_bits: int) -> np.ndarray:
    """A row of ``2 ** bin_bits`` minima for each set.

    The leading bits of a hash choose its bin, and each bin keeps its smallest hash. An empty bin
    copies the first filled bin on a random path of its own, the same path for all sets, so that
    two sets agree in any bin with a probability of their Jaccard similarity.
    """
    bins = 1 << bin_bits
    cell = keys >> np.uint64(64 - owner_bits - bin_bits)
    first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1]))) if len(keys) else np.zeros(0, np.int64)
    flat = np.full(n_sets * bins, _EMPTY)
    flat[cell[first].astype(np.int64)] = keys[first] << np.uint64(owner_bits)
    minima = flat.reshape(n_sets, bins)
    filled = minima != _EMPTY
    rows, cols = np.nonzero(~filled & filled.any(axis=1)[:, None])
    step = 0
    while len(rows):
        step += 1
        source = (mix(cols.astype(np.uint64) + np.uint64(step * bins)) >> np.uint64(64 - bin_bits)).astype(np.int64)
        found = filled[rows, source]
        minima[rows[found], cols[found]] = minima[rows[found], source[found]]
        rows, cols = rows[~found], cols[~found]
    return minima


def band_keys(minima: np.ndarray, rows: int, bands: int) -> np.ndarray:
    """One 64-bit bucket key for each band of ``rows`` minima."""
    parts = minima[:, : rows * bands].reshape(len(minima), bands, rows)
    total = np.tile(np.arange(bands, dtype=np.uint64) * ORDER[-3], (len(minima), 1))
    for k in range(rows):
        total += parts[:, :, k] * ORDER[k]
    return mix(total)
