"""Combine feature hashes into a SimHash by bitwise majority vote (Charikar, 2002)."""

import numpy as np

from tidemark.llm.batches import segment_sums


def compute_simhash(
    hashes: np.ndarray, bounds: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return the SimHash of each segment of 64-bit ``hashes`` delimited by ``bounds``.

    Each hash adds its weight at its 1 bits and subtracts it at its 0 bits. An output bit is set if
    its sum is positive. Weights are integers up to 255 and default to 1.
    """
    # Count several bits at once in the lanes of one word (SWAR), in chunks too short to overflow.
    lane_dtype, lane_bits = (np.uint8, 8) if weights is None else (np.uint16, 16)
    low_bit_mask = np.ones(64 // lane_bits, lane_dtype).view(np.uint64)
    chunk_bounds = np.union1d(bounds, np.arange(0, len(hashes), 255))
    bit_counts = np.empty((len(chunk_bounds) - 1, 64), lane_dtype)
    for bit in range(lane_bits):
        lanes = hashes >> np.uint64(bit)
        lanes &= low_bit_mask
        if weights is not None:
            lanes *= weights
        bit_counts[:, bit::lane_bits] = (
            segment_sums(lanes, chunk_bounds)
            .view(lane_dtype)
            .reshape(-1, 64 // lane_bits)
        )
    totals = (
        np.diff(bounds) if weights is None else segment_sums(weights, bounds, np.int64)
    )
    majority_bits = (
        2 * segment_sums(bit_counts, np.searchsorted(chunk_bounds, bounds), np.int64)
        > totals[:, None]
    )
    return np.packbits(majority_bits, axis=1, bitorder="little").view(np.uint64).ravel()
