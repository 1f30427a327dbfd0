"""Content-defined sampling of positions using minimizers (Roberts and others, 2004)."""

import numpy as np

SLICE_BYTES = 1 << 17

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def compute_minimizers(
    data: np.ndarray, ngram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash and the minimizer position for each position in ``data``.

    The minimizer is the leftmost position with the lowest hash in the window of ``window_size``
    positions starting there. It depends only on the next ``window_size + ngram_size - 1`` bytes,
    and minimizer positions are non-decreasing.
    """
    hashes = _hash_ngrams(np.pad(data, (0, window_size + ngram_size + 8)), ngram_size)
    minima = hashes & ~_POSITION_MASK
    minima |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return hashes, (minima[: len(data)] & _POSITION_MASK).view(np.int64)


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram as a sum of bit-mixed words of up to eight bytes, using one prefix sum."""
    width = min(ngram_size, 8)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1) << np.uint64(
        64 - 8 * width
    )
    words *= np.uint64(0x9E3779B97F4A7C15)
    words ^= words >> np.uint64(29)
    prefix_sums = np.cumulative_sum(words, include_initial=True)
    return prefix_sums[ngram_size - width + 1 :] - prefix_sums[: width - ngram_size - 1]
