"""Batched Viterbi decoding with a constant penalty for switching labels."""

from itertools import pairwise

import numpy as np

from tidemark.llm.batches import sizes_to_bounds, expand_segments


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each row's label (column index in ``scores``) on the best path through its sequence.

    ``bounds`` holds the sequence offsets. A path's score is the sum of its row scores minus
    ``penalty`` per label switch. Sequences are sorted by descending length and decoded together,
    so the number of Python iterations depends only on the longest sequence.
    """
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_idx, sequence_idx = expand_segments(active_counts)
    row_idx = bounds[longest_first][sequence_idx] + step_idx
    step_slices = [
        slice(*pair) for pair in pairwise(sizes_to_bounds(active_counts).tolist())
    ]

    # Normalize each row to a maximum of 0, so that switching labels scores exactly -penalty.
    path_scores = scores[row_idx]
    previous = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for step_slice in step_slices:
        current = path_scores[step_slice]
        current += np.maximum(previous[: len(current)], -penalty)
        current -= np.maximum.reduce(current, axis=1, keepdims=True)
        previous = current

    path = path_scores.argmax(1)
    keeps_label = (path_scores >= -penalty).ravel()
    row_offsets = np.arange(len(path_scores)) * scores.shape[1]
    for next_slice, step_slice in pairwise(reversed(step_slices)):
        next_labels = path[next_slice]
        continuing = slice(step_slice.start, step_slice.start + len(next_labels))
        np.copyto(
            path[continuing],
            next_labels,
            where=keeps_label[row_offsets[continuing] + next_labels],
        )
    labels = np.empty_like(path)
    labels[row_idx] = path
    return labels
