"""Text columns as numpy arrays inside Arrow functions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def string_values(column: pa.Array) -> Iterator[str]:
    """The texts of a string column, one at a time; null counts as empty."""
    return (text.as_py() or "" for text in column)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def slices(points: np.ndarray, size: int, overlap: int):
    """Pieces of at most ``size`` items; each repeats the last ``overlap``
    items of the piece before it, so runs of ``overlap + 1`` items stay whole."""
    for start in range(0, max(len(points) - overlap, 1), size - overlap):
        yield points[start:start + size]


def stars(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For links a[i] - b[i] among items 0..n-1: the smallest item each one reaches."""
    label = np.arange(n)
    while True:
        smaller = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, smaller)
        np.minimum.at(after, b, smaller)
        after = after[after]
        if np.array_equal(after, label):
            return label
        label = after
