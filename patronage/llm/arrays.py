"""NumPy and Arrow array helpers for executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def batch_texts(texts: pa.Array, max_bytes: int) -> Iterator[list[str]]:
    """Yield the texts in order, in batches that exceed `max_bytes` by at most their last text. Nulls become empty."""
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)[1]
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end].to_pylist()


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string as an array."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def padded(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer lists to the rows of a matrix, right-padded with zeros to `width`."""
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )
