"""Reading embedding columns inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def each_usable(column: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and float64 components of every usable vector of a list column.

    A vector is usable unless it is null, empty, zero, or holds null or non-finite
    components.
    """
    for i, value in enumerate(column):
        if not value.is_valid or value.values is None or value.values.null_count:
            continue
        v = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
        if len(v) and np.isfinite(v).all() and v.any():
            yield i, v


def usable(column: pa.ListArray, dims: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column that are usable vectors, and these as one matrix.

    Of several lengths, ``dims`` (else the first usable row's) counts.
    """
    rows, found = [], []
    for i, v in each_usable(column):
        if len(v) == (dims or len(v)):
            dims = len(v)
            rows.append(i)
            found.append(v)
    return np.array(rows, np.int64), np.stack(found) if found else np.empty((0, dims or 0))


def unpack(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A binary column of float64 vectors as a matrix."""
    data = [x.as_py() for x in column]
    return np.frombuffer(b"".join(data), np.float64).reshape(len(data), -1)
