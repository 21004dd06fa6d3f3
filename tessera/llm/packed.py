"""Many short byte strings in numpy and Arrow memory, and files sent to executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes of text or ids that are handled at once.
SLICE_BYTES = 8 << 20


class Strings:
    """Short byte strings in one array, to be joined by number."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray):
        self.data, self.sizes = data, sizes
        self.starts = np.cumsum(sizes) - sizes

    @classmethod
    def of(cls, rows: list[bytes], width: int = 1) -> Strings:
        """``width``: bytes that always stay together, 1 or 4."""
        data = np.frombuffer(b"".join(rows), "<u4" if width == 4 else np.uint8)
        return cls(data, np.fromiter(map(len, rows), np.int64, len(rows)) // width)

    def join(self, chosen: np.ndarray, rows: np.ndarray) -> pa.Array:
        """Binary values: the chosen strings from rows[i] up to rows[i + 1], one after another."""
        sizes = self.sizes[chosen]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        data = self.data[np.repeat(self.starts[chosen] - ends[:-1], sizes) + np.arange(ends[-1])]
        offsets = (ends[rows] * self.data.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(rows) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def ship(spark: SparkSession, path: str) -> str:
    """Send the rank file to all executors; return its name there."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def in_slices(values: pa.Array, change) -> pa.Array:
    """Apply ``change`` to runs of rows of bounded size; a null counts as empty."""
    values = values.fill_null("" if pa.types.is_string(values.type) else b"")
    ends = np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False).astype(np.int64))
    out, at = [], 0
    while at < len(values):
        done = int(ends[at - 1]) if at else 0
        end = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        out.append(change(values.slice(at, end - at)))
        at = end
    return pa.concat_arrays(out) if out else pa.array([], pa.binary())
