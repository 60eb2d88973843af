"""Results of a step in the shared folder, and helpers for Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from marquee.sources.tables import saved

__all__ = ["in_slices", "joined", "saved"]


def in_slices(batches: Iterator[pa.Array | pa.RecordBatch],
              rows: int = 500) -> Iterator[pa.Array | pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, without copying, so that
    what a task makes of them stays small. An empty batch stays one part."""
    for batch in batches:
        for at in range(0, max(1, len(batch)), rows):
            yield batch.slice(at, rows)


def joined(parts: pa.BinaryArray, places: np.ndarray) -> bytes:
    """The parts at these places as one byte string. A place outside the parts
    fails."""
    _, ends, content = parts.take(pa.array(places)).buffers()
    return content.to_pybytes()[:np.frombuffer(ends, np.int32)[len(places)]] if len(places) else b""
