"""Groups of rows inside an Arrow stream that is sorted by their keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray | list]]:
    """Runs of rows with equal integer keys, as one array (binary and lists: a Python list) a column."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys], 1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            now = tuple(values[a])
            if held and now != last:
                yield _arrays(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = now
    if held:
        yield _arrays(held)


def _arrays(parts: list[pa.RecordBatch]) -> dict[str, np.ndarray | list]:
    table = pa.Table.from_batches(parts)
    return {f.name: table.column(f.name).to_numpy() if pa.types.is_primitive(f.type) else table.column(f.name).to_pylist() for f in table.schema}
