"""Cutting Arrow batches into runs of rows that hold a bounded amount of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def runs_of_text(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive rows with about `limit` bytes of text; a longer text is a run of its own.

    A null text counts as empty. Every row is in exactly one run, in order.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for place in np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=0)).tolist():
        # Row `place` reaches the limit. It ends the run, or starts its own if it alone is long.
        held = place if sizes[place] >= limit and place > start else place + 1
        if held > start:
            yield start, held - start
        start = held
        if held == place:
            yield place, 1
            start = place + 1
    if start < len(texts):
        yield start, len(texts) - start
