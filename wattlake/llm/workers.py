"""What a Python worker holds in memory while it works on texts."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: UTF-8 bytes of text that are worked on at a time.
SLICE_BYTES = 1_000_000

_kept: dict[Hashable, Any] = {}


def kept_for_stage(build: Callable[..., Any], *arguments: Hashable) -> Any:
    """``build(*arguments)``, built once by each worker.

    Spark uses its workers again for later stages, so this is let go as soon as another
    stage asks for something else.
    """
    key = (build, *arguments)
    if key not in _kept:
        _kept.clear()
        _kept[key] = build(*arguments)
    return _kept[key]


def text_slices(batches: Iterator[pa.RecordBatch], position: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text; a longer text is one batch."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(position)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)
