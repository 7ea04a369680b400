"""Arrow batches, dealt out anew: small slices for bounded memory, whole groups for group work."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what a task builds for each batch of
    texts stays small."""
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Yield one table per group. The rows must be sorted by ``keys``, whose values are numbers
    and not null; a group may span batches. Holds one group at a time, so groups must be small
    by design."""
    open_parts: list[pa.RecordBatch] = []
    open_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False).astype(np.int64) for k in keys])
        cuts = np.concatenate(([0], np.flatnonzero((np.diff(columns) != 0).any(0)) + 1, [batch.num_rows]))
        for begin, end in zip(cuts[:-1], cuts[1:]):
            key = tuple(columns[:, begin])
            if key != open_key and open_parts:
                yield pa.Table.from_batches(open_parts)
                open_parts = []
            open_key = key
            open_parts.append(batch.slice(begin, end - begin))
    if open_parts:
        yield pa.Table.from_batches(open_parts)
