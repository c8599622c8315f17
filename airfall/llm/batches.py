"""Arrow batches: whole groups of a sorted partition, and rows kept by what their text shows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Indices at which a new value of the integer columns ``keys`` begins."""
    changed = np.zeros(len(table), bool)
    changed[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that hold whole groups only; the partition must be sorted by ``keys``.

    Many small groups share a table, so that work per group stays cheap.  Memory
    is bounded by a batch and the largest group.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = group_starts(pa.Table.from_batches([*(w.slice(w.num_rows - 1) for w in waiting[-1:]), batch]), keys)
        cuts = starts[1:] - bool(waiting)
        if len(cuts):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cuts[-1])])
            waiting = [batch.slice(cuts[-1])]
        else:
            waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def keep_texts(
    documents: DataFrame, text_column: str, judge: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], wanted: Callable[[pa.RecordBatch], pa.Array],
) -> DataFrame:
    """``documents`` whose texts are ``wanted``, decided where they are read, without a shuffle.

    ``judge`` maps batches of (id, text) to findings, one for each text in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = pa.RecordBatch.from_arrays([pa.array(np.arange(len(batch))), batch[text_column]], ["id", "text"])
                yield batch.filter(pa.concat_arrays([wanted(found) for found in judge(iter([texts]))]))

    return documents.mapInArrow(run, documents.schema)
