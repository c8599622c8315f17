"""Packing tokenized documents into fixed-length sequences, hierarchically.

Every partition packs its own pieces best-fit in decreasing length.  Sequences
that end up nearly full are final.  Of the others, those that another partition
could still fill travel on as items: groups of partitions merge them best-fit
again, then groups of groups, until one group is left.  After a best-fit pass at
most one sequence of a partition is half empty, so what travels is a few rows
per partition, whatever the size of the data.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfall.llm.tokens import shared_tokenizer
from airfall.session import stage

#: Partitions, or groups of them, whose underfull sequences are merged together.
FAN_IN = 16
_PIECE = "doc_id long, piece int, start long, length int, ids_crc32 long"


def _cut(shared: Broadcast, end_id: int, capacity: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = tokenizer.encode(text or "") + end
                n = len(ids) // 4
                begin = 0
                for piece, stop in enumerate(range((n - 1) % capacity + 1, n + 1, capacity)):
                    rows.append((doc_id, piece, begin, stop - begin, zlib.crc32(ids[4 * begin : 4 * stop])))
                    begin = stop
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            ) if rows else batch.slice(0, 0)

    return run


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Bin and offset of every item, and how much each bin holds.

    Items go in decreasing length to the fullest bin that has room.
    """
    bins, offsets, filled = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free space
    spaces = 0  # bit i is set when a bin has i free places
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[space].pop()
            if not open_bins[space]:
                spaces &= ~(1 << space)
        else:
            space, chosen = capacity, len(filled)
            filled.append(0)
        bins[item], offsets[item] = chosen, filled[chosen]
        filled[chosen] += length
        space -= length
        if space:
            open_bins[space].append(chosen)
            spaces |= 1 << space
    return bins, offsets, filled


def _travelling(filled: np.ndarray, capacity: int) -> np.ndarray:
    """Bins worth merging with those of others: the half empty ones, and the emptiest to host them."""
    order = np.argsort(filled, kind="stable")
    halves = int(np.count_nonzero(2 * filled <= capacity))
    underfull = order[: halves + FAN_IN]
    return underfull[filled[underfull] < capacity - capacity // 64]


def _pack_partition(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = list(batches)
        if not own:
            return
        rows = pa.Table.from_batches(own)
        if not len(rows):
            return
        number = TaskContext.get().partitionId()
        bins, offsets, filled = best_fit(rows["length"].to_numpy(), capacity)
        travelling = _travelling(np.array(filled), capacity)
        sequence = (number << 40) + np.concatenate([bins, travelling])
        none = pa.nulls(len(travelling), pa.int64())
        held = np.array(filled)[travelling]
        columns = {
            "doc_id": pa.concat_arrays([rows["doc_id"].combine_chunks(), none]),
            "piece": pa.concat_arrays([rows["piece"].combine_chunks(), none.cast(pa.int32())]),
            "start": pa.concat_arrays([rows["start"].combine_chunks(), none]),
            "length": pa.array(np.concatenate([rows["length"].to_numpy(), held]), pa.int32()),
            "ids_crc32": pa.concat_arrays([rows["ids_crc32"].combine_chunks(), none]),
            "sequence_id": pa.array(sequence),
            "offset": pa.array(np.concatenate([offsets, np.zeros(len(held), np.int64)])),
        }
        yield from pa.table(columns).to_batches(max_chunksize=100_000)

    return run


def _merge(capacity: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        """Sequences of one group as items; each carries the sequences merged into it and their shifts."""
        frame = frame.sort_values("sequence_id", ignore_index=True)
        bins, offsets, filled = best_fit(frame["length"].to_numpy(), capacity)
        hosts: dict[int, dict] = {}
        for row, (chosen, offset) in enumerate(zip(bins.tolist(), offsets.tolist())):
            host = hosts.setdefault(chosen, {"sequence_id": int(frame["sequence_id"][row]), "length": filled[chosen], "members": [], "shifts": []})
            host["members"] += list(frame["members"][row])
            host["shifts"] += [int(s) + offset for s in frame["shifts"][row]]
        out = pd.DataFrame(hosts.values())
        out["final"] = True
        out.loc[_travelling(out["length"].to_numpy(), capacity), "final"] = False
        out["part"] = int(frame["part"][0]) // FAN_IN
        return out[["part", "sequence_id", "length", "members", "shifts", "final"]]

    return run


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text", *, capacity: int = 2048,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and then ``end_id``; null and empty texts are
    that id alone.  Only documents longer than ``capacity`` are cut, into full
    pieces after a first that takes the remainder.  ``start`` counts the
    document's ids before the piece; ``offset`` is the piece's place in its
    sequence, without gaps from 0.  Ids are bigints; other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    pieces = stage(texts.mapInArrow(_cut(shared_tokenizer(documents.sparkSession, tokenizer_path), end_id, capacity), _PIECE), "pieces")
    placed = stage(pieces.mapInArrow(_pack_partition(capacity), f"{_PIECE}, sequence_id long, offset long"), "packed")

    shape = "part long, sequence_id long, length int, members array<long>, shifts array<long>, final boolean"
    waiting = placed.where("doc_id IS NULL AND piece IS NULL").selectExpr(
        "shiftright(sequence_id, 40) AS part", "sequence_id", "length",
        "array(sequence_id) AS members", "array(0L) AS shifts", "false AS final",
    )
    done = []
    groups = (waiting.agg(F.max("part")).first()[0] or 0) + 1
    while True:
        groups = -(-groups // FAN_IN)
        merged = stage(
            waiting.groupBy(F.floor(F.col("part") / FAN_IN).alias("group")).applyInPandas(_merge(capacity), shape), "merged"
        )
        if groups <= 1:
            done.append(merged)
            break
        done.append(merged.where("final"))
        waiting = merged.where("NOT final")
    moves = done[0]
    for more in done[1:]:
        moves = moves.union(more)
    moves = moves.select(F.col("sequence_id").alias("target"), F.explode(F.arrays_zip("members", "shifts")).alias("move")).select(
        "target", F.col("move.members").alias("sequence_id"), F.col("move.shifts").alias("shift")
    ).where("target <> sequence_id OR shift <> 0")
    return placed.where("piece IS NOT NULL").join(moves, "sequence_id", "left").select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
        F.coalesce("target", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
