"""Texts rearranged for fill-in-the-middle training, and put back in order.

A text is cut at two line ends into prefix, middle and suffix, and the middle
moves to the end.  All texts of a slice are rearranged at once: a difference
array holds how far each part moves, its cumulative sum gives every byte its new
place, and one scatter writes them.  The way back finds the markers and gathers
the bytes from where they were put.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airfall.llm.shingles import utf8_slices

#: Markers of prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
FORMS = ("plain", "psm", "spm")


def draws(ids: list[int | None], seed: int) -> np.ndarray:
    """Four unsigned 32-bit numbers for each id, the same on every run; a null id counts as empty."""
    digests = (hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def line_cuts(data: np.ndarray, offsets: np.ndarray, drawn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines of each text, and the places after which its prefix and its middle end."""
    breaks = np.flatnonzero(data == 10) + 1
    before = np.searchsorted(breaks, offsets, "right")
    begins, ends = offsets[:-1], offsets[1:]
    broken = np.diff(before)
    last = np.concatenate([data, [10]])[np.maximum(ends, 1) - 1]
    lines = broken + ((ends > begins) & (last != 10))
    places = np.concatenate([[0], breaks, [0]])

    def place(units: np.ndarray) -> np.ndarray:
        inside = places[np.minimum(before[:-1] + units, len(breaks))]
        return np.where(units == 0, begins, np.where(units > broken, ends, inside))

    one, two = drawn[:, 0] % (lines + 1), drawn[:, 1] % (lines + 1)
    return lines, place(np.minimum(one, two)), place(np.maximum(one, two))


def _moved(begins: np.ndarray, starts: list[np.ndarray], shifts: list[np.ndarray], size: int) -> np.ndarray:
    """For bytes 0 to ``size``: their index plus the shift of the part they lie in.

    The parts of a text begin at ``starts``, in ascending order; the first begins
    where the text does.
    """
    steps = np.ones(size + 1, np.int64)
    steps[0] = 0
    earlier = np.concatenate([[0], shifts[-1][:-1]]) if len(begins) else np.empty(0, np.int64)
    for start, shift in zip(starts, shifts):
        np.add.at(steps, start, shift - earlier)
        earlier = shift
    return np.cumsum(steps, out=steps)[:size]


def rearrange(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, second: np.ndarray, forms: np.ndarray, markers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts with markers set and the middle at the end; form 0 stays as it is."""
    begins, ends = offsets[:-1], offsets[1:]
    p, s, m = (len(x) * (forms > 0) for x in markers)
    out = np.concatenate([[0], np.cumsum(ends - begins + p + s + m)])
    prefix, suffix = first - begins, ends - second
    spm = forms == 2
    at_prefix = out[:-1] + np.where(spm, s + suffix, 0)
    at_suffix = out[:-1] + np.where(spm, 0, p + prefix)
    at_middle = out[:-1] + p + prefix + s + suffix
    plain = forms == 0
    shifts = [np.where(plain, out[:-1] - begins, x) for x in (at_prefix + p - begins, at_middle + m - first, at_suffix + s - second)]
    result = np.empty(out[-1], np.uint8)
    result[_moved(begins, [begins, first, second], shifts, len(data))] = data
    for marker, places in zip(markers, (at_prefix, at_suffix, at_middle)):
        result[places[~plain][:, None] + np.arange(len(marker))] = np.frombuffer(marker, np.uint8)
    return result, out


def _find(data: np.ndarray, marker: bytes) -> np.ndarray:
    places = np.flatnonzero(data[: max(0, len(data) - len(marker) + 1)] == marker[0])
    for i, byte in enumerate(marker[1:], 1):
        places = places[data[places + i] == byte]
    return places


def restore(data: np.ndarray, offsets: np.ndarray, forms: np.ndarray, markers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts that ``rearrange`` was given, from its result and the forms alone."""
    begins, ends = offsets[:-1], offsets[1:]
    plain, spm = forms == 0, forms == 2
    at_prefix, at_suffix, at_middle = (
        np.where(plain, begins, np.concatenate([places, [0]])[np.minimum(np.searchsorted(places, begins), len(places))])
        for places in (_find(data, marker) for marker in markers)
    )
    p, s, m = (len(x) * ~plain for x in markers)
    prefix = np.where(plain, ends - begins, np.where(spm, at_middle, at_suffix) - at_prefix - p)
    middle = np.where(plain, 0, ends - at_middle - m)
    out = np.concatenate([[0], np.cumsum(ends - begins - p - s - m)])
    first = out[:-1] + prefix
    second = first + middle
    index = _moved(out[:-1], [out[:-1], first, second], [at_prefix + p - out[:-1], at_middle + m - first, at_suffix + s - second], out[-1])
    return data[index], out


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _transform(seed: int, share: int, spm_share: int, markers: tuple[str, str, str]):
    encoded = [marker.encode() for marker in markers]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked = np.zeros(len(batch), bool)
            for marker in markers:
                marked |= pc.fill_null(pc.match_substring(batch["text"], marker), False).to_numpy(zero_copy_only=False)
            for at, data, offsets in utf8_slices(batch["text"]):
                n = len(offsets) - 1
                ids = batch["id"].slice(at, n)
                drawn = draws(ids.to_pylist(), seed)
                lines, first, second = line_cuts(data, offsets, drawn)
                plain = marked[at : at + n] | (lines == 0) | (drawn[:, 2] % 100 >= share)
                forms = np.where(plain, 0, np.where(drawn[:, 3] % 100 < spm_share, 2, 1))
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                sizes = (characters[first] - characters[offsets[:-1]], characters[second] - characters[first])
                yield pa.RecordBatch.from_arrays(
                    [
                        ids, pa.array(lines), pa.array(FORMS).take(pa.array(forms)), *(pa.array(size, mask=plain) for size in sizes),
                        _texts(*rearrange(data, offsets, first, second, forms, encoded)),
                    ],
                    ["id", "lines", "form", "prefix_chars", "middle_chars", "output"],
                )

    return run


def fill_in_middle(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
    seed: int = 7, share: int = 100, spm_share: int = 50, markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """(id, lines, form, prefix_chars, middle_chars, output) for every document.

    Two places between lines, drawn from the seed and the id, cut the text.
    ``output`` is prefix, suffix and middle, each after its marker (form ``psm``),
    or suffix, prefix and middle (``spm``, in ``spm_share`` percent of cases).
    Texts outside the ``share`` percent chosen, empty texts and texts that hold a
    marker stay as they are (``plain``, sizes null).  A null text counts as empty.
    Lines end with a line feed.  Ids are bigints and may repeat; other columns are
    ignored.
    """
    firsts = {marker[0] for marker in markers}
    if len(set(markers)) < 3 or any(firsts & set(marker[1:]) for marker in markers) or any(a != b and a.startswith(b) for a in markers for b in markers):
        raise ValueError("markers must differ, and none may hold the first character of one further on")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, lines long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(_transform(seed, share, spm_share, markers), schema)


def _restore(names: list[str], markers: tuple[str, str, str]):
    encoded = [marker.encode() for marker in markers]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = pc.index_in(batch["form"], pa.array(FORMS)).to_numpy()
            for at, data, offsets in utf8_slices(batch["output"]):
                n = len(offsets) - 1
                texts = _texts(*restore(data, offsets, forms[at : at + n], encoded))
                yield pa.RecordBatch.from_arrays([*(batch[name].slice(at, n) for name in names), texts], [*names, "restored"])

    return run


def restore_texts(transformed: DataFrame, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """All columns of ``fill_in_middle``'s result and ``restored``, the text rebuilt from ``output`` and ``form``."""
    schema = StructType([*transformed.schema.fields, StructField("restored", StringType())])
    return transformed.mapInArrow(_restore(transformed.columns, markers), schema)
