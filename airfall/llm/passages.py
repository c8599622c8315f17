"""Passages that repeat across documents, by an interval join of compact windows.

A text is its sequence of word-shingle hashes.  For each of several hash orders a
Cartesian tree groups all stretches of a text that have the same smallest hash:
a compact window.  Windows of two documents with the same smallest hash are laid
over each other there.  Documents whose windows overlap in enough orders may share
a reworded passage.  A stretch that repeats word by word lies in shared windows of
all orders, so only such stretches are looked up as a whole.  That finds every
exact repeat, whatever else the documents share.

Rows with one key first meet the first document that has it.  Each task settles
the rows it holds itself and sends on one document a key, so a passage that a
third of all documents share does not gather in one place.  Where more than two
documents have a key, the first one may share that shingle alone.  There every
window is held against all earlier ones by bitmaps of the shingles around the
smallest.  It meets those most like it, unless a listed passage covers it already.
Documents that met are compared exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfall.llm.batches import group_starts, whole_groups
from airfall.llm.id_filter import hash_filter, may_be_among
from airfall.llm.shingles import mix, shingle_hashes, utf8_slices, word_hashes
from airfall.session import stage

#: Hash bits of a window's key, and the shingles on either side of a window's smallest hash that matter: rows are small, as there is one for every few words.
_KEY_BITS, _SIDE_BITS, _ORDER_BITS = 48, 8, 4
#: Documents that one task compares with the same earlier one.
SHARED_SOURCE = 200
#: Windows that a task settles at once, about; this bounds its memory.
SETTLED_ROWS = 400_000
#: Windows with one key from which on they are compared as a group of their own.
_LARGE_GROUP = 1000
#: Rows with a key: alone so far, first of several, or settled (with the first one's id and window).
_ALONE, _FIRST, _SETTLED = range(3)
_ROWS = ["key", "id", "spot", "state", "source", "source_spot", "common"]
_KEY_MASK = (1 << _KEY_BITS) - 1
#: Bitmaps of the shingles around a window's smallest one, from far before to far after.
_MAPS = ["far_before", "before", "after", "far_after"]


def over_runs(values: np.ndarray, length: int, merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``merge`` carried over every run of ``length`` neighbours; runs may be merged from parts that overlap."""
    size = 1
    while size < length and len(values):
        step = min(size, length - size)
        values = merge(values[:-step], values[step:])
        size += step
    return values


def compact_windows(order: np.ndarray, least: int, begins: np.ndarray | None = None) -> np.ndarray:
    """(first, place of the minimum, end) of every compact window at least ``least`` long.

    ``order`` holds the hashes of one text, or of several that begin at ``begins``
    (with the end).  Equal minima: the first one counts.  Windows end where they
    reach further than is kept of them (``_SIDE_BITS``).
    """
    begins = np.array([0, len(order)]) if begins is None else begins
    n, most = len(order), 1 << _SIDE_BITS
    if n < least:
        return np.empty((0, 3), np.int64)
    # a smallest hash is the minimum of a run of ``least`` hashes within its text
    lowest = over_runs(order, least, np.minimum)
    left = np.repeat(begins[1:], np.diff(begins))[: len(lowest)] - np.arange(len(lowest))
    padding = np.zeros(least - 1, order.dtype)
    highest = over_runs(np.concatenate([padding, np.where(left >= least, lowest, 0), padding]), least, np.maximum)
    place = np.flatnonzero(highest == order)
    value = order[place]
    # its window reaches to the next smaller hash on either side, found by minima of 1, 2, 4 ... hashes
    minima = [np.concatenate([np.zeros(most, order.dtype), order, np.zeros(most, order.dtype)])]
    for k in range(_SIDE_BITS - 1):
        minima.append(np.minimum(minima[-1][: -1 << k], minima[-1][1 << k :]))
    first, end = place + most, place + most + 1
    for k in range(_SIDE_BITS - 1, -1, -1):
        first = first - ((minima[k][first - (1 << k)] > value).astype(np.int64) << k)
        end = end + ((minima[k][end] >= value).astype(np.int64) << k)
    text = np.searchsorted(begins, place, "right") - 1
    first, end = np.maximum(first - most, begins[text]), np.minimum(end - most, begins[text + 1])
    return np.stack([first, place, end], axis=1)[end - first >= least]


def _chain(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(0x9E3779B97F4A7C15) + b)


def pack_windows(place: np.ndarray, before: np.ndarray, after: np.ndarray, order: int) -> np.ndarray:
    """Windows as numbers: place of the smallest hash, shingles before and after it, hash order."""
    most = (1 << _SIDE_BITS) - 1
    sides = (place.astype(np.int64) << _SIDE_BITS | np.minimum(before, most)) << _SIDE_BITS | np.minimum(after, most)
    return sides << _ORDER_BITS | order


def unpack_windows(spots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(place, shingles before, shingles after, hash order) of packed windows."""
    sides, most = spots >> _ORDER_BITS, (1 << _SIDE_BITS) - 1
    return sides >> 2 * _SIDE_BITS, sides >> _SIDE_BITS & most, sides & most, spots & ((1 << _ORDER_BITS) - 1)


def _groups(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each group of equal keys begins, and the number of every row's group."""
    new = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
    return np.flatnonzero(new), np.cumsum(new) - 1


def settle(key: np.ndarray, ids: np.ndarray, spots: np.ndarray) -> pa.RecordBatch:
    """Rows in which all but the first document of each key know that document.

    Settled rows need no more company, so their id becomes the key.  ``common``
    is the key in one row of each that three documents have, else 0.
    """
    order = np.lexsort((ids, key))
    key, ids, spots = key[order], ids[order], spots[order]
    begins, group = _groups(key)
    first = begins[group]
    others = ids != ids[first]
    state = np.where(others, _SETTLED, np.where(np.logical_or.reduceat(others, begins)[group], _FIRST, _ALONE)).astype(np.int32)
    own_key = np.where(others, ids, key)
    source, source_spots = (np.where(others, column[first], 0) for column in (ids, spots))
    last = np.append(begins[1:], len(key)) - 1
    third = others & (ids != ids[last][group])
    common = np.zeros(len(key), np.int64)
    common[last] = np.where(np.logical_or.reduceat(third, begins), key[last], 0)
    return pa.RecordBatch.from_arrays([pa.array(column) for column in (own_key, ids, spots, state, source, source_spots, common)], _ROWS)


def _windows(width: int, least: int, orders: int):
    """Compact windows of every text in several hash orders, settled within each batch."""
    factors = mix(np.arange(1, orders + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners, spots = [], [], []
            waiting = 0
            for at, data, offsets in utf8_slices(batch.column(1)):
                shingles, begins = shingle_hashes(*word_hashes(data, offsets), width)
                ids = batch.column(0).slice(at, len(begins) - 1).to_numpy()
                for number, factor in enumerate(factors):
                    order = shingles * factor
                    first, place, end = compact_windows(order, least, begins).T
                    text = np.searchsorted(begins, place, "right") - 1
                    keys.append(_chain(order[place], np.uint64(number)).view(np.int64) & _KEY_MASK)
                    owners.append(ids[text])
                    spots.append(pack_windows(place - begins[text], place - first, end - 1 - place, number))
                    waiting += len(place)
                if waiting >= SETTLED_ROWS:
                    yield settle(*map(np.concatenate, (keys, owners, spots)))
                    keys, owners, spots, waiting = [], [], [], 0
            if waiting:
                yield settle(*map(np.concatenate, (keys, owners, spots)))

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, spot, source, source_spot, common) of the rows whose key several documents have.

    ``source`` is the first document with that key, for its own rows too, and
    ``common`` the key in some row of each that more than two documents have.  The
    partition is sorted by key and id.  Rows of the last key are held back while
    they are of a single document.
    """
    names = ["id", "spot", "source", "source_spot", "common"]
    held, known = None, None  # the rows held back, or the last key with its first document and window
    for batch in batches:
        columns = [batch[name].to_numpy() for name in _ROWS]
        settled = columns[3] == _SETTLED
        yield pa.RecordBatch.from_arrays([pa.array(columns[i][settled]) for i in (1, 2, 4, 5, 6)], names)
        columns = [column[~settled] for column in columns[:4]]
        if held:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        key, ids, spots, state = columns
        if not len(key):
            continue
        begins, group = _groups(key)
        source, source_spots = ids[begins], spots[begins]
        if known and key[0] == known[0]:
            source[0], source_spots[0] = known[1:]
        shared = np.logical_or.reduceat((ids != source[group]) | (state == _FIRST), begins)
        shared[0] |= bool(known) and key[0] == known[0]
        # a key that goes on from the batch before, or of which a task settled rows, may have any number of documents
        later = ids != source[group]
        many = np.logical_or.reduceat(later & ((ids != ids[np.append(begins[1:], len(key)) - 1][group])), begins)
        many |= np.logical_or.reduceat(later, begins) & np.logical_or.reduceat(state == _FIRST, begins)
        many[0] |= bool(known) and key[0] == known[0]
        common = np.zeros(len(key), np.int64)
        common[begins] = np.where(many, key[begins], 0)
        known = (key[-1], source[-1], source_spots[-1]) if shared[-1] else None
        held = None if shared[-1] else [column[begins[-1] :] for column in columns]
        out = shared[group]
        yield pa.RecordBatch.from_arrays([pa.array(column[out]) for column in (ids, spots, source[group], source_spots[group], common)], names)


def _candidates(least: int, percent: int, orders: int):
    """Per document with shared windows: where stretches may repeat exactly, documents that may hold a reworded passage, and common keys."""
    near = least * percent // 100

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["id"]):
            ids, spots, source, source_spots, common = (rows[name].to_numpy() for name in ("id", "spot", "source", "source_spot", "common"))
            place, before, after, order = unpack_windows(spots)
            _, other_before, other_after, _ = unpack_windows(source_spots)
            begin, end = place - np.minimum(before, other_before), place + np.minimum(after, other_after) + 1
            bounds = [*group_starts(rows, ["id"]), len(rows)]
            found = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                keys = common[a:b][common[a:b] != 0]
                if len(np.unique(order[a:b])) < 2:
                    if len(keys):
                        found.append((ids[a], keys[:0], keys[:0], keys))
                    continue
                # stretches of one window begin from low to high
                low, high = place[a:b] - np.minimum(before[a:b], least - 1), place[a:b] + np.minimum(after[a:b], least - 1) - least + 2
                covers = np.zeros(high.max() + 2, np.int64)
                np.add.at(covers, low, 1)
                np.add.at(covers, high, -1)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], (np.cumsum(covers) >= orders).view(np.int8)])))
                # windows of two orders over the same stretch of both documents
                own = np.flatnonzero((source[a:b] != ids[a]) & (end[a:b] - begin[a:b] >= near)) + a
                own = own[np.lexsort((begin[own], source[own]))]
                one, two = own[:-1], own[1:]
                both = (source[one] == source[two]) & (order[one] != order[two]) & (np.minimum(end[one], end[two]) - begin[two] >= near)
                sources = np.unique(source[one[both]])
                if len(edges) or len(sources) or len(keys):
                    found.append((ids[a], edges, sources, keys))
            if found:
                own_ids, *lists = zip(*found)
                lists = [pa.array(column, pa.list_(kind)) for column, kind in zip(lists, (pa.int32(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([pa.array(own_ids), *lists], ["id", "edges", "sources", "common"])

    return run


def window_places(order: np.ndarray, begins: np.ndarray, least: int) -> np.ndarray:
    """Places of the smallest hashes of all compact windows of many texts, which begin at ``begins``."""
    place_bits = np.uint64((1 << len(order).bit_length()) - 1)
    places = np.arange(len(order), dtype=np.uint64)
    lowest = over_runs(order & ~place_bits | places, least, np.minimum)
    left = np.repeat(begins[1:], np.diff(begins))[: len(lowest)] - np.arange(len(lowest))
    found = (lowest[left >= least] & place_bits).astype(np.int64)
    return found[np.diff(found, prepend=-1) != 0]


def _surroundings(width: int, least: int, orders: int, common: Callable[[np.ndarray], np.ndarray]):
    """Windows with a ``common`` key, and bitmaps of the four half passages before and after their smallest shingle."""
    factors = mix(np.arange(1, orders + 1, dtype=np.uint64)) | np.uint64(1)
    half = -(-least // 2)
    around = np.arange(-2 * half, 2 * half)
    # of long stretches a part of the shingles is enough, and does not fill the bitmaps
    thinned = np.uint64(-(-half // 32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in utf8_slices(batch.column(1)):
                shingles, begins = shingle_hashes(*word_hashes(data, offsets), width)
                if len(shingles) < least:
                    continue
                keys, places = [], []
                for number, factor in enumerate(factors):
                    order = shingles * factor
                    place = window_places(order, begins, least)
                    key = _chain(order[place], np.uint64(number)).view(np.int64) & _KEY_MASK
                    known = common(key)
                    keys.append(key[known])
                    places.append(place[known])
                key, place = np.concatenate(keys), np.concatenate(places)
                text = np.searchsorted(begins, place, "right") - 1
                bits = np.where(shingles % thinned == 0, np.uint64(1) << (shingles >> np.uint64(58)), np.uint64(0))
                near = place[:, None] + around
                inside = (near >= begins[text][:, None]) & (near < begins[text + 1][:, None])
                maps = np.bitwise_or.reduce(np.where(inside, bits[np.clip(near, 0, len(bits) - 1)], np.uint64(0)).reshape(-1, 4, half), axis=2)
                ids = batch.column(0).slice(at, len(begins) - 1).to_numpy()[text]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (key, ids, place - begins[text], *maps.view(np.int64).T)], ["key", "id", "place", *_MAPS])

    return run


def _search_group(ids: np.ndarray, maps: np.ndarray, best: np.ndarray, enough: np.ndarray, source: np.ndarray) -> None:
    """Enter the most similar earlier document of each window of one key into ``source``, and how alike it is into ``best``."""
    for back in range(1, len(ids)):
        both = np.bitwise_count(maps[:, back:] & maps[:, :-back])
        alike = np.minimum(both[:-1] + both[1:], enough[:, back:])
        part, own = np.divmod(np.flatnonzero(alike >= best[:, back:]), len(ids) - back)
        differs = ids[own] != ids[own + back]
        part, own = part[differs], own[differs]
        best[part, own + back], source[part, own + back] = alike[part, own], ids[own]


def _most_alike(least: int, percent: int):
    """(id, source, first): for the stretches before, around and after a common shingle, the earlier document most like each, and where it begins.

    Windows with the same surroundings are exact repeats, which need no search.
    """
    half = -(-least // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["key"]):
            key, ids = rows["key"].to_numpy(), rows["id"].to_numpy()
            maps = np.array([rows[name].to_numpy() for name in _MAPS]).view(np.uint64)
            # the first of several copies stands for all
            prints = _chain(_chain(maps[0], maps[1]), _chain(maps[2], maps[3]))
            order = np.lexsort((prints, key))
            new = np.concatenate([[True], (key[order][1:] != key[order][:-1]) | (prints[order][1:] != prints[order][:-1])])
            kept = np.sort(order[new])
            key, ids, maps, place = key[kept], ids[kept], maps[:, kept], rows["place"].to_numpy()[kept]
            begins, group = _groups(key)
            within = np.arange(len(key)) - begins[group]
            sizes = np.bitwise_count(maps)
            sizes = np.array([sizes[i] + sizes[i + 1] for i in range(3)])
            # block borders seldom meet a passage's; beyond ``enough`` the earliest document counts, so that near copies share one source
            best, enough = (np.maximum(sizes * share, 1).astype(np.uint8) for share in (percent * 3 / 400, (100 + percent) / 200))
            source = np.repeat(ids[None], 3, axis=0)
            group_sizes = np.diff(begins, append=len(key))
            for begin, size in zip(begins[group_sizes >= _LARGE_GROUP].tolist(), group_sizes[group_sizes >= _LARGE_GROUP].tolist()):
                own = slice(begin, begin + size)
                _search_group(ids[own], np.ascontiguousarray(maps[:, own]), best[:, own], enough[:, own], source[:, own])
            own, back = np.flatnonzero((within > 0) & (group_sizes[group] < _LARGE_GROUP)), 1
            while len(own):
                both = np.bitwise_count(maps[:, own] & maps[:, own - back])
                other = ids[own - back]
                for i in range(3):
                    alike = np.minimum(both[i] + both[i + 1], enough[i, own])
                    better = np.flatnonzero((alike >= best[i, own]) & (other != ids[own]))
                    best[i, own[better]], source[i, own[better]] = alike[better], other[better]
                back += 1
                own = own[within[own] >= back]
            for i, column in enumerate(source):
                found = column != ids
                yield pa.RecordBatch.from_arrays([pa.array(c[found]) for c in (ids, column, place + (i - 2) * half)], ["id", "source", "first"])

    return run


def _stretches(width: int, least: int):
    """Hashes of whole stretches of ``least`` shingles that begin between a document's ``edges``, settled within each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for at, data, offsets in utf8_slices(batch["text"]):
                shingles, begins = shingle_hashes(*word_hashes(data, offsets), width)
                n = len(begins) - 1
                edges = batch["edges"].slice(at, n)
                text = np.repeat(np.arange(n), pc.list_value_length(edges).to_numpy())
                marks = np.zeros(len(shingles) + 1, np.int8)
                np.bitwise_xor.at(marks, begins[text] + edges.flatten().to_numpy(), 1)
                starts = np.flatnonzero(np.bitwise_xor.accumulate(marks))
                if len(starts):
                    keys.append(over_runs(shingles, least, _chain)[starts].view(np.int64))
                    owners.append(batch["id"].slice(at, n).to_numpy()[np.searchsorted(begins, starts, "right") - 1])
            if keys:
                rows = settle(np.concatenate(keys), np.concatenate(owners), np.zeros(sum(map(len, keys)), np.int64))
                pairs = rows.select(["id", "source"]).filter(pc.equal(rows["state"], _SETTLED))
                settled = pa.Table.from_batches([pairs]).group_by(["id", "source"]).aggregate([])
                alone = rows.filter(pc.not_equal(rows["state"], _SETTLED))
                yield pa.RecordBatch.from_arrays([alone["key"], alone["id"], alone["id"]], ["key", "id", "source"])
                yield pa.RecordBatch.from_arrays([settled[name].combine_chunks() for name in ("id", "id", "source")], ["key", "id", "source"])

    return run


def _first_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, source): every document with the first one that has its key; the partition is sorted by key and id."""
    last_key, holder = None, 0
    for batch in batches:
        key, ids, source = (batch[name].to_numpy() for name in ("key", "id", "source"))
        yield pa.RecordBatch.from_arrays([pa.array(c[ids != source]) for c in (ids, source)], ["id", "source"])
        key, ids = key[ids == source], ids[ids == source]
        if not len(key):
            continue
        begins, group = _groups(key)
        first = ids[begins][group]
        if key[0] == last_key:
            first[key == last_key] = holder
        last_key, holder = key[-1], first[-1]
        later = ids != first
        yield pa.RecordBatch.from_arrays([pa.array(ids[later]), pa.array(first[later])], ["id", "source"])


def _similarity(mine: np.ndarray, other: np.ndarray, codes: int) -> float:
    """The Jaccard similarity of ``mine`` with the stretch of ``other`` most like it; all numbers are below ``codes``."""
    own = np.zeros(codes, bool)
    own[mine] = True
    n, there = np.count_nonzero(own), np.flatnonzero(own[other])
    count = np.arange(len(there))
    # begin where most common shingles follow, then move either end to where the similarity is best
    begin = int((np.searchsorted(there, there + len(mine)) - count).argmax())
    shared, size = count[begin:] - begin + 1, there[begin:] - there[begin] + 1
    end = begin + int((shared / (n + size - shared)).argmax())
    shared, size = end - count[: end + 1] + 1, there[end] - there[: end + 1] + 1
    begin = int((shared / (n + size - shared)).argmax())
    theirs = np.zeros(codes, bool)
    theirs[other[there[begin] : there[end] + 1]] = True
    return np.count_nonzero(own & theirs) / np.count_nonzero(own | theirs)


class Lookup:
    """A sequence of shingle hashes, sorted once to find those of many other texts in it."""

    def __init__(self, hashes: np.ndarray):
        self.hashes, self.order = hashes, np.argsort(hashes, kind="stable")
        self.values = hashes[self.order]
        new = np.concatenate([[True], self.values[1:] != self.values[:-1]])[: len(hashes)]
        self.repeats = not new.all()
        #: A number for each hash; equal hashes have the same one.
        self.numbers = np.empty(len(hashes), np.int64)
        self.numbers[self.order] = np.maximum.accumulate(np.where(new, np.arange(len(hashes)), 0))


def _among(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which ``values`` are among ``others``, of which there is one at least."""
    others = np.sort(others)
    return others[np.minimum(np.searchsorted(others, values), len(others) - 1)] == values


def shared_stretches(own: np.ndarray, other: np.ndarray | Lookup, least: int, percent: int) -> list[tuple[int, int]]:
    """(first, end) of each stretch of ``own`` that nearly repeats in ``other``.

    Both are sequences of shingle hashes.  A stretch is at least ``least`` long,
    begins and ends where a run of shingles that ``other`` has too begins or ends,
    and its shingle set has a Jaccard similarity of ``percent`` / 100 or more with
    a stretch of ``other``.  From each common run on, the longest such stretch
    counts.  It overlaps the one before by ``least`` shingles at most and ends later.
    Exact repeats are always found.
    """
    other = other if isinstance(other, Lookup) else Lookup(other)
    if min(len(own), len(other.hashes)) < 1:
        return []
    if len(own) >= least and np.array_equal(own, other.hashes):
        return [(0, len(own))]
    n = len(other.hashes)
    at = np.minimum(np.searchsorted(other.values, own), n - 1)
    inside = other.values[at] == own
    # the fewest common shingles with which a stretch can be likely below
    if (100 + percent) * np.count_nonzero(inside) < percent * (least + 1):
        return []
    place = other.order[at]
    # a run ends where a shingle is unknown, and where the next one does not follow it anywhere in the other text
    both = inside[:-1] & inside[1:]
    follows = both & (place[1:] == place[:-1] + 1)
    elsewhere = np.flatnonzero(both & ~follows) if other.repeats else np.empty(0, np.int64)
    if len(elsewhere):
        elsewhere = elsewhere[_among(at[elsewhere] * n + at[elsewhere + 1], other.numbers[:-1] * n + other.numbers[1:])]
        follows[elsewhere] = True
    joined = np.concatenate([[False], follows, [False]])
    firsts, ends = np.flatnonzero(inside & ~joined[:-1]), np.flatnonzero(inside & ~joined[1:]) + 1
    before = np.concatenate([[0], np.cumsum(ends - firsts)])
    begin_there, end_there = place[firsts], place[ends - 1] + 1
    numbers, found, reached = None, [], 0
    # runs from which on some stretch is likely, as decided for each below
    promising, some = [], max(1, (1 << 16) // len(firsts))
    for a in range(0, len(firsts), some):
        part = slice(a, a + some)
        common, sizes, sizes_there = (x - y[part, None] for x, y in ((before[1:], before), (ends, firsts), (end_there, begin_there)))
        common = common[: len(sizes)]
        promising += (np.flatnonzero(((sizes >= least) & (sizes_there > 0) & (100 * common >= percent * (sizes + sizes_there - common))).any(axis=1)) + a).tolist()
    for i in promising:
        first = int(firsts[i])
        if first < reached - least:
            continue
        # the similarity of both stretches by their lengths and common runs, if no shingle repeats
        common, sizes, sizes_there = before[i + 1 :] - before[i], ends[i:] - first, end_there[i:] - begin_there[i]
        likely = (sizes >= least) & (ends[i:] > reached) & (sizes_there > 0) & (100 * common >= percent * (sizes + sizes_there - common))
        for end in ends[i:][likely][::-1].tolist():
            if numbers is None:
                new = np.flatnonzero(~inside)
                values, numbers_of_new = np.unique(own[new], return_inverse=True)
                numbers = at.copy()
                numbers[new] = n + numbers_of_new
            if 100 * _similarity(numbers[first:end], other.numbers, n + len(values)) >= percent - 1e-9:
                found.append((first, end))
                reached = end
                break
    long_runs = ends - firsts >= least
    if not long_runs.any():
        return found
    if len(elsewhere):
        exact = _among(over_runs(own, least, _chain), over_runs(other.hashes, least, _chain)) if n >= least else np.zeros(1, bool)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], exact, [False]])))
        repeats = [(int(a), int(b) + least - 1) for a, b in zip(edges[::2], edges[1::2])]
    else:  # every run is one in the other text too
        repeats = list(zip(firsts[long_runs].tolist(), ends[long_runs].tolist()))
    return sorted(found + [(a, b) for a, b in repeats if not any(c <= a and b <= d for c, d in found)])


def _compare(width: int, least: int, percent: int):
    """Passages that texts share with the ``source`` before them; the source's own text comes first and has no id."""

    def sequences(texts: pa.Array) -> Iterator[np.ndarray]:
        for _, data, offsets in utf8_slices(texts):
            hashes, begins = shingle_hashes(*word_hashes(data, offsets), width)
            yield from (hashes[a:b] for a, b in zip(begins[:-1], begins[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, others = None, []
        for batch in batches:
            rows = []
            for i, source, part, own in zip(*(batch[name].to_pylist() for name in ("id", "source", "part")), sequences(batch["text"])):
                if i is not None:
                    rows += [(i, source, a, b + width - 1) for other in others for a, b in shared_stretches(own, other, least, percent)]
                    continue
                if (source, part) != group:
                    group, others = (source, part), []
                others.append(Lookup(own))  # several if rows have the same id
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["id", "source", "first_word", "end_word"])

    return run


def _texts_among(texts: DataFrame, ids: DataFrame, job: str) -> DataFrame:
    return stage(texts.where(may_be_among(ids.distinct(), F.col("id"))), job)


def _compared(texts: DataFrame, pairs: DataFrame, width: int, least: int, percent: int) -> DataFrame:
    """(id, source, first_word, end_word) of the passages that ``pairs`` of documents share."""
    # a document that many others share a passage with is dealt to several tasks
    sources = pairs.groupBy("source").agg(F.ceil(F.count("*") / F.lit(SHARED_SOURCE)).cast("int").alias("parts"))
    source_texts = texts.join(sources, F.col("id") == F.col("source")).select(
        "source", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.lit(None).cast("long").alias("id"), "text"
    )
    placed = pairs.join(sources, "source").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    # one text a row: a source's text once for each part, then those to compare with it
    rows = source_texts.unionByName(placed.join(texts, "id").select("source", "part", "id", "text"))
    return rows.repartition("source", "part").sortWithinPartitions("source", "part", F.col("id").asc_nulls_first()).mapInArrow(
        _compare(width, least, percent), "id long, source long, first_word long, end_word long"
    )


def repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
    words: int = 50, width: int = 5, percent: int = 80, orders: int = 6,
) -> DataFrame:
    """(id, source, first_word, end_word): passages that an earlier document has too.

    A passage is at least ``words`` words long, and its ``width``-word shingles
    have a similarity of ``percent`` / 100 or more with a stretch of the document
    ``source``, whose id is smaller.  It begins and ends with a shingle of both.
    So the first copy of a passage is never listed.  Words are numbered from 0;
    ``end_word`` is exclusive.  Passages of a document may overlap.  Null and
    short texts have none.  Ids are unique bigints; other columns are ignored.

    Exact repeats are always found.  A reworded passage is found when its smallest
    shingle is the same in two of the ``orders`` hash orders, which fails in one
    case of 600 at a similarity of 0.8.  Where several documents have a passage
    like it, not all are listed, and none for a stretch of which another listed
    passage holds half.
    """
    least = words - width + 1
    if not 2 <= least < 1 << _SIDE_BITS or not 2 <= orders <= 1 << _ORDER_BITS:
        raise ValueError("passages are more than width and up to 250 words long, and hash orders 2 to 16")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    windows = texts.mapInArrow(_windows(width, least, orders), "key long, id long, spot long, state int, source long, source_spot long, common long")
    shared = windows.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_meet, "id long, spot long, source long, source_spot long, common long")
    found = shared.repartition("id").sortWithinPartitions("id").mapInArrow(
        _candidates(least, percent, orders), "id long, edges array<int>, sources array<long>, common array<long>"
    )
    found = stage(found, "passage-candidates")
    # texts that take no part stay where they are
    taking_part = found.where("size(edges) > 0 OR size(sources) > 0")
    own = _texts_among(texts, taking_part.select("id").union(taking_part.select(F.explode("sources"))), "passage-texts")
    stretches = own.join(found.where("size(edges) > 0").select("id", "edges"), "id").select("id", "text", "edges").mapInArrow(_stretches(width, least), "key long, id long, source long")
    repeats = stretches.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_first_holders, "id long, source long")
    pairs = stage(repeats.union(found.select("id", F.explode("sources"))).distinct(), "passage-pairs")
    passages = stage(_compared(own, pairs, width, least, percent), "passages")
    # the first document with a common shingle may lack the passage: where none is listed yet, look at all others
    common = hash_filter(found.select(F.explode("common").alias("key")).distinct())
    around = texts.mapInArrow(_surroundings(width, least, orders, common), ", ".join(f"{name} long" for name in ["key", "id", "place", *_MAPS]))
    alike = around.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_most_alike(least, percent), "id long, source long, first long")
    spans = passages.groupBy("id").agg(F.collect_set(F.struct("first_word", "end_word")).alias("spans"))
    listed = f"exists(spans, s -> least(s.end_word - {width - 1}, first + {least}) - greatest(s.first_word, first) >= {least // 2})"
    others = alike.join(spans, "id", "left").where(f"spans IS NULL OR NOT {listed}").select("id", "source").distinct()
    others = stage(others.join(pairs, ["id", "source"], "left_anti"), "passage-other-pairs")
    own = _texts_among(texts, others.select("id").union(others.select("source")), "passage-other-texts")
    return passages.union(_compared(own, others, width, least, percent))


def _cut(names: list[str], text_column: str):
    word = re.compile(r"[^\x20\x09-\x0d]+")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch[text_column].to_pylist(), batch["__spans"].to_pylist()):
                places = [m.span() for m in word.finditer(text)]
                kept, at = [], 0
                for span in sorted(spans, key=lambda s: (s["first_word"], s["end_word"])):
                    begin, end = places[span["first_word"]][0], places[span["end_word"] - 1][1]
                    if end > at:
                        kept.append(text[at : max(at, begin)])
                        at = end
                texts.append("".join([*kept, text[at:]]))
            columns = {name: batch[name] for name in names} | {text_column: pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def remove_passages(documents: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` without the words that ``passages`` lists; all columns stay, and rows left without a word go.

    Texts without a listed passage stay as they are.
    """
    spans = passages.groupBy(F.col("id").alias("__id")).agg(F.collect_set(F.struct("first_word", "end_word")).alias("__spans"))
    spans = stage(spans, "passage-spans")
    listed = may_be_among(spans.select("__id"), F.col(id_column))
    joined = documents.where(listed).join(spans, F.col(id_column) == F.col("__id"), "left").drop("__id")
    changed = joined.where("__spans IS NOT NULL").mapInArrow(_cut(documents.columns, text_column), documents.schema).where(F.col(text_column).rlike("[^ \\t-\\r]"))
    return documents.where(~listed).unionByName(joined.where("__spans IS NULL").drop("__spans")).unionByName(changed)
