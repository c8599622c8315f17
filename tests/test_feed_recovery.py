"""A batch stopped after any of its write steps and replayed leaves what a clean run leaves."""

from __future__ import annotations

import pytest

from airfall.sources.store import KeyedStore
from airfall.streaming.batch_table import BatchTable
from airfall.streaming.feed import FeedReports

SCHEMA = "topic string, partition int, offset long, key string, value string, timestamp timestamp"


def messages(spark, rows):
    """Feed messages made up for the test: (offset, key, aircraft type or None for a delete)."""
    line = "01/02/1990,10:00,Here,Some Air,1,,{},R-1,7,10,4,0,Made up"
    return spark.createDataFrame(
        [("reports", 0, offset, key, kind and line.format(kind), None) for offset, key, kind in rows], SCHEMA
    )


FIRST = [(1, "a", "AAA"), (2, "b", "AAA"), (3, "c", "CCC"), (4, "d", "DDD")]
SECOND = [(5, "a", "BBB"), (6, "b", "BBB"), (7, "c", None)]


def state(reports):
    return (
        sorted((r.key, r.aircraft_type) for r in reports.latest_reports().collect()),
        sorted(map(tuple, reports.type_counts().collect())),
        sorted((r.row_key, r.value) for r in reports.store.cells().collect()),
    )


class Stopped(Exception):
    pass


def stop(*args, **kwargs):
    raise Stopped


@pytest.mark.parametrize("owner,step", [
    (BatchTable, "append"), (FeedReports, "_touched_types"), (FeedReports, "_publish"), (KeyedStore, "upsert"), (BatchTable, "compact"), (BatchTable, "_write"),
])
def test_replay_after_a_stop(spark, tmp_path, monkeypatch, owner, step):
    def open_reports():
        return FeedReports(spark, f"{tmp_path}/state", compact_every=1, store=KeyedStore(spark, f"{tmp_path}/store"))

    open_reports().process(messages(spark, FIRST), 0)
    with monkeypatch.context() as patch:
        patch.setattr(owner, step, stop)
        with pytest.raises(Stopped):
            open_reports().process(messages(spark, SECOND), 1)
    again = open_reports()
    again.process(messages(spark, SECOND), 1)
    assert state(again) == (
        [("a", "BBB"), ("b", "BBB"), ("d", "DDD")],
        [("BBB", 2), ("DDD", 1)],
        [("AAA", "0"), ("BBB", "2"), ("CCC", "0"), ("DDD", "1")],
    )
