"""The history of reports against a plain loop over all messages, whatever the batches."""

from __future__ import annotations

import random

from airfall.sources.tables import FEED_SCHEMA
from airfall.streaming.history import ReportHistory


def plain_history(messages):
    rows, open_rows, last = [], {}, {}
    for offset, key, deaths in sorted(messages):
        if deaths is not None and last.get(key) == deaths:
            continue
        if key in open_rows:
            open_rows.pop(key).update(to_offset=offset, ended_by="delete" if deaths is None else "correction")
        last[key] = deaths
        if deaths is not None:
            earlier = [r for r in rows if r["key"] == key]
            change = deaths - earlier[-1]["fatalities"] if earlier else None
            rows.append({"key": key, "version": len(earlier) + 1, "from_offset": offset, "to_offset": None, "ended_by": None, "fatalities": deaths, "change": change})
            open_rows[key] = rows[-1]
    return sorted(map(str, (list(r.values()) for r in rows)))


def test_history_does_not_depend_on_batches_stops_or_order(spark, tmp_path):
    rng = random.Random(3)
    # made-up messages: key "a" has a third of them
    messages = [(offset, "a" if offset % 3 == 0 else f"k{rng.randrange(12)}", rng.choice([None, 1, 1, 2, 5])) for offset in range(240)]
    line = "01/02/1990,10:00,Here,Some Air,1,,T,R-1,7,10,{},0,Made up"
    rows = [("reports", 0, offset, key, None if n is None else line.format(n), None) for offset, key, n in messages]
    rows.append(("reports", 0, 999, None, line.format(3), None))
    rng.shuffle(rows)
    for number, at in enumerate(range(0, len(rows), 61)):
        batch = spark.createDataFrame(rows[at : at + 61], FEED_SCHEMA)
        for attempt in range(1 + number % 2):  # every other batch is replayed after a restart
            ReportHistory(spark, f"{tmp_path}/state", compact_every=2).process(batch, number)
    found = ReportHistory(spark, f"{tmp_path}/state").versions()
    got = found.select("key", "version", "from_offset", "to_offset", "ended_by", "fatalities", "fatalities_change")
    assert sorted(str(list(r)) for r in got.collect()) == plain_history(messages)
