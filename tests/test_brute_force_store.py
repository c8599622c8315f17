"""Store, folding and delay-percentile jobs against Python versions built from DuckDB results."""

from __future__ import annotations

import datetime
import math
import unicodedata
from collections import defaultdict

from airfall.functions.text import java_double_text
from airfall.plans import feed, quality, store
from airfall.plans import quality_sql as QS
from airfall.plans.feed_sql import FEED_LATEST_REPORTS_SQL
from airfall.plans import report_sql as S
from tests.conftest import duck_rows


def fold(v):
    return unicodedata.normalize("NFC", v).casefold().strip()


def expected_cells(tables_dir):
    cells = {("AccidentsByFlightType", k, "Count", "count"): str(v)
             for k, v in duck_rows(tables_dir, S.TYPE_ACCIDENT_COUNTS_SQL)}
    cells.update({("FatalitiesRatioByYear", k, "Ratio", "ratio"): java_double_text(v)
                  for k, v in duck_rows(tables_dir, S.YEARLY_FATALITY_RATIO_SQL)})
    return cells


def old_cells(tables_dir):
    return {tuple(r[:4]): r[4] for r in duck_rows(tables_dir, QS.CURRENT_STORE_CELLS_SQL)}


def test_operator_fatalities_folded(spark, sf001):
    sums, spellings = defaultdict(int), defaultdict(set)
    for op, fat in duck_rows(sf001, S.OPERATOR_FATALITIES_SQL):
        sums[fold(op)] += fat
        spellings[fold(op)].add(op)
    got = {r.operator_folded: (r.fatalities, r.spellings) for r in quality.operator_fatalities_folded(spark, sf001).collect()}
    assert got == {k: (sums[k], len(spellings[k])) for k in sums}


def test_report_cells(spark, sf001):
    got = {tuple(r[:4]): r[4] for r in store.report_cells(spark, sf001).collect()}
    assert got == expected_cells(sf001)


def test_store_after_publish(spark, sf001):
    state = old_cells(sf001)
    state.update(expected_cells(sf001))
    got = {tuple(r[:4]): r[4] for r in store.store_after_publish(spark, sf001).collect()}
    assert got == state


def test_publish_changes(spark, sf001):
    old, new = old_cells(sf001), expected_cells(sf001)
    expected = {k: ("added" if k not in old else "replaced", old.get(k), v)
                for k, v in new.items() if old.get(k) != v}
    got = {tuple(r[:4]): (r.change, r.old_value, r.new_value) for r in store.publish_changes(spark, sf001).collect()}
    assert got == expected


def test_arrival_delay_percentiles_within_tolerance(spark, sf001):
    delays = defaultdict(list)
    for r in duck_rows(sf001, 'SELECT date_raw, "timestamp" FROM (' + FEED_LATEST_REPORTS_SQL + ")"):
        date_raw, ts = r
        try:
            accident = datetime.datetime.strptime(date_raw, "%m/%d/%Y").date()
        except (TypeError, ValueError):
            continue
        if len(date_raw) != 10:
            continue
        arrival = ts.astimezone(datetime.timezone.utc)
        delays[arrival.strftime("%Y-%m")].append((arrival.date() - accident).days)
    got = {r.arrival_month: (r.p50_days, r.p95_days) for r in feed.feed_arrival_delay_percentiles(spark, sf001).collect()}
    assert got.keys() == delays.keys()
    for month, values in delays.items():
        values.sort()
        n = len(values)
        for p, v in zip((0.5, 0.95), got[month]):
            target = math.ceil(p * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(q - target) for q in positions) <= max(1, 0.01 * n)
