"""Report rows as keyed-store cells, change previews and publishing from executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airfall.functions.text import double_text
from airfall.operators import reports as R
from airfall.sources.tables import CELL_KEY

# Where each published report goes: store table, column family and qualifier.
PUBLISHED = {
    R.TYPE_ACCIDENT_COUNTS.name: ("AccidentsByFlightType", "Count", "count"),
    R.YEARLY_FATALITY_RATIO.name: ("FatalitiesRatioByYear", "Ratio", "ratio"),
}
PUBLISHED_SPECS = (R.TYPE_ACCIDENT_COUNTS, R.YEARLY_FATALITY_RATIO)


def to_cells(report: DataFrame, key: str, value_text, table: str, family: str, qualifier: str) -> DataFrame:
    """``(table_name, row_key, family, qualifier, value)`` for each report row."""
    return report.select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        value_text.alias("value"),
    )


def value_text(spec: R.ReportSpec) -> F.Column:
    """Text of a report value: decimal for counts, Java double text for ratios."""
    value = F.col(spec.value_name)
    if spec.aggregate == "ratio":
        return F.when(value.isNotNull(), double_text(value))
    return value.cast("string")


def report_cells_of(spec: R.ReportSpec, report: DataFrame) -> DataFrame:
    """The cells one published report contributes."""
    table, family, qualifier = PUBLISHED[spec.name]
    return to_cells(report, spec.key, value_text(spec), table, family, qualifier)


def cells_of_long(long: DataFrame) -> DataFrame:
    """Cells of the published reports found in the long form of ``reports.all_reports_long``."""
    places = F.create_map(
        *(
            part
            for name, (table, family, qualifier) in PUBLISHED.items()
            for part in (F.lit(name), F.struct(F.lit(table).alias("t"), F.lit(family).alias("f"),
                                               F.lit(qualifier).alias("q")))
        )
    )
    place = places[F.col("report")]
    text = F.when(F.col("value_double").isNotNull(), double_text(F.col("value_double"))).otherwise(
        F.col("value_long").cast("string")
    )
    return long.filter(F.col("report").isin(*PUBLISHED)).select(
        place["t"].alias("table_name"),
        F.col("key").alias("row_key"),
        place["f"].alias("family"),
        place["q"].alias("qualifier"),
        text.alias("value"),
    )


def publish_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """New cells that add a cell or change its text, with the old text (NULL when added)."""
    key = list(CELL_KEY)
    joined = new.select(*key, F.col("value").alias("new_value")).join(
        old.select(*key, F.col("value").alias("old_value")), on=key, how="left"
    )
    return joined.filter(
        F.col("old_value").isNull() | (F.col("old_value") != F.col("new_value"))
    ).select(
        *key,
        F.when(F.col("old_value").isNull(), F.lit("added")).otherwise(F.lit("replaced")).alias("change"),
        "old_value",
        "new_value",
    )


class CellClient(Protocol):
    """What :func:`publish_cells` needs from a keyed-store client."""

    def ensure_table(self, table: str, family: str) -> None: ...

    def put(self, table: str, row_key: str, family: str, qualifier: str, value: str) -> None: ...

    def close(self) -> None: ...


PUBLISH_RESULT_SCHEMA = (
    "table_name string, row_key string, family string, qualifier string, value string, "
    "status string, error string"
)


def publish_cells(cells: DataFrame, client_factory: Callable[[], CellClient]) -> DataFrame:
    """Send cells to an external keyed store from the executors.

    Each task opens one client and writes its cells.  A client with a
    ``put_many(rows)`` method gets each Arrow batch in one call; if that call
    fails with an ``OSError`` the batch is retried cell by cell, so every
    failed cell is still named.  A failed put (an ``OSError``) is reported in
    the result and the task continues; failing to connect or to create a
    table fails the task, and Spark retries it.  Puts are idempotent, so a
    retried task does no harm.  The result has one row per cell with
    ``status`` ``stored`` or ``failed``.  It is lazy: run one action on it
    (for example write it) to publish.
    """

    def put_each(client, rows) -> tuple[list[str], list[str | None]]:
        status, error = [], []
        for row in rows:
            try:
                client.put(*row)
                status.append("stored")
                error.append(None)
            except OSError as exc:
                status.append("failed")
                error.append(f"{type(exc).__name__}: {exc}")
        return status, error

    def publish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        ensured: set[tuple[str, str]] = set()
        try:
            for pdf in batches:
                for table_family in set(zip(pdf["table_name"], pdf["family"])) - ensured:
                    client.ensure_table(*table_family)
                    ensured.add(table_family)
                rows = list(zip(pdf["table_name"], pdf["row_key"], pdf["family"], pdf["qualifier"], pdf["value"]))
                if hasattr(client, "put_many"):
                    try:
                        client.put_many(rows)
                        yield pdf.assign(status="stored", error=None)
                        continue
                    except OSError:
                        pass
                status, error = put_each(client, rows)
                yield pdf.assign(status=status, error=error)
        finally:
            client.close()

    return cells.select(*CELL_KEY, "value").mapInPandas(publish, PUBLISH_RESULT_SCHEMA)
