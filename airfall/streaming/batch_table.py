"""Tables that grow by one plain Parquet partition per streaming batch.

A batch that is replayed after a stop writes its own partition again, so nothing
is lost or counted twice.  Which rows are current follows from the rows
themselves, whenever the table is read.  From time to time the current rows are
written as a base, and readers then start from the newest finished one.

Batch numbers come from the query's checkpoint folder, so a table belongs to one
such folder.  One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airfall.session import finished_folders, remove_own


class BatchTable:
    """``current`` picks the rows that count from all rows written; every row has its ``batch`` number."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, current: Callable[[DataFrame], DataFrame], compact_every: int = 50):
        self.spark, self.path, self.current, self.compact_every = spark, path.rstrip("/"), current, compact_every
        self.schema = StructType(schema.fields).add("batch", "long")
        self._own: list[tuple[int, str]] = []

    def _finished(self, kind: str) -> dict[int, str]:
        return finished_folders(self.spark, f"{self.path}/{kind}")

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        path = f"{self.path}/{kind}/{batch_id}"
        rows.select(*self.schema.names).write.mode("overwrite").parquet(path)
        self._own.append((batch_id, path))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, replacing those of an earlier attempt at the same batch."""
        self._write(rows.selectExpr("*", f"{batch_id}L AS batch"), "batches", batch_id)

    def rows(self, before: int | None = None) -> DataFrame:
        """Current rows, of all batches or of those ``before`` a number."""
        known = lambda kind: {n: path for n, path in self._finished(kind).items() if before is None or n < before}
        bases = known("bases")
        base = max(bases, default=-1)
        paths = [path for n, path in known("batches").items() if n > base] + [bases[n] for n in bases if n == base]
        return self.current(self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema))

    def compact(self, batch_id: int) -> None:
        """After every few batches, write the current rows as a new base.

        What this object wrote up to the base before it is removed; tables read
        since then stay readable.
        """
        bases = self._finished("bases")
        if batch_id - max(bases, default=-1) < self.compact_every:
            return
        self._write(self.rows(), "bases", batch_id)
        previous = max(bases, default=-1)
        for number, path in self._own:
            if number < previous or number == previous and "/batches/" in path:
                remove_own(self.spark, path)
        self._own = [(number, path) for number, path in self._own if number > previous or number == previous and "/bases/" in path]
