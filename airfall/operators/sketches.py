"""Approximate aggregates with bounded memory and stated error.

* distinct operators per year: HyperLogLog++ (``approx_count_distinct``);
* fatality percentiles per year: Greenwald-Khanna summaries (``percentile_approx``);
* heavy-hitter operators: frequent-items sketches (``approx_top_k``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: at this setting the
# estimates stay within a few percent of the exact count.
DISTINCT_RSD = 0.01
# Rank accuracy of the percentile summaries: the rank error is at most n / ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Estimated number of distinct ``value`` per ``key``."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, DISTINCT_RSD).alias(name))


def approx_percentiles_by(df: DataFrame, key: str, value: str, named: dict[str, float]) -> DataFrame:
    """Estimated percentiles of ``value`` per ``key``, one column per entry of ``named``."""
    names = list(named)
    q = F.percentile_approx(value, [named[n] for n in names], PERCENTILE_ACCURACY)
    return df.groupBy(key).agg(q.alias("_q")).select(
        key, *(F.col("_q")[i].alias(n) for i, n in enumerate(names))
    )


def heavy_hitters(df: DataFrame, column: str, share: float, max_error: float) -> DataFrame:
    """Values of ``column`` on at least ``share`` of the rows, with estimated row counts.

    A frequent-items sketch tracks enough values to keep its error below
    ``max_error`` of the rows.  A value is reported when its estimate is at least
    ``(share - max_error)`` of them, so every value with a true share of at least
    ``share`` is reported.  Only NULL-free columns are supported.
    """
    lowest = share - max_error
    most = int(1 / lowest) + 1
    sketch = F.expr(f"approx_top_k(`{column}`, {most}, {max(most, int(5 / max_error))})")
    found = df.agg(sketch.alias("top"), F.count(F.lit(1)).alias("n")).select(F.explode("top").alias("top"), "n")
    return found.where(F.col("top.count") >= lowest * F.col("n")).select(
        F.col("top.item").alias(column), F.col("top.count").alias("rows")
    )
