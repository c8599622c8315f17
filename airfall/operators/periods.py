"""Spans of time in which accidents pile up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def worst_periods(accidents: DataFrame, days: int = 365) -> DataFrame:
    """Per operator, the ``days`` consecutive days with the most accidents; of equal ones the earliest.

    A period starts on the day of an accident.  ``accidents`` has an ``operator``,
    an ``accident_date`` and ``fatalities``; rows without an operator do not count.
    Accidents are summed per day before they meet, so an operator with a third of
    all rows brings at most one row for each day of the calendar.
    """
    daily = (
        accidents.where("operator IS NOT NULL").groupBy("operator", "accident_date")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("fatalities"), F.lit(0)).alias("dead"))
        .withColumn("day", F.unix_date("accident_date"))
    )
    ahead = Window.partitionBy("operator").orderBy("day").rangeBetween(0, days - 1)
    periods = daily.select(
        "operator", "n",
        F.struct(
            F.sum("n").over(ahead).alias("accidents"), (-F.col("day")).alias("earliest"), F.col("accident_date").alias("first_date"),
            F.max("accident_date").over(ahead).alias("last_date"), F.sum("dead").over(ahead).alias("fatalities"),
        ).alias("period"),
    )
    worst = periods.groupBy("operator").agg(F.max("period").alias("worst"), F.sum("n").alias("all_accidents"))
    return worst.select("operator", *(f"worst.{c}" for c in ("first_date", "last_date", "accidents", "fatalities")), "all_accidents")
