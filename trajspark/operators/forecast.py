"""Hourly forecasts from the rhythm of past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOURS = 24


def forecast_hours(counts: DataFrame, places: DataFrame, key: str, days: int, ahead: int, prior_days: float) -> DataFrame:
    """(key, hour, n, forecast) for each of ``places`` and each hour of the ``ahead`` days after the first ``days``.

    ``counts`` has ``n`` for a place and an ``hour``, counted from 0; missing rows mean 0. A place's mean at an hour of the
    day rests on few counts, so it is drawn towards what the place would have with the daily rhythm of all places together,
    as if that had been seen on ``prior_days`` more days. Only the first ``days`` have a part in it.
    """
    of_day = (F.col("hour") % HOURS).alias("of_day")
    past = counts.where(F.col("hour").between(0, days * HOURS - 1)).groupBy(key, of_day).agg(F.sum("n").alias("own"))
    # one row per hour of the day, and one per place
    together = past.groupBy("of_day").agg(F.sum("own").alias("all"))
    rhythm = together.select("of_day", (F.col("all") / F.sum("all").over(Window.partitionBy())).alias("share"))
    totals = past.groupBy(key).agg(F.sum("own").alias("total"))
    hours = F.explode(F.sequence(F.lit(days * HOURS), F.lit((days + ahead) * HOURS - 1)))
    asked = places.select(key).where(F.col(key).isNotNull()).distinct().withColumn("hour", hours).withColumn("of_day", F.col("hour") % HOURS)
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    known = asked.join(past, [key, "of_day"], "left").join(rhythm, "of_day", "left").join(totals, key, "left")
    expected = zero("total") / days * zero("share")
    known = known.withColumn("forecast", (zero("own") + prior_days * expected) / (days + prior_days))
    return known.join(counts, [key, "hour"], "left").select(key, "hour", zero("n").alias("n"), "forecast")
