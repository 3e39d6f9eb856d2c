"""Report days that are missing, as the fewest date ranges to request again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENTITY = ("entity_type", "entity_id")


def missing_ranges(active: DataFrame, delivered: DataFrame) -> DataFrame:
    """Ranges that cover each active day without a delivered report, and no delivered day.

    Both inputs have ``entity_type``, ``entity_id`` and ``day``; repeats don't matter. A range
    (``first_day``, ``last_day``, ``missing_days``) may run over days that are neither active
    nor delivered, as requesting those costs nothing. An entity has at most one row per day
    here, so its days can be put in order in one task.
    """
    days = active.select(*ENTITY, "day", F.lit(False).alias("delivered")).union(
        delivered.select(*ENTITY, "day", F.lit(True))).where("day is not null")
    days = days.groupBy(*ENTITY, "day").agg(F.bool_or("delivered").alias("delivered"))
    before = F.count_if("delivered").over(Window.partitionBy(*ENTITY).orderBy("day"))
    return (days.withColumn("deliveries", before).where("not delivered").groupBy(*ENTITY, "deliveries")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count("*").alias("missing_days")).drop("deliveries"))
