"""How many flagged customers any two stretches of time have in common, from stored sketches.

A theta sketch holds a few thousand hashes for any number of customers, and sketches
can be joined and intersected.  Kept by period, they answer questions about periods
of years without reading the detector's rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2^14 hashes: exact up to so many customers, beyond that within about 2% with 95% certainty.
LOG_ENTRIES = 14


def period_sketches(typed: DataFrame, period_seconds: int = 3600) -> DataFrame:
    """``period_start, customers``: a sketch of the customers flagged in each period that has any."""
    start = F.floor(F.unix_seconds("window_start") / period_seconds) * period_seconds
    return (typed.groupBy(F.timestamp_seconds(start).alias("period_start"))
            .agg(F.theta_sketch_agg("customer_id", LOG_ENTRIES).alias("customers")))


def customers_in_both(sketches: DataFrame, first: Column, second: Column) -> DataFrame:
    """One row with the customers flagged in the periods where ``first`` holds, where ``second`` does, in both and in either.

    Null where a side has no periods.
    """
    def joined(periods: Column) -> Column:
        return F.theta_union_agg(F.when(periods, F.col("customers")), LOG_ENTRIES)
    sides = sketches.agg(joined(first).alias("a"), joined(second).alias("b"))
    return sides.select(F.theta_sketch_estimate("a").alias("in_first"), F.theta_sketch_estimate("b").alias("in_second"),
                        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("in_both"),
                        F.theta_sketch_estimate(F.theta_union("a", "b", LOG_ENTRIES)).alias("in_either"))


def returning_customers(sketches: DataFrame) -> DataFrame:
    """Per period: flagged customers, those who were flagged in the period before it too, and the others.

    Periods are ordered in one task; there is one row for each, however many customers.
    """
    before = F.lag("customers").over(Window.orderBy("period_start"))
    counted = sketches.withColumn("before", before).select(
        "period_start", F.theta_sketch_estimate("customers").alias("customers"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("customers", "before")), F.lit(0)).alias("returning"))
    return counted.withColumn("others", F.col("customers") - F.col("returning"))
