"""Jobs that keep results current as new loads land, without reading earlier loads whole.

The first load is ``card_stmts`` and ``loan_pays``, the second ``card_stmts_next``
and ``loan_pays_next``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions.windows import DEFAULT_WINDOW_SECONDS, tumbling
from arrears.operators import detector as D
from arrears.operators import report as RP
from arrears.session import fresh_dir, fresh_table_name
from arrears.sources import sinks
from arrears.sources import tables as T


def take_in_load(spark: SparkSession, table: str, load: str, stmts: DataFrame, pays: DataFrame) -> bool:
    """Add one load's sums per customer to ``table``, under the name ``load``; False if it has been taken in.

    A load counts from the moment its sums are complete, so a run that fails can be repeated.
    """
    sums = D.customer_profiles(D.card_contributions(stmts), D.loan_contributions(pays))
    return sinks.add_once(spark, table, "load", load, sums)


def all_time_verdicts(spark: SparkSession, table: str) -> DataFrame:
    """Verdict of every flagged customer over all loads that ``table`` has taken in."""
    return D.judge_customers(spark.table(table))


def incremental_all_time(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Take in both loads of ``data_dir``, each unless ``table`` has it, and judge every customer."""
    table = table or fresh_table_name("customer_sums")
    for suffix in ("", "_next"):
        take_in_load(spark, table, f"{data_dir.rstrip('/')}{suffix}", T.read_table(spark, data_dir, f"card_stmts{suffix}"),
                     T.read_table(spark, data_dir, f"loan_pays{suffix}"))
    return all_time_verdicts(spark, table)


def merge_load(spark: SparkSession, table: str, stmts: DataFrame, pays: DataFrame, new_stmts: DataFrame, new_pays: DataFrame,
               window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Judge the windows with new rows again, store them in ``table`` and return what changed.

    ``table`` holds detector rows by window and customer, as ``landed.merge_status``
    keeps them.  Of the earlier rows only those in windows with new ones are judged
    again.  Merging the same load again changes nothing and returns no row.
    """
    def in_windows(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("window_start", tumbling(F.col("event_time"), window_seconds)["start"])
                .join(windows, "window_start", "left_semi").drop("window_start"))

    # One row for each window, so their number grows with time only.
    windows = (new_stmts.select("event_time").unionByName(new_pays.select("event_time"))
               .select(tumbling(F.col("event_time"), window_seconds)["start"].alias("window_start")).distinct())
    windows = sinks.written(windows, fresh_dir(spark, "windows"))
    judged = D.detect_defaulters(D.card_contributions(in_windows(stmts.unionByName(new_stmts))),
                                 D.loan_contributions(in_windows(pays.unionByName(new_pays))), window_seconds)
    judged = sinks.written(judged.withColumn("window_date", F.to_date("window_start")), fresh_dir(spark, "judged"))
    dates = windows.select(F.to_date("window_start").alias("window_date"))
    if sinks.table_exists(spark, table):
        touched = [r[0] for r in dates.distinct().collect()]
        stored = (spark.table(table).where(F.col("window_date").isin(touched)).join(windows, "window_start", "left_semi")
                  .select(*judged.columns))
    else:
        stored = judged.limit(0)
    changes = sinks.written(RP.window_changes(stored, judged), fresh_dir(spark, "changes"))

    def replace(current: DataFrame | None, updates: DataFrame) -> DataFrame:
        if current is None:
            return updates
        return current.join(windows, "window_start", "left_anti").select(*updates.columns).unionByName(updates)
    sinks.merge_partitions(spark, table, judged, replace, "window_date", touched=dates)
    return changes


def merge_conflict_report(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the first load and then the second into ``table``; what the second one changed."""
    table = table or fresh_table_name("defaulter_windows")
    stmts, pays = T.card_stmts(spark, data_dir), T.loan_pays(spark, data_dir)
    merge_load(spark, table, stmts.limit(0), pays.limit(0), stmts, pays)
    return merge_load(spark, table, stmts, pays, T.read_table(spark, data_dir, "card_stmts_next"),
                      T.read_table(spark, data_dir, "loan_pays_next"))
