"""Card statement operators: rule flags, points, window totals and table summaries.

Input is a statements frame with ``customer_id, relationship_no, card_type,
max_credit_limit, total_spent, cleared_amount, last_date, event_time`` (the
landed table or decoded feed records).  A statement with a null limit, spend or
cleared amount cannot be scored: its points are null and window totals skip it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions import rules as R
from arrears.functions.text import normalise_name
from arrears.functions.windows import DEFAULT_WINDOW_SECONDS, tumbling, window_bounds

_COPIED = ["customer_id", "relationship_no", "last_date", "event_time"]


def rule_short_payment(stmts: DataFrame, rules: R.CardRules = R.DEFAULT_CARD_RULES) -> DataFrame:
    """Each statement with ``short_payment``: cleared under 80% of the spend."""
    return stmts.select(*_COPIED, "total_spent", "cleared_amount",
                        R.short_payment(F.col("total_spent"), F.col("cleared_amount"), rules)
                        .alias("short_payment"))


def rule_maxed_unpaid(stmts: DataFrame) -> DataFrame:
    """Each statement with ``maxed_unpaid``: spend at the limit, not fully cleared."""
    return stmts.select(*_COPIED, "max_credit_limit", "total_spent", "cleared_amount",
                        R.maxed_unpaid(F.col("max_credit_limit"), F.col("total_spent"),
                                       F.col("cleared_amount")).alias("maxed_unpaid"))


def rule_maxed_short(stmts: DataFrame, rules: R.CardRules = R.DEFAULT_CARD_RULES) -> DataFrame:
    """Each statement with ``maxed_short``: at the limit and short."""
    return stmts.select(*_COPIED, "max_credit_limit", "total_spent", "cleared_amount",
                        R.maxed_short(F.col("max_credit_limit"), F.col("total_spent"),
                                      F.col("cleared_amount"), rules).alias("maxed_short"))


def points_column(rules: R.CardRules = R.DEFAULT_CARD_RULES):
    return R.card_points(F.col("max_credit_limit"), F.col("total_spent"),
                         F.col("cleared_amount"), rules)


def card_points(stmts: DataFrame, rules: R.CardRules = R.DEFAULT_CARD_RULES) -> DataFrame:
    """Each statement's defaulter points, one per rule broken."""
    return stmts.select(*_COPIED, points_column(rules).alias("points"))


def sum_card_points(stmts: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                    rules: R.CardRules = R.DEFAULT_CARD_RULES) -> DataFrame:
    """Total points per customer and event-time window over scorable statements.

    Partial sums are taken before the shuffle, so a customer holding a large
    share of all statements costs one row per task, not one per statement.
    """
    scored = (stmts.select("customer_id", "event_time", points_column(rules).alias("points"))
              .where(F.col("points").isNotNull()))
    return (scored.groupBy(tumbling(F.col("event_time"), window_seconds).alias("window"),
                           "customer_id")
            .agg(F.sum("points").alias("card_points"))
            .select(*window_bounds(), "customer_id", "card_points"))


def card_defaulters(sums: DataFrame) -> DataFrame:
    """Window totals above zero."""
    return sums.where(F.col("card_points") > 0)


def card_labels(defaulters: DataFrame) -> DataFrame:
    """The report's card label of each card defaulter."""
    return defaulters.select("window_start", "customer_id",
                             R.card_label(F.col("card_points")).alias("label"))


def card_score_mix(stmts: DataFrame, rules: R.CardRules = R.DEFAULT_CARD_RULES) -> DataFrame:
    """Statements per points value (null for unscorable), with at-limit and exactly-80% counts."""
    spent, cleared = F.col("total_spent"), F.col("cleared_amount")
    exactly = (cleared.cast("decimal(20,0)") * rules.short_denominator
               == spent.cast("decimal(20,0)") * rules.short_numerator)
    return (stmts.select(points_column(rules).alias("points"),
                         (spent == F.col("max_credit_limit")).alias("at_limit"),
                         exactly.alias("exactly"))
            .groupBy("points")
            .agg(F.count(F.lit(1)).alias("statements"),
                 F.count_if(F.coalesce(F.col("at_limit"), F.lit(False))).alias("at_limit"),
                 F.count_if(F.coalesce(F.col("exactly"), F.lit(False))).alias("exactly_eighty")))


def card_scores_by_type(stmts: DataFrame, rules: R.CardRules = R.DEFAULT_CARD_RULES) -> DataFrame:
    """Statements, unscorable statements, scoring statements and points per normalised card type."""
    return (stmts.select(normalise_name(F.col("card_type")).alias("card_type"),
                         points_column(rules).alias("p"))
            .groupBy("card_type")
            .agg(F.count(F.lit(1)).alias("statements"),
                 F.count_if(F.col("p").isNull()).alias("invalid"),
                 F.count_if(F.col("p") > 0).alias("scoring"),
                 F.sum("p").cast("bigint").alias("points")))


_LATEST_COLUMNS = ["customer_id", "max_credit_limit", "total_spent", "cleared_amount",
                   "last_date", "event_time"]


# Rows that one task sorts or groups at once.
_TASK_ROWS = 250_000


def spread(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """``rows``, about ``n``, over as many tasks as they need, so that a task's memory doesn't grow with the table."""
    return rows.repartition(n // _TASK_ROWS + 1, *keys)


def latest_statements(stmts: DataFrame) -> DataFrame:
    """One current statement per account and statement month ('yyyy-MM').

    The latest published row wins; ties go to the larger cleared amount, then
    the larger spend (nulls lowest).  Picked with ``max`` over a struct.  Accounts
    are spread over as many tasks as the table needs, so the memory of a task
    doesn't grow with it.  An account's months stay in one task, where windows
    over the account find them without another shuffle.
    """
    rows = (spread(stmts.where(F.col("last_date").isNotNull()), stmts.count(), "relationship_no")
            .select("relationship_no", F.date_format("last_date", "yyyy-MM").alias("stmt_month"),
                    *_LATEST_COLUMNS))
    return latest_statements_from_rows(rows)


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert of latest statements: newer rows replace older ones per account and month."""
    cols = ["relationship_no", "stmt_month", *_LATEST_COLUMNS]
    rows = updates.select(*cols) if current is None else current.select(*cols).unionByName(
        updates.select(*cols))
    return latest_statements_from_rows(rows)


def latest_statements_from_rows(rows: DataFrame) -> DataFrame:
    """``latest_statements`` over rows that already carry ``stmt_month``."""
    ordered = F.struct(F.col("event_time"), F.col("cleared_amount"), F.col("total_spent"),
                       F.col("customer_id"), F.col("max_credit_limit"), F.col("last_date"))
    return (rows.groupBy("relationship_no", "stmt_month").agg(F.max(ordered).alias("s"))
            .select("relationship_no", "stmt_month",
                    *[F.col(f"s.{c}").alias(c) for c in _LATEST_COLUMNS]))


def card_exposure_by_customer(latest: DataFrame) -> DataFrame:
    """Per customer: statements, spend, repayment, amount left unpaid and overpaid."""
    spent, cleared = F.col("total_spent"), F.col("cleared_amount")
    both = spent.isNotNull() & cleared.isNotNull()
    return (latest.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("statements"),
                 F.sum(spent).alias("spent"),
                 F.sum(cleared).alias("cleared"),
                 F.sum(F.when(both, F.greatest(spent - cleared, F.lit(0)))).alias("outstanding"),
                 F.sum(F.when(both, F.greatest(cleared - spent, F.lit(0)))).alias("overpaid")))


def utilisation_quantiles(stmts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of spend / limit per normalised card type.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches after the shuffle; rank error is at most ``1 / accuracy``.
    """
    u = (F.col("total_spent").cast("double") / F.col("max_credit_limit").cast("double"))
    rows = (stmts.where(F.col("total_spent").isNotNull() & (F.col("max_credit_limit") > 0))
            .select(normalise_name(F.col("card_type")).alias("card_type"), u.alias("u")))
    q = F.percentile_approx("u", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("card_type")
            .agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
            .select("card_type", "row_count", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))
