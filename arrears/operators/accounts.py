"""Account book operators: monthly schedules, gaps in the landed data, ids and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_YEAR = 2019

# Hash ids are 16 digits from 10^15 to 2 x 10^15 - 1, so they never start with 0
# and all have the same width; a collision rank is appended after them.
_ID_BASE = 10 ** 15


def _months() -> "F.Column":
    return F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_no")


def expand_card_schedule(accounts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Twelve statement slots per card account, dated at each month's end of ``year``."""
    return (accounts.select("relationship_no", "customer_id", "card_type", "max_credit_limit",
                            _months())
            .withColumn("last_date", F.last_day(F.make_date(F.lit(year), F.col("month_no"),
                                                            F.lit(1))))
            .select("relationship_no", "customer_id", "card_type", "max_credit_limit",
                    F.col("month_no").cast("int").alias("month_no"), "last_date"))


def expand_loan_schedule(loans: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Twelve instalments per loan of ``year``, due on the loan's due day.

    A due day past a month's end (31 in April) gives null, as no such date exists.
    """
    due = F.try_to_date(F.format_string("%04d-%02d-%02d", F.lit(year), F.col("month_no"),
                                        F.col("due_day")), "yyyy-MM-dd")
    return (loans.select("loan_id", "customer_id", "loan_category", "due_amount", "due_day",
                         _months())
            .select("loan_id", "customer_id", "loan_category", "due_amount",
                    F.col("month_no").cast("int").alias("month_no"), due.alias("due_date")))


def missing_instalments(loans: DataFrame, pays: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Scheduled instalments of ``year`` with no payment row at all, any category.

    An anti join on (loan, month) against the distinct paid months; both sides
    are shuffled on the loan id, which has no hot values.
    """
    paid = (pays.where(F.year("due_date") == year)
            .select("loan_id", F.month("due_date").cast("int").alias("month_no"))
            .distinct())
    return (expand_loan_schedule(loans, year)
            .join(paid, ["loan_id", "month_no"], "left_anti")
            .select("loan_id", "customer_id", "loan_category", "month_no", "due_date"))


def missing_statements(accounts: DataFrame, stmts: DataFrame,
                       year: int = DEFAULT_YEAR) -> DataFrame:
    """Statement slots of ``year`` with no landed statement for the account.

    A statement covers the month of its ``last_date``; one dated the 1st of the
    next month covers that next month.
    """
    covered = (stmts.where(F.year("last_date") == year)
               .select("relationship_no", F.month("last_date").cast("int").alias("month_no"))
               .distinct())
    return (expand_card_schedule(accounts, year)
            .join(covered, ["relationship_no", "month_no"], "left_anti")
            .select("relationship_no", "customer_id", "month_no"))


def assign_ids(customer_ids: DataFrame, prefix: str = "CT",
               id_hash: "F.Column | None" = None) -> DataFrame:
    """A new unique id ``prefix`` + digits for every distinct ``customer_id``.

    The number is a 16-digit hash of the id; ids whose hashes collide are
    told apart by their rank within the collision group, appended after the
    hash.  The mapping depends only on the id itself, so reruns and
    incremental runs agree, and no global ordering or single-task step is
    needed.  ``id_hash`` replaces the hash (it must give 16-digit numbers).
    """
    h = id_hash if id_hash is not None else (
        F.pmod(F.xxhash64(F.col("customer_id")), F.lit(_ID_BASE)) + F.lit(_ID_BASE))
    distinct_ids = (customer_ids.where(F.col("customer_id").isNotNull())
                    .select("customer_id").distinct().withColumn("h", h))
    rank = F.row_number().over(Window.partitionBy("h").orderBy("customer_id")) - 1
    return distinct_ids.select(
        "customer_id",
        F.concat(F.lit(prefix), F.col("h").cast("string"),
                 F.when(rank > 0, rank.cast("string")).otherwise(F.lit(""))).alias("new_id"))


def sample_customers(customer_ids: DataFrame, n: int = 324, seed: int = 0,
                     bucket_bits: int = 16) -> DataFrame:
    """A repeatable simple random sample of ``n`` distinct customers without replacement.

    Each distinct id gets a uniform 64-bit hash of (seed, id); the sample is
    the ``n`` smallest hashes (as unsigned numbers).  A histogram over the top
    ``bucket_bits`` bits of the hash (at most ``2 ** bucket_bits`` rows, whatever
    the pool size) finds the bucket where the n-th smallest
    falls; lower buckets are taken whole and only that one bucket is ranked,
    so large samples need no global sort.
    """
    pool = (customer_ids.where(F.col("customer_id").isNotNull())
            .select("customer_id").distinct()
            .withColumn("h", F.xxhash64(F.lit(seed), F.col("customer_id")))
            .withColumn("bucket", F.shiftrightunsigned(F.col("h"), 64 - bucket_bits)))
    # The histogram has at most 2 ** bucket_bits rows, so its running total is
    # taken in one partition; only the single cut row reaches the driver.
    hist = pool.groupBy("bucket").agg(F.count(F.lit(1)).alias("c"))
    running = F.sum("c").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
    cut_row = (hist.select("bucket", "c", running.alias("upto"))
               .where(F.col("upto") >= n).orderBy("bucket").limit(1).collect())
    if not cut_row:
        return pool.select("customer_id")
    cut = cut_row[0]["bucket"]
    taken = cut_row[0]["upto"] - cut_row[0]["c"]
    whole = pool.where(F.col("bucket") < cut).select("customer_id")
    edge = (pool.where(F.col("bucket") == cut)
            .orderBy("h", "customer_id").limit(n - taken).select("customer_id"))
    return whole.unionByName(edge)
