"""The defaulter rules as column expressions.

Card statements break up to three repayment rules, one point each.  A
customer's personal-loan history within a group (a time window, the whole
table, one loan) is judged from the number of instalment rows and the set of
due months they cover; the set is kept as a 12-bit mask so the judgement
aggregates partially, in constant space per group, on any engine path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS_IN_YEAR = 12


@dataclass(frozen=True)
class CardRules:
    """Thresholds of the card rules: a statement is short when it cleared less
    than ``short_numerator / short_denominator`` of its spend (80% by default)."""

    short_numerator: int = 4
    short_denominator: int = 5


@dataclass(frozen=True)
class LoanRules:
    """Thresholds of the loan verdict.

    The default is the detector's rule: default when more than 2 instalments
    are missing, else when the longest run of missing months exceeds 1.  The
    documented rule is ``LoanRules(max_missed=3)`` over distinct on-time months.
    """

    max_missed: int = 2
    max_run: int = 1


DEFAULT_CARD_RULES = CardRules()
DEFAULT_LOAN_RULES = LoanRules()
DOCUMENTED_LOAN_RULES = LoanRules(max_missed=3)


def _exact(c: Column) -> Column:
    # Amounts compare exactly; decimals keep large values from overflowing.
    return c.cast("decimal(20,0)")


def short_payment(spent: Column, cleared: Column, rules: CardRules = DEFAULT_CARD_RULES) -> Column:
    """Cleared less than 80% of the spend: 5 x cleared < 4 x spent."""
    return (_exact(cleared) * rules.short_denominator) < (_exact(spent) * rules.short_numerator)


def _all_present(*cols: Column) -> Column:
    cond = cols[0].isNotNull()
    for c in cols[1:]:
        cond = cond & c.isNotNull()
    return cond


def maxed_unpaid(limit: Column, spent: Column, cleared: Column) -> Column:
    """Spend equals the limit exactly and was not fully cleared; null if an amount is."""
    return F.when(_all_present(limit, spent, cleared), (spent == limit) & (cleared < spent))


def maxed_short(limit: Column, spent: Column, cleared: Column,
                rules: CardRules = DEFAULT_CARD_RULES) -> Column:
    """At the limit and short: the third, extra point; null if an amount is."""
    return F.when(_all_present(limit, spent, cleared),
                  (spent == limit) & short_payment(spent, cleared, rules))


def card_points(limit: Column, spent: Column, cleared: Column,
                rules: CardRules = DEFAULT_CARD_RULES) -> Column:
    """One point per rule broken (0, 1 or 3 with non-negative amounts); null if an amount is."""
    at_limit = spent == limit
    short = short_payment(spent, cleared, rules)
    points = (short.cast("int") + (at_limit & (cleared < spent)).cast("int")
              + (at_limit & short).cast("int"))
    return F.when(_all_present(limit, spent, cleared), points)


def month_bit(month: Column) -> Column:
    """``1 << (month - 1)`` for a month 1-12; null stays null."""
    return F.call_function("shiftleft", F.lit(1), (month - 1).cast("int"))


def longest_run_from_mask(mask: Column) -> Column:
    """Longest run of months absent from a 12-bit month mask (bit 0 = January).

    The mask is written as twelve binary digits and split at the paid months;
    the longest piece is the longest gap, leading and trailing gaps included.
    """
    digits = F.lpad(F.bin(mask), MONTHS_IN_YEAR, "0")
    return F.array_max(F.transform(F.split(digits, "1"), lambda z: F.length(z))).cast("int")


def months_in_mask(mask: Column) -> Column:
    """Number of distinct months in a month mask."""
    return F.bit_count(mask).cast("int")


def loan_verdict(missed: Column, run: Column, rules: LoanRules = DEFAULT_LOAN_RULES) -> Column:
    """Missed count when above the allowed misses, else the run when above the allowed run, else 0."""
    return (F.when(missed > rules.max_missed, missed)
            .when(run > rules.max_run, run)
            .otherwise(F.lit(0))).cast("int")


def card_label(points: Column) -> Column:
    """' 6fraud_points': a space, the points, then 'fraud_points' with no space."""
    return F.concat(F.lit(" "), points.cast("string"), F.lit("fraud_points"))


def loan_label(verdict: Column) -> Column:
    """' 3 missed': a space, the verdict, then ' missed'."""
    return F.concat(F.lit(" "), verdict.cast("string"), F.lit(" missed"))


def label_or_empty(label: Column, present: Column) -> Column:
    """The label when ``present`` holds, else the empty string; never null."""
    return F.when(present, label).otherwise(F.lit(""))


def yes_no(flag: Column) -> Column:
    return F.when(flag, F.lit("Yes")).otherwise(F.lit("No"))
