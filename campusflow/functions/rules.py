"""Business rules of the student analytics, as column expressions.

The labels below are the values the back office reports use; they are
compared and written exactly (case and accents included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campusflow.functions.scalars import col, prefix

# Scholarship status labels.
FULL_SCHOLARSHIP = "100%Bolsista"
PAYING = "Pagante"

# Instalment validity: a non-cash instalment ('NÃO', composed) is valid only
# on the scholarship-agreement ledger.
NON_CASH = "NÃO"
AGREEMENT_LEDGER = "CONVMENS"

# Payment timings that count an instalment as paid.
PAID_TIMINGS = ("Pago até o vencimento", "Pago mes", "Isento")

# Payment status labels.
PAID_UP = "Adimplente"
IN_ARREARS = "Inadimplente"
PARTLY_IN_ARREARS = "Parcialmente inadimplente"

# Course stage labels, in course order.
STAGES = ("CALOURO", "VETERANO", "FORMANDO", "FORMADO")

# Funding classes, in report order, and the funding values they test.
FUNDING_CLASSES = ("100%BOLSISTA", "FIES", "PEP", "PAGANTE")
FIES = "FIES"
PEP_PREFIX = "PEP"


def scholarship_status(pct_sum, month_count, threshold: float = 100.0) -> Column:
    """Full scholarship when sum/months >= threshold, or when a positive sum
    has no billed month at all (an infinite percentage); else paying."""
    s, m = col(pct_sum), col(month_count)
    full = ((m > 0) & (s.cast("double") / m >= threshold)) | ((m == 0) & (s > 0))
    return F.when(full, F.lit(FULL_SCHOLARSHIP)).otherwise(F.lit(PAYING))


def valid_instalment(cash_flag="cash_flag", ledger="ledger") -> Column:
    """0 for a non-cash instalment outside the agreement ledger, else 1."""
    invalid = col(cash_flag).eqNullSafe(NON_CASH) & ~col(ledger).eqNullSafe(AGREEMENT_LEDGER)
    return F.when(invalid, F.lit(0)).otherwise(F.lit(1))


def paid_flag(valid, pay_timing="pay_timing", paid_values=PAID_TIMINGS) -> Column:
    return F.when((col(valid) == 1) & col(pay_timing).isin(*paid_values), F.lit(1)).otherwise(0)


def unpaid_flag(valid, paid) -> Column:
    return F.when((col(valid) == 1) & (col(paid) == 0), F.lit(1)).otherwise(0)


def mask_amount(valid, amount="amount", amount_type: str = "decimal(12,2)") -> Column:
    """The amount of a valid instalment (NULL stays NULL), else 0."""
    return F.when(col(valid) == 1, col(amount)).otherwise(F.lit(0).cast(amount_type))


def payment_status(paid_count, unpaid_count, valid_count) -> Column:
    p, u, v = col(paid_count), col(unpaid_count), col(valid_count)
    return (F.when((v > 0) & (p == v), F.lit(PAID_UP))
             .when((v > 0) & (u == v), F.lit(IN_ARREARS))
             .otherwise(F.lit(PARTLY_IN_ARREARS)))


def course_stage(term="term", course_terms="course_terms",
                 low: float = 0.2, high: float = 0.8) -> Column:
    """Stage from r = term / course_terms, compared as exact fractions.

    r <= low first-year, high <= r <= 1 graduating, r > 1 graduated, else
    continuing. NULL inputs are continuing; with a zero course length a
    positive term is graduated and a negative one first-year.
    """
    t, n = col(term).cast("bigint"), col(course_terms).cast("bigint")
    lo, hi = _fraction(low), _fraction(high)
    # Compare t/n against p/q without division: multiply through by n*q,
    # flipping the inequality when n is negative.
    sign = F.when(n < 0, -1).otherwise(1)

    def le(p, q):
        return t * q * sign <= n * p * sign

    def ge(p, q):
        return t * q * sign >= n * p * sign

    return (F.when(t.isNull() | n.isNull(), F.lit(STAGES[1]))
             .when(n == 0, F.when(t > 0, F.lit(STAGES[3]))
                            .when(t < 0, F.lit(STAGES[0]))
                            .otherwise(F.lit(STAGES[1])))
             .when(le(*lo), F.lit(STAGES[0]))
             .when(ge(*hi) & le(1, 1), F.lit(STAGES[2]))
             .when(~le(1, 1), F.lit(STAGES[3]))
             .otherwise(F.lit(STAGES[1])))


def funding_class(scholarship_status_col="scholarship_status", funding="funding") -> Column:
    """First match wins: full scholarship, FIES, any PEP plan, else paying."""
    f = col(funding)
    return (F.when(col(scholarship_status_col).eqNullSafe(FULL_SCHOLARSHIP),
                   F.lit(FUNDING_CLASSES[0]))
             .when(f.eqNullSafe(FIES), F.lit(FUNDING_CLASSES[1]))
             .when(prefix(f, len(PEP_PREFIX)).eqNullSafe(PEP_PREFIX), F.lit(FUNDING_CLASSES[2]))
             .otherwise(F.lit(FUNDING_CLASSES[3])))


def _fraction(x: float) -> tuple[int, int]:
    from fractions import Fraction
    fr = Fraction(str(x))
    return fr.numerator, fr.denominator
