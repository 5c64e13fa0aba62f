"""Exact money arithmetic.

Prices arrive as doubles holding whole cents. Summing doubles and rounding the
result gives different cents on half-cent means, so every money aggregate is
done on integer cents (``long``) and converted to ``decimal(18,2)`` at the
end. Rounding is half away from zero, done in integer arithmetic so that no
intermediate decimal scale can round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(col: Column | str) -> Column:
    """A double amount in whole cents as a ``long`` number of cents; null stays null."""
    return F.round(_col(col) * 100).cast("long")


def cents_to_money(col: Column | str) -> Column:
    """Integer cents as an exact ``decimal(18,2)`` amount."""
    return (_col(col).cast(_WIDE) / F.lit(100).cast("decimal(3,0)")).cast(MONEY_TYPE)


def div_round_half_away(num: Column, den: Column) -> Column:
    """``num / den`` for integer operands, rounded half away from zero, as a long.

    Null when either operand is null or ``den`` is zero. Operands are widened
    to ``decimal(38,0)`` and divided with SQL's integral ``div``, so the
    result is exact for any cents total that fits a ``long``.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    sign = (F.signum(n) * F.signum(d)).cast("long")
    return F.when(d != 0, magnitude * sign)


def mean_cents(sum_cents: Column, count: Column) -> Column:
    """Mean in cents of a cents total over a count, rounded half away from zero."""
    return div_round_half_away(sum_cents, count)


def percent_change(current_cents: Column, previous_cents: Column) -> Column:
    """Growth in percent, two places, halves away from zero, as ``decimal(18,2)``.

    Null when the previous value is null or zero.
    """
    delta = current_cents.cast(_WIDE) - previous_cents.cast(_WIDE)
    return cents_to_money(div_round_half_away(delta * 10000, previous_cents))
