"""Exact rounding and safe arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: Column, denominator: Column, scale: int) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` decimals, computed in
    integer arithmetic so that no intermediate rounding occurs. Both arguments are integral
    (64-bit); the result is a double, NULL when the denominator is 0 or NULL."""
    factor = 10 ** scale
    num = numerator.cast("decimal(19,0)")
    den = denominator.cast("decimal(19,0)")
    # twice the ratio plus one, halved without a remainder, rounds halves up
    halves = F.abs(num) * F.lit(2 * factor).cast("decimal(12,0)") + F.abs(den)
    whole = F.call_function("div", halves, F.abs(den) * F.lit(2).cast("decimal(1,0)"))
    signed = F.when((num < 0) != (den < 0), -whole).otherwise(whole)
    return F.when(den != 0, (signed.cast("decimal(38,0)") / F.lit(factor)).cast("double"))
