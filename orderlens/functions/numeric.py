"""Exact decimal rounding.

Money stays in decimals end to end. Reports round half away from zero; Spark's ``round`` on a
decimal already does that. Ratios need more care: Spark's decimal division of wide operands keeps
as few as six fractional digits, so rounding its result again to 2 or 4 places can round twice
(0.1249999 -> 0.125000 -> 0.13). ``div_round`` avoids that by working on integers: with ``N`` and
``D`` the operands in units of 10^-10 and ``k = 10^scale * factor``, the rounded result in units of
10^-scale is ``sign(N*D) * ((2|N|k + |D|) div 2|D|)``, computed in decimal(38,0) so nothing
overflows silently (Spark raises on decimal overflow under ANSI mode). Operands are taken in
units of 10^-10, which keeps every digit of the amounts and of their products with rates, and
leaves 28 integer digits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Common unit for ratio operands: 10^-10, finer than any amount or rate product in the extracts.
_UNIT_DIGITS = 10


def dec(precision: int, scale: int) -> DecimalType:
    return DecimalType(precision, scale)


def half_up(col: Column | str, scale: int, precision: int = 38) -> Column:
    """Round a decimal half away from zero to ``scale`` places, typed decimal(precision, scale)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, scale).cast(DecimalType(precision, scale))


def _units(c: Column) -> Column:
    """Exact integer count of 10^-10 units in a decimal or integer column."""
    return (c.cast(DecimalType(38, _UNIT_DIGITS)) * F.lit(10**_UNIT_DIGITS)).cast(DecimalType(38, 0))


def div_round(
    num: Column, den: Column, scale: int, factor: int = 1, precision: int = 38
) -> Column:
    """``num * factor / den`` rounded half away from zero to ``scale`` places, exactly.

    NULL when either operand is NULL or ``den`` is 0.
    """
    n = _units(num)
    d = _units(den)
    k = F.lit(10**scale * factor).cast(DecimalType(38, 0))
    two = F.lit(2).cast(DecimalType(38, 0))
    numerator = (two * F.abs(n) * k + F.abs(d)).cast(DecimalType(38, 0))
    denominator = (two * F.abs(d)).cast(DecimalType(38, 0))
    # Exact integer quotient: the remainder is subtracted first, so the division has no fraction.
    quotient = ((numerator - F.pmod(numerator, denominator)) / denominator).cast(DecimalType(38, 0))
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(DecimalType(scale + 1, scale))
    value = (signed * unit).cast(DecimalType(precision, scale))
    return F.when(d != 0, value)


def mean_round(col: Column | str, scale: int, precision: int = 38) -> Column:
    """Aggregate: mean of the non-NULL values, rounded half away from zero, exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return div_round(F.sum(c), F.count(c), scale, precision=precision)


def duck_div_round(num: str, den: str, scale: int, factor: int = 1, precision: int = 38) -> str:
    """The same rule as ``div_round`` as a DuckDB SQL expression, for independent checks."""
    n = f"(CAST(CAST(({num}) AS DECIMAL(38,{_UNIT_DIGITS})) * {10**_UNIT_DIGITS} AS HUGEINT))"
    d = f"(CAST(CAST(({den}) AS DECIMAL(38,{_UNIT_DIGITS})) * {10**_UNIT_DIGITS} AS HUGEINT))"
    k = 10**scale * factor
    q = f"((2 * abs({n}) * {k} + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    unit = f"CAST({Decimal(1).scaleb(-scale)} AS DECIMAL({scale + 1},{scale}))"
    return (
        f"(CASE WHEN {d} <> 0 THEN CAST(CAST({signed} AS DECIMAL(38,0)) * {unit} "
        f"AS DECIMAL({precision},{scale})) END)"
    )
