"""Exact decimal arithmetic that Spark's default decimal typing would round too early.

Spark types ``decimal(20,6) * decimal(18,6) * decimal(18,8)`` as ``decimal(38,6)``: the product is
rounded to 6 places before any rounding to cents, which moves some values by a cent (for example
``1 * 1.005 * 0.99999999`` would give 1.01 instead of 1.00). These helpers work on scaled
integers instead, so every intermediate result is exact, and they stay inside generated code.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _as_integer(c: Column, scale: int, precision: int) -> Column:
    """The unscaled integer of a decimal with the given scale, as ``decimal(precision, 0)``."""
    return (c * F.lit(10**scale)).cast(DecimalType(precision, 0))


def exact_product_round(
    factors: list[tuple[Column, int, int]], places: int, out: DecimalType
) -> Column:
    """Round the exact product of decimal factors once, halves away from zero.

    ``factors`` lists ``(column, scale, integer_precision)``: each factor is turned into its unscaled
    integer, the integers are multiplied (the product is exact below 10^38), the result is rounded
    to ``places`` decimals of the true value and then scaled back. NULL in any factor gives NULL.
    """
    product = None
    total_scale = 0
    for column, scale, precision in factors:
        term = _as_integer(column, scale, precision)
        product = term if product is None else product * term
        total_scale += scale
    rounded = F.round(product, places - total_scale)
    return (rounded / F.lit(Decimal(10) ** total_scale)).cast(out)


def nav_product(quantity: Column, price: Column, rate: Column) -> Column:
    """quantity ``decimal(20,6)`` x price ``decimal(18,6)`` x rate ``decimal(18,8)`` in cents."""
    return exact_product_round(
        [(quantity, 6, 20), (price, 6, 18), (rate, 8, 18)], 2, DecimalType(20, 2)
    )


def nav_product_sql(quantity: str, price: str, rate: str) -> str:
    """``nav_product`` as Spark SQL text, for views that are kept as text."""
    units = f"CAST({quantity} * {10**6} AS DECIMAL(20)) * CAST({price} * {10**6} AS DECIMAL(18)) * CAST({rate} * {10**8} AS DECIMAL(18))"
    return f"CAST(round({units}, -18) / {10**20}BD AS DECIMAL(20, 2))"


def divide_round(
    numerator: Column, num_scale: int, denominator: Column, den_scale: int, places: int,
    out: DecimalType,
) -> Column:
    """``round(numerator / denominator, places)``, halves away from zero, exactly.

    Spark's decimal division keeps only 6 places when the operands are wide, so a quotient close
    to a half cent could be rounded twice. Here the rounded quotient of the scaled integers is
    computed first and then corrected by its exact remainder. A zero denominator gives NULL.
    """
    shift = den_scale - num_scale + places
    n = (numerator * F.lit(10**num_scale)).cast(DecimalType(38, 0))
    if shift >= 0:
        n = (n * F.lit(Decimal(10) ** shift)).cast(DecimalType(38, 0))
    d = (denominator * F.lit(10**den_scale)).cast(DecimalType(38, 0))
    if shift < 0:
        d = (d * F.lit(Decimal(10) ** (-shift))).cast(DecimalType(38, 0))
    an, ad = F.abs(n), F.abs(d)
    guess = F.round(an / ad, 0).cast(DecimalType(38, 0))
    excess = (an * 2 - guess * ad * 2).cast(DecimalType(38, 0))
    units = (
        F.when(excess >= ad, guess + 1).when(excess < -ad, guess - 1).otherwise(guess)
    ).cast(DecimalType(38, 0))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -units).otherwise(units)
    value = (signed / F.lit(Decimal(10) ** places)).cast(out)
    return F.when(d != 0, value)


def divide_round_sql(
    numerator: str, num_scale: int, denominator: str, den_scale: int, places: int, out: str
) -> str:
    """The SQL text of ``divide_round`` for engines whose decimal division goes through DOUBLE.

    The quotient of the unscaled 128-bit integers is rounded with integer arithmetic, halves away
    from zero, so a value a hair below a half cent is not rounded up by a binary approximation.
    """
    shift = den_scale - num_scale + places
    n = f"(CAST(({numerator}) * {10**num_scale} AS HUGEINT) * {10**max(shift, 0)})"
    d = f"(CAST(({denominator}) * {10**den_scale} AS HUGEINT) * {10**max(-shift, 0)})"
    q = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    unit = f"CAST({Decimal(1).scaleb(-places)} AS DECIMAL({places + 1},{places}))"
    return f"CAST(CASE WHEN {d} <> 0 THEN CAST({q} AS DECIMAL(38,0)) * {unit} END AS {out})"
